-- Per site and axis day: half the mean over plots of the plot values (g C per m2 per day).
-- uses: litter_spine, litter_plot_daily
SELECT s.siteID, s.day, 0.5 * avg(p.value) AS kgCm2d
FROM litter_spine s
LEFT JOIN litter_plot_daily p ON p.siteID = s.siteID AND p.k = s.k
GROUP BY s.siteID, s.k, s.day
