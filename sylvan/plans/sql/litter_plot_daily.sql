-- Per plot and axis day: mean of the non-NULL trap values.
-- uses: litter_trap_daily
SELECT siteID, plotCode, k, day, avg(value) AS value
FROM litter_trap_daily
GROUP BY siteID, plotCode, k, day
