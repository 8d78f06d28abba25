-- Wood and litter production per plot and survey interval; each day is compared with each interval.
-- uses: tree_panel, growth_carbon, ingrowth_carbon, plot_event_median_date, litter_plot_daily
WITH events AS (SELECT DISTINCT siteID, plotID, eventID FROM tree_panel),
     steps AS (
       SELECT e.siteID, e.plotID, e.eventID, m.median_date AS until,
              lag(e.eventID) OVER w AS start_eventID, lag(m.median_date) OVER w AS after,
              coalesce(g.kgCm2, 0) + coalesce(i.kgCm2, 0) AS grown
       FROM events e
       LEFT JOIN plot_event_median_date m USING (siteID, plotID, eventID)
       LEFT JOIN growth_carbon g USING (siteID, plotID, eventID)
       LEFT JOIN ingrowth_carbon i USING (siteID, plotID, eventID)
       WINDOW w AS (PARTITION BY e.siteID, e.plotID ORDER BY e.eventID)),
     timed AS (SELECT *, date_diff('microsecond', after, until) / 86400e6 / 365.25 AS years FROM steps WHERE start_eventID IS NOT NULL),
     full_steps AS (
       SELECT siteID, plotID, eventID, start_eventID, years, CASE WHEN years > 0 THEN grown / years END AS wood,
              (SELECT 0.5 * 365.25 / 1000 * avg(d.value) FROM litter_plot_daily d
               WHERE d.siteID = t.siteID AND d.plotCode = split_part(t.plotID, '_', 2) AND d.day > t.after AND d.day <= t.until) AS litter
       FROM timed t
       WHERE EXISTS (SELECT 1 FROM litter_plot_daily d WHERE d.siteID = t.siteID AND d.plotCode = split_part(t.plotID, '_', 2)))
SELECT *, wood + litter AS production FROM full_steps
