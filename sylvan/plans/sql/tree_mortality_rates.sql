-- Annual mortality between successive panel events of a plot, from live trees at the start and turnover at the end.
-- uses: tree_panel, plot_event_median_date
WITH counts AS (
  SELECT siteID, plotID, eventID,
         count(*) FILTER (WHERE contains(plantStatus, 'Live')) AS n_live,
         count(*) FILTER (WHERE turnover_flag) AS n_turnover
  FROM tree_panel GROUP BY siteID, plotID, eventID
), steps AS (
  SELECT c.siteID, c.plotID, c.eventID, lag(c.eventID) OVER w AS start_eventID,
         (epoch_us(m.median_date) - epoch_us(lag(m.median_date) OVER w)) / 86400e6 / 365.25 AS years,
         lag(c.n_live) OVER w AS n_start, c.n_turnover
  FROM counts c
  LEFT JOIN plot_event_median_date m ON m.siteID = c.siteID AND m.plotID = c.plotID AND m.eventID = c.eventID
  WINDOW w AS (PARTITION BY c.siteID, c.plotID ORDER BY c.eventID)
)
SELECT *, n_start - n_turnover AS n_survivors,
       CASE WHEN n_start > 0 AND years > 0 THEN 1 - pow((n_start - n_turnover) / n_start, 1 / years) END AS mortality_rate
FROM steps WHERE start_eventID IS NOT NULL
