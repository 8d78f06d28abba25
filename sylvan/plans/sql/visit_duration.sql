-- Dense tower-plot grid: the selected date or the plot-event median, and days since the previous event.
-- uses: census_selected, plot_event_median_date
WITH events AS (SELECT DISTINCT siteID, plotID, eventID FROM census_selected),
     trees AS (SELECT DISTINCT siteID, plotID, individualID FROM census_selected),
     grid AS (
  SELECT t.siteID, t.plotID, t.individualID, e.eventID,
         coalesce(CAST(s.date AS TIMESTAMP), m.median_date) AS date
  FROM trees t
  JOIN events e ON t.siteID = e.siteID AND t.plotID = e.plotID
  LEFT JOIN census_selected s
    ON s.siteID = t.siteID AND s.plotID = t.plotID AND s.individualID = t.individualID AND s.eventID = e.eventID
  LEFT JOIN plot_event_median_date m ON m.siteID = t.siteID AND m.plotID = t.plotID AND m.eventID = e.eventID
)
SELECT siteID, plotID, individualID, eventID, date,
       (epoch_us(date) - epoch_us(lag(date) OVER w)) / 86400e6 AS duration
FROM grid
WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
