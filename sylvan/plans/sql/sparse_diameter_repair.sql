-- One pass over observed diameters: clamp decreases, interpolate single gaps, carry the last value.
-- uses: census_selected
WITH d0 AS (
  SELECT siteID, plotID, individualID, eventID, stemDiameter AS d FROM census_selected
), d1 AS (
  SELECT *, CASE WHEN d < lag(d) OVER w THEN lag(d) OVER w ELSE d END AS d1
  FROM d0 WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
), d2 AS (
  SELECT *, CASE WHEN d1 IS NULL AND lag(d1) OVER w IS NOT NULL AND lead(d1) OVER w IS NOT NULL
                 THEN 0.5 * (lag(d1) OVER w + lead(d1) OVER w) ELSE d1 END AS d2
  FROM d1 WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
), d3 AS (
  SELECT *, CASE WHEN lead(eventID) OVER w IS NULL AND d2 IS NULL THEN lag(d2) OVER w ELSE d2 END AS d3
  FROM d2 WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
)
SELECT siteID, plotID, individualID, eventID, d3 AS stemDiameter FROM d3
