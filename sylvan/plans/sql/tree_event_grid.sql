-- Every selected tree by every event selected in its plot, with the selected row where there is one.
-- uses: raw_selected
WITH events AS (SELECT DISTINCT siteID, plotID, eventID FROM raw_selected),
     trees AS (SELECT DISTINCT siteID, plotID, individualID FROM raw_selected)
SELECT t.siteID, t.plotID, t.individualID, e.eventID, s.row_id IS NOT NULL AS observed,
       s.plantStatus, s.stemDiameter, s.measurementHeight, s.date
FROM trees t
JOIN events e ON t.siteID = e.siteID AND t.plotID = e.plotID
LEFT JOIN raw_selected s
  ON s.siteID = t.siteID AND s.plotID = t.plotID AND s.individualID = t.individualID AND s.eventID = e.eventID
