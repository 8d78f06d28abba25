-- Non-zombie growth rows: previous and current diameter, increment, and increment per year of days between visits.
-- uses: tree_panel
WITH prev AS (
  SELECT *, lag(stemDiameter) OVER w AS prev_diameter, lag(date) OVER w AS last_date
  FROM tree_panel
  WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
)
SELECT siteID, plotID, individualID, eventID, date, last_date, duration, prev_diameter, stemDiameter,
       stemDiameter - prev_diameter AS diameter_increment,
       CASE WHEN duration <> 0 THEN (stemDiameter - prev_diameter) / duration * 365.25 END AS cm_per_year
FROM prev
WHERE zombie_flag = false AND growth_status
