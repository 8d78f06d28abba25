-- Diameters more than a fifth away from the midpoint of the tree's nearest earlier and later ones.
-- uses: tree_census
WITH best AS (
  SELECT *, row_number() OVER (
           PARTITION BY siteID, plotID, individualID, eventID
           ORDER BY measurementHeight DESC NULLS LAST, stemDiameter ASC NULLS LAST, row_id) AS rn
  FROM tree_census
  WHERE individualID IS NOT NULL AND eventID IS NOT NULL
    AND (measurementHeight >= 130
         OR plantStatus IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'))
), neighbours AS (
  SELECT siteID, plotID, individualID, eventID, row_id, stemDiameter,
         lag(stemDiameter) OVER w AS previous_diameter, lead(stemDiameter) OVER w AS next_diameter
  FROM best WHERE rn = 1 AND stemDiameter IS NOT NULL AND NOT isnan(stemDiameter)
  WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
), expected AS (
  SELECT *, (previous_diameter + next_diameter) / 2 AS expected FROM neighbours
)
SELECT *, round(abs(stemDiameter - expected) / expected, 6) AS deviation
FROM expected WHERE expected > 0 AND round(abs(stemDiameter - expected) / expected, 6) > 0.2
