-- Census rows that are eligible stems with tree and event identifiers, one per tree and event.
-- uses: tree_census
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY siteID, plotID, individualID, eventID
           ORDER BY measurementHeight DESC NULLS LAST, stemDiameter ASC NULLS LAST, row_id, tag_row_id) AS rn
  FROM tree_census
  WHERE individualID IS NOT NULL AND eventID IS NOT NULL
    AND (measurementHeight >= 130
         OR coalesce(plantStatus IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false))
)
WHERE rn = 1
