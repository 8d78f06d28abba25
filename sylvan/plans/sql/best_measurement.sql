-- One eligible measurement per tree and event: greatest height, then smallest diameter, NULLs last.
SELECT row_id, siteID, plotID, individualID, eventID, date, stemDiameter, plantStatus, measurementHeight
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY siteID, plotID, individualID, eventID
           ORDER BY measurementHeight DESC NULLS LAST, stemDiameter ASC NULLS LAST, row_id) AS rn
  FROM tree_measurements
  WHERE measurementHeight >= 130
     OR coalesce(plantStatus IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false)
)
WHERE rn = 1
