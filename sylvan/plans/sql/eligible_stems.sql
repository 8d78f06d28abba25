-- Measurements at 130 cm or above, plus every dead-status measurement.
SELECT row_id, siteID, plotID, individualID, eventID, date, stemDiameter, plantStatus, measurementHeight
FROM tree_measurements
WHERE measurementHeight >= 130
   OR coalesce(plantStatus IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false)
