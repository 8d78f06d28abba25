-- The stored table read back holds every raw row once, with the same values.
SELECT row_id, siteID, plotID, individualID, eventID, date, stemDiameter, plantStatus, measurementHeight
FROM tree_measurements
