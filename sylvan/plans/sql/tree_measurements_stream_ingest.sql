-- Every raw tree census row once, with the same values, after all files are streamed in.
SELECT row_id, siteID, plotID, individualID, eventID, date, stemDiameter, plantStatus, measurementHeight
FROM tree_measurements
