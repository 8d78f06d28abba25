-- With the default site list (all sites), every stored tree census row.
SELECT row_id, siteID, plotID, individualID, eventID, date, stemDiameter, plantStatus, measurementHeight
FROM tree_measurements
