-- Tower-plot measurements with taxon words, the plot's first record and diameter corrections.
WITH taxa AS (
  SELECT row_id AS tag_row_id, siteID, individualID,
         split_part(scientificName, ' ', 1) AS GENUS, split_part(scientificName, ' ', 2) AS SPECIES
  FROM tree_tags
), first_plot AS (
  SELECT siteID, plotID, totalSampledAreaTrees, plotType
  FROM (SELECT *, row_number() OVER (PARTITION BY siteID, plotID ORDER BY row_id) AS rn FROM plot_years)
  WHERE rn = 1
), fix AS (
  SELECT individualID, eventID, max(stemDiameter) AS fixed
  FROM diameter_fixes GROUP BY individualID, eventID
)
SELECT m.row_id, t.tag_row_id, m.siteID, m.plotID, m.individualID, m.eventID, m.date,
       CASE WHEN f.individualID IS NOT NULL THEN f.fixed ELSE m.stemDiameter END AS stemDiameter,
       m.plantStatus, m.measurementHeight, t.GENUS, t.SPECIES, p.totalSampledAreaTrees, p.plotType,
       CAST(year(m.date) AS INTEGER) AS year
FROM tree_measurements m
JOIN taxa t ON m.siteID = t.siteID AND m.individualID = t.individualID
JOIN first_plot p ON m.siteID = p.siteID AND m.plotID = p.plotID
LEFT JOIN fix f ON m.individualID = f.individualID AND m.eventID = f.eventID
WHERE p.plotType = 'tower'
