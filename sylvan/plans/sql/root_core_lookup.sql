-- The core record of lowest row_id per sample gives its area.
SELECT siteID, sampleID, row_id, rootSampleArea
FROM (SELECT *, row_number() OVER (PARTITION BY siteID, sampleID ORDER BY row_id) AS rn FROM root_cores)
WHERE rn = 1
