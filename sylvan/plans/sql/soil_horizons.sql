-- Regular chemistry samples matched to Regular bulk density samples of the same pit horizon.
SELECT s.row_id AS sample_row_id, b.row_id AS bulk_row_id, s.siteID, s.pitID, s.horizonName,
       s.biogeoTopDepth, s.biogeoBottomDepth, s.carbonTot, b.bulkDensExclCoarseFrag,
       (s.biogeoBottomDepth - s.biogeoTopDepth) * b.bulkDensExclCoarseFrag AS horizon_soil_g_per_cm2,
       s.carbonTot / 1000 * ((s.biogeoBottomDepth - s.biogeoTopDepth) * b.bulkDensExclCoarseFrag) * 10 AS horizon_C_kg_per_m2
FROM soil_samples s
JOIN soil_bulk b ON s.siteID = b.siteID AND s.pitID = b.pitID AND s.horizonName = b.horizonName
WHERE s.biogeoSampleType = 'Regular' AND b.bulkDensSampleType = 'Regular'
