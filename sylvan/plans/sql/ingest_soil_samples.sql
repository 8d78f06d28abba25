-- The stored table read back holds every raw row once, with the same values.
SELECT row_id, siteID, pitID, horizonName, biogeoSampleType, biogeoTopDepth, biogeoBottomDepth, carbonTot, collectDate
FROM soil_samples
