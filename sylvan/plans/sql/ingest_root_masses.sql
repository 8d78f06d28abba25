-- The stored table read back holds every raw row once, with the same values.
SELECT row_id, siteID, sampleID, plotID, collectDate, rootStatus, dryMass
FROM root_masses
