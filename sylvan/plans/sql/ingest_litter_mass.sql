-- The stored table read back holds every raw row once, with the same values.
SELECT row_id, siteID, trapID, setDate, collectDate, functionalGroup, dryMass
FROM litter_mass
