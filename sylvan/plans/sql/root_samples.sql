-- Root mass rows with year, core area and the mass routed to live, dead or unknown.
-- uses: root_core_lookup
SELECT m.row_id, m.siteID, m.sampleID, m.plotID, m.collectDate, CAST(year(m.collectDate) AS INTEGER) AS year,
       c.rootSampleArea AS area,
       CASE WHEN m.rootStatus = 'live' THEN m.dryMass ELSE 0.0 END AS liveDryMass,
       CASE WHEN m.rootStatus = 'dead' THEN m.dryMass ELSE 0.0 END AS deadDryMass,
       CASE WHEN m.rootStatus = 'live' OR m.rootStatus = 'dead' THEN 0.0 ELSE m.dryMass END AS unkDryMass
FROM root_masses m
LEFT JOIN root_core_lookup c ON c.siteID = m.siteID AND c.sampleID = m.sampleID
