-- The dense panel after exactly one repair pass, without biomass.
-- uses: panel_biomass
SELECT siteID, plotID, individualID, eventID, date, plantStatus, stemDiameter, GENUS, SPECIES, totalSampledAreaTrees, turnover_flag, growth_status, ingrowth_status, removal_flag, standing_dead_flag, zombie_flag, duration
FROM panel_biomass WHERE variant = 'single'
