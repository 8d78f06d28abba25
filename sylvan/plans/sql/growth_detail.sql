-- Trees live at two successive events: the biomass increment and its daily rate.
-- uses: panel_previous
SELECT siteID, plotID, individualID, eventID, date, last_date, duration,
       biomass - prev_biomass AS growth_biomass,
       CASE WHEN duration <> 0 THEN (biomass - prev_biomass) / duration END AS growth_biomass_rate,
       totalSampledAreaTrees,
       CASE WHEN duration <> 0 AND totalSampledAreaTrees <> 0
            THEN 0.5 * ((biomass - prev_biomass) / duration / totalSampledAreaTrees) END AS growth_biomass_rate_kgCm2d
FROM panel_previous
WHERE zombie_flag = false AND growth_status
