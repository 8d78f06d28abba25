-- Trees newly entering the live census: their whole biomass and its daily rate.
-- uses: panel_previous
SELECT siteID, plotID, individualID, eventID, date, last_date, duration,
       biomass AS ingrowth_biomass,
       CASE WHEN duration <> 0 THEN biomass / duration END AS ingrowth_biomass_rate,
       totalSampledAreaTrees,
       CASE WHEN duration <> 0 AND totalSampledAreaTrees <> 0
            THEN 0.5 * (biomass / duration / totalSampledAreaTrees) END AS ingrowth_biomass_rate_kgCm2d
FROM panel_previous
WHERE zombie_flag = false AND ingrowth_status
