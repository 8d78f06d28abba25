-- Trees that were live and are now dead or unrecorded: the previous biomass and its daily rate.
-- uses: panel_previous
SELECT siteID, plotID, individualID, eventID, date, last_date, duration,
       prev_biomass AS t_biomass,
       CASE WHEN duration <> 0 THEN prev_biomass / duration END AS t_biomass_rate,
       prev_area AS totalSampledAreaTrees,
       CASE WHEN duration <> 0 AND prev_area <> 0 THEN 0.5 * (prev_biomass / duration / prev_area) END AS t_biomass_rate_kgCm2d
FROM panel_previous
WHERE zombie_flag = false AND turnover_flag
