-- Removed trees: previous biomass per day since the previous event, with the previous area.
-- uses: panel_previous
SELECT siteID, plotID, individualID, eventID, date, last_date, duration,
       CASE WHEN duration <> 0 THEN prev_biomass / duration END AS rem_biomass,
       prev_area AS totalSampledAreaTrees
FROM panel_previous
WHERE zombie_flag = false AND removal_flag
