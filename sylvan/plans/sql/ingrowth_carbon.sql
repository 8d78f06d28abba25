-- Half the sum of biomass per area over ingrowth rows, per plot and event.
-- uses: panel_previous
SELECT siteID, plotID, eventID,
       0.5 * coalesce(sum(CASE WHEN totalSampledAreaTrees <> 0 THEN biomass / totalSampledAreaTrees END), 0.0) AS kgCm2
FROM panel_previous
WHERE zombie_flag = false AND ingrowth_status
GROUP BY siteID, plotID, eventID
