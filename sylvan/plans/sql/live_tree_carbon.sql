-- Half the sum of biomass per area over live non-zombie rows, per plot and event.
-- uses: tree_panel
SELECT siteID, plotID, eventID,
       0.5 * coalesce(sum(CASE WHEN totalSampledAreaTrees <> 0 THEN biomass / totalSampledAreaTrees END), 0.0) AS kgCm2
FROM tree_panel
WHERE zombie_flag = false AND coalesce(contains(plantStatus, 'Live'), false)
GROUP BY siteID, plotID, eventID
