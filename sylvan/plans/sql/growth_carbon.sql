-- Half the sum of biomass increments per area over growth rows, per plot and event.
-- uses: panel_previous
SELECT siteID, plotID, eventID,
       0.5 * coalesce(sum(CASE WHEN totalSampledAreaTrees <> 0 THEN (biomass - prev_biomass) / totalSampledAreaTrees END), 0.0) AS kgCm2
FROM panel_previous
WHERE zombie_flag = false AND growth_status
GROUP BY siteID, plotID, eventID
