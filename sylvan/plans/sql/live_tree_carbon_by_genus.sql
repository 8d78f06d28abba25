-- Live non-zombie panel rows per plot, event and genus: half the sum of biomass per area, and their count.
-- uses: tree_panel
SELECT siteID, plotID, eventID, GENUS,
       0.5 * coalesce(sum(CASE WHEN totalSampledAreaTrees <> 0 THEN biomass / totalSampledAreaTrees END), 0.0) AS kgCm2,
       count(*) AS n_trees
FROM tree_panel
WHERE zombie_flag = false AND coalesce(contains(plantStatus, 'Live'), false)
GROUP BY siteID, plotID, eventID, GENUS
