-- Live tree carbon by what its diameters rest on: the census is joined again to the repaired panel.
-- uses: tree_panel, census_selected
WITH compared AS (
       SELECT p.siteID, p.plotID, p.eventID, 0.5 * p.biomass / nullif(p.totalSampledAreaTrees, 0) AS carbon,
              CASE WHEN c.stemDiameter IS NULL THEN 'filled' WHEN c.stemDiameter = p.stemDiameter THEN 'measured' ELSE 'adjusted' END AS kind,
              coalesce(contains(c.plantStatus, 'Live'), false) AS recorded_live
       FROM tree_panel p LEFT JOIN census_selected c USING (siteID, plotID, individualID, eventID)
       WHERE contains(p.plantStatus, 'Live') AND p.zombie_flag = false)
SELECT siteID, plotID, eventID, coalesce(sum(carbon) FILTER (kind = 'measured'), 0) AS measured,
       coalesce(sum(carbon) FILTER (kind = 'adjusted'), 0) AS adjusted, coalesce(sum(carbon) FILTER (kind = 'filled'), 0) AS filled,
       count(*) AS n_live, count(*) FILTER (NOT recorded_live) AS n_status_repaired
FROM compared GROUP BY siteID, plotID, eventID
