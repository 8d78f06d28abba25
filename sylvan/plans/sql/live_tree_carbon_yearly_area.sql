-- Live non-zombie rows per plot and event: half the sum of biomass over that event's own plot area.
-- uses: tree_panel
WITH area AS (
  SELECT siteID, plotID, eventID, totalSampledAreaTrees AS area
  FROM (SELECT *, row_number() OVER (PARTITION BY siteID, plotID, eventID ORDER BY row_id) AS rn FROM plot_years)
  WHERE rn = 1
)
SELECT p.siteID, p.plotID, p.eventID,
       0.5 * coalesce(sum(CASE WHEN a.area <> 0 THEN p.biomass / a.area END), 0.0) AS kgCm2,
       any_value(a.area) AS area
FROM tree_panel p
LEFT JOIN area a ON a.siteID = p.siteID AND a.plotID = p.plotID AND a.eventID = p.eventID
WHERE p.zombie_flag = false AND coalesce(contains(p.plantStatus, 'Live'), false)
GROUP BY p.siteID, p.plotID, p.eventID
