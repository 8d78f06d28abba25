-- Per plot: live carbon change from first to last live event against ingrowth + growth - turnover.
-- uses: tree_carbon_report, removal_detail, panel_previous
WITH live AS (
  SELECT siteID, plotID, min(eventID) AS first_eventID, max(eventID) AS last_eventID
  FROM tree_carbon_report WHERE live IS NOT NULL GROUP BY siteID, plotID
), flux AS (
  SELECT siteID, plotID,
         sum(coalesce(ingrowth, 0.0) + coalesce(growth, 0.0) - coalesce(turnover, 0.0)) AS net_flux
  FROM tree_carbon_report GROUP BY siteID, plotID
), removed AS (
  SELECT siteID, plotID, 0.5 * coalesce(sum(CASE WHEN prev_area <> 0 THEN prev_biomass / prev_area END), 0.0) AS removed
  FROM panel_previous WHERE zombie_flag = false AND removal_flag GROUP BY siteID, plotID
), change AS (
  SELECT l.siteID, l.plotID, l.first_eventID, l.last_eventID, b.live - a.live AS live_change
  FROM live l
  JOIN tree_carbon_report a ON a.siteID = l.siteID AND a.plotID = l.plotID AND a.eventID = l.first_eventID
  JOIN tree_carbon_report b ON b.siteID = l.siteID AND b.plotID = l.plotID AND b.eventID = l.last_eventID
)
SELECT c.siteID, c.plotID, c.first_eventID, c.last_eventID, c.live_change, f.net_flux,
       coalesce(r.removed, 0.0) AS removed,
       c.live_change - f.net_flux + coalesce(r.removed, 0.0) AS residual
FROM change c
JOIN flux f USING (siteID, plotID)
LEFT JOIN removed r USING (siteID, plotID)
