-- Every plot and event of the panel with its six stocks and fluxes, NULL where a report has no row.
-- uses: tree_panel, live_tree_carbon, standing_dead_carbon, growth_carbon, ingrowth_carbon, turnover_carbon, removal_carbon
SELECT k.siteID, k.plotID, k.eventID, l.kgCm2 AS live, sd.kgCm2 AS standing_dead, g.kgCm2 AS growth,
       i.kgCm2 AS ingrowth, t.kgCm2 AS turnover, r.kgCm2 AS removal
FROM (SELECT DISTINCT siteID, plotID, eventID FROM tree_panel) k
LEFT JOIN live_tree_carbon l USING (siteID, plotID, eventID)
LEFT JOIN standing_dead_carbon sd USING (siteID, plotID, eventID)
LEFT JOIN growth_carbon g USING (siteID, plotID, eventID)
LEFT JOIN ingrowth_carbon i USING (siteID, plotID, eventID)
LEFT JOIN turnover_carbon t USING (siteID, plotID, eventID)
LEFT JOIN removal_carbon r USING (siteID, plotID, eventID)
