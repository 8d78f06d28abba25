-- Each panel row with the previous event's biomass, area and date of the same tree, over the whole panel.
-- uses: tree_panel
SELECT *, lag(biomass) OVER w AS prev_biomass, lag(totalSampledAreaTrees) OVER w AS prev_area,
       lag(date) OVER w AS last_date
FROM tree_panel
WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
