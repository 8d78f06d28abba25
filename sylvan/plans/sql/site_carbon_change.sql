-- Each pool of the yearly summary minus its value in the site's previous year there.
-- uses: site_carbon_summary
SELECT siteID, year, lag(year) OVER w AS previous_year,
       live_tree - lag(live_tree) OVER w AS live_tree_change, litter - lag(litter) OVER w AS litter_change,
       roots - lag(roots) OVER w AS roots_change, soil - lag(soil) OVER w AS soil_change
FROM site_carbon_summary
WINDOW w AS (PARTITION BY siteID ORDER BY year)
