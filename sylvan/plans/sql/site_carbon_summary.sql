-- Per site and year: mean live tree carbon over plots, yearly litterfall, root total and mean soil stock.
-- uses: tree_carbon_report, annual_litterfall, root_carbon, soil_carbon
WITH parts AS (
  SELECT siteID, TRY_CAST(regexp_extract(eventID, '(\d{4})$', 1) AS INTEGER) AS year,
         live AS live_tree, CAST(NULL AS DOUBLE) AS litter, CAST(NULL AS DOUBLE) AS roots, CAST(NULL AS DOUBLE) AS soil
  FROM tree_carbon_report
  UNION ALL
  SELECT siteID, year, NULL, litter_C, NULL, NULL FROM annual_litterfall
  UNION ALL
  SELECT siteID, year, NULL, NULL, year_total, NULL FROM root_carbon
  UNION ALL
  SELECT siteID, CAST(year(collectDate) AS INTEGER), NULL, NULL, NULL, soilC_gC_m2 FROM soil_carbon
)
SELECT siteID, year, avg(live_tree) AS live_tree, avg(litter) AS litter, avg(roots) AS roots, avg(soil) AS soil
FROM parts WHERE year IS NOT NULL
GROUP BY siteID, year
