-- Strict sum of horizon carbon per pit (0 without matched horizons), once per distinct collectDate.
-- uses: soil_horizons
WITH totals AS (
  SELECT siteID, pitID,
         CASE WHEN count(horizon_C_kg_per_m2) = count(*) THEN coalesce(sum(horizon_C_kg_per_m2), 0.0) END AS total
  FROM soil_horizons GROUP BY siteID, pitID
), pits AS (
  SELECT DISTINCT siteID, pitID, collectDate FROM soil_samples
)
SELECT p.siteID, p.pitID, p.collectDate,
       CASE WHEN t.pitID IS NULL THEN 0.0 ELSE t.total END AS soilC_gC_m2
FROM pits p LEFT JOIN totals t ON t.siteID = p.siteID AND t.pitID = p.pitID
