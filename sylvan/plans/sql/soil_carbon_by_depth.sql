-- Pit carbon within 0-30 and 30-100 cm: each horizon adds carbon in proportion to its overlap with the band.
-- uses: soil_horizons
WITH bands(top_cm, bottom_cm) AS (VALUES (CAST(0 AS DOUBLE), CAST(30 AS DOUBLE)), (CAST(30 AS DOUBLE), CAST(100 AS DOUBLE))),
pits AS (SELECT DISTINCT siteID, pitID FROM soil_samples),
parts AS (
  SELECT p.siteID, p.pitID, b.top_cm, b.bottom_cm, h.sample_row_id,
         h.biogeoTopDepth AS t, h.biogeoBottomDepth AS bt, h.horizon_C_kg_per_m2 AS c
  FROM pits p CROSS JOIN bands b
  LEFT JOIN soil_horizons h ON h.siteID = p.siteID AND h.pitID = p.pitID
), shares AS (
  SELECT *, CASE WHEN sample_row_id IS NULL THEN 0.0
                 WHEN t >= bottom_cm THEN 0.0
                 WHEN bt IS NULL THEN NULL
                 WHEN greatest(0.0, least(bt, bottom_cm) - greatest(t, top_cm)) = 0 THEN 0.0
                 ELSE c * greatest(0.0, least(bt, bottom_cm) - greatest(t, top_cm)) / (bt - t) END AS share
  FROM parts
)
SELECT siteID, pitID, top_cm, bottom_cm,
       CASE WHEN count(share) = count(*) THEN coalesce(sum(share), 0.0) END AS soilC_kg_m2
FROM shares
GROUP BY siteID, pitID, top_cm, bottom_cm
