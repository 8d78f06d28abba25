-- Yearly root carbon per plot: class sums of half the mass per core area in kg, and their total.
-- uses: root_samples
WITH terms AS (
  SELECT siteID, plotID, year, collectDate,
         CASE WHEN area <> 0 THEN 0.5 * liveDryMass / area / 1000 END AS live,
         CASE WHEN area <> 0 THEN 0.5 * deadDryMass / area / 1000 END AS dead,
         CASE WHEN area <> 0 THEN 0.5 * unkDryMass / area / 1000 END AS unk
  FROM root_samples
), sums AS (
  SELECT siteID, plotID, year,
         coalesce(sum(live), 0.0) AS live_kgCm2, coalesce(sum(dead), 0.0) AS dead_kgCm2,
         coalesce(sum(unk), 0.0) AS unk_kgCm2,
         make_timestamp(CAST(floor(median(epoch_us(collectDate))) AS BIGINT)) AS med_date
  FROM terms GROUP BY siteID, plotID, year
)
SELECT siteID, plotID, year, live_kgCm2, dead_kgCm2, unk_kgCm2,
       live_kgCm2 + dead_kgCm2 + unk_kgCm2 AS total_kgCm2, med_date
FROM sums
