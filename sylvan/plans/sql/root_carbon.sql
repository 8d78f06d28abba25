-- Yearly sums over cores of half the class mass per core area in kg; total over distinct plots.
-- uses: root_samples
WITH terms AS (
  SELECT siteID, plotID, year, collectDate,
         CASE WHEN area <> 0 THEN 0.5 * liveDryMass / area / 1000 END AS live,
         CASE WHEN area <> 0 THEN 0.5 * deadDryMass / area / 1000 END AS dead,
         CASE WHEN area <> 0 THEN 0.5 * unkDryMass / area / 1000 END AS unk
  FROM root_samples
), sums AS (
  SELECT siteID, year,
         coalesce(sum(live), 0.0) AS mean_kgCperm2_live,
         coalesce(sum(dead), 0.0) AS mean_kgCperm2_dead,
         coalesce(sum(unk), 0.0) AS mean_kgCperm2_unk,
         count(DISTINCT plotID) AS n_plots,
         make_timestamp(CAST(floor(median(epoch_us(collectDate))) AS BIGINT)) AS med_date
  FROM terms GROUP BY siteID, year
)
SELECT siteID, year, mean_kgCperm2_live, mean_kgCperm2_dead, mean_kgCperm2_unk,
       (mean_kgCperm2_live + mean_kgCperm2_dead + mean_kgCperm2_unk) / n_plots AS year_total, med_date
FROM sums
