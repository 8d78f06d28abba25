-- Yearly sum of the daily litterfall, days on the axis and days with a value.
-- uses: litterfall_daily
SELECT siteID, CAST(year(day) AS INTEGER) AS year, coalesce(sum(kgCm2d), 0.0) AS litter_C,
       count(*) AS n_days, count(kgCm2d) AS n_days_with_value
FROM litterfall_daily
GROUP BY siteID, year(day)
