-- Daily fluxes per site, summed over one row for each tree and day.
-- uses: tree_panel, growth_detail, ingrowth_detail, turnover_detail, removal_detail, litterfall_daily
WITH rates AS (
       SELECT siteID, plotID, date, last_date, growth_biomass_rate_kgCm2d AS growth, NULL AS ingrowth, NULL AS turnover, NULL AS removal FROM growth_detail
       UNION ALL SELECT siteID, plotID, date, last_date, NULL, ingrowth_biomass_rate_kgCm2d, NULL, NULL FROM ingrowth_detail
       UNION ALL SELECT siteID, plotID, date, last_date, NULL, NULL, t_biomass_rate_kgCm2d, NULL FROM turnover_detail
       UNION ALL SELECT siteID, plotID, date, last_date, NULL, NULL, NULL, 0.5 * rem_biomass / nullif(totalSampledAreaTrees, 0) FROM removal_detail
       UNION ALL SELECT siteID, plotID, date, lag(date) OVER (PARTITION BY siteID, plotID, individualID ORDER BY eventID), NULL, NULL, NULL, NULL FROM tree_panel),
     -- one row per rate and day
     daily AS (SELECT *, unnest(generate_series(last_date::DATE + 1, date::DATE, INTERVAL 1 DAY))::DATE AS d FROM rates WHERE last_date::DATE < date::DATE),
     plots AS (SELECT siteID, plotID, d, coalesce(sum(growth), 0) AS growth, coalesce(sum(ingrowth), 0) AS ingrowth,
                      coalesce(sum(turnover), 0) AS turnover, coalesce(sum(removal), 0) AS removal FROM daily GROUP BY ALL),
     sites AS (SELECT siteID, d, avg(growth) AS growth, avg(ingrowth) AS ingrowth, avg(turnover) AS turnover, avg(removal) AS removal FROM plots GROUP BY ALL),
     litter AS (SELECT siteID, day::DATE AS d, kgCm2d / 1000 AS litter FROM litterfall_daily)
SELECT siteID, d AS date, growth, ingrowth, turnover, removal, litter FROM sites FULL JOIN litter USING (siteID, d)
