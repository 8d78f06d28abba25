-- Per trap and axis day: strict mean of the covering intervals' rates, NULL when none covers it.
-- uses: litter_trap_rates, litter_spine, litter_interval_days
WITH traps AS (SELECT DISTINCT siteID, trapID FROM litter_trap_rates),
grid AS (
  SELECT t.siteID, t.trapID, s.k, s.day FROM traps t JOIN litter_spine s ON s.siteID = t.siteID
)
SELECT g.siteID, g.trapID,
       CASE WHEN strpos(g.trapID, '_') > 0 THEN split_part(g.trapID, '_', 2) END AS plotCode,
       g.k, g.day,
       CASE WHEN count(i.k) > 0 AND count(i.total_litter) = count(i.k) THEN avg(i.total_litter) END AS value
FROM grid g
LEFT JOIN litter_interval_days i ON i.siteID = g.siteID AND i.trapID = g.trapID AND i.k = g.k
GROUP BY g.siteID, g.trapID, g.k, g.day
