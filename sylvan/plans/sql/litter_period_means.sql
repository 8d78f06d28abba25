-- Strict mean of the interval rates of all traps sharing set and collect times.
-- uses: litter_trap_rates
SELECT siteID, setDate, collectDate,
       CASE WHEN count(total_litter) = count(*) THEN avg(total_litter) END AS mean_litter,
       count(*) AS n_traps
FROM litter_trap_rates
GROUP BY siteID, setDate, collectDate
