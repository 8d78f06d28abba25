-- Per site: first set time t0 and the last day number K of its daily axis.
-- uses: litter_trap_rates
SELECT siteID, min(setDate) AS t0,
       CAST(floor((epoch_us(max(setDate)) - epoch_us(min(setDate))) / 86400e6) AS INTEGER) AS last_k
FROM litter_trap_rates
WHERE setDate IS NOT NULL
GROUP BY siteID
