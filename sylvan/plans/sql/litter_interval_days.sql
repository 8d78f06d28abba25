-- Point-in-interval join: axis day k lies after the set day and no later than the collect day.
-- uses: litter_trap_rates, litter_bounds, litter_spine
SELECT r.siteID, r.trapID, r.setDate, r.collectDate, r.trapType, s.k, s.day, r.total_litter
FROM litter_trap_rates r
JOIN litter_bounds b ON r.siteID = b.siteID
JOIN litter_spine s ON s.siteID = r.siteID
 AND s.k > floor((epoch_us(r.setDate) - epoch_us(b.t0)) / 86400e6)
 AND s.k <= floor((epoch_us(r.collectDate) - epoch_us(b.t0)) / 86400e6)
