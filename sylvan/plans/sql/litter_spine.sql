-- Daily axis per site: day k = t0 + k days for k = 0..K.
-- uses: litter_bounds
SELECT siteID, CAST(k AS INTEGER) AS k, t0 + to_days(CAST(k AS INTEGER)) AS day
FROM (SELECT siteID, t0, unnest(generate_series(0, last_k)) AS k FROM litter_bounds)
