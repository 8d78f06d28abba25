-- Strict sum over functional groups of dryMass / days / trapSize per trap interval (g per m2 per day).
WITH terms AS (
  SELECT m.siteID, m.trapID, m.setDate, m.collectDate, t.trapType,
         (epoch_us(m.collectDate) - epoch_us(m.setDate)) / 86400e6 AS days, m.dryMass, t.trapSize
  FROM litter_mass m
  LEFT JOIN litter_traps t ON m.siteID = t.siteID AND m.trapID = t.trapID
), valued AS (
  SELECT *, CASE WHEN isnan(dryMass) OR days = 0 OR trapSize = 0 THEN NULL
                 ELSE dryMass / days / trapSize END AS term
  FROM terms
)
SELECT siteID, trapID, setDate, collectDate, trapType,
       CASE WHEN count(term) = count(*) THEN coalesce(sum(term), 0.0) END AS total_litter
FROM valued
GROUP BY siteID, trapID, setDate, collectDate, trapType
