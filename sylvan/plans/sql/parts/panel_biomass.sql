-- Repaired panels with biomass a * d^b from the site's species, else genus, else site coefficients.
-- uses: panel_passes
WITH coef AS (SELECT DISTINCT siteID, GENUS, SPECIES, a, b FROM allometry)
SELECT p.variant, p.siteID, p.plotID, p.individualID, p.eventID, p.dt AS date, p.s AS plantStatus,
       p.d AS stemDiameter, p.g AS GENUS, p.sp AS SPECIES, p.a AS totalSampledAreaTrees,
       p.tf AS turnover_flag, p.gs AS growth_status, p.ig AS ingrowth_status, p.rf AS removal_flag,
       p.sdf AS standing_dead_flag, p.zf AS zombie_flag, p.dur AS duration,
       CASE WHEN c1.a IS NOT NULL THEN c1.a * pow(p.d, c1.b)
            WHEN c2.a IS NOT NULL THEN c2.a * pow(p.d, c2.b)
            ELSE c3.a * pow(p.d, c3.b) END AS biomass
FROM panel_passes p
LEFT JOIN coef c1 ON c1.siteID = p.siteID AND c1.GENUS = p.g AND c1.SPECIES = p.sp
LEFT JOIN coef c2 ON c2.siteID = p.siteID AND c2.GENUS = p.g AND c2.SPECIES IS NULL
LEFT JOIN coef c3 ON c3.siteID = p.siteID AND c3.GENUS IS NULL AND c3.SPECIES IS NULL
