-- Dense panel before repair, once per variant: every tree by every selected event of its plot,
-- with smoothed observed diameters; unobserved events have NULL measures.
-- Variants: the converged panel, the same with a NULL status counted as live, and fixed pass counts.
-- uses: census_selected, sparse_diameter_repair, plot_event_median_date
WITH events AS (SELECT DISTINCT siteID, plotID, eventID FROM census_selected),
     trees AS (SELECT DISTINCT siteID, plotID, individualID FROM census_selected),
     variants(variant, null_live, max_n) AS (
       VALUES ('panel', false, 45), ('reference_live', true, 45), ('single', false, 1), ('fixed2', false, 2))
SELECT v.variant, v.null_live, v.max_n, 0 AS n,
       t.siteID, t.plotID, t.individualID, e.eventID,
       s.plantStatus AS s, r.stemDiameter AS d, s.GENUS AS g, s.SPECIES AS sp, s.totalSampledAreaTrees AS a,
       CAST(s.date AS TIMESTAMP) AS dt, m.median_date AS med,
       CAST(NULL AS BOOLEAN) AS tf, CAST(NULL AS BOOLEAN) AS gs, CAST(NULL AS BOOLEAN) AS ig,
       CAST(NULL AS BOOLEAN) AS rf, CAST(NULL AS BOOLEAN) AS sdf, CAST(NULL AS BOOLEAN) AS zf,
       CAST(NULL AS DOUBLE) AS dur
FROM trees t
JOIN events e ON t.siteID = e.siteID AND t.plotID = e.plotID
CROSS JOIN variants v
LEFT JOIN census_selected s
  ON s.siteID = t.siteID AND s.plotID = t.plotID AND s.individualID = t.individualID AND s.eventID = e.eventID
LEFT JOIN sparse_diameter_repair r
  ON r.siteID = t.siteID AND r.plotID = t.plotID AND r.individualID = t.individualID AND r.eventID = e.eventID
LEFT JOIN plot_event_median_date m ON m.siteID = t.siteID AND m.plotID = t.plotID AND m.eventID = e.eventID
