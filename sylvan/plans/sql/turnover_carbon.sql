-- Half the sum of previous biomass per previous area over turnover rows, per plot and event.
-- uses: panel_previous
SELECT siteID, plotID, eventID,
       0.5 * coalesce(sum(CASE WHEN prev_area <> 0 THEN prev_biomass / prev_area END), 0.0) AS kgCm2
FROM panel_previous
WHERE zombie_flag = false AND turnover_flag
GROUP BY siteID, plotID, eventID
