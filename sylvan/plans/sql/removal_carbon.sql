-- Half the sum of daily removed biomass per previous area over removal rows, per plot and event.
-- uses: panel_previous
SELECT siteID, plotID, eventID,
       0.5 * coalesce(sum(CASE WHEN duration <> 0 AND prev_area <> 0 THEN prev_biomass / duration / prev_area END), 0.0) AS kgCm2
FROM panel_previous
WHERE zombie_flag = false AND removal_flag
GROUP BY siteID, plotID, eventID
