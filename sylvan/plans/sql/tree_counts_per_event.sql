-- Distinct trees with a status, live non-zombie trees and standing-dead trees per plot and event.
-- uses: tree_panel
SELECT siteID, plotID, eventID,
       count(DISTINCT CASE WHEN plantStatus IS NOT NULL THEN individualID END) AS n_trees,
       count(DISTINCT CASE WHEN coalesce(contains(plantStatus, 'Live'), false) AND zombie_flag = false THEN individualID END) AS n_live,
       count(DISTINCT CASE WHEN standing_dead_flag THEN individualID END) AS n_standing_dead
FROM tree_panel
GROUP BY siteID, plotID, eventID
