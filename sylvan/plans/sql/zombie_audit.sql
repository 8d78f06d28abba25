-- Observed events with a live status right after a dead one, per tree, before any repair.
-- uses: raw_selected
WITH seq AS (
  SELECT siteID, plotID, individualID, eventID,
         coalesce(contains(plantStatus, 'Live'), false) AS live,
         coalesce(lag(plantStatus) OVER w IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false) AS prev_dead
  FROM raw_selected
  WINDOW w AS (PARTITION BY siteID, plotID, individualID ORDER BY eventID)
)
SELECT siteID, plotID, individualID, count(*) AS n_zombie_events, min(eventID) AS first_zombie_event
FROM seq WHERE live AND prev_dead
GROUP BY siteID, plotID, individualID
