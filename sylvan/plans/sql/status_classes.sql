-- Live when the status contains 'Live' (case-sensitive); dead when it is exactly one of the five dead labels.
SELECT row_id, plantStatus,
       coalesce(contains(plantStatus, 'Live'), false) AS is_live,
       coalesce(plantStatus IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false) AS is_dead
FROM tree_measurements
