-- Second '_'-separated token of each trap identifier, NULL without a '_'.
SELECT DISTINCT siteID, trapID,
       CASE WHEN strpos(trapID, '_') > 0 THEN split_part(trapID, '_', 2) END AS plotCode
FROM litter_traps
