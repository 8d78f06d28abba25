-- The ordered repair pass applied max_n times per variant; each rule rewrites one column of the
-- whole tree history as the previous rule left it.  A converged history no longer changes, so
-- enough passes give the fixpoint.
-- uses: panel_seed
WITH RECURSIVE passes AS (
  SELECT * FROM panel_seed
  UNION ALL
  SELECT variant, null_live, max_n, n, siteID, plotID, individualID, eventID, s, d, g, sp, a, dt, med,
         tf, gs, ig, rf, sdf, zf,
         (epoch_us(dt) - epoch_us(lag(dt) OVER w)) / 86400e6 AS dur
  FROM (
    SELECT * EXCLUDE (d, rf, sdf, zf, dt),
           CASE WHEN gs AND d IS NULL THEN lag(d) OVER w ELSE d END AS d,
           CASE WHEN lag(eventID) OVER w IS NULL OR NOT coalesce(contains(lag(s) OVER w, 'Live'), null_live) THEN false
                ELSE s = 'Removed' END AS rf,
           s = 'Standing dead' AS sdf,
           coalesce(contains(s, 'Live'), null_live)
             AND coalesce(lag(s) OVER w IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false) AS zf,
           coalesce(dt, med) AS dt
    FROM (
      SELECT * EXCLUDE (d),
             CASE WHEN ig AND d IS NULL AND lead(eventID) OVER w IS NOT NULL THEN lead(d) OVER w ELSE d END AS d
      FROM (
        SELECT * EXCLUDE (tf, gs, ig),
               lag(eventID) OVER w IS NOT NULL AND coalesce(contains(lag(s) OVER w, 'Live'), null_live)
                 AND (coalesce(s IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false)
                      OR s IS NULL) AS tf,
               lag(eventID) OVER w IS NOT NULL AND coalesce(contains(lag(s) OVER w, 'Live'), null_live)
                 AND coalesce(contains(s, 'Live'), null_live) AS gs,
               lag(eventID) OVER w IS NOT NULL AND lag(s) OVER w IS NULL AND coalesce(contains(s, 'Live'), null_live) AS ig
        FROM (
          SELECT * EXCLUDE (d),
                 CASE WHEN lead(eventID) OVER w IS NULL AND d IS NULL THEN lag(d) OVER w ELSE d END AS d
          FROM (
            SELECT * EXCLUDE (d),
                   CASE WHEN d IS NULL AND lag(d) OVER w IS NOT NULL AND lead(d) OVER w IS NOT NULL
                        THEN 0.5 * (lag(d) OVER w + lead(d) OVER w) ELSE d END AS d
            FROM (
              SELECT * EXCLUDE (d), CASE WHEN d < lag(d) OVER w THEN lag(d) OVER w ELSE d END AS d
              FROM (
                SELECT * EXCLUDE (g, sp, a),
                       coalesce(g, lag(g) OVER w) AS g, coalesce(sp, lag(sp) OVER w) AS sp, coalesce(a, lag(a) OVER w) AS a
                FROM (
                  SELECT * EXCLUDE (s),
                         CASE WHEN lead(s) OVER w = 'Standing dead'
                                   AND (s IS NULL OR coalesce(s IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false))
                              THEN 'Standing dead' ELSE s END AS s
                  FROM (
                    SELECT * EXCLUDE (s),
                           CASE WHEN s IS NULL AND lag(s) OVER w IS NOT NULL AND lead(s) OVER w IS NOT NULL
                                     AND coalesce(contains(lag(s) OVER w, 'Live'), null_live)
                                     AND coalesce(lead(s) OVER w IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false)
                                THEN 'Dead' ELSE s END AS s
                    FROM (
                      SELECT * EXCLUDE (s),
                             CASE WHEN s IS NULL AND lag(s) OVER w IS NOT NULL AND lead(s) OVER w IS NOT NULL
                                       AND coalesce(contains(lag(s) OVER w, 'Live'), null_live)
                                       AND coalesce(contains(lead(s) OVER w, 'Live'), null_live)
                                  THEN 'Live' ELSE s END AS s
                      FROM (
                        SELECT * EXCLUDE (s, n), n + 1 AS n,
                               CASE WHEN lead(eventID) OVER w IS NOT NULL
                                         AND coalesce(s IN ('Standing dead', 'Downed', 'Dead, broken bole', 'No longer qualifies', 'Dead'), false)
                                         AND coalesce(contains(lead(s) OVER w, 'Live'), null_live)
                                    THEN 'Live' ELSE s END AS s
                        FROM passes WHERE n < max_n
                        WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
                      ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
                    ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
                  ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
                ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
              ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
            ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
          ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
        ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
      ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
    ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
  ) WINDOW w AS (PARTITION BY variant, siteID, plotID, individualID ORDER BY eventID)
)
SELECT * FROM passes WHERE n = max_n
