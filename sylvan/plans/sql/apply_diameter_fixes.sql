-- Known corrections replace the measured diameter (the largest fix when several match).
WITH fix AS (
  SELECT individualID, eventID, max(stemDiameter) AS fixed
  FROM diameter_fixes WHERE individualID IS NOT NULL AND eventID IS NOT NULL
  GROUP BY individualID, eventID
)
SELECT m.row_id, m.individualID, m.eventID,
       CASE WHEN f.individualID IS NOT NULL THEN f.fixed ELSE m.stemDiameter END AS stemDiameter,
       f.individualID IS NOT NULL AS corrected
FROM tree_measurements m
LEFT JOIN fix f ON m.individualID = f.individualID AND m.eventID = f.eventID
