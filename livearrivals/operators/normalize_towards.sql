-- Each stored direction with the exact text null shown as a dash.
SELECT seq, CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards
FROM arrivals_track
