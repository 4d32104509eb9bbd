-- Board at 2026-10-25 00:58 UTC over the stored table, for the roster's board lines.
WITH qualifying AS (
    SELECT *
    FROM arrivals_track
    WHERE line_name IN (SELECT line_name FROM line_roster WHERE board_order IS NOT NULL)
      AND expires_at > TIMESTAMPTZ '2026-10-25 00:58:00+00'
      AND minutes_to_station < 5
      AND (observed_at IS NULL OR observed_at <= TIMESTAMPTZ '2026-10-25 00:58:00+00')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY line_name, vehicle_id, station_name
        ORDER BY observed_at DESC NULLS FIRST, seq DESC) AS row_num
    FROM qualifying
)
SELECT line_name, vehicle_id, station_name, minutes_to_station,
       timezone('Europe/London', expected_arrival) AS expected_arrival_local,
       CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards,
       destination_name
FROM ranked
WHERE row_num = 1
