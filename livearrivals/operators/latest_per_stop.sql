-- Top-ranked qualifying row per (line, vehicle, stop), all table columns.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY line_name, vehicle_id, station_name
        ORDER BY observed_at DESC NULLS FIRST, seq DESC) AS row_num
    FROM arrivals_track
    WHERE line_name IN (SELECT line_name FROM line_roster WHERE board_order IS NOT NULL)
      AND expires_at > TIMESTAMPTZ '2026-10-25 00:58:00+00'
      AND minutes_to_station < 5
)
SELECT seq, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM ranked
WHERE row_num = 1
