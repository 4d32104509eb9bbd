-- The arrivals board at every board tick over the stored table.
WITH ticks AS (
    SELECT tick_id, as_of FROM clock_ticks WHERE kind = 'board'
), candidates AS (
    SELECT *
    FROM arrivals_track
    WHERE line_name IN (SELECT line_name FROM line_roster WHERE board_order IS NOT NULL)
      AND minutes_to_station < 5
), live AS (
    SELECT t.tick_id, c.*
    FROM ticks t
    JOIN candidates c
      ON c.expires_at > t.as_of
     AND (c.observed_at IS NULL OR c.observed_at <= t.as_of)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tick_id, line_name, vehicle_id, station_name
        ORDER BY observed_at DESC NULLS FIRST, seq DESC) AS row_num
    FROM live
)
SELECT tick_id, line_name, vehicle_id, station_name, minutes_to_station,
       timezone('Europe/London', expected_arrival) AS expected_arrival_local,
       CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards,
       destination_name
FROM ranked
WHERE row_num = 1
