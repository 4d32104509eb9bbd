-- Vehicles appearing on, updated on and leaving each stop's board between refresh ticks.
WITH ticks AS (
    SELECT tick_id, as_of, row_number() OVER (ORDER BY as_of, tick_id) AS i
    FROM clock_ticks WHERE kind = 'board'
), candidates AS (
    SELECT *
    FROM arrivals_track
    WHERE line_name IN (SELECT line_name FROM line_roster WHERE board_order IS NOT NULL)
      AND minutes_to_station < 5
), ranked AS (
    SELECT t.i, c.*, row_number() OVER (
        PARTITION BY t.tick_id, c.line_name, c.vehicle_id, c.station_name
        ORDER BY c.observed_at DESC NULLS FIRST, c.seq DESC) AS row_num
    FROM ticks t
    JOIN candidates c
      ON c.expires_at > t.as_of AND (c.observed_at IS NULL OR c.observed_at <= t.as_of)
), boards AS (
    SELECT i, line_name, vehicle_id, station_name, minutes_to_station,
           timezone('Europe/London', expected_arrival) AS expected_arrival_local,
           CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards,
           destination_name
    FROM ranked WHERE row_num = 1
), marked AS (
    SELECT *,
           lag(i) OVER w AS prev_i,
           lead(i) OVER w AS next_i,
           (minutes_to_station IS DISTINCT FROM lag(minutes_to_station) OVER w
            OR expected_arrival_local IS DISTINCT FROM lag(expected_arrival_local) OVER w
            OR towards IS DISTINCT FROM lag(towards) OVER w
            OR destination_name IS DISTINCT FROM lag(destination_name) OVER w) AS differs
    FROM boards
    WINDOW w AS (PARTITION BY line_name, vehicle_id, station_name ORDER BY i)
), events AS (
    SELECT i, line_name, vehicle_id, station_name, 'appeared' AS change, minutes_to_station,
           expected_arrival_local, towards, destination_name
    FROM marked WHERE prev_i IS NULL OR prev_i < i - 1
    UNION ALL
    SELECT i, line_name, vehicle_id, station_name, 'updated', minutes_to_station,
           expected_arrival_local, towards, destination_name
    FROM marked WHERE prev_i = i - 1 AND differs
    UNION ALL
    SELECT i + 1, line_name, vehicle_id, station_name, 'left', minutes_to_station,
           expected_arrival_local, towards, destination_name
    FROM marked WHERE (next_i IS NULL OR next_i > i + 1) AND i < (SELECT max(i) FROM ticks)
)
SELECT t.tick_id, t.as_of, e.line_name, e.vehicle_id, e.station_name, e.change,
       e.minutes_to_station, e.expected_arrival_local, e.towards, e.destination_name
FROM events e JOIN ticks t ON t.i = e.i
