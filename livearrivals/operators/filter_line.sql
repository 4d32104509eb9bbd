-- Stored rows on the roster's board lines.
SELECT seq, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM arrivals_track
WHERE line_name IN (SELECT line_name FROM line_roster WHERE board_order IS NOT NULL)
