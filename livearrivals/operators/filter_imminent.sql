-- Stored rows with a countdown under five minutes.
SELECT seq, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM arrivals_track
WHERE minutes_to_station < 5
