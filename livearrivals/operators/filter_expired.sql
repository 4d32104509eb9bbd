-- Stored rows that expired strictly before 2026-10-25 00:58 UTC.
SELECT seq, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM arrivals_track
WHERE expires_at < TIMESTAMPTZ '2026-10-25 00:58:00+00'
