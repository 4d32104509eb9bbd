-- Every stored row in the seven display columns, keyed by seq.
SELECT seq, line_name, vehicle_id, station_name, minutes_to_station,
       timezone('Europe/London', expected_arrival) AS expected_arrival_local,
       CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards,
       destination_name
FROM arrivals_track
