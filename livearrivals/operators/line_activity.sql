-- Per line and London hour of observation: predictions, vehicles, stops, imminent ones.
SELECT line_name,
       date_trunc('hour', timezone('Europe/London', observed_at)) AS local_hour,
       count(*) AS predictions,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT station_name) AS stops,
       count(*) FILTER (WHERE minutes_to_station < 5) AS imminent
FROM arrivals_track
GROUP BY line_name, date_trunc('hour', timezone('Europe/London', observed_at))
