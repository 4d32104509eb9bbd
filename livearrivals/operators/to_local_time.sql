-- The three stored instants as London wall-clock times.
SELECT seq,
       timezone('Europe/London', expected_arrival) AS expected_local,
       timezone('Europe/London', observed_at) AS observed_local,
       timezone('Europe/London', expires_at) AS expires_local
FROM arrivals_track
