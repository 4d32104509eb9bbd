-- Valid incoming rows whose key is already stored, with both lines.
WITH m AS (
    SELECT msg_id, published_at, topic_partition, topic_offset,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM clean_messages
), scanned AS (
    SELECT msg_id, published_at, topic_partition, topic_offset,
           CASE WHEN json_type(j, '$.vehicleId') <> 'NULL' THEN json_extract_string(j, '$.vehicleId') END AS vehicle_id,
           CASE WHEN json_type(j, '$.lineName') <> 'NULL' THEN json_extract_string(j, '$.lineName') END AS line_name,
           CASE WHEN json_type(j, '$.stationName') <> 'NULL' THEN json_extract_string(j, '$.stationName') END AS station_name,
           CASE WHEN json_type(j, '$.destinationName') <> 'NULL' THEN json_extract_string(j, '$.destinationName') END AS destination_name,
           CASE WHEN json_type(j, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.timeToStation') AS INTEGER) END AS minutes_to_station,
           date_trunc('millisecond', TRY_CAST(replace(json_extract_string(j, '$.expectedArrival'), 'Z', '') AS TIMESTAMPTZ)) AS expected_arrival,
           date_trunc('millisecond', TRY_CAST(replace(json_extract_string(j, '$.timestamp'), 'Z', '') AS TIMESTAMPTZ)) AS observed_at,
           CASE WHEN json_type(j, '$.towards') <> 'NULL' THEN json_extract_string(j, '$.towards') END AS towards,
           date_trunc('millisecond', TRY_CAST(replace(json_extract_string(j, '$.timeToLive'), 'Z', '') AS TIMESTAMPTZ)) AS expires_at
    FROM m
)
SELECT s.msg_id, s.vehicle_id, s.station_name, s.expected_arrival, t.seq AS stored_seq,
       t.line_name AS stored_line_name, s.line_name AS incoming_line_name,
       coalesce(t.line_name = s.line_name, false) AS same_line
FROM scanned s
JOIN arrivals_track t
  ON t.vehicle_id = s.vehicle_id AND t.station_name = s.station_name
 AND t.expected_arrival = s.expected_arrival
WHERE s.vehicle_id IS NOT NULL AND s.line_name IS NOT NULL AND s.station_name IS NOT NULL
      AND s.destination_name IS NOT NULL AND s.minutes_to_station IS NOT NULL
      AND s.expected_arrival IS NOT NULL AND s.observed_at IS NOT NULL AND s.towards IS NOT NULL
      AND s.expires_at IS NOT NULL
      AND length(s.vehicle_id) <= 50 AND length(s.line_name) <= 50 AND length(s.station_name) <= 100
      AND length(s.destination_name) <= 100 AND length(s.towards) <= 150
