-- Clean-topic messages decoded into typed rows; minutes are not divided again.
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
SELECT msg_id, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM scanned
