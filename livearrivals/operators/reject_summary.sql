-- Per line: incoming clean rows, rejected, missing a field, too long.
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
SELECT line_name,
       count(*) AS "rows",
       count(*) FILTER (WHERE NOT coalesce(vehicle_id IS NOT NULL AND line_name IS NOT NULL AND station_name IS NOT NULL       AND destination_name IS NOT NULL AND minutes_to_station IS NOT NULL       AND expected_arrival IS NOT NULL AND observed_at IS NOT NULL AND towards IS NOT NULL       AND expires_at IS NOT NULL       AND length(vehicle_id) <= 50 AND length(line_name) <= 50 AND length(station_name) <= 100       AND length(destination_name) <= 100 AND length(towards) <= 150 , false)) AS rejected,
       count(*) FILTER (WHERE vehicle_id IS NULL OR line_name IS NULL OR station_name IS NULL
           OR destination_name IS NULL OR minutes_to_station IS NULL OR expected_arrival IS NULL
           OR observed_at IS NULL OR towards IS NULL OR expires_at IS NULL) AS missing,
       count(*) FILTER (WHERE length(vehicle_id) > 50 OR length(line_name) > 50
           OR length(station_name) > 100 OR length(destination_name) > 100
           OR length(towards) > 150) AS too_long
FROM scanned
GROUP BY line_name
