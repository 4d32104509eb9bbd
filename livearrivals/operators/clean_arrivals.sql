-- Raw payloads as typed prediction rows keyed by (msg_id, pos).
WITH msg AS (
    SELECT msg_id, published_at, topic_partition, topic_offset, line_requested,
           CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
    FROM feed_messages
), parsed AS (
    SELECT *, CASE
                WHEN json_type(s) = 'OBJECT' THEN [s::JSON]
                WHEN json_type(s) = 'ARRAY' THEN json_extract(s, '$[*]')
              END AS elems
    FROM msg
), kept AS (
    SELECT * FROM parsed
    WHERE len(elems) > 0
      AND list_bool_and(list_transform(elems, lambda e: json_type(e) IN ('OBJECT', 'NULL')))
), numbered AS (
    SELECT *, unnest(range(len(elems))) AS i FROM kept
), elements AS (
    SELECT msg_id, published_at, topic_partition, topic_offset, line_requested,
           CAST(i AS INTEGER) AS pos, elems[i + 1] AS e
    FROM numbered
), fields AS (
    SELECT msg_id, published_at, topic_partition, topic_offset, line_requested, pos,
           CASE WHEN json_type(e, '$.vehicleId') <> 'NULL' THEN json_extract_string(e, '$.vehicleId') END AS vehicleId,
           CASE WHEN json_type(e, '$.lineName') <> 'NULL' THEN json_extract_string(e, '$.lineName') END AS lineName,
           CASE WHEN json_type(e, '$.stationName') <> 'NULL' THEN json_extract_string(e, '$.stationName') END AS stationName,
           CASE WHEN json_type(e, '$.destinationName') <> 'NULL' THEN json_extract_string(e, '$.destinationName') END AS destinationName,
           CASE WHEN json_type(e, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(e, '$.timeToStation') AS INTEGER) END AS timeToStation,
           CASE WHEN json_type(e, '$.expectedArrival') <> 'NULL' THEN json_extract_string(e, '$.expectedArrival') END AS expectedArrival,
           CASE WHEN json_type(e, '$.timestamp') <> 'NULL' THEN json_extract_string(e, '$.timestamp') END AS "timestamp",
           CASE WHEN json_type(e, '$.towards') <> 'NULL' THEN json_extract_string(e, '$.towards') END AS towards,
           CASE WHEN json_type(e, '$.timeToLive') <> 'NULL' THEN json_extract_string(e, '$.timeToLive') END AS timeToLive
    FROM elements
), clean AS (
    SELECT msg_id, published_at, topic_partition, topic_offset, line_requested, pos,
           vehicleId AS vehicle_id, lineName AS line_name, stationName AS station_name,
           destinationName AS destination_name,
           CAST(trunc(timeToStation / 60) AS INTEGER) AS minutes_to_station,
           date_trunc('millisecond', TRY_CAST(replace(expectedArrival, 'Z', '') AS TIMESTAMPTZ)) AS expected_arrival,
           date_trunc('millisecond', TRY_CAST(replace("timestamp", 'Z', '') AS TIMESTAMPTZ)) AS observed_at,
           towards,
           date_trunc('millisecond', TRY_CAST(replace(timeToLive, 'Z', '') AS TIMESTAMPTZ)) AS expires_at
    FROM fields
)
SELECT msg_id, pos, vehicle_id, line_name, station_name, destination_name, minutes_to_station,
       expected_arrival, observed_at, towards, expires_at
FROM clean
