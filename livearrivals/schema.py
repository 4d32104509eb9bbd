"""Schemas, the unique key and the text limits of the arrivals data."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine prediction fields as they appear on the wire, in wire order.
WIRE_FIELDS = [
    "vehicleId",
    "lineName",
    "stationName",
    "destinationName",
    "timeToStation",
    "expectedArrival",
    "timestamp",
    "towards",
    "timeToLive",
]

# One prediction element of a raw payload. timeToStation is seconds; the three
# time fields stay text until they are parsed.
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "timeToStation" else T.StringType(), True)
        for name in WIRE_FIELDS
    ]
)

# A raw payload: one JSON array of predictions per line per poll.
PAYLOAD_SCHEMA = T.ArrayType(PREDICTION_SCHEMA)

# Clean column for each wire field, in wire order.
WIRE_TO_CLEAN = {
    "vehicleId": "vehicle_id",
    "lineName": "line_name",
    "stationName": "station_name",
    "destinationName": "destination_name",
    "timeToStation": "minutes_to_station",
    "expectedArrival": "expected_arrival",
    "timestamp": "observed_at",
    "towards": "towards",
    "timeToLive": "expires_at",
}
CLEAN_TO_WIRE = {v: k for k, v in WIRE_TO_CLEAN.items()}

# The nine clean prediction columns in wire order.
CLEAN_COLUMNS = list(WIRE_TO_CLEAN.values())

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("line_name", T.StringType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("destination_name", T.StringType(), True),
        T.StructField("minutes_to_station", T.IntegerType(), True),
        T.StructField("expected_arrival", T.TimestampType(), True),
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("towards", T.StringType(), True),
        T.StructField("expires_at", T.TimestampType(), True),
    ]
)

# Clean-topic message object: the nine wire names with minutes and text times.
CLEAN_WIRE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "timeToStation" else T.StringType(), True)
        for name in WIRE_FIELDS
    ]
)

# Stored arrivals table columns, in table order.
TABLE_COLUMNS = [
    "seq",
    "vehicle_id",
    "line_name",
    "station_name",
    "destination_name",
    "minutes_to_station",
    "expected_arrival",
    "observed_at",
    "towards",
    "expires_at",
]

TABLE_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), True)] + list(CLEAN_SCHEMA.fields))

# The unique key of the stored table; the line is deliberately not part of it.
KEY = ["vehicle_id", "station_name", "expected_arrival"]

# Arrival order of a message on a topic, then of an element in its payload.
ARRIVAL_ORDER = ["published_at", "topic_partition", "topic_offset", "pos"]

# Longest text the stored table accepts, in Unicode code points.
TEXT_LIMITS = {
    "vehicle_id": 50,
    "line_name": 50,
    "station_name": 100,
    "destination_name": 100,
    "towards": 150,
}

# Board columns in display order, with their display labels.
BOARD_LABELS = {
    "line_name": "Bus Line",
    "vehicle_id": "Bus ID",
    "station_name": "Next Stop",
    "minutes_to_station": "Arriving in",
    "expected_arrival_local": "Expected Arrival Time",
    "towards": "Direction",
    "destination_name": "Destination",
}
BOARD_COLUMNS = list(BOARD_LABELS)

BOARD_SCHEMA = T.StructType(
    [
        T.StructField("line_name", T.StringType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("minutes_to_station", T.IntegerType(), True),
        T.StructField("expected_arrival_local", T.TimestampNTZType(), True),
        T.StructField("towards", T.StringType(), True),
        T.StructField("destination_name", T.StringType(), True),
    ]
)

# Raw topic message as landed from the feed.
RAW_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("line_requested", T.StringType(), True),
        T.StructField("fetch_error", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Clean topic message.
CLEAN_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("line_name", T.StringType(), True),
        T.StructField("board_order", T.IntegerType(), True),
        T.StructField("service_type", T.StringType(), True),
    ]
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType(), True),
        T.StructField("as_of", T.TimestampType(), True),
        T.StructField("kind", T.StringType(), True),
    ]
)

# Display time zone of the board and the default look-ahead in minutes.
DISPLAY_TZ = "Europe/London"
DEFAULT_HORIZON_MINUTES = 5
