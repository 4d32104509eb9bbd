"""Raw feed messages to typed prediction rows.

Each step keeps the message's other columns (id, topic position, line) and
replaces the payload column with its next form, so the same functions serve
batch tables, file streams and Kafka streams. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from livearrivals.functions.payload import decode_payload, parse_payload
from livearrivals.functions.times import feed_time, seconds_to_minutes, strip_zulu
from livearrivals.schema import WIRE_FIELDS, WIRE_TO_CLEAN
from livearrivals.session import use_utc

TIME_FIELDS = {"expectedArrival": "expected_text", "timestamp": "observed_text", "timeToLive": "expires_text"}


def _others(df: DataFrame, *drop: str) -> list[str]:
    return [c for c in df.columns if c not in drop]


def spread_messages(messages: DataFrame) -> DataFrame:
    """Spread messages over all cores before the CPU-bound JSON parse.

    A topic folder written as few large Parquet row groups scans as fewer
    partitions than there are cores, and the parse would run on a handful of
    tasks. Only then are the messages dealt round-robin (one narrow shuffle
    of the raw bytes); a large input that already splits into many
    partitions is left as it is. Streaming DataFrames are left to the
    source's own partitioning.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def decode_messages(raw: DataFrame) -> DataFrame:
    """Replace the ``value`` bytes with ``json_str``, their UTF-8 text."""
    raw = spread_messages(raw)
    return raw.select(*_others(raw, "value"), decode_payload(F.col("value")).alias("json_str"))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Replace the payload with ``predictions``, an array of nine-field structs."""
    decoded = decode_messages(raw)
    return decoded.select(
        *_others(decoded, "json_str"), parse_payload(F.col("json_str")).alias("predictions")
    )


def explode_predictions(raw: DataFrame) -> DataFrame:
    """One row per payload element with its 0-based ``pos``; empty arrays give none."""
    parsed = parse_messages(raw)
    # The outer form needs no filter on the array before it, which would parse each payload twice.
    return parsed.select(
        *_others(parsed, "predictions"),
        F.posexplode_outer("predictions").alias("pos", "prediction"),
    ).where("pos is not null")


def project_fields(raw: DataFrame) -> DataFrame:
    """Flatten each element into the nine wire fields; other fields never appear."""
    exploded = explode_predictions(raw)
    return exploded.select(
        *_others(exploded, "prediction"),
        *[F.col("prediction").getField(f).alias(f) for f in WIRE_FIELDS],
    )


def strip_time_zulu(wire_rows: DataFrame) -> DataFrame:
    """The three time texts of wire rows with every ``Z`` removed."""
    return wire_rows.select(
        *_others(wire_rows, *WIRE_FIELDS),
        *[strip_zulu(F.col(f)).alias(alias) for f, alias in TIME_FIELDS.items()],
    )


def to_clean_columns(wire_rows: DataFrame) -> DataFrame:
    """Wire fields to clean columns: minutes from seconds and UTC instants.

    Feed times without an offset are UTC, and zone-less text is read in the
    session zone, so this pins the session time zone to UTC.
    """
    use_utc(wire_rows.sparkSession)
    converted = []
    for wire, clean in WIRE_TO_CLEAN.items():
        c = F.col(wire)
        if wire == "timeToStation":
            c = seconds_to_minutes(c)
        elif wire in TIME_FIELDS:
            c = feed_time(c)
        converted.append(c.alias(clean))
    return wire_rows.select(*_others(wire_rows, *WIRE_FIELDS), *converted)


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Raw messages (a binary ``value`` column) to one clean row per element.

    Output: the message's other columns, ``pos`` and the nine clean columns.
    Times are UTC instants truncated to milliseconds (the session time zone
    is pinned to UTC, see ``livearrivals.session.use_utc``).
    """
    return to_clean_columns(project_fields(raw))
