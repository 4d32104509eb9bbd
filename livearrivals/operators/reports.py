"""Operational reports: feed health per polled line, rejects per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from livearrivals.operators.clean import parse_messages, to_clean_columns
from livearrivals.operators.validate import missing_any, too_long_any, validate_rows
from livearrivals.schema import WIRE_FIELDS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def feed_health(raw: DataFrame) -> DataFrame:
    """Per ``line_requested`` (NULL is a group): messages, failed, empty, predictions, valid.

    One scan and one parse: ``posexplode_outer`` keeps payloads without
    elements as a single row with NULL ``pos``, so message-level and
    element-level counts come from the same rows in one partial aggregate.
    """
    parsed = parse_messages(raw.select("line_requested", "fetch_error", "value"))
    rows = parsed.select(
        "line_requested",
        "fetch_error",
        F.posexplode_outer("predictions").alias("pos", "prediction"),
    ).select(
        "line_requested",
        "fetch_error",
        "pos",
        *[F.col("prediction").getField(f).alias(f) for f in WIRE_FIELDS],
    )
    checked = validate_rows(to_clean_columns(rows))
    first_of_message = F.col("pos").isNull() | (F.col("pos") == 0)
    element = F.col("pos").isNotNull()
    return checked.groupBy("line_requested").agg(
        _count_if(first_of_message).alias("messages"),
        _count_if(first_of_message & F.col("fetch_error").isNotNull()).alias("failed"),
        _count_if(F.col("pos").isNull()).alias("empty"),
        _count_if(element).alias("predictions"),
        _count_if(element & F.col("valid")).alias("valid"),
    )


def reject_summary(clean_rows: DataFrame) -> DataFrame:
    """Per ``line_name`` (NULL is a group): rows, rejected, missing, too_long."""
    checked = validate_rows(clean_rows)
    return checked.groupBy("line_name").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~F.col("valid")).alias("rejected"),
        _count_if(missing_any()).alias("missing"),
        _count_if(too_long_any()).alias("too_long"),
    )


def line_activity(table: DataFrame, tz: str = "Europe/London") -> DataFrame:
    """Per line and local hour of observation: predictions, vehicles, stops, imminent share.

    The hour is the wall-clock hour in ``tz`` (rows without an observation
    time form their own NULL hour); ``imminent`` counts countdowns under five
    minutes. One partial aggregate; the distinct counts are exact.
    """
    from livearrivals.functions.times import local_time

    # The wall-clock value is truncated to its hour and kept as a wall-clock value.
    hour = F.date_trunc("hour", local_time(F.col("observed_at"), tz)).cast("timestamp_ntz").alias("local_hour")
    return table.groupBy("line_name", hour).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.countDistinct("station_name").alias("stops"),
        _count_if(F.col("minutes_to_station") < 5).alias("imminent"),
    )
