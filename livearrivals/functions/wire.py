"""The clean topic's JSON wire form: clean rows to JSON objects and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from livearrivals.functions.payload import parse_clean_message
from livearrivals.functions.times import feed_time
from livearrivals.schema import CLEAN_TO_WIRE, CLEAN_COLUMNS, WIRE_TO_CLEAN

# Wire text of an instant: UTC with milliseconds and a Z suffix.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_wire_json(prefix: str = "") -> Column:
    """One compact JSON object per clean row, keys in wire order.

    NULL columns are omitted; times are written in UTC with milliseconds and
    text is escaped only where JSON requires it.
    """
    fields = [F.col(f"{prefix}{c}").alias(CLEAN_TO_WIRE[c]) for c in CLEAN_COLUMNS]
    return F.to_json(
        F.struct(*fields),
        {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )


def from_wire_object(obj: Column) -> list[Column]:
    """The nine clean columns of one parsed clean-topic object.

    Pass a column of the parsed object, not the parsing expression, which each
    field would repeat.

    The countdown is already in minutes and is not divided again; times are
    read as UTC instants with millisecond precision.
    """
    cols = []
    for wire, clean in WIRE_TO_CLEAN.items():
        field = obj.getField(wire)
        if clean in ("expected_arrival", "observed_at", "expires_at"):
            field = feed_time(field)
        cols.append(field.alias(clean))
    return cols


def from_wire_json(json_str: Column) -> list[Column]:
    """The nine clean columns of one JSON text; over whole tables, ``read_wire_json`` parses each text once."""
    return from_wire_object(parse_clean_message(json_str))


def read_wire_json(rows: DataFrame, json_str: Column) -> DataFrame:
    """``rows`` with the nine clean columns of the JSON objects in ``json_str``, each parsed once."""
    parsed = rows.select(*rows.columns, parse_clean_message(json_str).alias("wire_object"))
    return parsed.select(*rows.columns, *from_wire_object(F.col("wire_object")))
