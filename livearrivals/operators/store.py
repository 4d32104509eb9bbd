"""Keep-first, insert-if-absent and expiry: the stored table's rules.

The table is unique on (vehicle_id, station_name, expected_arrival); the first
row to arrive for a key wins and is never updated. Rows leave the table only
when they expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from livearrivals.functions.times import as_of_literal
from livearrivals.schema import ARRIVAL_ORDER, KEY, TABLE_COLUMNS


def keep_first(rows: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, key: Sequence[str] = KEY) -> DataFrame:
    """One row per key: the first in ``order`` (ascending).

    Written as ``min(struct(order..., rest...))`` per key, so the aggregate is
    partial on the map side: a key holding a third of all rows is reduced to
    one row per input partition before the shuffle. ``dropDuplicates`` would
    keep an arbitrary row instead of the first.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    out = rows.groupBy(*key).agg(first)
    return out.select(*key, *[F.col("_first").getField(c).alias(c) for c in [*order, *rest]]).select(
        *rows.columns
    )


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# Most incoming keys sent to every task to find the stored keys they hit.
MAX_BROADCAST_KEYS = 500_000


def stored_near(stored: DataFrame, first_us: int | None, last_us: int | None) -> DataFrame:
    """Stored rows that arrive from ``first_us`` to ``last_us`` (microseconds): all that can share a key with rows of that span."""
    if first_us is None:
        return stored.limit(0)
    return stored.where(F.col("expected_arrival").between(F.timestamp_micros(F.lit(first_us)), F.timestamp_micros(F.lit(last_us))))


def insert_if_absent(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str] = KEY, incoming_keys: int | None = None
) -> DataFrame:
    """Incoming rows whose key the stored table does not hold.

    A NULL key part never matches, so such rows are kept. Incoming rows are not
    deduplicated among themselves here. Only the stored key columns are read.

    When the caller knows the number of incoming keys and it is at most
    ``MAX_BROADCAST_KEYS`` (a micro-batch), those keys are broadcast into a
    semi join over the stored table: the large table streams through without
    a shuffle and only the keys it shares with the batch are joined. Otherwise
    both sides are shuffled on the key.
    """
    stored_keys = stored.select(*key)
    if incoming_keys is not None and incoming_keys <= MAX_BROADCAST_KEYS:
        batch_keys = incoming.select(*key).where(_and([F.col(k).isNotNull() for k in key])).distinct()
        stored_keys = stored_keys.join(F.broadcast(batch_keys), list(key), "left_semi")
    return incoming.join(stored_keys, list(key), "left_anti")


def key_conflicts(incoming: DataFrame, stored: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Incoming rows whose key is already stored, with the stored row's seq and line."""
    s = stored.select(*key, F.col("seq").alias("stored_seq"), F.col("line_name").alias("stored_line_name"))
    joined = incoming.join(s, list(key), "inner")
    return joined.withColumn("incoming_line_name", F.col("line_name")).withColumn(
        "same_line", F.coalesce(F.col("stored_line_name") == F.col("incoming_line_name"), F.lit(False))
    )


def filter_expired(table: DataFrame, as_of) -> DataFrame:
    """Rows that expired strictly before ``as_of``; NULL expiry never expires."""
    return table.where(F.col("expires_at") < as_of_literal(as_of))


def retained_after_purge(table: DataFrame, as_of) -> DataFrame:
    """The rows a purge at ``as_of`` keeps: expiry at or after it, or NULL.

    Purging twice at one instant equals purging once.
    """
    return table.where(~F.coalesce(F.col("expires_at") < as_of_literal(as_of), F.lit(False)))


def assign_seq(new_rows: DataFrame, start_after: int, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Give new rows a ``seq`` above ``start_after`` that rises with ``order``.

    A distributed range sort followed by ``monotonically_increasing_id``: the
    id rises with the partition index and with the row inside a partition, and
    range partitions are in order, so ids rise with arrival order without
    pulling all rows into one task. Values are increasing, not dense.
    """
    ordered = new_rows.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return ordered.withColumn("seq", F.lit(start_after + 1) + F.monotonically_increasing_id())


def max_seq(table: DataFrame) -> int:
    """Largest stored seq, or 0 for an empty table (one scalar aggregate)."""
    row = table.agg(F.max("seq").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def as_table_rows(rows: DataFrame) -> DataFrame:
    """Project rows onto the stored table's columns and order."""
    return rows.select(*TABLE_COLUMNS)
