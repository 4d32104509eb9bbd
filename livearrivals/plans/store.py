"""Storing clean rows: validate, keep the first row per key, insert if absent.

One call handles one batch of incoming rows (a whole history or one
micro-batch) against the current table. Rejected rows go to their own folder
with a reason and never stop the job; the table never receives a NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from livearrivals.operators.store import assign_seq, insert_if_absent, keep_first, max_seq, stored_near
from livearrivals.operators.validate import validate_rows
from livearrivals.schema import ARRIVAL_ORDER, CLEAN_COLUMNS, TABLE_COLUMNS
from livearrivals.sources.arrivals_table import ArrivalsTable
from livearrivals.sources.folders import write_once


def first_rows(valid: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first valid row per key in arrival order (``msg_id`` kept when present)."""
    ids = ["msg_id"] if "msg_id" in valid.columns and "msg_id" not in order else []
    return keep_first(valid.select(*order, *ids, *CLEAN_COLUMNS), order)


def new_table_rows(
    first: DataFrame, stored: DataFrame, order: Sequence[str], start_after: int, incoming_keys: int | None = None
) -> DataFrame:
    """First rows whose key is not stored, numbered in arrival order above ``start_after``."""
    return assign_seq(insert_if_absent(first, stored, incoming_keys=incoming_keys), start_after, order)


def store_rows(
    table: ArrivalsTable,
    clean_rows: DataFrame,
    batch_id: int,
    rejects_root: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    log_root: str | None = None,
) -> bool:
    """Validate ``clean_rows`` and append the new first rows to ``table``.

    Rejected rows (with ``reject_reason``) are written once per batch to
    ``rejects_root``; a batch already appended is skipped, so replays are
    harmless. With ``log_root``, the appended rows are also written there
    with their ``msg_id``. Returns whether rows were appended in this call.
    """
    # Rejects are written before the append, so an appended batch is done.
    if table.committed_batch(batch_id):
        return False
    checked = validate_rows(clean_rows).persist(StorageLevel.MEMORY_AND_DISK)
    first = None
    rows = None
    try:
        rejected = checked.where(~F.col("valid")).drop("valid")
        write_once(rejected, rejects_root, f"batch-{batch_id:012d}")
        first = first_rows(checked.where(F.col("valid")), order).persist(StorageLevel.MEMORY_AND_DISK)
        stored = table.read()
        arrives = F.unix_micros("expected_arrival")
        span = first.agg(F.count("*").alias("keys"), F.min(arrives).alias("first"), F.max(arrives).alias("last")).first()
        near = stored_near(stored, span["first"], span["last"])
        rows = new_table_rows(first, near, order, max_seq(stored), incoming_keys=span["keys"])
        if log_root is None:
            return table.append(rows.select(*TABLE_COLUMNS), batch_id)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        write_once(rows.select("seq", "msg_id", *CLEAN_COLUMNS), log_root, f"batch-{batch_id:012d}")
        return table.append(rows.select(*TABLE_COLUMNS), batch_id)
    finally:
        for df in (rows, first, checked):
            if df is not None:
                df.unpersist()
