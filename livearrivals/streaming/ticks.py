"""Clock-driven streams: a purge every few minutes, a board every few seconds.

The clock is itself a stream of ticks (``tick_id``, ``as_of``, ``kind``), for
instance a folder the scheduler appends to or a ``rate`` source mapped to
instants, so an idle feed still purges and refreshes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from livearrivals import session
from livearrivals.plans.ticks import boards_at_ticks
from livearrivals.sources.arrivals_table import ArrivalsTable
from livearrivals.sources.folders import committed_children, write_once

log = logging.getLogger(__name__)


def purge_batch(table_root: str, report_root: str, initial: str | None = None):
    """``foreachBatch`` handler: purge the table at each purge tick, in order.

    Each purge is a version of the table, which mostly names fewer folders than the one
    before, so that a replay of many ticks stays cheap. The report has tick_id, as_of,
    deleted and remaining. A failing purge is logged and reported with NULL counts; later
    ticks still run. After a crash, ticks already purged are reported as they were.
    """

    def handle(ticks: DataFrame, batch_id: int) -> None:
        spark = session.use_utc(ticks.sparkSession)
        prefix = f"batch-{batch_id:012d}"
        if committed_children(spark, report_root, prefix + "-"):
            return
        table = ArrivalsTable(spark, table_root, initial)
        due = ticks.where(F.col("kind") == "purge").select("tick_id", F.unix_micros("as_of").alias("us")).orderBy("us", "tick_id")
        report = []
        for tick in due.collect():  # one tick every few minutes
            try:
                done = table.purge(tick["us"], tick["tick_id"])
                report.append((*tick, done.deleted, done.remaining))
            except Exception:
                log.exception("purge at tick %s failed", tick["tick_id"])
                report.append((*tick, None, None))
        rows = spark.createDataFrame(report, "tick_id bigint, us bigint, deleted bigint, remaining bigint")
        write_once(rows.select("tick_id", F.timestamp_micros("us").alias("as_of"), "deleted", "remaining"), report_root, prefix)

    return handle


def board_batch(
    table: Callable[[], DataFrame],
    roster: DataFrame,
    out_root: str,
    lines: Sequence[str] | None = None,
):
    """``foreachBatch`` handler: one board snapshot per board tick of the batch.

    ``table`` returns the stored table as it stands when the batch runs.
    The batch's snapshots are written once per batch id as one output sorted
    by ``tick_id``: Parquet statistics on ``tick_id`` let a reader of one
    tick skip the others, without a folder and small files per tick.
    """

    def handle(ticks: DataFrame, batch_id: int) -> None:
        spark = session.use_utc(ticks.sparkSession)
        prefix = f"batch-{batch_id:012d}"
        if committed_children(spark, out_root, prefix + "-"):
            return
        due = ticks.where(F.col("kind") == "board").select("tick_id", "as_of").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            boards = boards_at_ticks(table(), roster, due, lines)
            write_once(boards.sortWithinPartitions("tick_id"), out_root, prefix)
        finally:
            due.unpersist()

    return handle


def clock_schedule(spark, start, end, board_every: int = 15, purge_every: int = 300) -> DataFrame:
    """Board and purge ticks from ``start`` to ``end`` (instants, inclusive).

    A board tick every ``board_every`` seconds and a purge tick every
    ``purge_every`` seconds, purges first (purge ticks are aligned on the
    same instants as board ticks when the periods divide). Generated by
    ``spark.range``, so a long schedule is built in parallel. ``tick_id``
    is the tick's second since the epoch times 2, plus 1 for purges.
    """
    from livearrivals.functions.times import as_of_literal

    lo = spark.range(1).select(F.unix_seconds(as_of_literal(start)).alias("s")).first()["s"]
    hi = spark.range(1).select(F.unix_seconds(as_of_literal(end)).alias("s")).first()["s"]

    def ticks(every: int, kind: str, offset: int) -> DataFrame:
        first = -(-lo // every) * every
        seconds = spark.range(first, hi + 1, every).select(F.col("id").alias("s"))
        return seconds.select(
            (F.col("s") * 2 + offset).alias("tick_id"), F.timestamp_seconds("s").alias("as_of"), F.lit(kind).alias("kind")
        )

    return ticks(purge_every, "purge", 1).unionByName(ticks(board_every, "board", 0))


def clock_stream(spark, every_seconds: int = 15, kind: str = "board", start=None) -> DataFrame:
    """A stream of clock ticks (``tick_id``, ``as_of``, ``kind``) for the tick handlers.

    Live (``start`` None): Spark's ``rate`` source, one row a second, keeping
    every ``every_seconds``-th; an idle feed still refreshes and purges.
    From ``start`` (an instant): the ``rate-micro-batch`` source, one tick per
    micro-batch at ``start``, ``start + every_seconds``, ..., so a clock can
    be replayed exactly.
    """
    from livearrivals.functions.times import as_of_literal

    if start is None:
        rate = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        rate = rate.where(F.col("value") % F.lit(every_seconds) == 0)
        as_of = F.date_trunc("second", F.col("timestamp"))
    else:
        start_ms = spark.range(1).select(F.unix_millis(as_of_literal(start)).alias("ms")).first()["ms"]
        rate = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .option("advanceMillisPerBatch", every_seconds * 1000)
            .option("startTimestamp", start_ms)
            .load()
        )
        as_of = F.col("timestamp")
    return rate.select(F.col("value").alias("tick_id"), as_of.alias("as_of"), F.lit(kind).alias("kind"))


def board_snapshot(spark, out_root: str, tick_id: int) -> DataFrame:
    """The board written for one refresh tick, read with a pushed-down tick filter.

    Snapshots are sorted by ``tick_id`` inside each batch output, so the
    Parquet statistics let the scan skip the row groups of other ticks.
    """
    from livearrivals.sources.folders import read_committed

    boards = read_committed(spark, out_root, "batch-")
    if boards is None:
        raise ValueError(f"no board snapshots under {out_root}")
    return boards.where(F.col("tick_id") == F.lit(tick_id)).drop("tick_id")


def start_tick_stream(ticks: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    writer = ticks.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
