"""The live system on one clock: inserts, purges and boards in time order.

Messages and clock ticks are handled in time order: at a tick ``t`` every
message published before ``t`` has been handled; a purge tick deletes rows
that expired strictly before ``t`` (so a purged key can be stored again), and
a board tick serves the board as the table then stands.

Each micro-batch advances the clock to the latest publish time it carries.
The ticks it passes and its messages are settled together by the set-based
replay in ``livearrivals.plans.ticks``: one Spark job per output, not one per
tick. Outputs are written once per batch id, so a batch replayed after a
restart is skipped: rejects, the board of every board tick (sorted by
tick_id), a version of the table as it stands after the batch, with what each
purge tick did, and a progress record. A clock of its own (``handle_ticks``)
purges and refreshes while no messages arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from livearrivals import session
from livearrivals.operators.clean import clean_arrivals
from livearrivals.operators.store import assign_seq, insert_if_absent, max_seq
from livearrivals.plans.store import first_rows
from livearrivals.operators.validate import validate_rows
from livearrivals.plans.ticks import boards_at_ticks, replay_inserts
from livearrivals.schema import ARRIVAL_ORDER, CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_MESSAGE_SCHEMA, TABLE_COLUMNS
from livearrivals.sources.arrivals_table import ArrivalsTable, Purge, batch_name
from livearrivals.sources.folders import committed_children, read_committed, write_once


class TickedStore:
    def __init__(
        self,
        spark: SparkSession,
        work_root: str,
        ticks: DataFrame,
        roster: DataFrame | None = None,
        initial: str | None = None,
        decode: Callable[[DataFrame], DataFrame] = clean_arrivals,
        order: Sequence[str] = ARRIVAL_ORDER,
        lines: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = work_root.rstrip("/")
        self.table = ArrivalsTable(spark, f"{self.root}/table", initial)
        self.ticks = ticks.select("tick_id", "as_of", "kind")
        self.roster = roster
        self.decode = decode
        self.order = list(order)
        self.lines = lines
        self.writing = Lock()  # the streams of messages and of ticks take turns

    @property
    def rejects_root(self) -> str:
        return f"{self.root}/rejects"

    @property
    def boards_root(self) -> str:
        return f"{self.root}/boards"

    @property
    def progress_root(self) -> str:
        return f"{self.root}/progress"

    def clock(self) -> int | None:
        """Micros of the last instant settled, or None before the first batch."""
        done = read_committed(self.spark, self.progress_root, "")
        if done is None:
            return None
        row = done.agg(F.max("upto_us").alias("m")).first()
        return row["m"]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for a stream of messages."""
        session.use_utc(batch.sparkSession)
        prefix = f"batch-{batch_id:012d}"
        if committed_children(self.spark, self.progress_root, prefix + "-"):
            return
        checked = validate_rows(self.decode(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(checked.where(~F.col("valid")).drop("valid"), self.rejects_root, prefix)
            upto = batch.agg(F.unix_micros(F.max("published_at")).alias("m")).first()["m"]
            self._advance(checked.where(F.col("valid")).drop("valid", "reject_reason"), upto, prefix, batch_id)
        finally:
            checked.unpersist()

    def handle_ticks(self, ticks: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for a stream of clock ticks: settles all ticks up to the newest one."""
        upto = ticks.agg(F.unix_micros(F.max("as_of")).alias("m")).first()["m"]
        if upto is not None:
            self.flush(upto)

    def flush(self, upto_us: int | None = None) -> None:
        """Settle the ticks after the last message (all, or up to ``upto_us``)."""
        if upto_us is None:
            upto_us = self.ticks.agg(F.unix_micros(F.max("as_of")).alias("m")).first()["m"]
        if upto_us is None:
            return
        order_fields = [f for f in RAW_MESSAGE_SCHEMA.fields if f.name in self.order]
        if "pos" in self.order:
            order_fields.append(T.StructField("pos", T.IntegerType(), True))
        empty = self.spark.createDataFrame([], T.StructType(order_fields + list(CLEAN_SCHEMA.fields)))
        # A flush appends under the instant it settles to (microseconds), far
        # above any micro-batch id.
        self._advance(empty, upto_us, f"flush-{upto_us:020d}", upto_us, has_messages=False)

    def _advance(
        self, valid: DataFrame, upto: int | None, prefix: str, append_id: int, has_messages: bool = True
    ) -> None:
        with self.writing:
            self._advance_alone(valid, upto, prefix, append_id, has_messages)

    def _advance_alone(self, valid: DataFrame, upto: int | None, prefix: str, append_id: int, has_messages: bool) -> None:
        last = self.clock()
        if upto is None or (last is not None and upto <= last):
            due = self.ticks.where(F.lit(False))
        else:
            lo = F.timestamp_micros(F.lit(last)) if last is not None else None
            cond = F.col("as_of") <= F.timestamp_micros(F.lit(upto))
            if lo is not None:
                cond = cond & (F.col("as_of") > lo)
            due = self.ticks.where(cond)
        due = due.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if has_messages or due.limit(1).count():
                self._settle(valid, due, prefix, append_id)
        finally:
            due.unpersist()
        if upto is not None:
            progress = self.spark.range(1).select(F.lit(max(upto, last or upto)).cast("bigint").alias("upto_us"))
            write_once(progress, self.progress_root, prefix)

    def _settle(self, valid: DataFrame, due: DataFrame, prefix: str, append_id: int) -> None:
        if self.table.committed_batch(append_id):  # stopped between the table and the progress record
            return
        purge_ticks = due.where(F.col("kind") == "purge")
        board_ticks = due.where(F.col("kind") == "board")
        current = self.table.read()
        candidates = valid.select(*self.order, *CLEAN_COLUMNS)
        first = None
        if purge_ticks.limit(1).count():
            inserted, present, n_purges = replay_inserts(candidates, purge_ticks, current, self.order)
        else:
            # No purge in this batch: plain keep-first and insert-if-absent,
            # with the batch's keys broadcast against the stored table.
            first = first_rows(candidates, self.order).persist(StorageLevel.MEMORY_AND_DISK)
            inserted = insert_if_absent(first, current, incoming_keys=first.count())
            present, n_purges = None, 0
        inserted = assign_seq(inserted, max_seq(current), self.order).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.roster is not None and board_ticks.limit(1).count():
                visible = current.withColumn("_inserted_at", F.lit(None).cast("timestamp")).unionByName(
                    inserted.select(*TABLE_COLUMNS, F.col("published_at").alias("_inserted_at"))
                )
                boards = boards_at_ticks(visible, self.roster, board_ticks, self.lines, inserted_at="_inserted_at")
                write_once(boards.sortWithinPartitions("tick_id"), self.boards_root, prefix)
            if n_purges == 0:
                self.table.append(inserted.select(*TABLE_COLUMNS), append_id)
                return
            purges = self._purges(present, inserted, purge_ticks)
            stays = inserted.where(F.col("_free") > F.lit(n_purges)).select(*TABLE_COLUMNS)
            self.table.commit(batch_name(append_id), stays, purges[-1].as_of_us, purges=purges)
        finally:
            inserted.unpersist()
            if first is not None:
                first.unpersist()

    def _purges(self, present: DataFrame, inserted: DataFrame, purge_ticks: DataFrame) -> list[Purge]:
        """What each purge tick did. Of ticks at one instant the first finds all there is to delete."""
        def counts(rows: DataFrame, column: str) -> dict[int, int]:  # a row per purge
            return {r[column]: r["count"] for r in rows.groupBy(column).count().collect()}

        freed = counts(present.select("_free").unionByName(inserted.select("_free")), "_free")
        added = counts(inserted, "_epoch")
        before = self.table.counted()
        remaining, waiting = before.rows, before.inserted
        purges, instant, last = [], 0, None
        for tick in purge_ticks.select("tick_id", F.unix_micros("as_of").alias("us")).orderBy("us", "tick_id").collect():
            new, gone = 0, 0
            if tick["us"] != last:
                new, gone = added.get(instant, 0), freed.get(instant + 1, 0)
                instant, last = instant + 1, tick["us"]
            remaining += new - gone
            purges.append(Purge(tick["tick_id"], tick["us"], new + waiting, gone, remaining))
            waiting = 0
        return purges

    def boards(self) -> DataFrame | None:
        return read_committed(self.spark, self.boards_root, "")

