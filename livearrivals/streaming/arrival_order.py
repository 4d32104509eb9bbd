"""Micro-batches in arrival order, however a topic's partitions are delivered.

Inside a topic partition messages come in the order they were published, but one
partition may run ahead of another. What is first, and what came before a purge,
must not depend on that: a message is handed on once every partition has passed
its publish time, and waits on disk until then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from livearrivals.sources.folders import committed_children, write_once

# Batch ids of flushes lie above those of any stream.
FLUSH_IDS = 10**11


class ArrivalOrder:
    """A ``foreachBatch`` handler that gives ``handler`` the messages in arrival order.

    ``partitions`` are the topic's partitions. One without messages holds the others
    back, unless ``idle_seconds`` is given: then it counts as having come that close to
    the newest message, and what it delivers later than that is handled when it comes.
    A batch replayed after a restart hands on the same messages again.
    """

    def __init__(self, handler: Callable[[DataFrame, int], None], folder: str, partitions: Sequence[int], idle_seconds: int | None = None):
        self.handler = handler
        self.folder = folder
        self.partitions = list(partitions)
        self.idle_seconds = idle_seconds

    def passed_by_all(self, waiting: DataFrame) -> int | None:
        """The publish time, in microseconds, that all partitions have reached; None before all have."""
        latest = waiting.groupBy("topic_partition").agg(F.unix_micros(F.max("published_at")).alias("us"))
        reached = {row["topic_partition"]: row["us"] for row in latest.collect()}  # a row per topic partition
        if not reached or (self.idle_seconds is None and not reached.keys() >= set(self.partitions)):
            return None
        least = max(reached.values()) - self.idle_seconds * 1_000_000 if self.idle_seconds is not None else min(reached.values())
        return min(max(reached.get(p, least), least) for p in self.partitions)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id:012d}"
        before = [x for x in committed_children(spark, self.folder, "batch-") if x < name]
        waiting = batch
        if before:
            waiting = spark.read.schema(batch.schema).parquet(f"{self.folder}/{before[-1]}").unionByName(batch)
        waiting = waiting.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upto = self.passed_by_all(waiting)
            passed = F.lit(False) if upto is None else F.col("published_at") < F.timestamp_micros(F.lit(upto))
            # The last message of each partition always waits, so what waits also tells how far all have come.
            write_once(waiting.where(~passed), self.folder, name)
            self.handler(waiting.where(passed), batch_id)
        finally:
            waiting.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """Hand on all that waits, when no more messages will come."""
        held = committed_children(spark, self.folder, "batch-")
        if held:
            waiting = spark.read.parquet(f"{self.folder}/{held[-1]}")
            name = held[-1].rsplit("-", 1)[0]
            self.handler(waiting, FLUSH_IDS + int(name.split("-")[1].rstrip("z")))
            write_once(waiting.limit(0), self.folder, f"{name}z")  # sorts behind the batch and before the next
