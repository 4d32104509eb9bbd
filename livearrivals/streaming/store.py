"""The store stream: clean topic in, first rows of new keys into the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from livearrivals import session
from livearrivals.plans.flows import CLEAN_TOPIC_ORDER, decode_clean_messages
from livearrivals.plans.store import store_rows
from livearrivals.sources.arrivals_table import ArrivalsTable


def store_batch(
    table_root: str,
    rejects_root: str,
    initial: str | None = None,
    log_root: str | None = None,
    decode: Callable[[DataFrame], DataFrame] = decode_clean_messages,
    order: Sequence[str] = CLEAN_TOPIC_ORDER,
):
    """``foreachBatch`` handler: validate, keep first per key, insert if absent.

    Each batch reads the table afresh, so keys stay unique across batches; a
    replayed batch id is skipped and a re-delivered message finds its key
    already stored. Invalid rows go to ``rejects_root`` and processing goes on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = session.use_utc(batch.sparkSession)
        table = ArrivalsTable(spark, table_root, initial)
        store_rows(table, decode(batch), batch_id, rejects_root, order, log_root)

    return handle


def start_store(
    messages: DataFrame,
    table_root: str,
    rejects_root: str,
    checkpoint: str,
    initial: str | None = None,
    log_root: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start storing a stream of clean-topic messages into the arrivals table.

    The first message delivered for a key is the one stored; ``ArrivalOrder`` around
    ``store_batch`` makes it the first one published.
    """
    handler = store_batch(table_root, rejects_root, initial, log_root)
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
