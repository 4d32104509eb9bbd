"""The cleaning stream: raw topic in, clean rows and clean JSON messages out."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from livearrivals import session
from livearrivals.functions.wire import to_wire_json
from livearrivals.operators.clean import clean_arrivals
from livearrivals.schema import CLEAN_COLUMNS
from livearrivals.sources.folders import write_once
from livearrivals.sources.topics import kafka_write_options


def clean_batch(out_root: str, kafka: tuple[str, str] | None = None):
    """``foreachBatch`` handler: clean a batch of raw messages and publish it.

    Clean rows go to ``out_root/rows``; one JSON message per row goes to the
    clean topic, ``out_root/topic`` or Kafka ``(servers, topic)``. Malformed
    payloads yield no rows and never stop the stream. Folder outputs are
    written once per batch id, so a batch replayed after a restart is skipped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session.use_utc(batch.sparkSession)
        rows = clean_arrivals(batch).select("msg_id", "pos", "published_at", *CLEAN_COLUMNS)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(rows.drop("published_at"), f"{out_root}/rows", f"batch-{batch_id:012d}")
            messages = rows.select("msg_id", "pos", "published_at", to_wire_json().alias("value"))
            if kafka is None:
                write_once(messages, f"{out_root}/topic", f"batch-{batch_id:012d}")
            else:
                messages.selectExpr("CAST(value AS BINARY) AS value").write.format("kafka").options(
                    **kafka_write_options(*kafka)
                ).save()
        finally:
            rows.unpersist()

    return handle


def start_cleaning(
    raw: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka: tuple[str, str] | None = None,
) -> StreamingQuery:
    """Start the cleaning stream over a streaming DataFrame of raw messages.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``.
    Restarting with the same ``checkpoint`` resumes after the last batch.
    """
    writer = raw.writeStream.foreachBatch(clean_batch(out_root, kafka)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
