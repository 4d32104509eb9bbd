"""Landing polled feed responses on the raw topic, as the first stream.

Everything downstream is derived from the landed payloads, because a feed
response cannot be fetched again. Each poll becomes one raw message: the
payload unchanged (the text ``null`` for a failed poll), the polled line,
the poll time as the publish time and the error with credentials redacted,
kept out of the payload.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from livearrivals.functions.text import redact_credentials
from livearrivals.sources.feed import recorded_polls, redact
from livearrivals.sources.folders import write_once
from livearrivals.sources.topics import RECORD_SCHEMA, from_headers, kafka_write_options, with_headers

log = logging.getLogger(__name__)

# Characters kept of the error of a failed send; Spark's can hold whole stack traces.
MAX_REASON = 2_000

# Low bits of a message id, for the position in its batch: more than row_number can count.
POSITION_BITS = 32


def start_polls(responses: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write a stream of recorded answers as polls; a restart neither repeats nor skips one."""
    writer = recorded_polls(responses).writeStream.format("parquet").option("path", folder)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def raw_messages(polls: DataFrame, batch_id: int) -> DataFrame:
    """Polls (line, fetched_at, payload, error) as raw-topic rows of one batch.

    A batch holds one poll per line, so numbering its rows in one ordered
    window is cheap; ids stay unique across batches.
    """
    position = F.row_number().over(Window.orderBy("fetched_at", "line")) - 1
    msg_id = F.lit(batch_id << POSITION_BITS).cast("bigint") + position
    return polls.select(
        msg_id.alias("msg_id"),
        F.lit(0).alias("topic_partition"),
        msg_id.alias("topic_offset"),
        F.col("fetched_at").alias("published_at"),
        F.col("line").alias("line_requested"),
        redact_credentials(F.col("error")).alias("fetch_error"),
        F.col("payload").alias("value"),
    )


def send_or_keep(messages: DataFrame, send: Callable[[DataFrame], object], failed: str, name: str) -> bool:
    """Send messages to the raw topic; returns whether that worked.

    Where it fails, the error is logged without credentials, and the messages are kept in
    the folder ``failed`` with it, since a response cannot be fetched again. The job goes
    on. Some of them may have been sent before the failure, so sending them again can
    repeat messages, which changes no result.
    """
    try:
        send(messages)
        return True
    except Exception as error:
        reason = redact(f"{type(error).__name__}: {error}")[:MAX_REASON]
        log.error("sending %s to the raw topic failed, its messages are kept in %s: %s", name, failed, reason)
        write_once(messages.withColumn("send_error", F.lit(reason)), failed, name)
        return False


def land_batch(folder: str | None, kafka: tuple[str, str] | None = None, failed: str | None = None):
    """``foreachBatch`` handler sending each batch of polls to the raw topic: a folder, or a
    Kafka topic, whose records carry line and error in headers. With ``failed``, a folder for
    messages that could not be sent, a failed send does not stop the stream."""

    def handle(polls: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"

        def send(messages: DataFrame) -> None:
            if kafka is not None:
                with_headers(messages).write.format("kafka").options(**kafka_write_options(*kafka)).save()
            else:
                write_once(messages, folder, name)

        if failed is None:
            send(raw_messages(polls, batch_id))
            return
        polls = polls.persist()  # a live poll gives another answer when it is read again
        try:
            send_or_keep(raw_messages(polls, batch_id), send, failed, name)
        finally:
            polls.unpersist()

    return handle


def start_raw_landing(
    polls: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    kafka: tuple[str, str] | None = None,
    trigger: dict | None = None,
    failed: str | None = None,
) -> StreamingQuery:
    """Land a stream of polls (e.g. the ``arrivals_feed`` source) on the raw topic."""
    writer = polls.writeStream.foreachBatch(land_batch(folder, kafka, failed)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_record_copy(messages: DataFrame, topic: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Publish a stream of raw messages as records with headers to a folder that stands in for the topic."""
    writer = with_headers(messages).writeStream.format("parquet").option("path", topic)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def record_stream(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of such a folder as a stream, from its records alone."""
    return from_headers(spark.readStream.schema(RECORD_SCHEMA).parquet(topic))
