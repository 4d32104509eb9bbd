"""Raw and clean topics, as Kafka topics or as folders of Parquet files.

Both forms give the same columns, so every job runs on either: ``msg_id``,
``topic_partition``, ``topic_offset``, ``published_at`` and ``value``
(binary), plus ``line_requested`` and ``fetch_error`` on the raw topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from livearrivals.functions.text import redact_credentials
from livearrivals.schema import CLEAN_MESSAGE_SCHEMA, RAW_MESSAGE_SCHEMA

RECORD_SCHEMA = "value binary, headers array<struct<key: string, value: binary>>"

# Kafka has no message id; one is made from the position in the topic.
OFFSET_BITS = 40


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """A folder of Parquet message files read as a stream.

    ``starting="latest"`` keeps only messages published after the stream
    starts; files already in the folder are listed but contribute nothing.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    if starting == "latest":
        start = dt.datetime.now(dt.timezone.utc).isoformat()
        df = df.where(F.col("published_at") > F.lit(start).cast("timestamp"))
    elif starting != "earliest":
        raise ValueError("starting must be 'earliest' or 'latest'")
    return df


def raw_folder_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return folder_stream(spark, folder, RAW_MESSAGE_SCHEMA, **kw)


def clean_folder_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return folder_stream(spark, folder, CLEAN_MESSAGE_SCHEMA, **kw)


def with_headers(messages: DataFrame) -> DataFrame:
    """Messages as records of the raw topic: the payload alone as the value, the rest in headers.

    ``messages`` has msg_id, line_requested, fetch_error and value. A NULL has no
    header, so that it differs from an empty text; credentials in errors are replaced.
    The columns are those of Spark's Kafka sink.
    """
    fields = {"msg_id": F.col("msg_id").cast("string"), "line_requested": F.col("line_requested"), "fetch_error": redact_credentials(F.col("fetch_error"))}
    headers = F.array(*[F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value")) for name, text in fields.items()])
    return messages.select("value", F.filter(headers, lambda h: h["value"].isNotNull()).alias("headers"))


def header(name: str) -> Column:
    """The text of a record's header; NULL without it."""
    return F.decode(F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"], "UTF-8")


def from_headers(records: DataFrame) -> DataFrame:
    """What ``with_headers`` put into records, one message each."""
    return records.select(
        header("msg_id").cast("bigint").alias("msg_id"), "value", header("line_requested").alias("line_requested"), header("fetch_error").alias("fetch_error"))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic with the topic-folder columns (needs the Kafka connector).

    ``line_requested`` and ``fetch_error`` come from the headers; records without have NULL there.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", True)
        .load()
    )
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published_at"),
        header("line_requested").alias("line_requested"),
        header("fetch_error").alias("fetch_error"),
        F.col("value"),
    )


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    """Options of a batch or streaming Kafka sink for one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def landed_raw(messages: DataFrame) -> DataFrame:
    """Polled responses as raw-topic rows: payload unchanged, errors redacted.

    The payload of a failed poll is the text ``null``; its error never enters
    the payload and is kept, with credentials removed, in ``fetch_error``.
    """
    return messages.select(
        "msg_id",
        "topic_partition",
        "topic_offset",
        "published_at",
        "line_requested",
        redact_credentials(F.col("fetch_error")).alias("fetch_error"),
        "value",
    )
