"""Named streaming jobs over a folder of tables, one function per job.

Each function reads its input table as a file stream (the folder stands in
for the topic), runs the stream until the available input is consumed
(``availableNow``), and returns what the stream wrote, read back. Checkpoints
and outputs go under the shared folder named by ``spark.checkpoint.dir``.
The same handlers run unchanged on Kafka topics with a processing-time
trigger. ``files_per_batch`` cuts a topic stored as many files into several
micro-batches, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livearrivals import session
from livearrivals.operators.validate import validate_rows
from livearrivals.plans.flows import CLEAN_TOPIC_ORDER, decode_clean_messages
from livearrivals.schema import CLEAN_COLUMNS, KEY, TICK_SCHEMA
from livearrivals.sources import tables as T
from livearrivals.sources.arrivals_table import ArrivalsTable
from livearrivals.sources.folders import read_committed, write_once
from livearrivals.sources.tables import read_table, table_path
from livearrivals.sources.topics import clean_folder_stream, landed_raw, raw_folder_stream, folder_stream
from livearrivals.streaming.arrival_order import ArrivalOrder
from livearrivals.streaming.clean import start_cleaning
from livearrivals.streaming.raw import record_stream, send_or_keep, start_polls, start_record_copy
from livearrivals.streaming.store import store_batch
from livearrivals.streaming.ticked import TickedStore
from livearrivals.streaming.ticks import board_batch, purge_batch, start_tick_stream

AVAILABLE_NOW = {"availableNow": True}

# How long a key is remembered by the watermark-only deduplication.
DEDUP_WATERMARK = "30 minutes"


def _stored(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a stream finds a table, one file or a folder of part files; raises if it is missing.

    The last letter is a pattern: a file stream takes a plain path for a folder.
    """
    read_table(spark, tables_dir, name)
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def _raw(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return raw_folder_stream(spark, _stored(spark, tables_dir, "feed_messages"), **kw)


def _clean_topic(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return clean_folder_stream(spark, _stored(spark, tables_dir, "clean_messages"), **kw)


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_stream(spark, _stored(spark, tables_dir, "clock_ticks"), TICK_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()


def _run_in_order(messages: DataFrame, topic: DataFrame, handler, work: str) -> None:
    """Run ``handler`` over all of a topic's messages in arrival order, whatever the micro-batches."""
    partitions = [row["topic_partition"] for row in topic.select("topic_partition").distinct().collect()]
    order = ArrivalOrder(handler, f"{work}/waiting", partitions)
    writer = messages.writeStream.foreachBatch(order.handle).option("checkpointLocation", f"{work}/checkpoint")
    _run(writer.trigger(**AVAILABLE_NOW).start())
    order.flush(messages.sparkSession)


def stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw topic continuously into clean rows and clean JSON messages."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "stream-clean")
    _run(start_cleaning(_raw(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    rows = read_committed(spark, f"{work}/out/rows", "batch-")
    return rows.select("msg_id", "pos", *CLEAN_COLUMNS)


def raw_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic read as a stream of whole messages, from the earliest."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "raw-scan")
    stream = _raw(spark, tables_dir).select("msg_id", "topic_partition", "topic_offset", "published_at", "value")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{work}/messages")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{work}/messages")


def feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded answers of the arrivals endpoint as a stream of polls: line, fetched_at, payload and error."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "feed")
    responses = folder_stream(spark, _stored(spark, tables_dir, "poll_responses"), read_table(spark, tables_dir, "poll_responses").schema)
    _run(start_polls(responses, f"{work}/polls", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/polls")


def raw_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every polled payload unchanged on the raw topic folder; read it back, with what could not be sent."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "raw-sink")
    sent = send_or_keep(landed_raw(T.feed_messages(spark, tables_dir)), lambda m: write_once(m, f"{work}/raw", "landed"), f"{work}/failed", "landed")
    return read_committed(spark, f"{work}/{'raw' if sent else 'failed'}", "landed-").select("msg_id", "value")


def raw_topic_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each poll with its line and error in the record's headers; read back as a stream from the records alone."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "raw-headers")
    _run(start_record_copy(_raw(spark, tables_dir), f"{work}/topic", f"{work}/sent", AVAILABLE_NOW))
    writer = record_stream(spark, f"{work}/topic").writeStream.format("parquet").option("path", f"{work}/messages")
    _run(writer.option("checkpointLocation", f"{work}/read").trigger(**AVAILABLE_NOW).start())
    return spark.read.parquet(f"{work}/messages")


def clean_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each clean row as one JSON message to the clean topic folder."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "clean-sink")
    _run(start_cleaning(_raw(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    topic = read_committed(spark, f"{work}/out/topic", "batch-")
    return topic.select("msg_id", "pos", "value")


def store_clean_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the clean topic into a copy of the stored table; the final table."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "store")
    initial = T.table_path(tables_dir, "arrivals_track")
    handler = store_batch(f"{work}/table", f"{work}/rejects", initial)
    _run_in_order(_clean_topic(spark, tables_dir, files_per_batch=files_per_batch), T.clean_messages(spark, tables_dir), handler, work)
    return ArrivalsTable(spark, f"{work}/table", initial).read()


def stream_dedup(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Across batches, the first valid row of each key not yet stored (with msg_id)."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "dedup")
    initial = T.table_path(tables_dir, "arrivals_track")
    handler = store_batch(f"{work}/table", f"{work}/rejects", initial, log_root=f"{work}/kept")
    _run_in_order(_clean_topic(spark, tables_dir, files_per_batch=files_per_batch), T.clean_messages(spark, tables_dir), handler, work)
    kept = read_committed(spark, f"{work}/kept", "batch-")
    return kept.select("msg_id", *CLEAN_COLUMNS)


def stream_dedup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid row per key within an observation-time watermark, table unread.

    The watermark is on ``observed_at``, never on ``expected_arrival``: a
    prediction far in the future would otherwise push the watermark past
    imminent arrivals and drop them. State is bounded by the watermark; a
    copy later than that is kept again, and which copy wins inside one batch
    is not defined, so this is the table-free approximation of the store.
    """
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "dedup-watermark")
    rows = validate_rows(decode_clean_messages(_clean_topic(spark, tables_dir))).where(F.col("valid"))
    kept = rows.select("msg_id", *CLEAN_COLUMNS).withWatermark("observed_at", DEDUP_WATERMARK).dropDuplicatesWithinWatermark(KEY)
    query = (
        kept.writeStream.format("parquet")
        .option("path", f"{work}/kept")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{work}/kept")


def stream_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge a copy of the stored table at every purge tick; what each purge removed."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "expiry")
    handler = purge_batch(f"{work}/table", f"{work}/report", T.table_path(tables_dir, "arrivals_track"))
    _run(start_tick_stream(_ticks(spark, tables_dir), handler, f"{work}/checkpoint", AVAILABLE_NOW))
    return read_committed(spark, f"{work}/report", "batch-").select("tick_id", "as_of", "deleted", "remaining")


def stream_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrivals board at every refresh tick, one snapshot per tick."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "board")
    roster = T.line_roster(spark, tables_dir)
    handler = board_batch(lambda: T.arrivals_track(spark, tables_dir), roster, f"{work}/boards")
    _run(start_tick_stream(_ticks(spark, tables_dir), handler, f"{work}/checkpoint", AVAILABLE_NOW))
    boards = read_committed(spark, f"{work}/boards", "batch-")
    return boards.select("tick_id", "line_name", "vehicle_id", "station_name", "minutes_to_station",
                         "expected_arrival_local", "towards", "destination_name")


def _store_and_purge(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> ArrivalsTable:
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "store-expiry")
    store = TickedStore(
        spark, work, T.clock_ticks(spark, tables_dir, "purge"),
        initial=T.table_path(tables_dir, "arrivals_track"),
        decode=decode_clean_messages, order=CLEAN_TOPIC_ORDER,
    )
    _run_in_order(_clean_topic(spark, tables_dir, files_per_batch=files_per_batch), T.clean_messages(spark, tables_dir), store.handle, work)
    store.flush()
    return store.table


def store_with_expiry(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Replay the clean topic into the table with a purge at every purge tick."""
    return _store_and_purge(spark, tables_dir, files_per_batch).read()


def store_purge_log(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """What each purge tick did while the clean topic was stored: rows inserted since the tick before, deleted and remaining."""
    return _store_and_purge(spark, tables_dir, files_per_batch).purges()


def stream_feed_to_board(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The live system end to end: raw stream into the table, purges and boards on the clock."""
    spark = session.use_utc(spark)
    work = session.run_dir(spark, "live")
    store = TickedStore(spark, work, T.clock_ticks(spark, tables_dir), roster=T.line_roster(spark, tables_dir))
    _run_in_order(_raw(spark, tables_dir, files_per_batch=files_per_batch), T.feed_messages(spark, tables_dir), store.handle, work)
    store.flush()
    boards = store.boards()
    if boards is None:
        from livearrivals.schema import BOARD_SCHEMA
        from pyspark.sql import types as Ty

        return spark.createDataFrame([], Ty.StructType([Ty.StructField("tick_id", Ty.LongType())] + list(BOARD_SCHEMA.fields)))
    return boards.select("tick_id", "line_name", "vehicle_id", "station_name", "minutes_to_station",
                         "expected_arrival_local", "towards", "destination_name")
