"""Batch flows over the tables: decode the clean topic, store, purge, board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livearrivals import session
from livearrivals.functions.payload import decode_payload
from livearrivals.functions.wire import read_wire_json
from livearrivals.operators.board import arrivals_board
from livearrivals.operators.clean import clean_arrivals, spread_messages
from livearrivals.plans.store import store_rows
from livearrivals.schema import CLEAN_COLUMNS, TABLE_COLUMNS
from livearrivals.sources import tables as T
from livearrivals.sources.arrivals_table import ArrivalsTable
from livearrivals.sources.folders import committed_children, write_once

# Arrival order on the clean topic: one prediction per message.
CLEAN_TOPIC_ORDER = ["published_at", "topic_partition", "topic_offset"]


def decode_clean_messages(messages: DataFrame) -> DataFrame:
    """Clean-topic messages to the nine clean columns, other columns kept.

    Pins the session time zone to UTC, in which zone-less wire times are read.
    """
    session.use_utc(messages.sparkSession)
    messages = spread_messages(messages)
    others = [c for c in messages.columns if c != "value"]
    rows = messages.withColumn("wire_text", decode_payload(F.col("value"))).drop("value")
    return read_wire_json(rows, F.col("wire_text")).select(*others, *CLEAN_COLUMNS)


def land_by_line(raw: DataFrame, root: str) -> DataFrame:
    """Land raw messages in one folder per polled line and read all of them back, duplicates kept.

    The folder's name only sorts the files; the line itself stays a column, so that
    ``08``, the empty text and NULL come back as they were.
    """
    named = raw.withColumn("feed", F.concat(F.lit("line-"), F.coalesce("line_requested", F.lit(""))))
    path = write_once(named, root, "by-line", partition_by=["feed"])
    if path is None:
        path = f"{root.rstrip('/')}/" + committed_children(raw.sparkSession, root, "by-line-")[0]
    return raw.sparkSession.read.parquet(path).select(*raw.columns)


def append_clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store new valid clean-topic rows on top of ``arrivals_track``; the rows appended."""
    work = session.run_dir(spark, "table-sink")
    table = ArrivalsTable(spark, f"{work}/table", initial=T.table_path(tables_dir, "arrivals_track"))
    before = table.max_seq()
    incoming = decode_clean_messages(T.clean_messages(spark, tables_dir))
    store_rows(table, incoming.select(*CLEAN_TOPIC_ORDER, "msg_id", *CLEAN_COLUMNS), 0, f"{work}/rejects", CLEAN_TOPIC_ORDER)
    return table.read().where(F.col("seq") > F.lit(before))


def rebuild_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored table from the whole raw history; the table starts empty."""
    work = session.run_dir(spark, "rebuild")
    table = ArrivalsTable(spark, f"{work}/table")
    store_rows(table, clean_arrivals(T.feed_messages(spark, tables_dir)), 0, f"{work}/rejects")
    return table.read()


def purge_table(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Rewrite a copy of ``arrivals_track`` without the rows expired at ``as_of``."""
    work = session.run_dir(spark, "purge")
    table = ArrivalsTable(spark, f"{work}/table", initial=T.table_path(tables_dir, "arrivals_track"))
    table.purge(as_of)
    return table.read()


def feed_to_board(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Clean the raw feed, store first arrivals of new keys, purge, serve the board."""
    work = session.run_dir(spark, "feed-to-board")
    table = ArrivalsTable(spark, f"{work}/table", initial=T.table_path(tables_dir, "arrivals_track"))
    store_rows(table, clean_arrivals(T.feed_messages(spark, tables_dir)), 0, f"{work}/rejects")
    table.purge(as_of)
    return arrivals_board(table.read(), T.line_roster(spark, tables_dir), as_of)


def stored_rows(table: ArrivalsTable) -> DataFrame:
    return table.read().select(*TABLE_COLUMNS)
