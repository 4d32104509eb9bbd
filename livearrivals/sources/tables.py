"""Readers for the stored tables of the arrivals system.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("feed_messages", "clean_messages", "arrivals_track", "line_roster", "clock_ticks")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic: one JSON array per line per poll."""
    return read_table(spark, tables_dir, "feed_messages")


def clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean topic: one JSON object per prediction."""
    return read_table(spark, tables_dir, "clean_messages")


def arrivals_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored arrivals table."""
    return read_table(spark, tables_dir, "arrivals_track")


def line_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the network and their board positions."""
    return read_table(spark, tables_dir, "line_roster")


def clock_ticks(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """Board refresh and purge times, optionally of one kind."""
    df = read_table(spark, tables_dir, "clock_ticks")
    return df if kind is None else df.where(df.kind == kind)
