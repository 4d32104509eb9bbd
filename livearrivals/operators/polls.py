"""Reports on the polls of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def feed_outages(polls: DataFrame) -> DataFrame:
    """One row per unbroken run of failed polls of a line.

    ``polls`` has line, fetched_at and error, NULL where the poll succeeded. Polls of
    a line at one moment count as one, failed only if all of them failed. A line is
    polled every few seconds at most, which bounds the rows ordered together.
    """
    moments = polls.groupBy("line", "fetched_at").agg(F.every(F.col("error").isNotNull()).alias("failed"))
    # Failures share the number of successes before them with the success that ends them.
    before = Window.partitionBy("line").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = moments.withColumn("run", F.coalesce(F.sum(F.when(F.col("failed"), 0).otherwise(1)).over(before), F.lit(0)))
    failed_at = F.when(F.col("failed"), F.col("fetched_at"))
    found = runs.groupBy("line", "run").agg(
        F.min(failed_at).alias("started_at"),
        F.count(failed_at).alias("failed_polls"),
        F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("recovered_at"),
    )
    return found.where("failed_polls > 0").select("line", "started_at", "failed_polls", "recovered_at")
