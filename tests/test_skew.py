"""Hot groups: a key holding most rows is split across tasks, results stay exact."""

from pyspark.sql import functions as F

from livearrivals.operators.board import number_within_groups
from livearrivals.operators.store import keep_first


def hot_rows(spark, n_hot=30000, n_cold=300):
    hot = spark.range(n_hot).select(F.lit("HOT").alias("g"), F.col("id").alias("v"))
    cold = spark.range(n_cold).select(F.concat(F.lit("C"), (F.col("id") % 30).cast("string")).alias("g"),
                                      (F.col("id") * 7).alias("v"))
    return hot.unionByName(cold).repartition(8)


def test_numbering_spreads_a_hot_group_and_stays_exact(spark):
    # Keep the range partitions apart, as they would be at scale, so the hot
    # group really is numbered across several partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        check_numbering(spark)
    finally:
        spark.conf.set(key, before)


def check_numbering(spark):
    rows = hot_rows(spark)
    numbered = number_within_groups(rows, ["g"], [F.col("v").desc()], "n")
    got = {(r["g"], r["v"]): r["n"] for r in numbered.collect()}
    expected = {}
    for g in {k[0] for k in got}:
        values = sorted((v for gg, v in got if gg == g), reverse=True)
        expected.update({(g, v): i + 1 for i, v in enumerate(values)})
    assert got == expected
    # The hot group's rows are sorted into several range partitions.
    spread = rows.orderBy("g", F.col("v").desc()).select("g", F.spark_partition_id().alias("p"))
    assert spread.where("g = 'HOT'").select("p").distinct().count() > 1


def test_keep_first_combines_a_hot_key_before_the_shuffle(spark):
    rows = hot_rows(spark).select(F.col("g").alias("vehicle_id"), F.lit("S").alias("station_name"),
                                  F.lit(None).cast("timestamp").alias("expected_arrival"), F.col("v").alias("order"))
    first = keep_first(rows, order=["order"])
    got = {r["vehicle_id"]: r["order"] for r in first.collect()}
    assert got["HOT"] == 0
    assert len(got) == 31
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
