"""Tables stored as folders of part files, feeds with odd line names, and single parses."""

import pytest
from pyspark.sql import functions as F

from livearrivals import jobs, stream_jobs
from livearrivals.operators.store import stored_near
from livearrivals.plans.flows import land_by_line

STREAMS = ("raw_stream_scan", "stream_clean", "store_clean_stream", "stream_board", "stream_expiry")


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The small tables written by Spark as folders of three part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("feed_messages", "clean_messages", "arrivals_track", "line_roster", "clock_ticks"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartitionByRange(3, F.monotonically_increasing_id()).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folder_tables_whole(spark, sf0001, folders, name):
    job = getattr(stream_jobs, name)
    assert job(spark, folders).count() == job(spark, sf0001).count() > 0


def test_a_missing_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_jobs.raw_stream_scan(spark, str(tmp_path))


def test_feeds_keep_their_line_names(spark, tmp_path):
    raw = spark.createDataFrame([(1, "12"), (2, "08"), (3, ""), (4, None), (5, "a/b=c"), (5, "a/b=c")], "msg_id long, line_requested string")
    landed = land_by_line(raw, str(tmp_path))
    assert landed.schema == raw.schema
    assert sorted(landed.collect(), key=str) == sorted(raw.collect(), key=str)


@pytest.mark.parametrize("job", [jobs.clean_stream_scan, jobs.clean_arrivals])
def test_each_message_is_parsed_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_only_stored_rows_of_the_same_span_are_compared(spark):
    stored = spark.range(10).select("id", F.timestamp_micros(F.col("id") * 1000).alias("expected_arrival"))
    assert sorted(r["id"] for r in stored_near(stored, 3000, 6000).collect()) == [3, 4, 5, 6]
    assert stored_near(stored, None, None).count() == 0
