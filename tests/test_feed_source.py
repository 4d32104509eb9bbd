"""The HTTP feed data source, pointed at recorded responses on local disk."""

import json

from pyspark.sql import functions as F

from livearrivals.operators.clean import clean_arrivals
from livearrivals.sources.feed import ArrivalsFeed, redact


def test_one_row_per_line_and_failures_are_null_payloads(spark, tmp_path):
    # Made-up responses for two lines; line 99 has no recording and fails.
    (tmp_path / "8.json").write_text(json.dumps([{"vehicleId": "A", "lineName": "8", "timeToStation": 120}]))
    (tmp_path / "12.json").write_text("[]")
    spark.dataSource.register(ArrivalsFeed)
    df = (
        spark.read.format("arrivals_feed")
        .option("lines", "8,12,99")
        .option("url", f"file://{tmp_path}/{{line}}.json")
        .load()
    )
    rows = {r["line"]: r for r in df.collect()}
    assert set(rows) == {"8", "12", "99"}
    assert rows["12"]["payload"] == b"[]" and rows["12"]["error"] is None
    assert rows["99"]["payload"] == b"null" and rows["99"]["error"]
    assert all(r["fetched_at"] is not None for r in rows.values())
    # The landed payloads clean like any raw message: one prediction in total.
    cleaned = clean_arrivals(df.select(F.col("line").alias("line_requested"), F.col("payload").alias("value")))
    assert cleaned.count() == 1


def test_credentials_never_reach_the_error_text(spark, tmp_path):
    # Made-up credentials for the test.
    spark.dataSource.register(ArrivalsFeed)
    df = (
        spark.read.format("arrivals_feed")
        .option("lines", "5")
        .option("url", f"file://{tmp_path}/missing-{{line}}.json")
        .option("app_id", "demo42")
        .option("app_key", "0000secret")
        .load()
    )
    error = df.first()["error"]
    assert "0000secret" not in error and "demo42" not in error
    assert "app_key=***" in error


def test_redact_matches_names_exactly():
    text = "GET /Line/8?app_id=abc&app_key=xyz&APP_KEY=keep 'app_key=q' done"
    assert redact(text) == "GET /Line/8?app_id=***&app_key=***&APP_KEY=keep 'app_key=***' done"


def test_stream_polls_every_line_per_batch(spark, tmp_path):
    # Made-up recorded responses for two lines.
    (tmp_path / "8.json").write_text(json.dumps([{"vehicleId": "A", "lineName": "8", "timeToStation": 60}]))
    (tmp_path / "12.json").write_text(json.dumps([{"vehicleId": "B", "lineName": "12", "timeToStation": 30}]))
    spark.dataSource.register(ArrivalsFeed)
    stream = (
        spark.readStream.format("arrivals_feed")
        .option("lines", "8,12")
        .option("url", f"file://{tmp_path}/{{line}}.json")
        .load()
    )
    query = (
        stream.writeStream.format("parquet")
        .option("path", str(tmp_path / "landed"))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(120)
    query.stop()
    landed = spark.read.parquet(str(tmp_path / "landed"))
    lines = [r["line"] for r in landed.collect()]
    assert sorted(set(lines)) == ["12", "8"]
    assert lines.count("8") == lines.count("12")


def test_polls_land_on_the_raw_topic_and_clean(spark, tmp_path):
    from livearrivals.sources.folders import read_committed
    from livearrivals.sources.topics import raw_folder_stream
    from livearrivals.streaming.clean import start_cleaning
    from livearrivals.streaming.raw import start_raw_landing

    # Made-up recorded responses; line 3 fails and is landed as a null payload.
    (tmp_path / "8.json").write_text(json.dumps([{"vehicleId": "A", "lineName": "8", "timeToStation": 60}] * 2))
    spark.dataSource.register(ArrivalsFeed)
    polls = (
        spark.readStream.format("arrivals_feed")
        .option("lines", "8,3")
        .option("url", f"file://{tmp_path}/{{line}}.json")
        .load()
    )
    start_raw_landing(polls, str(tmp_path / "ck-land"), folder=str(tmp_path / "raw"),
                      trigger={"availableNow": True}).awaitTermination(120)
    landed = read_committed(spark, str(tmp_path / "raw"), "batch-")
    rows = {r["line_requested"]: r for r in landed.collect()}
    assert rows["3"]["value"] == b"null" and rows["3"]["fetch_error"]
    assert rows["8"]["fetch_error"] is None
    stream = raw_folder_stream(spark, str(tmp_path / "raw" / "*"))
    start_cleaning(stream, str(tmp_path / "clean"), str(tmp_path / "ck-clean"), {"availableNow": True}).awaitTermination()
    assert read_committed(spark, str(tmp_path / "clean" / "rows"), "batch-").count() == 2
