"""Streaming jobs whose result has no SQL statement: checked against batch jobs."""

import shutil
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from livearrivals import jobs, stream_jobs
from livearrivals.schema import KEY, RAW_MESSAGE_SCHEMA
from livearrivals.sources import tables as T
from livearrivals.sources.topics import raw_folder_stream
from tests.conftest import data_root


def test_clean_sink_publishes_serialized_rows(spark):
    tables = str(data_root() / "odd")
    published = stream_jobs.clean_sink(spark, tables).dropDuplicates(["msg_id", "pos"])
    assert Counter(published.collect()) == Counter(jobs.serialize_rows(spark, tables).collect())


def test_watermark_dedup_keeps_valid_rows_once_per_key_within_the_watermark(spark):
    tables = str(data_root() / "sf0.01")
    kept = stream_jobs.stream_dedup_watermark(spark, tables)
    scan = jobs.clean_stream_scan(spark, tables)
    # Every kept row is a decoded clean message, unchanged.
    assert kept.join(scan, kept.columns, "left_anti").count() == 0
    # Every key of a valid message is kept at least once.
    keys = scan.where(F.col("observed_at").isNotNull()).select(*KEY).distinct()
    kept_keys = kept.select(*KEY).distinct()
    assert kept.where(F.col("vehicle_id").isNull()).count() == 0
    assert kept_keys.join(keys, KEY, "left_anti").count() == 0
    assert kept.count() >= kept_keys.count()


def test_latest_start_skips_messages_already_on_the_topic(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    T.feed_messages(spark, tables).write.parquet(str(tmp_path / "topic"))
    stream = raw_folder_stream(spark, str(tmp_path / "topic"), starting="latest")
    query = (
        stream.writeStream.format("parquet")
        .option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(str(tmp_path / "out")).count() == 0


def test_stream_clean_is_independent_of_batch_boundaries(spark, tmp_path):
    tables = str(data_root() / "odd")
    raw = T.feed_messages(spark, tables)
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(str(tmp_path / "topic" / f"{i}"))
    from livearrivals.streaming.clean import start_cleaning
    from livearrivals.sources.folders import read_committed

    stream = raw_folder_stream(spark, str(tmp_path / "topic" / "*"), files_per_batch=1)
    start_cleaning(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    rows = read_committed(spark, str(tmp_path / "out" / "rows"), "batch-")
    assert Counter(rows.collect()) == Counter(jobs.clean_arrivals(spark, tables).collect())


def test_purges_over_many_tick_batches_match_one_batch(spark, tmp_path):
    from livearrivals.schema import TICK_SCHEMA
    from livearrivals.sources.folders import read_committed
    from livearrivals.sources.topics import folder_stream
    from livearrivals.streaming.ticks import purge_batch, start_tick_stream

    tables = str(data_root() / "sf0.001")
    purge_ticks = T.clock_ticks(spark, tables, "purge")
    us = F.unix_micros("as_of")
    cuts = purge_ticks.agg(F.percentile_approx(us, [0.3, 0.7]).alias("c")).first()["c"]
    for i, (lo, hi) in enumerate([(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]):
        part = purge_ticks
        if lo is not None:
            part = part.where(us > F.lit(lo))
        if hi is not None:
            part = part.where(us <= F.lit(hi))
        part.coalesce(1).write.parquet(str(tmp_path / "ticks" / f"{i}"))
    handler = purge_batch(str(tmp_path / "table"), str(tmp_path / "report"), T.table_path(tables, "arrivals_track"))
    stream = folder_stream(spark, str(tmp_path / "ticks" / "*"), TICK_SCHEMA, files_per_batch=1)
    start_tick_stream(stream, handler, str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    report = read_committed(spark, str(tmp_path / "report"), "batch-").select("tick_id", "as_of", "deleted", "remaining")
    assert Counter(report.collect()) == Counter(stream_jobs.stream_expiry(spark, tables).collect())


def test_clock_schedule_ticks(spark):
    from livearrivals.streaming.ticks import clock_schedule

    ticks = clock_schedule(spark, "2026-10-25T00:00:00Z", "2026-10-25T00:10:00Z")
    kinds = Counter(r["kind"] for r in ticks.collect())
    assert kinds == {"board": 41, "purge": 3}
    assert ticks.select("tick_id").distinct().count() == 44


def test_watermark_on_observation_keeps_imminent_rows_after_a_distant_prediction(spark, tmp_path):
    import json

    from livearrivals.schema import CLEAN_MESSAGE_SCHEMA

    # Made-up clean messages: vehicle A predicted far ahead (11:30) twice,
    # then vehicle B arriving soon (11:04).
    def obj(vehicle, expected, observed):
        return json.dumps({"vehicleId": vehicle, "lineName": "8", "stationName": "S1", "destinationName": "T1",
                           "timeToStation": 3, "expectedArrival": f"2024-07-01T{expected}.000Z",
                           "timestamp": f"2024-07-01T{observed}.000Z", "towards": "North",
                           "timeToLive": f"2024-07-01T{expected}.000Z"}).encode()

    rows = [(1, 0, 1, "2024-07-01T11:00:05Z", obj("A", "11:30:00", "11:00:00")),
            (2, 0, 2, "2024-07-01T11:01:05Z", obj("A", "11:30:00", "11:01:00")),
            (3, 0, 3, "2024-07-01T11:02:05Z", obj("B", "11:04:00", "11:02:00"))]
    df = spark.createDataFrame([(a, b, c, d, e) for a, b, c, d, e in rows],
                               "msg_id bigint, topic_partition int, topic_offset bigint, published_at string, value binary")
    df = df.withColumn("published_at", F.col("published_at").cast("timestamp")).select(*CLEAN_MESSAGE_SCHEMA.names)
    df.coalesce(1).write.parquet(str(tmp_path / "staging"))
    part = next((tmp_path / "staging").glob("part-*.parquet"))
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(part, tables / "clean_messages.parquet")
    kept = stream_jobs.stream_dedup_watermark(spark, str(tables))
    assert sorted(r["vehicle_id"] for r in kept.collect()) == ["A", "B"]


def test_a_failing_purge_does_not_stop_later_ones(spark, tmp_path, monkeypatch):
    import livearrivals.streaming.ticks as clock
    from livearrivals.sources.arrivals_table import ArrivalsTable
    from livearrivals.sources.folders import read_committed

    tables = str(data_root() / "sf0.001")
    purge_ticks = T.clock_ticks(spark, tables, "purge").select(
        "tick_id", F.unix_micros("as_of").alias("us")).orderBy("us").collect()
    failing = purge_ticks[1]["us"]

    real_purge = ArrivalsTable.purge

    def purge(self, as_of, tick_id=None):
        if as_of == failing:
            raise OSError("made-up failure of one purge")
        return real_purge(self, as_of, tick_id)

    monkeypatch.setattr(ArrivalsTable, "purge", purge)
    handler = clock.purge_batch(str(tmp_path / "table"), str(tmp_path / "report"), T.table_path(tables, "arrivals_track"))
    handler(T.clock_ticks(spark, tables), 0)
    report = {r["tick_id"]: r for r in read_committed(spark, str(tmp_path / "report"), "batch-").collect()}
    assert len(report) == len(purge_ticks)
    assert report[purge_ticks[1]["tick_id"]]["deleted"] is None
    later = [report[t["tick_id"]] for t in purge_ticks[2:]]
    assert all(r["deleted"] is not None for r in later)
    # Later purges still delete what the failed one left behind.
    assert later[-1]["remaining"] == stream_jobs.stream_expiry(spark, tables).orderBy("as_of").collect()[-1]["remaining"]


def test_superseded_folders_are_listed_not_deleted(spark, tmp_path):
    from livearrivals.sources.arrivals_table import ArrivalsTable

    tables = str(data_root() / "sf0.001")
    table = ArrivalsTable(spark, str(tmp_path / "table"), T.table_path(tables, "arrivals_track"))
    table.purge("2026-10-25T00:00:00Z")
    first = table.read().count()
    table.purge("2026-10-25T01:00:00Z")
    old = table.superseded()
    assert len(old) == 12  # an hour of slots
    assert all(Path(folder).exists() for folder in old)
    assert table.read().count() == first - spark.read.parquet(*old).count()


def test_one_ticks_board_is_read_with_a_pushed_filter(spark, tmp_path):
    from livearrivals.streaming.ticks import board_batch, board_snapshot, start_tick_stream
    from livearrivals.schema import TICK_SCHEMA
    from livearrivals.sources.topics import folder_stream

    tables = str(data_root() / "sf0.01")
    roster = T.line_roster(spark, tables)
    handler = board_batch(lambda: T.arrivals_track(spark, tables), roster, str(tmp_path / "boards"))
    ticks = folder_stream(spark, tables, TICK_SCHEMA, file_glob="clock_ticks.parquet")
    start_tick_stream(ticks, handler, str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    tick = T.clock_ticks(spark, tables, "board").select("tick_id", F.unix_micros("as_of").alias("us")).orderBy(
        "us").collect()[100]
    snapshot = board_snapshot(spark, str(tmp_path / "boards"), tick["tick_id"])
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(tick_id" in plan
    from livearrivals.operators.board import arrivals_board

    at_tick = arrivals_board(T.arrivals_track(spark, tables), roster, F.timestamp_micros(F.lit(tick["us"])))
    assert Counter(snapshot.collect()) == Counter(at_tick.collect())


def test_a_bad_row_is_rejected_with_a_reason_and_the_store_goes_on(spark, tmp_path):
    import json

    from livearrivals.schema import CLEAN_MESSAGE_SCHEMA
    from livearrivals.sources.arrivals_table import ArrivalsTable
    from livearrivals.sources.folders import read_committed
    from livearrivals.sources.topics import clean_folder_stream
    from livearrivals.streaming.store import start_store

    # Made-up clean messages; the second lacks towards.
    def obj(vehicle, towards=True):
        d = {"vehicleId": vehicle, "lineName": "8", "stationName": "S1", "destinationName": "T1",
             "timeToStation": 3, "expectedArrival": "2024-07-01T11:03:00.000Z",
             "timestamp": "2024-07-01T10:59:00.000Z", "timeToLive": "2024-07-01T11:03:30.000Z"}
        if towards:
            d["towards"] = "North"
        return json.dumps(d).encode()

    for i, payload in enumerate([obj("A"), obj("B", towards=False), obj("C")]):
        df = spark.createDataFrame([(i, 0, i, f"2024-07-01T11:00:0{i}Z", payload)],
                                   "msg_id bigint, topic_partition int, topic_offset bigint, published_at string, value binary")
        df.withColumn("published_at", F.col("published_at").cast("timestamp")).select(
            *CLEAN_MESSAGE_SCHEMA.names).write.parquet(str(tmp_path / "topic" / f"{i}"))
    stream = clean_folder_stream(spark, str(tmp_path / "topic" / "*"), files_per_batch=1)
    query = start_store(stream, str(tmp_path / "table"), str(tmp_path / "rejects"), str(tmp_path / "ck"),
                        trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    stored = ArrivalsTable(spark, str(tmp_path / "table")).read()
    assert sorted(r["vehicle_id"] for r in stored.collect()) == ["A", "C"]
    assert stored.where(F.col("towards").isNull()).count() == 0
    rejects = read_committed(spark, str(tmp_path / "rejects"), "batch-").collect()
    assert [(r["vehicle_id"], r["reject_reason"]) for r in rejects] == [("B", "missing towards")]


def test_a_replayed_clock_ticks_at_fixed_instants(spark, tmp_path):
    import time

    from livearrivals.streaming.ticks import clock_stream

    seen = []
    ticks = clock_stream(spark, every_seconds=300, kind="purge", start="2026-10-25T00:00:00Z")
    query = ticks.writeStream.foreachBatch(
        lambda df, _: seen.extend(df.select("tick_id", F.unix_seconds("as_of").alias("s"), "kind").collect())
    ).option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="0 seconds").start()
    deadline = time.time() + 60
    while len(seen) < 3 and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    start = 1792886400  # 2026-10-25T00:00:00Z
    assert [(r["tick_id"], r["s"], r["kind"]) for r in sorted(seen)[:3]] == [
        (0, start, "purge"), (1, start + 300, "purge"), (2, start + 600, "purge")
    ]


def test_landing_redacts_errors_and_keeps_payload_bytes(spark):
    from livearrivals.sources.topics import landed_raw

    tables = str(data_root() / "sf0.01")
    raw = T.feed_messages(spark, tables)
    landed = landed_raw(raw)
    errors = [r["fetch_error"] for r in landed.where(F.col("fetch_error").isNotNull()).collect()]
    assert errors and all("app_key=***" in e or "app_key" not in e for e in errors)
    assert not any("app_key=0" in e for e in errors)
    pairs = landed.select("msg_id", F.col("value").alias("landed_value")).join(raw.select("msg_id", "value"), "msg_id")
    assert pairs.where(F.col("landed_value") != F.col("value")).count() == 0
    assert landed.count() == raw.count() == pairs.count()
