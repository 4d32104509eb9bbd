"""Store, purge and live-board jobs against an event-by-event replay."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from livearrivals import jobs, stream_jobs
from livearrivals.operators.validate import validate_rows
from livearrivals.plans.flows import decode_clean_messages
from livearrivals.schema import CLEAN_COLUMNS, TABLE_COLUMNS
from livearrivals.sources import tables as T
from tests.brute_force import replay
from tests.conftest import data_root

TIMES = ("expected_arrival", "observed_at", "expires_at")


def as_micros(df):
    return df.select(*[F.unix_micros(c).alias(c) if c in TIMES or c == "published_at" else F.col(c) for c in df.columns])


def dicts(df):
    return [r.asDict() for r in as_micros(df).collect()]


def without_seq(rows):
    return Counter(tuple(r[c] for c in TABLE_COLUMNS if c != "seq") for r in rows)


def valid_messages(spark, tables, raw: bool):
    if raw:
        rows = jobs.clean_with_topic_position(spark, tables)
        order = ["published_at", "topic_partition", "topic_offset", "pos"]
    else:
        rows = decode_clean_messages(T.clean_messages(spark, tables))
        order = ["published_at", "topic_partition", "topic_offset"]
    valid = validate_rows(rows).where("valid").select(*order, *CLEAN_COLUMNS)
    return sorted(dicts(valid), key=lambda r: tuple(r[c] for c in order))


def ticks(spark, tables, kind=None):
    df = T.clock_ticks(spark, tables, kind).select("tick_id", F.unix_micros("as_of").alias("as_of"), "kind")
    return [(r["tick_id"], r["as_of"], r["kind"]) for r in df.collect()]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_store_with_expiry_matches_event_by_event_replay(spark, data):
    tables = str(data_root() / data)
    initial = dicts(T.arrivals_track(spark, tables).select(*TABLE_COLUMNS))
    expected, _ = replay(valid_messages(spark, tables, raw=False), ticks(spark, tables, "purge"), initial)
    got = dicts(stream_jobs.store_with_expiry(spark, tables))
    assert without_seq(got) == without_seq(expected)
    stored_max = max(r["seq"] for r in initial)
    old = {r["seq"] for r in initial}
    assert all(r["seq"] in old or r["seq"] > stored_max for r in got)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_live_flow_matches_event_by_event_replay(spark, data):
    tables = str(data_root() / data)
    roster = T.line_roster(spark, tables).where("board_order IS NOT NULL").collect()
    lines = {r["line_name"] for r in roster}
    _, boards = replay(valid_messages(spark, tables, raw=True), ticks(spark, tables), [], lines)
    expected = Counter((tick,) + row for tick, rows in boards.items() for row in rows)
    assert expected
    got_df = stream_jobs.stream_feed_to_board(spark, tables)
    got = Counter(
        (r["tick_id"], r["line_name"], r["vehicle_id"], r["station_name"], r["minutes_to_station"],
         r["expected_arrival_local"].isoformat(), r["towards"], r["destination_name"])
        for r in got_df.collect()
    )
    assert got == expected


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_table_sink_and_store_stream_match_replay(spark, data):
    tables = str(data_root() / data)
    initial = dicts(T.arrivals_track(spark, tables).select(*TABLE_COLUMNS))
    expected, _ = replay(valid_messages(spark, tables, raw=False), [], initial)
    stored = dicts(stream_jobs.store_clean_stream(spark, tables))
    assert without_seq(stored) == without_seq(expected)
    appended = dicts(jobs.table_sink(spark, tables))
    old_keys = {(r["vehicle_id"], r["station_name"], r["expected_arrival"]) for r in initial}
    new_expected = [r for r in expected if (r["vehicle_id"], r["station_name"], r["expected_arrival"]) not in old_keys]
    assert without_seq(appended) == without_seq(new_expected)
    # seq rises with arrival order, above every stored seq
    top = max(r["seq"] for r in initial)
    by_seq = sorted(appended, key=lambda r: r["seq"])
    ranks = {tuple(r[c] for c in TABLE_COLUMNS if c != "seq"): r["seq"] for r in expected}
    assert all(r["seq"] > top for r in appended)
    assert [ranks[tuple(r[c] for c in TABLE_COLUMNS if c != "seq")] for r in by_seq] == sorted(
        ranks[tuple(r[c] for c in TABLE_COLUMNS if c != "seq")] for r in by_seq
    )


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rebuild_matches_replay_from_empty(spark, data):
    tables = str(data_root() / data)
    expected, _ = replay(valid_messages(spark, tables, raw=True), [], [])
    got = dicts(jobs.rebuild_arrivals_table(spark, tables))
    assert without_seq(got) == without_seq(expected)
    assert len({r["seq"] for r in got}) == len(got)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_feed_to_board_matches_replay_then_board(spark, data):
    tables = str(data_root() / data)
    initial = dicts(T.arrivals_track(spark, tables).select(*TABLE_COLUMNS))
    as_of_us = spark.range(1).select(F.unix_micros(F.lit(jobs.DEFAULT_AS_OF).cast("timestamp"))).first()[0]
    roster = T.line_roster(spark, tables).where("board_order IS NOT NULL").collect()
    lines = {r["line_name"] for r in roster}
    # The flow stores every message first, then purges and serves the board at as_of.
    msgs = valid_messages(spark, tables, raw=True)
    for m in msgs:
        m["published_at"] = 0
    _, boards = replay(msgs, [(1, as_of_us, "purge"), (2, as_of_us, "board")], initial, lines)
    expected = Counter(boards[2])
    assert expected
    got = Counter(
        (r["line_name"], r["vehicle_id"], r["station_name"], r["minutes_to_station"],
         r["expected_arrival_local"].isoformat(), r["towards"], r["destination_name"])
        for r in jobs.feed_to_board(spark, tables).collect()
    )
    assert got == expected


def land_in_order(messages, folder, parts):
    """Write messages as ``parts`` files one after another in publish order."""
    us = F.unix_micros("published_at")
    cuts = messages.agg(F.percentile_approx(us, [i / parts for i in range(1, parts)]).alias("c")).first()["c"]
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = messages
        if bounds[i] is not None:
            part = part.where(us > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(us <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/{i:03d}")


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_live_flow_over_many_batches_matches_replay(spark, tmp_path, data):
    from livearrivals.sources.topics import raw_folder_stream
    from livearrivals.streaming.ticked import TickedStore

    tables = str(data_root() / data)
    roster = T.line_roster(spark, tables)
    lines = {r["line_name"] for r in roster.where("board_order IS NOT NULL").collect()}
    _, boards = replay(valid_messages(spark, tables, raw=True), ticks(spark, tables), [], lines)
    expected = Counter((tick,) + row for tick, rows in boards.items() for row in rows)

    land_in_order(T.feed_messages(spark, tables), str(tmp_path / "topic"), 5)
    store = TickedStore(spark, str(tmp_path / "work"), T.clock_ticks(spark, tables), roster=roster)
    stream = raw_folder_stream(spark, str(tmp_path / "topic" / "*"), files_per_batch=1)
    query = stream.writeStream.foreachBatch(store.handle).option(
        "checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    store.flush()
    got = Counter(
        (r["tick_id"], r["line_name"], r["vehicle_id"], r["station_name"], r["minutes_to_station"],
         r["expected_arrival_local"].isoformat(), r["towards"], r["destination_name"])
        for r in store.boards().collect()
    )
    assert expected
    assert got == expected
    # The table after the last batch holds one row per key.
    table = store.table.read()
    assert table.groupBy("vehicle_id", "station_name", "expected_arrival").count().where("count > 1").count() == 0
