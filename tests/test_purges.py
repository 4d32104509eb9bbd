"""Purges by expiry slot, their log, and what a crash leaves of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from livearrivals import stream_jobs
from livearrivals.plans.flows import CLEAN_TOPIC_ORDER, decode_clean_messages
from livearrivals.schema import TABLE_COLUMNS, TABLE_SCHEMA
from livearrivals.sources import tables as T
from livearrivals.sources.arrivals_table import MAX_FOLDERS, ArrivalsTable
from livearrivals.sources.folders import read_committed
from livearrivals.streaming.ticked import TickedStore
from livearrivals.streaming.ticks import purge_batch
from tests.brute_force import replay
from tests.conftest import data_root
from tests.test_replays import dicts, ticks, valid_messages, without_seq

START = dt.datetime(2026, 10, 25, 0, 0, tzinfo=dt.timezone.utc)


def made_up_rows(spark, seconds, first=0):
    """Made-up table rows that expire the given numbers of seconds after START (None: never)."""
    rows = []
    for i, s in enumerate(seconds):
        expiry = None if s is None else START + dt.timedelta(seconds=s)
        rows.append((first + i, f"V{first + i}", "8", "Stop", "End", 1, START, START, "", expiry))
    return spark.createDataFrame(rows, TABLE_SCHEMA)


def log_rows(df):
    return [tuple(r) for r in df.orderBy("as_of", "tick_id").select("tick_id", "inserted", "deleted", "remaining").collect()]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_the_purge_log_equals_an_event_by_event_replay(spark, data):
    tables = str(data_root() / data)
    expected = []
    initial = dicts(T.arrivals_track(spark, tables).select(*TABLE_COLUMNS))
    replay(valid_messages(spark, tables, raw=False), ticks(spark, tables, "purge"), initial, log=expected)
    assert log_rows(stream_jobs.store_purge_log(spark, tables)) == expected


def test_odd_ticks_and_batches_leave_the_log_and_table_unchanged(spark, tmp_path):
    """Purges inside a slot, two at one instant, batches that stop anywhere, and one delivered again."""
    tables = str(data_root() / "sf0.001")
    odd = [(1, 7), (2, 7), (3, 431), (4, 1000), (5, 1001), (6, 5400), (7, 9000)]
    clock = spark.createDataFrame([(i, START + dt.timedelta(seconds=s), "purge") for i, s in odd], "tick_id long, as_of timestamp, kind string")
    expected, at = [], int(START.timestamp())
    initial = dicts(T.arrivals_track(spark, tables).select(*TABLE_COLUMNS))
    table, _ = replay(valid_messages(spark, tables, raw=False), [(i, (at + s) * 1_000_000, "purge") for i, s in odd], initial, log=expected)
    messages = T.clean_messages(spark, tables)
    store = TickedStore(spark, str(tmp_path), clock, initial=T.table_path(tables, "arrivals_track"), decode=decode_clean_messages, order=CLEAN_TOPIC_ORDER)
    cuts = [None, -600, 440, 460, 6000, None]
    for n, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = messages
        if lo is not None:
            part = part.where(F.unix_seconds("published_at") >= at + lo)
        if hi is not None:
            part = part.where(F.unix_seconds("published_at") < at + hi)
        store.handle(part, n)
        store.handle(part, n)
    store.flush()
    assert log_rows(store.table.purges()) == expected
    assert without_seq(dicts(store.table.read())) == without_seq(table)


def test_an_idle_feed_is_purged_by_the_clock(spark, tmp_path):
    clock = spark.createDataFrame([(i, START + dt.timedelta(seconds=300 * i), "purge") for i in range(1, 4)], "tick_id long, as_of timestamp, kind string")
    store = TickedStore(spark, str(tmp_path), clock)
    store.table.append(made_up_rows(spark, [10, 290, 310, 600, None]), 0)
    for n in range(3):
        store.handle_ticks(clock.where(F.col("tick_id") == n + 1), n)
    assert log_rows(store.table.purges()) == [(1, 5, 2, 3), (2, 0, 1, 2), (3, 0, 1, 1)]


def test_a_purge_rewrites_only_the_slot_it_cuts(spark, tmp_path):
    table = ArrivalsTable(spark, str(tmp_path / "table"))
    table.append(made_up_rows(spark, [10, 310, 590, 610, 4000, None]), 0)
    before = {p.slot: p.path for p in table.current().parts}
    table.purge("2026-10-25T00:05:00Z")
    on_the_edge = table.current().parts
    assert {p.path for p in on_the_edge} < set(before.values()) and len(on_the_edge) == len(before) - 1
    table.purge("2026-10-25T00:06:00Z")
    after = {p.slot: p.path for p in table.current().parts}
    assert [slot for slot in after if after[slot] != before[slot]] == [min(after)]
    assert sorted(r["seq"] for r in table.read().collect()) == [2, 3, 4, 5]


def test_a_purge_repeated_after_a_crash_reports_the_same(spark, tmp_path):
    clock = spark.createDataFrame([(1, START, "purge"), (2, START + dt.timedelta(minutes=5), "purge")], "tick_id long, as_of timestamp, kind string")
    table = ArrivalsTable(spark, str(tmp_path / "table"))
    table.append(made_up_rows(spark, [-5, 10, 20, 310]), 0)
    first = table.purge(int(START.timestamp()) * 1_000_000, 1)  # and then the job stopped, before its report
    assert (first.deleted, first.remaining) == (1, 3)
    purge_batch(table.root, str(tmp_path / "report"))(clock, 0)
    report = read_committed(spark, str(tmp_path / "report"), "batch-").orderBy("tick_id").collect()
    assert [(r["deleted"], r["remaining"]) for r in report] == [(1, 3), (2, 1)]


def test_a_batch_stays_known_after_a_purge_and_small_folders_are_joined(spark, tmp_path):
    table = ArrivalsTable(spark, str(tmp_path / "table"))
    for n in range(MAX_FOLDERS + 2):
        assert table.append(made_up_rows(spark, [10, 400], first=2 * n), n)
    assert len(table.current().parts) <= 4
    table.purge("2026-10-25T00:05:00Z")
    assert not table.append(made_up_rows(spark, [700]), 0)
    assert table.read().count() == MAX_FOLDERS + 2
    assert table.read().where("seq % 2 = 0").count() == 0


def test_an_empty_table_can_be_purged(spark, tmp_path):
    table = ArrivalsTable(spark, str(tmp_path / "table"))
    assert table.purges().count() == table.read().count() == 0
    assert table.purge("2026-10-25T00:05:00Z").remaining == 0
    table.append(made_up_rows(spark, []), 0)
    assert table.read().count() == 0
