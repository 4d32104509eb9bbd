"""Ghost buses against a plain version, and sends to the raw topic that fail."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from livearrivals import jobs
from livearrivals.operators.calls import followed_calls, ghost_buses
from livearrivals.operators.validate import split_valid
from livearrivals.plans.flows import CLEAN_TOPIC_ORDER, decode_clean_messages
from livearrivals.session import use_utc
from livearrivals.sources import tables as T
from livearrivals.sources.topics import from_headers, with_headers
from livearrivals.streaming.raw import land_batch
from tests.conftest import data_root
from tests.test_travel_and_polls import at

POLLS = "line string, fetched_at timestamp, payload binary, error string"


def plain_ghosts(calls, polls):
    """One call and one poll at a time."""
    counts = Counter()
    for call in calls:
        fate = "came"
        if not call["reached"]:
            between = [p for p in polls if p["line"] == call["line_name"] and call["observed_at"] < p["fetched_at"] < call["called_at"]]
            last = max((p["fetched_at"] for p in between), default=None)
            listed = [e for p in between if p["fetched_at"] == last for e in p["elements"] if isinstance(e, dict)]
            seen = any((e.get("vehicleId"), e.get("stationName")) == (call["vehicle_id"], call["station_name"]) for e in listed)
            fate = "unknown" if last is None or seen else "ghosts"
        counts[call["line_name"], call["station_name"], fate] += 1
    return counts


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_ghosts_equal_a_plain_version(spark, data):
    tables = str(data_root() / data)
    use_utc(spark)
    rows = decode_clean_messages(T.clean_messages(spark, tables))
    calls = followed_calls(split_valid(rows)[0], CLEAN_TOPIC_ORDER).collect()
    polls = []
    for r in T.read_table(spark, tables, "poll_responses").where("status < 400 and body is not null").collect():
        try:
            elements = json.loads(bytes(r["body"]).decode(errors="replace"))
        except ValueError:
            continue
        if isinstance(elements, list):
            polls.append({"line": r["line_name"], "fetched_at": r["fetched_at"], "elements": elements})
    by_line = {}
    for p in polls:
        by_line.setdefault(p["line"], []).append(p)
    expected = Counter()
    for call in calls:
        expected += plain_ghosts([call], by_line.get(call["line_name"], []))
    got = Counter({(r["line_name"], r["station_name"], k): r[k] for r in jobs.ghost_buses(spark, tables).collect() for k in ("came", "ghosts", "unknown") if r[k]})
    assert got == expected
    assert got and (data == "sf0.001" or {k for _, _, k in got} == {"came", "ghosts", "unknown"})  # the smallest tables hold no ghost


def test_each_fate_of_a_bus(spark):
    """Made-up calls at minute 50, last predicted at minute 10, each on a line of its own."""
    use_utc(spark)
    listed, other = b'[{"vehicleId":"V","stationName":"P"}, 5]', b'[{"vehicleId":"V","stationName":"p"}]'
    lines = {
        "vanished": [(11, listed, None), (40, other, None)], "listed": [(11, b"[]", None), (40, listed, None)], "never polled": [],
        "polled too late": [(50, b"[]", None)], "polled too early": [(10, b"[]", None)], "failed": [(40, b"null", "timeout")],
        "no list": [(40, b'{"message":"closed"}', None)], "failed after": [(11, b"[]", None), (40, b"null", "timeout")],
        "two at once": [(40, b"[]", None), (40, listed, None)],
    }
    calls = spark.createDataFrame([("V", name, "P", at(50), at(10), False) for name in lines] + [("W", "listed", "P", at(50), at(10), True)],
                                  "vehicle_id string, line_name string, station_name string, called_at timestamp, observed_at timestamp, reached boolean")
    polls = spark.createDataFrame([(name, at(m), body, error) for name, told in lines.items() for m, body, error in told], POLLS)
    got = {r["line_name"]: (r["came"], r["ghosts"], r["unknown"]) for r in ghost_buses(calls, polls).collect()}
    assert {name for name, counts in got.items() if counts[1]} == {"vanished", "failed after"}
    assert got["listed"] == (1, 0, 1) and all(sum(c) == 1 for name, c in got.items() if name != "listed")


def test_headers_tell_null_from_empty(spark):
    rows = [(1, "08", None, b"[]"), (2, "", "", b""), (3, None, "GET /8?app_key=made-up", b"\xff"), (2**62, "aé", "x", b"null")]
    raw = spark.createDataFrame(rows, "msg_id long, line_requested string, fetch_error string, value binary")
    records = with_headers(raw)
    assert records.columns == ["value", "headers"]
    got = {r["msg_id"]: (r["line_requested"], r["fetch_error"], bytes(r["value"])) for r in from_headers(records).collect()}
    assert got == {1: ("08", None, b"[]"), 2: ("", "", b""), 3: (None, "GET /8?app_key=***", b"\xff"), 2**62: ("aé", "x", b"null")}


def test_a_failed_send_is_kept_and_the_next_goes_on(spark, tmp_path):
    polls = spark.createDataFrame([("8", at(0), b"[]", None), ("9", at(0), b"null", "x?app_id=made-up")], POLLS)
    topic, failed = tmp_path / "topic", tmp_path / "failed"
    topic.write_text("a file where the folder should be")
    land = land_batch(str(topic), failed=str(failed))
    land(polls, 0)
    kept = spark.read.parquet(f"{failed}/batch-000000000000-*")
    assert kept.count() == 2 and kept.where(F.col("send_error").isNull()).count() == 0
    assert kept.where(F.col("fetch_error").contains("made-up")).count() == 0
    topic.rename(tmp_path / "aside")
    land(polls, 1)
    assert spark.read.parquet(f"{topic}/batch-000000000001-*").count() == 2
    with pytest.raises(Exception):
        land_batch(str(tmp_path / "aside"))(polls, 2)
