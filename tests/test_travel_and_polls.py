"""Recorded polls, travel times and prediction accuracy on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

from pyspark.sql import functions as F

from livearrivals.operators.calls import prediction_accuracy, stop_calls, stop_to_stop_times
from livearrivals.operators.polls import feed_outages
from livearrivals.session import use_utc
from livearrivals.sources.feed import recorded_polls
from livearrivals.streaming.raw import start_polls

START = dt.datetime(2026, 10, 24, 23, 0, tzinfo=dt.timezone.utc)
RESPONSE = "response_id long, line_name string, fetched_at timestamp, status int, body binary, error string"
# Every kind of answer, and whether the poll failed. The credentials are made up.
ANSWERS = [
    (200, b'[{"vehicleId":"a"}]', None, False), (200, b"[]", None, False), (200, b'{"message":"wrong line"}', None, False), (200, b"\n[]\n", None, False),
    (None, None, "timeout url=/Line/8?app_key=0000demo", True), (429, b'{"message":"slow down"}', None, True), (500, b"[]", None, True),
    (503, b"<html>", None, True), (200, b"", None, True), (200, b"<html>", None, True), (200, b'[{"vehicleId":', None, True), (200, b"[] junk", None, True),
    (None, None, None, True), (200, None, None, True),
]


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def responses(spark, answers, first: int = 0):
    return spark.createDataFrame([(first + i, "8", at(first + i), *a[:3]) for i, a in enumerate(answers)], RESPONSE)


def test_every_kind_of_answer_gives_a_poll(spark):
    rows = recorded_polls(responses(spark, ANSWERS)).orderBy("fetched_at").collect()
    for row, (_, body, _, failed) in zip(rows, ANSWERS, strict=True):
        assert (row["error"] is not None) == failed, row
        assert row["payload"] == (b"null" if failed else body)
    assert "app_key=***" in rows[4]["error"] and "0000demo" not in rows[4]["error"]


def test_a_restarted_stream_of_polls_repeats_and_skips_none(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / x) for x in ("responses", "polls", "checkpoint"))
    for first in (0, 100):
        responses(spark, ANSWERS, first).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(RESPONSE).parquet(folder)
        start_polls(stream, out, checkpoint, {"availableNow": True}).awaitTermination()
        assert spark.read.parquet(out).count() == (1 + first // 100) * len(ANSWERS)
    assert spark.read.parquet(out).distinct().count() == 2 * len(ANSWERS)


def test_outages_join_failures_at_one_moment(spark):
    use_utc(spark)
    polls = [("8", 0, "x"), ("8", 1, "x"), ("8", 1, None), ("8", 2, "x"), ("8", 2, "y"), ("8", 3, "x"), ("12", 0, None), ("08", 5, "x"), ("8", 9, None), ("8", 10, "x")]
    table = spark.createDataFrame([(line, at(m), e) for line, m, e in polls], "line string, fetched_at timestamp, error string")
    minute = lambda c: (F.unix_seconds(c) - int(START.timestamp())) / 60
    found = feed_outages(table).select("line", minute("started_at"), "failed_polls", minute("recovered_at")).collect()
    assert {tuple(r) for r in found} == {("8", 0, 1, 1), ("8", 2, 2, 9), ("8", 10, 1, None), ("08", 5, 1, None)}


SCHEMA = "vehicle_id string, line_name string, station_name string, destination_name string, minutes_to_station int, expected_arrival timestamp, observed_at timestamp, towards string, expires_at timestamp, n int"


def made_up_predictions():
    dice, rows = random.Random(4), []
    for vehicle in "ABCDE":
        for k in range(12):
            stop, line, end = dice.choice(["P", "Q", "R"]), dice.choice(["8", "8", "12"]), dice.choice(["End", "End", "Yard"])
            came = 25 * k + dice.randrange(5)
            for m in dice.sample(range(1, 9), dice.randrange(1, 5)) + [0] * dice.randrange(2):
                rows.append((vehicle, line, stop, end, m, at(came + dice.randrange(3)), at(came - m), "", at(came + 60), len(rows)))
    return rows + [(*r[:-1], len(rows) + i) for i, r in enumerate(dice.sample(rows, 30))]  # and replays


def plain_calls(rows):
    """Calls as lists of distinct predictions, the last one observed at the end."""
    seen, calls = {}, defaultdict(list)
    for row in rows:
        seen.setdefault(row[:-1], row)
    for row in sorted(seen.values(), key=lambda r: (r[0], r[2], r[5])):
        runs = calls[row[0], row[2]]
        if not runs or row[5] - runs[-1][-1][5] > dt.timedelta(minutes=10):
            runs.append([])
        runs[-1].append(row)
    return [sorted(call, key=lambda r: (r[6], r[-1])) for runs in calls.values() for call in runs]


def test_travel_times_and_accuracy_equal_plain_versions(spark):
    use_utc(spark)
    rows = made_up_predictions()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    calls = [call for call in plain_calls(rows) if call[-1][4] <= 0]
    errors, times, by_vehicle = defaultdict(list), defaultdict(list), defaultdict(list)
    for call in calls:
        last = call[-1]
        by_vehicle[last[0]].append((last[5], last[2], last[1], last[3]))
        for row in call:
            if row[6] < last[6]:
                errors[row[1], row[4]].append((last[5] - row[5]).total_seconds())
    for found in by_vehicle.values():
        found.sort()
        for a, b in zip(found, found[1:]):
            if a[2:] == b[2:]:
                times[a[2], a[3], a[1], b[1]].append((b[0] - a[0]).total_seconds())
    assert errors and times
    got = {(r[0], r[1]): tuple(r)[2:] for r in prediction_accuracy(table, ["n"]).collect()}
    assert {k: (n, round(m, 6), round(a, 6)) for k, (n, m, a) in got.items()} == {
        k: (len(v), round(mean(v), 6), round(mean(map(abs, v)), 6)) for k, v in errors.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in stop_to_stop_times(stop_calls(table, ["n"])).collect()} == {k: (len(v), median(v)) for k, v in times.items()}


def test_a_replay_does_not_win_a_tie(spark):
    use_utc(spark)
    rows = [("V", "8", "P", end, 0, at(5), at(4), "", at(9), n) for n, end in enumerate(["First", "Second", "First"])]
    assert stop_calls(spark.createDataFrame(rows, SCHEMA), ["n"]).first()["destination_name"] == "Second"
