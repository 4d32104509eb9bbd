"""Stop calls, headways, strict parsing and tick numbering on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from livearrivals.functions.payload import parse_payload
from livearrivals.functions.times import parse_instant
from livearrivals.operators.calls import bus_headways, stop_calls
from livearrivals.plans.ticks import TickIndex, number_ticks
from livearrivals.session import use_utc

START = dt.datetime(2026, 10, 24, 23, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def plain(value: dt.datetime) -> dt.datetime:
    return value.astimezone(dt.timezone.utc) if value.tzinfo else value.astimezone().astimezone(dt.timezone.utc)


def test_calls_split_after_the_gap_and_take_the_last_prediction(spark):
    use_utc(spark)
    rows = [
        # vehicle, stop, expected, observed, minutes, message
        ("V1", "A", at(10), at(1), 9, 1),
        ("V1", "A", at(12), at(8), 4, 2),
        ("V1", "A", at(12), at(8), 4, 3),  # the same message again
        ("V1", "A", at(22), at(21), 0, 4),  # exactly ten minutes on: the same call
        ("V1", "A", at(32.1), at(31), 1, 5),  # over ten minutes on: the next call
        ("V2", "A", at(27), at(26), -1, 6),
    ]
    rows = [(v, s, e, o, m, n, "12", "End") for v, s, e, o, m, n in rows]
    table = spark.createDataFrame(rows, "vehicle_id string, station_name string, expected_arrival timestamp, observed_at timestamp, "
                                        "minutes_to_station int, msg int, line_name string, destination_name string")
    calls = stop_calls(table, ["msg"]).cache()
    found = {(r["vehicle_id"], plain(r["called_at"]), r["reached"], r["predictions"]) for r in calls.collect()}
    assert found == {("V1", at(22), True, 3), ("V1", at(32.1), False, 1), ("V2", at(27), True, 1)}
    row, = bus_headways(calls).collect()
    assert (row["headways"], row["mean_headway_seconds"], row["longest_headway_seconds"], row["mean_wait_seconds"]) == (1, 300, 300, 150)


def test_buses_at_one_instant_cause_no_wait(spark):
    rows = [("12", "End", "A", at(1), True), ("12", "End", "A", at(1), True), ("12", "End", "B", at(1), True)]
    calls = spark.createDataFrame(rows, "line_name string, destination_name string, station_name string, called_at timestamp, reached boolean")
    assert [tuple(r) for r in bus_headways(calls).collect()] == [("12", "End", "A", 1, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize(("payload", "vehicles"), [
    ('[{"vehicleId":"a"}]', ["a"]),
    (' {"vehicleId":"a"} \n', ["a"]),
    ('[{"vehicleId":12}]', ["12"]),
    ('[{"vehicleId":"say \\"vehicleId\\":true"}]', ['say "vehicleId":true']),
    ("[{'vehicleId':'a'}]", None),
    ('[{"vehicleId":NaN}]', None),
    ('[{"vehicleId":"a"}', None),
    ("null", None),
    ("[]", []),
    ('[{"vehicleId":"a"}] junk', None),
    ('[{"vehicleId":"a"}],[{"vehicleId":"b"}]', None),
    ('{"vehicleId":"a"} {}', None),
    ('[{"vehicleId":true},{"vehicleId":"true"},{"vehicleId":{"x":1}},{"vehicleId":[1]},{"vehicleId":"[1]"},{"vehicleId":1.5},{}]',
     [None, "true", None, None, "[1]", "1.5", None]),
])
def test_payloads_are_read_as_strict_json(spark, payload, vehicles):
    row = spark.createDataFrame([(payload,)], "j string").select(parse_payload(F.col("j")).alias("p")).first()
    assert (row["p"] if row["p"] is None else [x["vehicleId"] for x in row["p"]]) == vehicles


def test_instants_need_a_date_and_a_time(spark):
    use_utc(spark)
    texts = ["10:15:00", "2026", "2026-10-25", "T10:15", "bad", "2026-10-25T01:02:03.1239", "2026-10-25 01:02:03+00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_millis(parse_instant(F.col("t"))).alias("ms")).collect()
    base = int(dt.datetime(2026, 10, 25, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1000
    assert {r["t"]: r["ms"] for r in rows if r["ms"] is not None} == {texts[5]: base + 123, texts[6]: base}


def test_ticks_are_numbered_across_days_without_a_limit(spark):
    use_utc(spark)
    n = 1_000_500
    ticks = spark.range(n).select(F.col("id").alias("tick_id"), F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id") * 15).alias("as_of"))
    assert number_ticks(ticks, "tick_id").where("_i != tick_id + 1").count() == 0
    values = ticks.where("tick_id in (0, 7, 1000499)").select("tick_id", (F.col("as_of") + F.expr("interval 1 second")).alias("v"))
    index = TickIndex(ticks.where("tick_id % 1000 = 0 or tick_id < 10"))
    found = {r["tick_id"]: r["c"] for r in index.count_at_or_before(values, "v", "c").collect()}
    assert found == {0: 1, 7: 8, 1000499: 1010}
