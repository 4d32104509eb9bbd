"""Edge cases of cleaning, storing and the board, on small rows built here.

All vehicles, stops, payloads and times below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import Row, functions as F

from livearrivals.functions.times import local_time, seconds_to_minutes
from livearrivals.functions.wire import from_wire_json, to_wire_json
from livearrivals.operators import board as B
from livearrivals.operators import store as S
from livearrivals.operators.clean import clean_arrivals
from livearrivals.operators.validate import validate_rows
from livearrivals.schema import CLEAN_COLUMNS, TABLE_SCHEMA

GOOD = {
    "vehicleId": "A", "lineName": "8", "stationName": "S1", "destinationName": "T1",
    "timeToStation": 299, "expectedArrival": "2024-07-01T11:04:59Z",
    "timestamp": "2024-07-01T11:00:00.1239999Z", "towards": "null",
    "timeToLive": "2024-07-01T11:05:29Z", "extra": "ignored",
}


def clean_payloads(spark, payloads):
    raw = spark.createDataFrame(
        [(i, p.encode("utf-8") if p is not None else None) for i, p in enumerate(payloads)], "msg_id bigint, value binary"
    )
    return validate_rows(clean_arrivals(raw))


def test_seconds_to_minutes_truncates_toward_zero(spark):
    df = spark.createDataFrame([(s,) for s in (-61, -59, 0, 59, 60, 299, 300, None)], "s int")
    got = [r[0] for r in df.select(seconds_to_minutes(F.col("s"))).collect()]
    assert got == [-1, 0, 0, 0, 1, 4, 5, None]


@pytest.mark.parametrize(
    "payload, rows, valid",
    [
        ("null", 0, 0),
        ("[]", 0, 0),
        ('[{"vehicleId": "A"', 0, 0),
        (json.dumps(GOOD), 1, 1),
        ('{"message": "err"}', 1, 0),
        ("[null]", 1, 0),
        (json.dumps([GOOD, 5]), 0, 0),
        (json.dumps([GOOD]), 1, 1),
        (json.dumps([dict(GOOD, lineName=12)]), 1, 1),
        (json.dumps([dict(GOOD, timeToStation="7")]), 1, 0),
        (json.dumps([dict(GOOD, timeToStation=1.5)]), 1, 0),
        (json.dumps([{("VehicleId" if k == "vehicleId" else k): v for k, v in GOOD.items()}]), 1, 0),
        (json.dumps([dict(GOOD, timestamp="bad")]), 1, 0),
        (json.dumps([dict(GOOD, vehicleId="V" * 50)]), 1, 1),
        (json.dumps([dict(GOOD, vehicleId="V" * 51)]), 1, 0),
        (json.dumps([GOOD, dict(GOOD, timeToStation=None)]), 2, 1),
    ],
)
def test_parse_cases(spark, payload, rows, valid):
    df = clean_payloads(spark, [payload])
    assert df.count() == rows
    assert df.where("valid").count() == valid


def test_clean_values(spark):
    payload = json.dumps([dict(GOOD, lineName=12, expectedArrival="2024-07-01T12:04:59+01:00")])
    df = clean_payloads(spark, [payload])
    row = df.select(
        "line_name", "minutes_to_station", "towards",
        F.unix_micros("observed_at").alias("o"), F.unix_micros("expected_arrival").alias("e"),
    ).first()
    assert row["line_name"] == "12"
    assert row["minutes_to_station"] == 4
    assert row["towards"] == "null"
    assert row["o"] == int(dt.datetime(2024, 7, 1, 11, 0, 0, 123000, tzinfo=dt.timezone.utc).timestamp() * 10**6)
    assert row["e"] == int(dt.datetime(2024, 7, 1, 11, 4, 59, tzinfo=dt.timezone.utc).timestamp() * 10**6)


def test_wire_round_trip_keeps_nulls_and_text(spark):
    payloads = [json.dumps([GOOD, dict(GOOD, towards=None, destinationName="Gare d’Été \"Nord\"\n"), None, {}])]
    clean = clean_payloads(spark, payloads).select("msg_id", "pos", *CLEAN_COLUMNS)
    wire = clean.select("msg_id", "pos", to_wire_json().alias("value"))
    back = wire.select("msg_id", "pos", *from_wire_json(F.col("value")))
    again = back.select("msg_id", "pos", to_wire_json().alias("value")).select(
        "msg_id", "pos", *from_wire_json(F.col("value"))
    )
    assert sorted(back.collect()) == sorted(clean.collect())
    assert sorted(again.collect()) == sorted(clean.collect())
    texts = [r["value"] for r in wire.orderBy("pos").collect()]
    assert texts[2] == "{}"
    assert '"towards"' not in texts[1] and "Gare d’Été" in texts[1]
    assert json.loads(texts[0])["expectedArrival"] == "2024-07-01T11:04:59.000Z"


def ts(hms: str):
    return f"2024-07-01T{hms}Z"


# seq, line, vehicle, station, minutes, expected, observed, expires, towards
STORE_CASES = [
    (1, "8", "A", "S1", 4, "11:03:00", "10:59:00", "11:03:30", "North"),
    (2, "8", "A", "S1", 3, "11:03:10", "10:59:30", "11:03:40", "null"),
    (3, "8", "B", "S1", 5, "11:04:00", "10:59:00", "11:04:30", "North"),
    (4, "8", "B", "S1", 4, "11:04:00", "10:59:30", "11:04:30", "North"),
    (5, "8", "C", "S1", 4, "11:03:00", "10:59:00", "11:03:30", "North"),
    (6, "8", "C", "S1", 7, "11:06:30", "10:59:30", "11:07:00", "North"),
    (7, "8", "D", "S1", 0, "10:59:30", "10:59:00", "11:00:00", "North"),
    (8, "8", "E", "S1", 0, "10:59:00", "10:58:30", "10:59:30", "North"),
    (9, "8", "F", "S2", 2, "11:02:00", "10:59:30", "11:02:30", "North"),
    (10, "8", "F", "S2", 1, "11:01:00", "10:59:30", "11:01:30", "North"),
    (11, "12", "A", "S1", 3, "11:03:00", "10:59:30", "11:03:30", "South"),
    (12, "12", "A", "S1", 2, "11:02:00", "10:59:45", "11:02:30", "South"),
    (13, "N8", "G", "S1", 1, "11:01:00", "10:59:30", "11:01:30", "North"),
]


@pytest.fixture
def incoming(spark):
    rows = [
        (seq, vehicle, line, station, "T1", minutes, ts(exp), ts(obs), towards, ts(ttl))
        for seq, line, vehicle, station, minutes, exp, obs, ttl, towards in STORE_CASES
    ]
    df = spark.createDataFrame(
        rows,
        "arrival bigint, vehicle_id string, line_name string, station_name string, destination_name string, "
        "minutes_to_station int, expected_arrival string, observed_at string, towards string, expires_at string",
    )
    for c in ("expected_arrival", "observed_at", "expires_at"):
        df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def stored_table(incoming):
    first = S.keep_first(incoming, order=["arrival"])
    empty = incoming.sparkSession.createDataFrame([], TABLE_SCHEMA)
    new = S.insert_if_absent(first, empty)
    return new.withColumn("seq", F.col("arrival")).drop("arrival")


def board_seqs(table, as_of):
    roster = table.sparkSession.createDataFrame([("8", 1), ("12", 2), ("N8", None)], "line_name string, board_order int")
    rows = B.filter_observed(B.qualifying(table, roster, as_of), as_of)
    return sorted(r["seq"] for r in B.latest_per_stop(rows).collect())


def test_store_keeps_first_per_key_and_the_line_is_not_in_the_key(incoming):
    table = stored_table(incoming)
    assert sorted(r["seq"] for r in table.collect()) == [1, 2, 3, 5, 6, 7, 8, 9, 10, 12, 13]


def test_purge_is_strict_and_idempotent(incoming):
    table = stored_table(incoming)
    kept = S.retained_after_purge(table, ts("11:00:00"))
    assert 8 not in {r["seq"] for r in kept.collect()}
    assert 7 in {r["seq"] for r in kept.collect()}
    assert sorted(S.retained_after_purge(kept, ts("11:00:00")).collect()) == sorted(kept.collect())
    assert [r["seq"] for r in S.filter_expired(table, ts("11:00:00")).collect()] == [8]


def test_board_filters_before_ranking_and_reappears_after_expiry(incoming):
    table = stored_table(incoming)
    assert board_seqs(table, ts("11:00:00")) == [2, 5, 10, 12]
    assert board_seqs(table, ts("11:01:30")) == [2, 5, 9, 12]


def test_board_display_columns(spark, incoming):
    table = stored_table(incoming)
    roster = spark.createDataFrame([("8", 1), ("12", 2)], "line_name string, board_order int")
    board = B.arrivals_board(table, roster, ts("11:00:00"))
    assert board.columns == ["line_name", "vehicle_id", "station_name", "minutes_to_station",
                             "expected_arrival_local", "towards", "destination_name"]
    rows = {(r["line_name"], r["vehicle_id"]): r for r in board.collect()}
    assert rows[("8", "A")]["towards"] == "-"
    assert rows[("8", "A")]["expected_arrival_local"] == dt.datetime(2024, 7, 1, 12, 3, 10)
    empty = B.arrivals_board(table, roster, ts("23:00:00"))
    assert empty.count() == 0 and empty.columns == board.columns


def test_null_observation_counts_as_latest_and_ties_go_to_higher_seq(spark):
    rows = [
        Row(seq=1, vehicle_id="V", line_name="8", station_name="S", destination_name="T", minutes_to_station=1,
            expected_arrival=dt.datetime(2024, 7, 1, 11, 1), observed_at=dt.datetime(2024, 7, 1, 10, 59),
            towards="x", expires_at=dt.datetime(2024, 7, 1, 11, 30)),
        Row(seq=2, vehicle_id="V", line_name="8", station_name="S", destination_name="T", minutes_to_station=2,
            expected_arrival=dt.datetime(2024, 7, 1, 11, 2), observed_at=None,
            towards="x", expires_at=dt.datetime(2024, 7, 1, 11, 30)),
        Row(seq=3, vehicle_id="W", line_name="8", station_name="S", destination_name="T", minutes_to_station=2,
            expected_arrival=dt.datetime(2024, 7, 1, 11, 2), observed_at=dt.datetime(2024, 7, 1, 10, 59),
            towards="x", expires_at=dt.datetime(2024, 7, 1, 11, 30)),
        Row(seq=4, vehicle_id="W", line_name="8", station_name="S", destination_name="T", minutes_to_station=3,
            expected_arrival=dt.datetime(2024, 7, 1, 11, 3), observed_at=dt.datetime(2024, 7, 1, 10, 59),
            towards="x", expires_at=dt.datetime(2024, 7, 1, 11, 30)),
    ]
    table = spark.createDataFrame(rows, TABLE_SCHEMA)
    picked = sorted(r["seq"] for r in B.latest_per_stop(table).collect())
    ranked = {r["seq"]: r["row_num"] for r in B.rank_predictions(table).collect()}
    assert picked == [2, 4]
    assert ranked == {2: 1, 1: 2, 4: 1, 3: 2}


@pytest.mark.parametrize(
    "utc, local",
    [
        ("2024-03-31T00:59:59Z", dt.datetime(2024, 3, 31, 0, 59, 59)),
        ("2024-03-31T01:00:00Z", dt.datetime(2024, 3, 31, 2, 0, 0)),
        ("2024-10-27T00:59:00Z", dt.datetime(2024, 10, 27, 1, 59, 0)),
        ("2024-10-27T01:00:00Z", dt.datetime(2024, 10, 27, 1, 0, 0)),
        ("2026-10-25T00:59:59.123456Z", dt.datetime(2026, 10, 25, 1, 59, 59, 123456)),
    ],
)
def test_london_time_follows_daylight_saving(spark, utc, local):
    got = spark.range(1).select(local_time(F.lit(utc).cast("timestamp")).alias("t")).first()["t"]
    assert got == local


def test_expiry_compares_instants_not_local_clock(spark):
    # In the repeated hour 00:58 UTC shows as 01:58 and 01:02 UTC as 01:02.
    df = spark.createDataFrame([(1, "2026-10-25T01:02:00Z"), (2, "2026-10-25T00:58:00Z")], "seq bigint, e string")
    df = df.select("seq", F.col("e").cast("timestamp").alias("expires_at"))
    assert [r["seq"] for r in B.filter_live(df, "2026-10-25T00:58:00Z").collect()] == [1]
    assert [r["seq"] for r in S.filter_expired(df, "2026-10-25T01:02:00Z").collect()] == [2]


def test_parse_payload_keeps_empty_arrays_and_nulls_apart(spark):
    from livearrivals.operators.clean import explode_predictions, parse_messages

    payloads = ["[]", "null", '{"vehicleId": "A"}', "[null]", json.dumps([GOOD, 5]), '[{"vehicleId"']
    raw = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "msg_id bigint, value binary")
    parsed = {r["msg_id"]: r["predictions"] for r in parse_messages(raw).collect()}
    assert parsed[0] == []
    assert parsed[1] is None
    assert len(parsed[2]) == 1 and parsed[2][0]["vehicleId"] == "A" and parsed[2][0]["lineName"] is None
    assert parsed[3] == [None]
    assert parsed[4] is None and parsed[5] is None
    exploded = explode_predictions(raw).collect()
    assert sorted((r["msg_id"], r["pos"]) for r in exploded) == [(2, 0), (3, 0)]
    assert [r["prediction"] for r in exploded if r["msg_id"] == 3] == [None]


def test_decode_replaces_invalid_utf8(spark):
    from livearrivals.operators.clean import decode_messages

    # Made-up corrupted bytes: a lone continuation byte inside otherwise valid text.
    raw = spark.createDataFrame([(1, b"[\"caf\xc3\xa9\x80\"]")], "msg_id bigint, value binary")
    assert decode_messages(raw).first()["json_str"] == "[\"café�\"]"


@pytest.mark.parametrize("session_tz", ["America/New_York", "Europe/London", "Asia/Kolkata"])
def test_london_time_does_not_depend_on_the_session_zone(spark, session_tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        instants = spark.sql(
            "SELECT timestamp_micros(1792889999000000) AS a, timestamp_micros(1792890000000000) AS b, "
            "timestamp_micros(1711846800000000) AS c"
        )
        got = instants.select(*[local_time(F.col(c)).alias(c) for c in "abc"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2026-10-25 00:59:59 and 01:00:00 UTC, and 2024-03-31 01:00:00 UTC.
    assert tuple(got) == (dt.datetime(2026, 10, 25, 1, 59, 59), dt.datetime(2026, 10, 25, 1, 0, 0),
                          dt.datetime(2024, 3, 31, 2, 0, 0))


def test_board_display_labels_in_order(spark, incoming):
    table = stored_table(incoming)
    roster = spark.createDataFrame([("8", 1), ("12", 2)], "line_name string, board_order int")
    labelled = B.with_display_labels(B.arrivals_board(table, roster, ts("11:00:00")))
    assert labelled.columns == ["Bus Line", "Bus ID", "Next Stop", "Arriving in", "Expected Arrival Time",
                                "Direction", "Destination"]
    assert labelled.count() == 4
