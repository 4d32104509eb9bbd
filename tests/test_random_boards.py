"""Randomised tables: the board and keep-first against the row-at-a-time model.

All rows are made up by the generator.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from livearrivals.operators import board as B
from livearrivals.operators import store as S
from livearrivals.schema import TABLE_SCHEMA
from tests.brute_force import board as model_board

BASE = dt.datetime(2026, 10, 25, 0, 30, tzinfo=dt.timezone.utc)
AS_OF = BASE + dt.timedelta(minutes=30)


def micros(t):
    return None if t is None else int(t.timestamp() * 10**6)


offsets = st.integers(min_value=0, max_value=60 * 60)
maybe_offset = st.one_of(st.none(), offsets)
row = st.tuples(
    st.sampled_from(["V1", "V2", "V3"]),
    st.sampled_from(["8", "12", "N8", None]),
    st.sampled_from(["S1", "S2", "Marrowgate Interchange"]),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=8)),
    offsets,
    maybe_offset,
    maybe_offset,
    st.sampled_from(["null", "-", "", None, "North", "NULL"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_board_matches_model(spark, rows):
    def at(seconds):
        return None if seconds is None else BASE + dt.timedelta(seconds=seconds)

    table_rows = []
    for seq, (vehicle, line, station, minutes, exp, obs, ttl, towards) in enumerate(rows, start=1):
        table_rows.append((seq, vehicle, line, station, "T", minutes, at(exp), at(obs), towards, at(ttl)))
    table = spark.createDataFrame(table_rows, TABLE_SCHEMA)
    roster = spark.createDataFrame([("8", 1), ("12", 2), ("N8", None)], "line_name string, board_order int")
    got = Counter(
        (r["line_name"], r["vehicle_id"], r["station_name"], r["minutes_to_station"],
         r["expected_arrival_local"].isoformat(), r["towards"], r["destination_name"])
        for r in B.arrivals_board(table, roster, AS_OF).collect()
    )
    model_rows = {
        i: {"seq": r[0], "vehicle_id": r[1], "line_name": r[2], "station_name": r[3], "destination_name": r[4],
            "minutes_to_station": r[5], "expected_arrival": micros(r[6]), "observed_at": micros(r[7]),
            "towards": r[8], "expires_at": micros(r[9])}
        for i, r in enumerate(table_rows)
    }
    assert got == Counter(model_board(model_rows, micros(AS_OF), {"8", "12"}))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["V1", "V2"]), st.sampled_from(["S1", "S2"]),
                          st.integers(min_value=0, max_value=3), st.integers(min_value=0, max_value=5)),
                min_size=1, max_size=40))
def test_keep_first_matches_model(spark, rows):
    data = [(v, s, BASE + dt.timedelta(minutes=e), p, i) for i, (v, s, e, p) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "vehicle_id string, station_name string, expected_arrival timestamp, published int, idx int"
    )
    first = S.keep_first(df, order=["published", "idx"]).select(
        "vehicle_id", "station_name", F.unix_micros("expected_arrival").alias("e"), "idx"
    )
    got = {(r["vehicle_id"], r["station_name"], r["e"]): r["idx"] for r in first.collect()}
    expected = {}
    for v, s, e, p, i in sorted(data, key=lambda x: (x[3], x[4])):
        expected.setdefault((v, s, micros(e)), i)
    assert got == expected
