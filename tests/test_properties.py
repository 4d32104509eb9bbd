"""Properties of the store and the board that hold for any input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from livearrivals import jobs
from livearrivals.operators import board as B
from livearrivals.operators import store as S
from livearrivals.plans.store import store_rows
from livearrivals.sources import tables as T
from livearrivals.sources.arrivals_table import ArrivalsTable
from tests.conftest import data_root

INSTANTS = ["2026-10-24T23:45:00Z", "2026-10-25T00:58:00Z", "2026-10-25T01:30:00Z"]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_storing_a_batch_twice_equals_storing_it_once(spark, tmp_path, data):
    tables = str(data_root() / data)
    table = ArrivalsTable(spark, str(tmp_path / "table"), T.table_path(tables, "arrivals_track"))
    clean = jobs.clean_with_topic_position(spark, tables)
    store_rows(table, clean, 1, str(tmp_path / "rejects"))
    once = Counter(table.read().collect())
    store_rows(table, clean, 2, str(tmp_path / "rejects"))
    assert Counter(table.read().collect()) == once
    store_rows(table, clean, 1, str(tmp_path / "rejects"))
    assert Counter(table.read().collect()) == once
    keys = table.read().groupBy("vehicle_id", "station_name", "expected_arrival").count()
    assert keys.where("count > 1").count() == 0


@pytest.mark.parametrize("as_of", INSTANTS)
def test_a_purge_never_changes_the_board_at_the_same_instant(spark, as_of):
    tables = str(data_root() / "odd")
    track, roster = T.arrivals_track(spark, tables), T.line_roster(spark, tables)
    before = B.arrivals_board(track, roster, as_of)
    after = B.arrivals_board(S.retained_after_purge(track, as_of), roster, as_of)
    assert Counter(before.collect()) == Counter(after.collect())


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    tables = str(data_root() / "odd")
    track, roster = T.arrivals_track(spark, tables), T.line_roster(spark, tables)
    reshuffled = track.repartition(parts, F.rand(seed=parts))
    assert Counter(B.arrivals_board(reshuffled, roster, INSTANTS[1]).collect()) == Counter(
        B.arrivals_board(track, roster, INSTANTS[1]).collect()
    )
    ranked = B.rank_predictions(B.qualifying(reshuffled, roster, INSTANTS[1])).select("seq", "row_num")
    assert Counter(ranked.collect()) == Counter(jobs.rank_predictions(spark, tables).collect())
    clean = jobs.clean_with_topic_position(spark, tables).repartition(parts, F.rand(seed=parts))
    assert Counter(S.keep_first(clean).collect()) == Counter(S.keep_first(jobs.clean_with_topic_position(spark, tables)).collect())


def test_board_without_an_instant_uses_the_query_time(spark):
    tables = str(data_root() / "odd")
    board = B.arrivals_board(T.arrivals_track(spark, tables), T.line_roster(spark, tables))
    assert "current_timestamp()" in board._jdf.queryExecution().analyzed().toString()
