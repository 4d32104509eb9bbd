"""Physical plans: pushed filters, pruned columns, no Python in the hot path."""

import re

from livearrivals import jobs
from livearrivals.operators import board as B
from livearrivals.sources import tables as T
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def test_board_pushes_filters_into_the_scan_and_shuffles_once(spark):
    tables = str(data_root() / "sf0.01")
    board = jobs.arrivals_board(spark, tables)
    text = formatted(board)
    assert "PushedFilters: [IsNotNull(expires_at), IsNotNull(minutes_to_station), In(line_name" in text or (
        "In(line_name" in text and "GreaterThan(expires_at" in text and "LessThan(minutes_to_station,5)" in text
    )
    assert exchanges(text) == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_board_reads_only_needed_columns(spark):
    tables = str(data_root() / "sf0.01")
    roster = T.line_roster(spark, tables)
    board = B.arrivals_board(T.arrivals_track(spark, tables), roster, "2026-10-25T00:58:00Z")
    text = formatted(board)
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<seq")]
    assert scan and "expires_at" in scan[0]


def test_cleaning_has_no_python_and_no_shuffle_beyond_spreading(spark):
    tables = str(data_root() / "sf0.01")
    text = formatted(jobs.clean_arrivals(spark, tables))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert exchanges(text) <= 1
    assert "RoundRobinPartitioning" in text or exchanges(text) == 0


def test_keep_first_combines_before_the_shuffle(spark):
    tables = str(data_root() / "sf0.01")
    text = formatted(jobs.dedup_keep_first(spark, tables))
    assert "partial_min" in text


def test_table_scan_filter_reaches_parquet(spark):
    tables = str(data_root() / "sf0.01")
    text = formatted(jobs.table_scan(spark, tables))
    assert "PushedFilters: [IsNotNull(line_name), EqualTo(line_name" in text or "In(line_name" in text


BATCH_JOBS = [
    "arrivals_board", "filter_line", "filter_live", "filter_imminent", "filter_expired", "rank_predictions",
    "latest_per_stop", "board_columns", "to_local_time", "as_of_clock", "normalize_towards", "table_scan",
    "decode_payload", "parse_payload", "explode_predictions", "project_fields", "strip_zulu", "parse_timestamps",
    "seconds_to_minutes_job", "clean_arrivals", "serialize_rows", "clean_wire_roundtrip", "validate_rows_job",
    "redact_fetch_errors", "feed_health", "clean_stream_scan", "dedup_keep_first", "insert_if_absent",
    "key_conflicts", "reject_summary", "board_changes", "line_activity",
]


def test_no_job_plans_a_cross_join_or_python_rows(spark):
    tables = str(data_root() / "sf0.001")
    for name in BATCH_JOBS:
        text = formatted(getattr(jobs, name)(spark, tables))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in text, (name, banned)
