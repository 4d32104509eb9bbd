"""Each job equals the SQL that states its result, run by DuckDB over the same tables."""

from collections import Counter

import pytest

from livearrivals import jobs, plans, stream_jobs
from tests.conftest import data_root
from tests.compare import diff, duck, spark_rows, sql_rows, sql_text

# Job and the SQL file, beside the operators, that states its result.
CASES = {
    "arrivals_board": jobs.arrivals_board,
    "filter_line": jobs.filter_line,
    "filter_live": jobs.filter_live,
    "filter_imminent": jobs.filter_imminent,
    "filter_expired": jobs.filter_expired,
    "purge_expired": jobs.purge_expired,
    "rank_predictions": jobs.rank_predictions,
    "latest_per_stop": jobs.latest_per_stop,
    "board_columns": jobs.board_columns,
    "to_local_time": jobs.to_local_time,
    "as_of_clock": jobs.as_of_clock,
    "normalize_towards": jobs.normalize_towards,
    "sort_by_recency": jobs.sort_by_recency,
    "table_scan": jobs.table_scan,
    "redact_fetch_errors": jobs.redact_fetch_errors,
    "union_feeds": jobs.union_feeds,
    "decode_payload": jobs.decode_payload,
    "project_fields": jobs.project_fields,
    "strip_zulu": jobs.strip_zulu,
    "parse_timestamps": jobs.parse_timestamps,
    "seconds_to_minutes": jobs.seconds_to_minutes_job,
    "clean_arrivals": jobs.clean_arrivals,
    "clean_wire_roundtrip": jobs.clean_wire_roundtrip,
    "dedup_keep_first": jobs.dedup_keep_first,
    "feed_health": jobs.feed_health,
    "clean_stream_scan": jobs.clean_stream_scan,
    "insert_if_absent": jobs.insert_if_absent,
    "key_conflicts": jobs.key_conflicts,
    "reject_summary": jobs.reject_summary,
    "line_activity": jobs.line_activity,
    "feed_outages": jobs.feed_outages,
}

# Streaming jobs and the SQL file, beside the streaming code, stating their result.
STREAM_CASES = {
    "stream_clean": stream_jobs.stream_clean,
    "raw_stream_scan": stream_jobs.raw_stream_scan,
    "raw_sink": stream_jobs.raw_sink,
    "raw_topic_headers": stream_jobs.raw_topic_headers,
    "stream_dedup": stream_jobs.stream_dedup,
    "stream_expiry": stream_jobs.stream_expiry,
    "stream_board": stream_jobs.stream_board,
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_board_changes_equal_sql(spark, data):
    tables = str(data_root() / data)
    df = jobs.board_changes(spark, tables)
    cols, expected = sql_rows(duck(tables), sql_text(plans.__file__, "board_changes"))
    assert df.columns == cols
    got = spark_rows(df)
    assert expected
    assert Counter(got) == Counter(expected), diff(got, expected)
