"""Named jobs over a folder of tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<name>.parquet``), pins the session to UTC and returns a
lazy DataFrame. Jobs that write (the stored table, rejects, board snapshots,
stream checkpoints) write under the cluster's shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from livearrivals import session
from livearrivals.functions.text import normalize_towards as towards_for_display, redact_credentials
from livearrivals.functions.times import clock_text, feed_time, local_time, seconds_to_minutes
from livearrivals.functions.wire import read_wire_json, to_wire_json
from livearrivals.operators import board as B
from livearrivals.operators import clean as C
from livearrivals.operators import reports as R
from livearrivals.operators import store as S
from livearrivals.operators import calls, polls
from livearrivals.operators.validate import split_valid, validate_rows
from livearrivals.plans import flows
from livearrivals.schema import CLEAN_COLUMNS, TABLE_COLUMNS
from livearrivals.sources import tables as T
from livearrivals.sources.feed import recorded_polls
from livearrivals.sources.folders import write_once

# The instant a board or purge is computed for when none is given: the
# moment the stored tables describe (00:58 UTC on the night the clocks go back).
DEFAULT_AS_OF = "2026-10-25T00:58:00Z"


def _utc(spark: SparkSession) -> SparkSession:
    return session.use_utc(spark)


def clean_with_topic_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with their message's topic position, publish time and polled line."""
    return C.clean_arrivals(T.feed_messages(_utc(spark), tables_dir))


def _clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_with_topic_position(spark, tables_dir).select("msg_id", "pos", *CLEAN_COLUMNS)


# -- cleaning the raw feed ------------------------------------------------------


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw message's bytes as UTF-8 text."""
    raw = T.feed_messages(_utc(spark), tables_dir).select("msg_id", "value")
    return C.decode_messages(raw)


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw payload parsed into an array of nine-field predictions."""
    raw = T.feed_messages(_utc(spark), tables_dir).select("msg_id", "value")
    return C.parse_messages(raw)


def explode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payload element with its position."""
    raw = T.feed_messages(_utc(spark), tables_dir).select("msg_id", "value")
    return C.explode_predictions(raw)


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element flattened into its nine wire fields."""
    raw = T.feed_messages(_utc(spark), tables_dir).select("msg_id", "value")
    return C.project_fields(raw)


def strip_zulu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three time texts of each element with every Z removed."""
    return C.strip_time_zulu(project_fields(spark, tables_dir)).select(
        "msg_id", "pos", "expected_text", "observed_text", "expires_text"
    )


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three time texts of each element as UTC instants (milliseconds)."""
    stripped = strip_zulu(spark, tables_dir)
    return stripped.select(
        "msg_id",
        "pos",
        feed_time(F.col("expected_text")).alias("expected_arrival"),
        feed_time(F.col("observed_text")).alias("observed_at"),
        feed_time(F.col("expires_text")).alias("expires_at"),
    )


def seconds_to_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element's countdown in seconds and in whole minutes."""
    fields = project_fields(spark, tables_dir)
    return fields.select(
        "msg_id",
        "pos",
        F.col("timeToStation").alias("seconds"),
        seconds_to_minutes(F.col("timeToStation")).alias("minutes"),
    )


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads as typed prediction rows keyed by (msg_id, pos)."""
    return _clean_rows(spark, tables_dir)


def serialize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row as one compact JSON object in wire form."""
    return _clean_rows(spark, tables_dir).select("msg_id", "pos", to_wire_json().alias("value"))


def clean_wire_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written as wire JSON and read back; equal to the input rows."""
    wire = serialize_rows(spark, tables_dir)
    return read_wire_json(wire, F.col("value")).drop("value")


def validate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row marked valid or rejected, with a reason; rejected rows are also written to a folder of their own."""
    rows = _clean_rows(spark, tables_dir)
    write_once(split_valid(rows)[1], session.run_dir(spark, "validate"), "rejects")
    return validate_rows(rows).select("msg_id", "pos", "valid", "reject_reason")


def redact_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed polls with credentials removed from the error text."""
    raw = T.feed_messages(_utc(spark), tables_dir)
    return raw.where(F.col("fetch_error").isNotNull()).select(
        "msg_id", "line_requested", redact_credentials(F.col("fetch_error")).alias("error_text")
    )


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line feeds merged into one, duplicates kept.

    The raw topic is landed in one folder per polled line, and all folders are
    read as one table, however many lines there are.
    """
    spark = _utc(spark)
    return flows.land_by_line(T.feed_messages(spark, tables_dir), session.run_dir(spark, "feeds"))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled line: messages, failed polls, empty payloads, predictions, valid."""
    return R.feed_health(T.feed_messages(_utc(spark), tables_dir))


def line_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and London hour: stored predictions, vehicles, stops and imminent ones."""
    return R.line_activity(T.arrivals_track(_utc(spark), tables_dir))


# -- the clean topic and the store ------------------------------------------------


def stop_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bus called at each stop, from the last of its many predictions."""
    rows = flows.decode_clean_messages(T.clean_messages(_utc(spark), tables_dir))
    return calls.stop_calls(split_valid(rows)[0], flows.CLEAN_TOPIC_ORDER)


def bus_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between successive buses per line, direction and stop, and the wait they cause."""
    return calls.bus_headways(stop_calls(spark, tables_dir))


def stop_to_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and direction, how long buses take from one stop to the next."""
    return calls.stop_to_stop_times(stop_calls(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and countdown, how far predicted arrivals were from the actual ones."""
    rows = flows.decode_clean_messages(T.clean_messages(_utc(spark), tables_dir))
    return calls.prediction_accuracy(split_valid(rows)[0], flows.CLEAN_TOPIC_ORDER)


def ghost_buses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and stop, how many announced buses came, vanished from the feed before, or met an unknown fate."""
    rows = flows.decode_clean_messages(T.clean_messages(_utc(spark), tables_dir))
    followed = calls.followed_calls(split_valid(rows)[0], flows.CLEAN_TOPIC_ORDER)
    return calls.ghost_buses(followed, recorded_polls(T.read_table(spark, tables_dir, "poll_responses")))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the polls of each line began to fail, how many failed, and when the feed came back."""
    return polls.feed_outages(recorded_polls(T.read_table(_utc(spark), tables_dir, "poll_responses")))


def clean_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-topic messages decoded into typed rows (minutes not divided again)."""
    return flows.decode_clean_messages(T.clean_messages(_utc(spark), tables_dir)).select(
        "msg_id", *CLEAN_COLUMNS
    )


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among valid clean rows sharing a key, the first to arrive."""
    clean = clean_with_topic_position(spark, tables_dir)
    valid = validate_rows(clean).where(F.col("valid"))
    first = S.keep_first(valid.select("published_at", "topic_partition", "topic_offset", "pos", "msg_id", *CLEAN_COLUMNS))
    return first.select("msg_id", "pos", *CLEAN_COLUMNS)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming clean messages whose key the stored table does not hold."""
    incoming = clean_stream_scan(spark, tables_dir)
    return S.insert_if_absent(incoming, T.arrivals_track(spark, tables_dir)).select("msg_id", *CLEAN_COLUMNS)


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid incoming rows dropped because their key is stored, with both lines."""
    incoming = validate_rows(clean_stream_scan(spark, tables_dir)).where(F.col("valid"))
    out = S.key_conflicts(incoming, T.arrivals_track(spark, tables_dir))
    return out.select(
        "msg_id", "vehicle_id", "station_name", "expected_arrival", "stored_seq", "stored_line_name",
        "incoming_line_name", "same_line",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: incoming clean rows, rejected, missing a field, too long."""
    return R.reject_summary(clean_stream_scan(spark, tables_dir))


def filter_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that expired strictly before the as-of instant."""
    return S.filter_expired(T.arrivals_track(_utc(spark), tables_dir), DEFAULT_AS_OF).select(*TABLE_COLUMNS)


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new valid clean messages to a copy of the stored table; the rows appended."""
    return flows.append_clean_messages(_utc(spark), tables_dir)


def rebuild_arrivals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table rebuilt from the whole raw history in one batch."""
    return flows.rebuild_table(_utc(spark), tables_dir)


def purge_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after a purge at the as-of instant, rewritten."""
    return flows.purge_table(_utc(spark), tables_dir, DEFAULT_AS_OF)


def feed_to_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow: clean, validate, store, purge, then the board."""
    return flows.feed_to_board(_utc(spark), tables_dir, DEFAULT_AS_OF)


# -- the board -------------------------------------------------------------------


def _track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.arrivals_track(_utc(spark), tables_dir)


def filter_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows on the board's lines."""
    roster = T.line_roster(spark, tables_dir)
    return B.roster_filter(_track(spark, tables_dir), roster).select(*TABLE_COLUMNS)


def filter_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows expiring strictly after the as-of instant."""
    return B.filter_live(_track(spark, tables_dir), DEFAULT_AS_OF).select(*TABLE_COLUMNS)


def filter_imminent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with a countdown under five minutes."""
    return B.filter_imminent(_track(spark, tables_dir)).select(*TABLE_COLUMNS)


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying rows numbered newest first per (line, vehicle, stop)."""
    roster = T.line_roster(spark, tables_dir)
    rows = B.qualifying(_track(spark, tables_dir), roster, DEFAULT_AS_OF)
    return B.rank_predictions(rows).select("seq", "row_num")


def latest_per_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ranked qualifying row per (line, vehicle, stop)."""
    roster = T.line_roster(spark, tables_dir)
    rows = B.qualifying(_track(spark, tables_dir), roster, DEFAULT_AS_OF)
    return B.latest_per_stop(rows).select(*TABLE_COLUMNS)


def sort_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row's place, newest observation first."""
    spark = _utc(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(session.shared_dir(spark))
    return B.sort_by_recency(_track(spark, tables_dir))


def board_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row in the seven display columns, keyed by seq."""
    return B.board_columns(_track(spark, tables_dir), keep=["seq"])


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three stored instants as London wall-clock times."""
    t = _track(spark, tables_dir)
    return t.select(
        "seq",
        local_time(F.col("expected_arrival")).alias("expected_local"),
        local_time(F.col("observed_at")).alias("observed_local"),
        local_time(F.col("expires_at")).alias("expires_local"),
    )


def as_of_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's London local time and its HH:MM:SS text."""
    ticks = T.clock_ticks(_utc(spark), tables_dir)
    local = local_time(F.col("as_of"))
    return ticks.select("tick_id", "as_of", local.alias("as_of_local"), clock_text(local).alias("as_of_text"))


def normalize_towards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's direction with the text null shown as a dash."""
    return _track(spark, tables_dir).select("seq", towards_for_display(F.col("towards")).alias("towards"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table for the line first on the board."""
    roster = T.line_roster(_utc(spark), tables_dir)
    first = roster.where(F.col("board_order") == 1).select("line_name").limit(2).collect()
    line = first[0]["line_name"] if first else None
    return B.filter_line(_track(spark, tables_dir), [line] if line is not None else []).select(*TABLE_COLUMNS)


def board_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles appearing on, updated on and leaving each stop's board between refresh ticks."""
    from livearrivals.plans.ticks import board_changes as changes, boards_at_ticks

    spark = _utc(spark)
    ticks = T.clock_ticks(spark, tables_dir, "board")
    boards = boards_at_ticks(_track(spark, tables_dir), T.line_roster(spark, tables_dir), ticks)
    return changes(boards, ticks)


def arrivals_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board line, the newest live prediction under five minutes per vehicle and stop."""
    roster = T.line_roster(_utc(spark), tables_dir)
    return B.arrivals_board(_track(spark, tables_dir), roster, DEFAULT_AS_OF)
