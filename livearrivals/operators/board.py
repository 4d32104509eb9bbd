"""The arrivals board: per line, the newest live imminent prediction per stop.

Board rules:

- the line, live and imminent filters run before the ranking, so an older
  qualifying prediction stays shown when a newer one fails a filter;
- expiry is strict (a row expiring exactly at ``as_of`` is not shown) and is
  compared as instants, not as London wall-clock values;
- within (line, vehicle, stop) the latest ``observed_at`` wins, NULL counting
  as latest, ties broken by the highest ``seq``;
- only the exact text ``null`` in ``towards`` becomes ``-``.

All lines are served by one scan, one filter and one shuffle on
(line_name, vehicle_id, station_name).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from livearrivals.functions.text import normalize_towards
from livearrivals.functions.times import as_of_literal, local_time
from livearrivals.schema import BOARD_COLUMNS, BOARD_LABELS, DEFAULT_HORIZON_MINUTES, DISPLAY_TZ

BOARD_GROUP = ["line_name", "vehicle_id", "station_name"]

# Most lines a board request may name as a literal list. The list becomes an
# IN filter pushed into the Parquet scan; a longer roster is joined instead.
MAX_LITERAL_LINES = 5000


def board_lines(roster: DataFrame, limit: int = MAX_LITERAL_LINES) -> list[str] | None:
    """Lines with a board position, or None when there are more than ``limit``.

    The roster is a small dimension table; the size is checked before any
    line name reaches the driver.
    """
    shown = roster.where(F.col("board_order").isNotNull() & F.col("line_name").isNotNull())
    rows = shown.select("line_name").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["line_name"] for r in rows)


def filter_line(table: DataFrame, lines: Iterable[str] | DataFrame) -> DataFrame:
    """Rows whose line equals one of ``lines`` exactly; NULL never matches.

    ``lines`` is a list (pushed into the scan as an IN filter) or a one-column
    DataFrame of line names (a semi join, for rosters too long to inline).
    """
    if isinstance(lines, DataFrame):
        names = lines.select(F.col(lines.columns[0]).alias("line_name")).where(
            F.col("line_name").isNotNull()
        ).distinct()
        return table.join(names, "line_name", "left_semi")
    return table.where(F.col("line_name").isin(list(lines)))


def roster_filter(table: DataFrame, roster: DataFrame, lines: Sequence[str] | None = None) -> DataFrame:
    """Apply ``lines`` or, by default, the roster's board lines."""
    if lines is not None:
        return filter_line(table, lines)
    names = board_lines(roster)
    if names is None:
        names_df = roster.where(F.col("board_order").isNotNull()).select("line_name")
        return filter_line(table, names_df)
    return filter_line(table, names)


def filter_live(table: DataFrame, as_of=None) -> DataFrame:
    """Rows expiring strictly after ``as_of``; NULL expiry is left out."""
    return table.where(F.col("expires_at") > as_of_literal(as_of))


def filter_imminent(table: DataFrame, horizon: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Rows whose frozen countdown is below ``horizon`` minutes (no lower bound)."""
    return table.where(F.col("minutes_to_station") < F.lit(horizon))


def filter_observed(table: DataFrame, as_of=None) -> DataFrame:
    """Rows already observed at ``as_of``; a NULL observation time passes."""
    return table.where(F.col("observed_at").isNull() | (F.col("observed_at") <= as_of_literal(as_of)))


def qualifying(table: DataFrame, roster: DataFrame, as_of=None, lines=None, horizon: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Rows passing the line, live and imminent filters."""
    return filter_imminent(filter_live(roster_filter(table, roster, lines), as_of), horizon)


def recency_order() -> list[Column]:
    """Newest observation first, NULL first, then the highest seq."""
    return [F.col("observed_at").desc_nulls_first(), F.col("seq").desc()]


def rank_predictions(rows: DataFrame) -> DataFrame:
    """Add ``row_num``: 1, 2, ... per (line, vehicle, stop), newest first.

    Numbered without a window partition per group (see
    ``number_within_groups``), so one busy vehicle and stop cannot pile up
    in a single task.
    """
    return number_within_groups(rows, BOARD_GROUP, recency_order(), "row_num")


def number_within_groups(rows: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group in ``order`` (a total order).

    A range sort on (group, order) spreads even a group holding a large share
    of the rows over many partitions; ``monotonically_increasing_id`` tags each
    row with its partition and its place in it, and the ids are fixed by a
    checkpoint. Per (partition, group) the rows are counted; a window over
    those counts (one row per partition a group spans) gives the rows of the
    group in earlier partitions. The count of earlier rows plus the place
    inside the partition is the number.
    """
    from livearrivals.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id()).select(
        *rows.columns,
        F.shiftright(F.col("_id"), 33).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
    ).checkpoint(eager=True)
    keys = [f"_g{i}" for i in range(len(group))]
    spans = tagged.groupBy(F.col("_part").alias("_p"), *[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = F.col("_part") == F.col("_p")
    for g, k in zip(group, keys):
        cond = cond & F.col(g).eqNullSafe(F.col(k))
    joined = tagged.join(spans, cond, "inner")
    number = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select(*rows.columns, number.alias(out))


def latest_per_stop(rows: DataFrame) -> DataFrame:
    """The top-ranked row per (line, vehicle, stop), all columns kept.

    ``max(struct(observed_at IS NULL, observed_at, seq, ...))`` per group picks
    the same row as ``row_number() = 1`` under ``recency_order`` but runs as a
    partial aggregate, so a busy stop is reduced before the shuffle.
    """
    rest = [c for c in rows.columns if c not in BOARD_GROUP and c not in ("observed_at", "seq")]
    best = F.max(
        F.struct(
            F.col("observed_at").isNull().alias("_null_first"),
            F.col("observed_at"),
            F.col("seq"),
            *[F.col(c) for c in rest],
        )
    ).alias("_best")
    picked = rows.groupBy(*BOARD_GROUP).agg(best)
    return picked.select(
        *BOARD_GROUP, *[F.col("_best").getField(c).alias(c) for c in ("observed_at", "seq", *rest)]
    ).select(*rows.columns)


def board_columns(rows: DataFrame, tz: str = DISPLAY_TZ, keep: Sequence[str] = ()) -> DataFrame:
    """The seven display columns (after any ``keep`` columns), in display order."""
    return rows.select(
        *keep,
        "line_name",
        "vehicle_id",
        "station_name",
        "minutes_to_station",
        local_time(F.col("expected_arrival"), tz).alias("expected_arrival_local"),
        normalize_towards(F.col("towards")).alias("towards"),
        "destination_name",
    )


def with_display_labels(board: DataFrame) -> DataFrame:
    """Rename board columns to their display labels."""
    return board.select(*[F.col(c).alias(BOARD_LABELS[c]) for c in BOARD_COLUMNS])


def arrivals_board(
    table: DataFrame,
    roster: DataFrame,
    as_of=None,
    lines: Sequence[str] | None = None,
    horizon: int = DEFAULT_HORIZON_MINUTES,
    tz: str = DISPLAY_TZ,
) -> DataFrame:
    """The board at ``as_of`` (default: now): one row per (line, vehicle, stop).

    Rows not yet observed at ``as_of`` are ignored, so a board can be
    recomputed for any past instant from the same table.
    """
    rows = filter_observed(qualifying(table, roster, as_of, lines, horizon), as_of)
    needed = rows.select(
        "seq", *BOARD_GROUP, "minutes_to_station", "expected_arrival", "observed_at", "towards", "destination_name"
    )
    return board_columns(latest_per_stop(needed), tz)


def sort_by_recency(table: DataFrame) -> DataFrame:
    """``seq`` and its 1-based ``position`` with newest observations first.

    A global row number without a single-partition window: range-sort the
    narrow (observed_at, seq) projection, tag rows with
    ``monotonically_increasing_id`` (partition index in the high bits, row in
    partition in the low bits), checkpoint, then add the row counts of all
    earlier partitions, a table with one row per partition that is broadcast.
    Returned in position order.
    """
    narrow = table.select("seq", "observed_at")
    tagged = narrow.orderBy(*recency_order()).select(
        "seq", F.monotonically_increasing_id().alias("_id")
    )
    tagged = tagged.select(
        "seq",
        F.shiftright(F.col("_id"), 33).alias("_part"),
        (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("_row"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").select(
        "seq", (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_row") + F.lit(1)).alias("position")
    )
    return ranked.orderBy("position")
