"""Work at many clock ticks in one Spark job instead of one job per tick.

A board refresh every 15 s and a purge every 300 s are, replayed over a
history, interval questions: a stored row is on the board at tick ``t`` when
it is visible then and ``t`` falls before its expiry. Both sides are turned
into time buckets, equi-joined on the bucket, and filtered exactly, so the
work grows with (rows x ticks a row is live for), never with rows x ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from livearrivals import session
from livearrivals.operators.board import BOARD_GROUP, board_columns, filter_imminent, roster_filter
from livearrivals.operators.store import keep_first
from livearrivals.schema import ARRIVAL_ORDER, CLEAN_COLUMNS, DEFAULT_HORIZON_MINUTES, DISPLAY_TZ, KEY

# Bucket width for joining rows to board ticks; a row's live span covers
# (span / width + 1) buckets.
BOARD_BUCKET_SECONDS = 60
# Bucket width for finding the purge interval an instant falls in.
PURGE_BUCKET_SECONDS = 300
# Largest tick table sent whole to every task; above it the join shuffles.
MAX_BROADCAST_TICKS = 1_000_000
# Free-epoch value of a row no purge can delete (NULL expiry).
NEVER = 2**31 - 1


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _maybe_broadcast(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= MAX_BROADCAST_TICKS else df


def _bounds(ticks: DataFrame) -> tuple[int, Column, Column]:
    """Count, first and last tick instant (as literal Columns; micros in between)."""
    row = ticks.agg(
        F.count("as_of").alias("n"),
        F.unix_micros(F.min("as_of")).alias("lo"),
        F.unix_micros(F.max("as_of")).alias("hi"),
    ).first()
    n = int(row["n"])
    lo = row["lo"] if n else 0
    hi = row["hi"] if n else 0
    return n, F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))


def boards_at_ticks(
    rows: DataFrame,
    roster: DataFrame,
    ticks: DataFrame,
    lines: Sequence[str] | None = None,
    horizon: int = DEFAULT_HORIZON_MINUTES,
    tz: str = DISPLAY_TZ,
    inserted_at: str | None = None,
) -> DataFrame:
    """The arrivals board at every tick: ``tick_id`` plus the seven columns.

    ``rows`` are table rows; a row counts at tick ``t`` when it is observed at
    or before ``t`` (NULL passes), inserted strictly before ``t`` (when
    ``inserted_at`` names such a column; NULL means stored before any tick),
    and expires strictly after ``t``.
    Ticks without rows contribute none.
    """
    n, lo, hi = _bounds(ticks)
    keep = ["seq", *BOARD_GROUP, "minutes_to_station", "expected_arrival", "observed_at", "towards",
            "destination_name", "expires_at"] + ([inserted_at] if inserted_at else [])
    q = filter_imminent(roster_filter(rows, roster, lines), horizon).select(*keep)
    if n == 0:
        q = q.where(F.lit(False))
    starts = [lo, F.col("observed_at")] + ([F.col(inserted_at)] if inserted_at else [])
    start = F.greatest(*starts)
    end = F.least(F.col("expires_at"), hi)
    spans = q.where(F.col("expires_at").isNotNull() & (start <= end)).withColumn(
        "_b", F.explode(F.sequence(_bucket(start, BOARD_BUCKET_SECONDS), _bucket(end, BOARD_BUCKET_SECONDS)))
    )
    tb = ticks.select("tick_id", F.col("as_of").alias("_t"), _bucket(F.col("as_of"), BOARD_BUCKET_SECONDS).alias("_b"))
    cond = (F.col("_t") < F.col("expires_at")) & (F.col("observed_at").isNull() | (F.col("observed_at") <= F.col("_t")))
    if inserted_at:
        cond = cond & (F.col(inserted_at).isNull() | (F.col(inserted_at) < F.col("_t")))
    live = spans.join(_maybe_broadcast(tb, n), "_b").where(cond)
    group = ["tick_id", *BOARD_GROUP]
    payload = ["minutes_to_station", "expected_arrival", "towards", "destination_name"]
    best = F.max(
        F.struct(F.col("observed_at").isNull().alias("_n"), "observed_at", "seq", *payload)
    ).alias("_best")
    picked = live.groupBy(*group).agg(best).select(*group, *[F.col("_best").getField(c).alias(c) for c in payload])
    return board_columns(picked, tz, keep=["tick_id"])


def number_ticks(ticks: DataFrame, *order: str) -> DataFrame:
    """``ticks`` with ``_i``, their place from 1 on by ``as_of`` and then ``order``.

    Each day's ticks are numbered by themselves; the number of ticks on earlier
    days, one row per day, is added to them.
    """
    dated = ticks.where(F.col("as_of").isNotNull()).withColumn("_day", _bucket(F.col("as_of"), 86_400))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("_day").agg(F.count(F.lit(1)).alias("_n")).select(
        "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("_day").orderBy("as_of", *order))
    numbered = dated.withColumn("_inside", inside).join(days, "_day")
    return numbered.select(*ticks.columns, (F.col("_before") + F.col("_inside")).cast("int").alias("_i"))


class TickIndex:
    """Sorted distinct tick instants, for as-of lookups against them.

    The gaps between consecutive instants become a table spread over time
    buckets. It is checkpointed once, and broadcast to every lookup when its
    number of rows allows.
    """

    def __init__(self, ticks: DataFrame):
        session.ensure_checkpoint_dir(ticks.sparkSession)
        instants = number_ticks(ticks.select("as_of").distinct()).checkpoint()
        self.n, self.first, self.last = _bounds(instants)
        following = instants.select(F.col("as_of").alias("_gap_hi"), (F.col("_i") - 1).alias("_gap_i"))
        gaps = instants.select(F.col("as_of").alias("_gap_lo"), F.col("_i").alias("_gap_i")).join(following, "_gap_i")
        buckets = F.sequence(_bucket(F.col("_gap_lo"), PURGE_BUCKET_SECONDS), _bucket(F.col("_gap_hi"), PURGE_BUCKET_SECONDS))
        self.gaps = gaps.select("_gap_lo", "_gap_hi", "_gap_i", F.explode(buckets).alias("_gb")).checkpoint()
        self.gap_rows = self.gaps.count()

    def count_at_or_before(self, df: DataFrame, value: str, out: str) -> DataFrame:
        """Add ``out``: how many instants are at or before ``value`` (NULL stays NULL)."""
        v = F.col(value)
        if self.n == 0:
            return df.withColumn(out, F.when(v.isNotNull(), F.lit(0)).cast("int"))
        lo, hi = self.first, self.last
        inside = v.isNotNull() & (v >= lo) & (v < hi)
        tagged = df.withColumn("_vb", F.when(inside, _bucket(v, PURGE_BUCKET_SECONDS)))
        joined = tagged.join(
            _maybe_broadcast(self.gaps, self.gap_rows),
            (F.col("_vb") == F.col("_gb")) & (v >= F.col("_gap_lo")) & (v < F.col("_gap_hi")),
            "left",
        )
        result = (
            F.when(v.isNull(), F.lit(None))
            .when(v < lo, F.lit(0))
            .when(v >= hi, F.lit(self.n))
            .otherwise(F.col("_gap_i"))
            .cast("int")
        )
        return joined.withColumn(out, result).drop("_vb", "_gb", "_gap_lo", "_gap_hi", "_gap_i")


def ticks_at_or_before(df: DataFrame, value: str, out: str, ticks: DataFrame | TickIndex) -> DataFrame:
    """Add ``out``: how many distinct tick instants are at or before ``value``.

    NULL values give NULL. An as-of lookup written as a bucketed range join:
    each gap between consecutive ticks is spread over the buckets it covers
    and joined to the value's bucket, then matched exactly.
    """
    index = ticks if isinstance(ticks, TickIndex) else TickIndex(ticks)
    return index.count_at_or_before(df, value, out)


def replay_inserts(
    candidates: DataFrame,
    purge_ticks: DataFrame,
    initial: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> tuple[DataFrame, DataFrame, int]:
    """Replay insert-if-absent with purges, without a loop over ticks or rows.

    Purge ticks cut time into epochs; a message published at ``p`` is handled
    after every purge at or before ``p``. Within one epoch nothing is deleted,
    so at most one row per key can be inserted there: the first candidate of
    that epoch. A row inserted in epoch ``j`` with expiry ``e`` is purged at
    the first tick after both, freeing its key from epoch
    ``max(j, ticks <= e) + 1``. Per key the candidates (one per epoch, so at
    most the number of epochs) are folded in epoch order by a JVM-side
    ``aggregate``: a candidate is inserted when its epoch is at or past the
    key's free epoch.

    Returns (inserted rows with ``_epoch`` and ``_free``, initial rows with
    ``_free``, number of purge instants). A row with ``_free`` above that
    number is still in the table after the last purge.
    """
    index = TickIndex(purge_ticks)
    n = index.n
    cols = [*order, *CLEAN_COLUMNS]
    cand = ticks_at_or_before(candidates.select(*cols), "published_at", "_epoch", index)
    cand = keep_first(cand, order, key=[*KEY, "_epoch"])
    cand = ticks_at_or_before(cand, "expires_at", "_c", index)
    cand = cand.withColumn(
        "_free",
        F.when(F.col("expires_at").isNull(), F.lit(NEVER))
        .otherwise(F.greatest(F.col("_epoch") + 1, F.col("_c") + 1))
        .cast("int"),
    ).drop("_c")
    rest = [c for c in cand.columns if c not in KEY and c not in ("_epoch", "_free")]
    grouped = cand.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("_epoch", "_free", *rest))).alias("_cands")
    )
    if initial is not None:
        init = ticks_at_or_before(initial, "expires_at", "_c", index).withColumn(
            "_free",
            F.when(F.col("expires_at").isNull(), F.lit(NEVER)).otherwise(F.col("_c") + 1).cast("int"),
        ).drop("_c")
        grouped = grouped.join(init.select(*KEY, F.col("_free").alias("_init_free")), list(KEY), "left")
    else:
        init = None
        grouped = grouped.withColumn("_init_free", F.lit(0))
    start = F.struct(
        F.coalesce(F.col("_init_free"), F.lit(0)).cast("int").alias("free"),
        F.filter(F.col("_cands"), lambda x: F.lit(False)).alias("rows"),
    )

    def step(acc: Column, x: Column) -> Column:
        take = x.getField("_epoch") >= acc.getField("free")
        taken = F.struct(x.getField("_free").alias("free"), F.array_append(acc.getField("rows"), x).alias("rows"))
        return F.when(take, taken).otherwise(acc)

    picked = grouped.select(*KEY, F.aggregate("_cands", start, step).getField("rows").alias("_rows"))
    inserted = picked.select(*KEY, F.inline("_rows"))
    return inserted, init, n


def board_changes(boards: DataFrame, ticks: DataFrame) -> DataFrame:
    """What changed on the board from one refresh tick to the next.

    ``boards`` holds ``tick_id`` and the seven board columns for every tick
    (ticks with an empty board have no rows); ``ticks`` the refresh ticks.
    For each (line, vehicle, stop): ``appeared`` at a tick where it is shown
    but was not at the previous tick, ``updated`` where it stays but its
    countdown, expected time, direction or destination changed, and ``left``
    at the first tick it is no longer shown. Each group's run of ticks is
    ordered in its own window partition (at most one row per tick), and all
    three kinds of change come out of one pass over it.
    """
    indexed = number_ticks(ticks.select("tick_id", "as_of"), "tick_id")
    n = _bounds(ticks)[0]
    on_board = boards.join(_maybe_broadcast(indexed.select("tick_id", "_i"), n), "tick_id")
    w = Window.partitionBy(*BOARD_GROUP).orderBy("_i")
    shown = ["minutes_to_station", "expected_arrival_local", "towards", "destination_name"]
    marked = on_board.select(
        *BOARD_GROUP,
        *shown,
        "_i",
        F.lag("_i").over(w).alias("_prev_i"),
        F.lead("_i").over(w).alias("_next_i"),
        F.greatest(*[~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in shown]).alias("_differs"),
    )
    prev_i, next_i, i = F.col("_prev_i"), F.col("_next_i"), F.col("_i")
    differs = F.col("_differs")

    def event(cond, at, kind):
        return F.when(cond, F.struct(at.alias("_at"), F.lit(kind).alias("change")))

    events = F.array(
        event(prev_i.isNull() | (prev_i < i - 1), i, "appeared"),
        event((prev_i == i - 1) & differs, i, "updated"),
        event((next_i.isNull() | (next_i > i + 1)) & (i < F.lit(n)), i + 1, "left"),
    )
    changed = marked.select(
        *BOARD_GROUP, *shown, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("_e")
    ).select(*BOARD_GROUP, *shown, F.col("_e._at").alias("_i"), F.col("_e.change").alias("change"))
    return changed.join(_maybe_broadcast(indexed, n), "_i").select(
        "tick_id", "as_of", *BOARD_GROUP, "change", *shown
    )
