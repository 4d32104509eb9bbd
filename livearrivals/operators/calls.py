"""Stop calls, and the headways, travel times and accuracy they show, worked out from predictions that are revised until the bus arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from livearrivals.functions.payload import decode_payload
from livearrivals.schema import CLEAN_COLUMNS

GAP = "10 minutes"


def first_copies(predictions: DataFrame, order: Sequence[str]) -> DataFrame:
    """Distinct predictions, each at the place in ``order`` where it first came, so that replays change nothing."""
    fields = [c for c in CLEAN_COLUMNS if c in predictions.columns]
    return predictions.groupBy(*fields).agg(F.min(F.struct(*order)).alias("first")).select(*fields, "first.*")


def call_window(gap: str) -> Column:
    # Arrivals have millisecond precision, so the extra microsecond only lets a gap of exactly ``gap`` pass.
    return F.session_window("expected_arrival", f"{gap} 1 microsecond")


CALL_COLUMNS = ["vehicle_id", "station_name", "called_at", "line_name", "destination_name", "minutes_to_station", "reached", "predictions"]


def stop_calls(predictions: DataFrame, order: Sequence[str], gap: str = GAP) -> DataFrame:
    """One row per call of a vehicle at a stop; see ``followed_calls``."""
    return followed_calls(predictions, order, gap).select(*CALL_COLUMNS)


def followed_calls(predictions: DataFrame, order: Sequence[str], gap: str = GAP) -> DataFrame:
    """One row per call of a vehicle at a stop, with ``observed_at``, when it was last predicted.

    Predictions of one vehicle and stop belong to one call while their expected
    arrivals are at most ``gap`` apart. The prediction observed last (ties: last in
    ``order``, the arrival order of messages) tells when the bus called; the bus was
    followed up to the stop (``reached``) if no whole minute was left then.
    ``predictions`` holds valid clean rows, whose columns are never NULL.
    """
    told = ["expected_arrival", "line_name", "destination_name", "minutes_to_station"]
    grouped = first_copies(predictions, order).groupBy("vehicle_id", "station_name", call_window(gap)).agg(
        F.max(F.struct("observed_at", *order, *told)).alias("last"),
        F.count_distinct("observed_at").alias("predictions"),
    )
    return grouped.select(
        "vehicle_id",
        "station_name",
        F.col("last.expected_arrival").alias("called_at"),
        "last.line_name",
        "last.destination_name",
        "last.minutes_to_station",
        (F.col("last.minutes_to_station") <= 0).alias("reached"),
        "predictions",
        "last.observed_at",
    )


def bus_headways(calls: DataFrame) -> DataFrame:
    """Headways in seconds per line, destination and stop, over the calls that were reached.

    The mean wait is that of riders who come at random moments between the first and
    the last call: long gaps catch more riders, so it is the sum of squared headways
    over twice their sum, and 0 when all buses came at once. A stop with one call has no row.
    """
    stop = ["line_name", "destination_name", "station_name"]
    before = F.lag("called_at").over(Window.partitionBy(*stop).orderBy("called_at"))
    seconds = (F.unix_micros("called_at") - F.unix_micros(before)) / 1_000_000
    headways = calls.where("reached").select(*stop, seconds.alias("headway")).where("headway is not null")
    total = F.sum("headway")
    return headways.groupBy(*stop).agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("headway").alias("mean_headway_seconds"),
        F.max("headway").alias("longest_headway_seconds"),
        F.when(total > 0, F.sum(F.col("headway") * F.col("headway")) / (2 * total)).otherwise(0.0).alias("mean_wait_seconds"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def trips(calls: DataFrame) -> DataFrame:
    """From each reached call of a vehicle to its next one, where line and destination stay the same."""
    ordered = Window.partitionBy("vehicle_id").orderBy("called_at", "station_name")
    following = F.lead(F.struct("line_name", "destination_name", "station_name", "called_at")).over(ordered)
    pairs = calls.where("reached").withColumn("next", following)
    return pairs.where("next.line_name = line_name and next.destination_name = destination_name").select(
        "vehicle_id", "line_name", "destination_name", F.col("station_name").alias("from_station"), F.col("next.station_name").alias("to_station"),
        F.col("called_at").alias("left_at"), F.col("next.called_at").alias("came_at"))


def stop_to_stop_times(calls: DataFrame) -> DataFrame:
    """Number and exact median time, in seconds, of the trips from one stop to the next per line and destination."""
    way = ["line_name", "destination_name", "from_station", "to_station"]
    return trips(calls).groupBy(*way).agg(
        F.count(F.lit(1)).alias("trips"), F.median(seconds_between(F.col("left_at"), F.col("came_at"))).alias("median_seconds"))


def prediction_accuracy(predictions: DataFrame, order: Sequence[str], gap: str = GAP) -> DataFrame:
    """Errors of predictions in seconds, per line and countdown: positive where the bus came later than predicted.

    Scores the distinct predictions of each reached call that were observed before its
    last one, which tells when the bus came. ``predictions`` are those of ``stop_calls``.
    """
    told = ["line_name", "minutes_to_station", "observed_at", "expected_arrival"]
    calls = first_copies(predictions, order).groupBy("vehicle_id", "station_name", call_window(gap)).agg(
        F.max(F.struct("observed_at", *order, "expected_arrival", "minutes_to_station")).alias("last"),
        F.collect_list(F.struct(*told)).alias("told"),
    )
    scored = calls.where("last.minutes_to_station <= 0").select("last", F.explode("told").alias("p")).where("p.observed_at < last.observed_at")
    error = seconds_between(F.col("p.expected_arrival"), F.col("last.expected_arrival"))
    return scored.select("p.line_name", "p.minutes_to_station", error.alias("error")).groupBy("line_name", "minutes_to_station").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("error").alias("mean_error_seconds"), F.avg(F.abs("error")).alias("mean_absolute_error_seconds"))


# Width of the stretches of time in which calls meet the polls of their line.
POLL_STRETCH_SECONDS = 1800


def stretch(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / POLL_STRETCH_SECONDS)


def ghost_buses(calls: DataFrame, polls: DataFrame) -> DataFrame:
    """Calls per line and stop by what became of the bus: it came, vanished (a ghost), or nobody knows.

    ``calls`` are followed calls, ``polls`` those of the feed with line, fetched_at,
    payload and error. A bus that was not followed up to its stop is a ghost if the
    line's last good poll between its last prediction and its call no longer lists it
    for that stop. Without such a poll, or if that one lists it, its fate is unknown:
    a failed poll proves nothing. Polls of a line at one moment count as one.
    """
    parsed = F.from_json(F.concat(F.lit('{"payload":'), decode_payload(F.col("payload")), F.lit("}")), "payload array<variant>")
    lists = polls.where("error is null").select("line", "fetched_at", parsed["payload"].alias("listed")).where("listed is not null")
    # Calls meet the moments of polls, a few dozen for each line and stretch, and take the last that fits.
    moments = lists.groupBy("line", stretch(F.col("fetched_at")).alias("stretch")).agg(F.collect_set("fetched_at").alias("moments"))
    call = ["line_name", "vehicle_id", "station_name", "called_at"]
    open_calls = calls.where("not reached and observed_at < called_at").select(
        *call, "observed_at", F.explode(F.sequence(stretch(F.col("observed_at")), stretch(F.col("called_at")))).alias("stretch"))
    fits = F.filter("moments", lambda m: (m > F.col("observed_at")) & (m < F.col("called_at")))
    met = open_calls.join(moments.withColumnRenamed("line", "line_name"), ["line_name", "stretch"])
    last = met.groupBy(*call).agg(F.max(F.array_max(fits)).alias("fetched_at")).where("fetched_at is not null")
    text = lambda field: F.try_variant_get(F.col("element"), f"$.{field}", "string")
    listed = lists.select(F.col("line").alias("line_name"), "fetched_at", F.explode("listed").alias("element")).select(
        "line_name", "fetched_at", text("vehicleId").alias("vehicle_id"), text("stationName").alias("station_name"))
    ghosts = last.join(listed, ["line_name", "fetched_at", "vehicle_id", "station_name"], "left_anti").select(*call, F.lit(True).alias("ghost"))
    fate = calls.join(ghosts, call, "left")
    came, ghost = F.col("reached"), ~F.col("reached") & F.col("ghost").isNotNull()
    return fate.groupBy("line_name", "station_name").agg(
        F.count_if(came).alias("came"), F.count_if(ghost).alias("ghosts"), F.count_if(~came & ~ghost).alias("unknown"))
