"""Delays against the timetable: predicted arrivals, turnarounds and slack between stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.parse import MICROS_PER_HOUR, MICROS_PER_SECOND, coordinate, instant, integer_text, seconds_between, utc_date
from fleetpulse.operators import spikes as sp
from fleetpulse.operators.quantiles import exact_quantile, exact_quantile_by_rank
from fleetpulse.plans.fleets import tagged_union
from fleetpulse.workspace import shared_root

POSITION, TRIP = "properties.last_position", "properties.trip"
RUN = ("fleet", "trip_id", "start")


def next_arrivals(events: DataFrame, keys: tuple[str, ...], slot: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``arrival``: the earliest ``sent`` of a row that ``arrives``, later than the row's own, with the same ``keys``.

    ``events`` has ``sent`` (microseconds) and ``arrives``. Time is cut into
    slots of ``slot`` microseconds. Each slot is searched by itself; the first
    arrival after it is found from one row per slot and joins it as one more
    event. However long a group lasts, a task holds no more than a slot of it.
    Only rows that do not arrive themselves are returned.
    """
    slotted = events.withColumn("slot", F.floor(F.col("sent") / slot))
    arrived = F.when(F.col("arrives"), F.col("sent"))
    firsts = slotted.groupBy(*keys, "slot").agg(F.min(arrived).alias("first"))
    after = Window.partitionBy(*keys).orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select(*keys, "slot", F.min("first").over(after).alias("sent"), F.lit(True).alias("arrives"))
    # Sorted from the latest, so that the frame only ever grows.
    later = Window.partitionBy(*keys, "slot").orderBy(-F.col("sent")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        slotted.unionByName(following.where("sent IS NOT NULL"), allowMissingColumns=True)
        .withColumn("arrival", F.min(arrived).over(later)).where(~F.col("arrives")).drop("slot", "arrives")
    )


def next_stop_arrival_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far off the arrival at the next stop is that a message's delay predicts, by fleet and minutes ahead.

    A message expects its vehicle at the next stop's scheduled time plus its
    delay. The vehicle arrives with its run's first later message that has
    this stop behind it. Equal messages are counted before runs are searched.
    """
    last_stop, next_stop = F.col(f"{POSITION}.last_stop.id"), F.col(f"{POSITION}.next_stop.id")
    rows = tagged_union(
        spark, tables_dir,
        F.col(f"{TRIP}.gtfs.trip_id").alias("trip_id"), F.col(f"{TRIP}.start_timestamp").alias("start"),
        F.unix_micros(instant(F.col(f"{POSITION}.origin_timestamp"))).alias("sent"),
        last_stop.alias("last_stop"), next_stop.alias("next_stop"),
        (F.unix_micros(instant(F.col(f"{POSITION}.next_stop.arrival_time")))
         + F.col(f"{POSITION}.delay.actual").cast("long") * MICROS_PER_SECOND).alias("expected"),
    ).where("trip_id IS NOT NULL AND sent IS NOT NULL")
    awaits = F.col("expected").isNotNull() & F.col("next_stop").isNotNull() & ~F.col("next_stop").eqNullSafe(F.col("last_stop"))
    no_time = F.lit(None).cast("long")
    events = rows.select(*RUN, "sent", F.inline(F.array(
        F.struct(F.when(awaits, F.col("next_stop")).alias("stop"), F.col("expected"), F.lit(False).alias("arrives")),
        F.struct(F.col("last_stop").alias("stop"), no_time.alias("expected"), F.lit(True).alias("arrives")),
    ))).where("stop IS NOT NULL").groupBy(*RUN, "stop", "sent", "expected", "arrives").agg(F.count(F.lit(1)).alias("copies"))
    shared_root(spark)
    estimates = next_arrivals(events, (*RUN, "stop")).select(
        "fleet", F.floor((F.col("expected") - F.col("sent")) / (60 * MICROS_PER_SECOND)).alias("minutes_ahead"), "copies",
        ((F.col("arrival") - F.col("expected")) / MICROS_PER_SECOND).alias("error"),
    ).checkpoint()
    groups = ["fleet", "minutes_ahead"]
    known = F.when(F.col("error").isNotNull(), F.col("copies"))
    totals = estimates.groupBy(*groups).agg(
        F.sum("copies").alias("estimates"), F.coalesce(F.sum(known), F.lit(0)).alias("arrived"),
        (F.sum(F.abs("error") * F.col("copies")) / F.sum(known)).alias("mean_abs_error_s"),
    )
    repeated = estimates.where("error IS NOT NULL").select(*groups, "error", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    medians = exact_quantile_by_rank(repeated, groups, "error", 0.5, "median_error_s")
    return totals.join(medians, groups, "left").select(
        *groups, "estimates", "arrived", "median_error_s", "mean_abs_error_s"
    )


def turnaround_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vehicles shed delay between two trips of a day, by fleet and the stop where the earlier trip ended.

    Each run is first reduced to its first and last message, so only one row
    per run is ordered by vehicle. Runs may overlap.
    """
    rows = tagged_union(
        spark, tables_dir,
        F.col(f"{TRIP}.vehicle_registration_number").alias("vehicle"),
        instant(F.col(f"{TRIP}.start_timestamp")).alias("start"), F.col(f"{TRIP}.gtfs.trip_id").alias("trip_id"),
        F.struct(
            instant(F.col(f"{POSITION}.origin_timestamp")).alias("time"), F.col(f"{POSITION}.delay.actual").alias("delay"),
            coordinate(F.col("geometry.coordinates"), 0).alias("x"), coordinate(F.col("geometry.coordinates"), 1).alias("y"),
            F.col(f"{POSITION}.last_stop.id").alias("stop_id"),
        ).alias("message"),
    ).where("vehicle IS NOT NULL AND trip_id IS NOT NULL AND message.time IS NOT NULL AND start IS NOT NULL")
    runs = rows.groupBy("fleet", "vehicle", "start", "trip_id").agg(F.min("message").alias("first"), F.max("message").alias("last"))
    # No run of another day can lie between two runs of one day.
    day = Window.partitionBy("fleet", "vehicle", utc_date(F.col("start"))).orderBy("start", "trip_id")
    turns = runs.select(
        "fleet", F.lag("last").over(day).alias("before"), F.col("first.delay").cast("long").alias("delay"),
        F.row_number().over(day).alias("number"),
    ).where("number > 1").select("fleet", F.col("before.stop_id").alias("stop_id"), (F.col("delay") - F.col("before.delay")).alias("delta"))
    return turns.groupBy("fleet", "stop_id").agg(
        F.count(F.lit(1)).alias("turnarounds"), F.count_if(F.col("delta") < sp.DEFAULT_THRESHOLD).alias("recoveries"),
        F.avg("delta").alias("mean_delta"), F.min("delta").alias("min_delta"),
    )


def stop_visits(spark: SparkSession, tables_dir: str, *run: Column) -> DataFrame:
    """Every stop that a run passed, as its latest message reports it.

    Returns ``fleet, trip_id, start``, the columns ``run``, ``sequence`` and
    the struct ``visit``: ``stop_id``, scheduled ``arrival`` and ``departure``
    and their delays in seconds. Messages without any of these are ignored.
    """
    stop = f"{POSITION}.last_stop"
    rows = tagged_union(
        spark, tables_dir,
        F.col(f"{TRIP}.gtfs.trip_id").alias("trip_id"), F.col(f"{TRIP}.start_timestamp").alias("start"), *run,
        F.col(f"{stop}.sequence").alias("sequence"),
        F.struct(
            instant(F.col(f"{POSITION}.origin_timestamp")).alias("sent"),
            instant(F.col(f"{stop}.arrival_time")).alias("arrival"), instant(F.col(f"{stop}.departure_time")).alias("departure"),
            integer_text(F.col(f"{POSITION}.delay.last_stop_arrival")).alias("arrival_delay"),
            integer_text(F.col(f"{POSITION}.delay.last_stop_departure")).alias("departure_delay"),
            F.col(f"{stop}.id").alias("stop_id"),
        ).alias("visit"),
    )
    names = [f"visit.{f.name}" for f in rows.schema["visit"].dataType.fields]
    needed = [c for c in rows.columns if c not in ("fleet", "start", "visit")]
    known = rows.dropna(subset=needed).where(" AND ".join(f"{n} IS NOT NULL" for n in names))
    return known.groupBy(*[c for c in rows.columns if c != "visit"]).agg(F.max("visit").alias("visit"))


def timetable_slack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median scheduled time, running time and slack between neighbouring stops, per fleet.

    Slack is the delay that a vehicle sheds on the way: what the timetable
    allows beyond the time it needed.
    """
    run = Window.partitionBy(*RUN).orderBy("sequence")
    legs = stop_visits(spark, tables_dir).select(
        "fleet", "sequence", "visit", F.lag("sequence").over(run).alias("before"), F.lag("visit").over(run).alias("origin")
    ).where("sequence = cast(before AS bigint) + 1").select(
        "fleet", F.col("origin.stop_id").alias("from_stop"), F.col("visit.stop_id").alias("to_stop"),
        seconds_between(F.col("visit.arrival"), F.col("origin.departure")).alias("scheduled"),
        (F.col("origin.departure_delay").cast("long") - F.col("visit.arrival_delay")).cast("double").alias("slack"),
    ).withColumn("running", F.col("scheduled") - F.col("slack"))
    return legs.groupBy("fleet", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("legs"), *(exact_quantile(F.col(c), 0.5).alias(f"median_{c}_s") for c in ("scheduled", "running", "slack"))
    )
