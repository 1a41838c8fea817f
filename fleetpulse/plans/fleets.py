"""Jobs over all five fleet tables: merged observations, per-fleet rankings and reports.

The fleet of a row is the table it was landed in. Merged frames are unions of
per-table projections, so each table is scanned once with only the leaves a
job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import FLEETS
from fleetpulse.functions.geo import finite, haversine_m
from fleetpulse.functions.parse import instant, utc_date, utc_hour
from fleetpulse.operators import spikes as sp
from fleetpulse.operators.observations import OBSERVATION_COLUMNS, merge_fleets as merge_observations
from fleetpulse.operators.quantiles import trimmed_threshold
from fleetpulse.operators.sequence import sequence
from fleetpulse.operators.summaries import delay_stats, normalised_label
from fleetpulse.workspace import run_folder
from fleetpulse.sources.tables import read_fleets


def fleet_list(spark: SparkSession) -> DataFrame:
    """The five fleets as a one-column frame, so reports list every fleet."""
    return spark.createDataFrame([(f,) for f in FLEETS], "fleet string")


def tagged_union(spark: SparkSession, tables_dir: str, *columns: Column) -> DataFrame:
    """``fleet`` plus ``columns`` of every fleet table, stacked."""
    parts = [df.select(F.lit(fleet).alias("fleet"), *columns) for fleet, df in read_fleets(spark, tables_dir).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merged_observations(spark: SparkSession, tables_dir: str, *extra: Column) -> DataFrame:
    return merge_observations(read_fleets(spark, tables_dir), *extra)


def merge_fleets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation table over all fleets, each row tagged with its fleet."""
    return merged_observations(spark, tables_dir).select("fleet", *OBSERVATION_COLUMNS)


def fleet_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay changes of all fleets, trips keyed by (fleet, trip_id)."""
    return sp.delay_changes(merged_observations(spark, tables_dir), keys=("fleet", "trip_id"))


def hotspots_by_fleet(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """The recovery-hotspot ranking of each fleet, ``rank`` from 1."""
    spiked = sp.spikes(fleet_changes(spark, tables_dir))
    return sp.top_locations_per(sp.spike_locations(spiked, "fleet"), ["fleet"], k)


def all_fleet_hotspots(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Recovery hotspots over all fleets together."""
    return sp.top_locations(sp.spike_locations(sp.spikes(fleet_changes(spark, tables_dir))), k)


def delay_threshold_by_fleet(spark: SparkSession, tables_dir: str, trim: float = 0.01, q: float = 0.05) -> DataFrame:
    """The level threshold calibrated per fleet; every fleet appears."""
    negative = merged_observations(spark, tables_dir).where(F.col("delay") < 0)
    found = trimmed_threshold(negative, "delay", trim, q, by=["fleet"])
    return fleet_list(spark).join(found, "fleet", "left").select(
        "fleet", "cut", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"), "threshold"
    )


def fleet_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct trips and distinct vehicles per fleet and UTC hour."""
    rows = tagged_union(
        spark,
        tables_dir,
        F.col("properties.last_position.origin_timestamp").alias("_t"),
        F.col("properties.trip.gtfs.trip_id").alias("trip_id"),
        F.col("properties.trip.vehicle_registration_number").alias("vehicle"),
    )
    return rows.groupBy("fleet", utc_hour(instant(F.col("_t"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("trip_id").alias("trips"),
        F.countDistinct("vehicle").alias("vehicles"),
    )


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet: rows, distinct rows, extra copies and messages that repeat.

    Copies are counted with a partial aggregate over the whole message, so a
    message redelivered millions of times costs one counter per task.
    """
    rows = tagged_union(spark, tables_dir, F.col("geometry"), F.col("properties"), F.col("type"))
    copies = rows.groupBy("fleet", "geometry", "properties", "type").agg(F.count(F.lit(1)).alias("_n"))
    per_fleet = copies.groupBy("fleet").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_messages"),
    )
    return fleet_list(spark).join(per_fleet, "fleet", "left").select(
        "fleet",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("extra_copies"),
        F.coalesce("repeated_messages", F.lit(0)).cast("long").alias("repeated_messages"),
    )


def canceled_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip runs with at least one message flagged as canceled, per fleet."""
    rows = tagged_union(
        spark,
        tables_dir,
        F.col("properties.trip.gtfs.trip_id").alias("trip_id"),
        F.col("properties.trip.start_timestamp").alias("start_timestamp"),
        F.col("properties.last_position.is_canceled").alias("_canceled"),
    ).where(F.col("trip_id").isNotNull())
    runs = rows.groupBy("fleet", "trip_id", "start_timestamp").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_canceled")).alias("canceled_messages")
    )
    return runs.where(F.col("canceled_messages") > 0)


def untracked_position_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of messages sent while untracked, per fleet and position state."""
    rows = tagged_union(
        spark,
        tables_dir,
        F.col("properties.last_position.state_position").alias("state"),
        F.col("properties.last_position.tracking").alias("_tracking"),
    )
    return rows.groupBy("fleet", "state").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_tracking") == F.lit(False)).alias("untracked")
    ).withColumn("untracked_share", F.col("untracked") / F.col("messages"))


def vehicle_type_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay level per normalised vehicle type across all fleets."""
    rows = tagged_union(
        spark,
        tables_dir,
        normalised_label(F.col("properties.trip.vehicle_type.description_en")).alias("vehicle_type"),
        F.col("properties.last_position.delay.actual").alias("delay"),
    )
    return rows.groupBy("vehicle_type").agg(*delay_stats(F.col("delay"), ("median_delay", 0.5)))


def fleet_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet: volume, delay level, and how many consecutive pairs spike."""
    obs = merged_observations(spark, tables_dir)
    levels = obs.groupBy("fleet").agg(*delay_stats(F.col("delay"), ("median_delay", 0.5)))
    changes = sp.delay_changes(obs, keys=("fleet", "trip_id"))
    spikes = changes.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("delay_delta") < sp.DEFAULT_THRESHOLD).alias("spikes")
    )
    return (
        fleet_list(spark)
        .join(levels, "fleet", "left")
        .join(spikes, "fleet", "left")
        .select(
            "fleet",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("delays", F.lit(0)).cast("long").alias("delays"),
            "mean_delay",
            "median_delay",
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
            F.coalesce("spikes", F.lit(0)).cast("long").alias("spikes"),
        )
    )


def vehicle_daily_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres each vehicle covered per UTC day, summed over consecutive fixes."""
    obs = merged_observations(
        spark, tables_dir, F.col("properties.trip.vehicle_registration_number").alias("vehicle")
    ).where(F.col("vehicle").isNotNull() & F.col("timestamp").isNotNull() & finite(F.col("x")) & finite(F.col("y")))
    obs = obs.withColumn("day", utc_date(F.col("timestamp")))
    steps = sequence(
        obs, ("fleet", "vehicle", "day"), ("timestamp", "x", "y", "delay", "trip_id"), ("x", "y"), "_n"
    )
    step_m = F.when(
        F.col("_n") > 1, haversine_m(F.col("prev_x"), F.col("prev_y"), F.col("x"), F.col("y"))
    ).otherwise(F.lit(0.0))
    return steps.groupBy("fleet", "vehicle", "day").agg(
        F.count(F.lit(1)).alias("messages"), (F.sum(step_m) / 1000.0).alias("km")
    )


def approx_route_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of delay per fleet and route.

    Each group keeps a bounded quantile summary (rank error 1 / accuracy), so
    memory does not grow with the number of messages of a busy route.
    """
    rows = tagged_union(
        spark,
        tables_dir,
        F.col("properties.trip.gtfs.route_id").alias("route"),
        F.col("properties.last_position.delay.actual").alias("delay"),
    )
    agg = rows.groupBy("fleet", "route").agg(
        F.count("delay").alias("n"),
        F.percentile_approx("delay", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_q"),
    )
    return agg.select(
        "fleet", "route", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95")
    )


def write_partitioned_observations(obs: DataFrame, location: str) -> None:
    """Write observations as Parquet partitioned by fleet and UTC day.

    Only the partitions present in ``obs`` are replaced. A rebalance before the
    write lets adaptive execution split a crowded (fleet, day) into several
    files instead of one huge task.
    """
    (
        obs.hint("rebalance", "fleet", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fleet", "day")
        .parquet(location)
    )


PARTITIONED_OBSERVATIONS_SCHEMA = (
    "timestamp timestamp, trip_id string, x double, y double, delay int, fleet string, day date"
)


def partition_fleet_observations(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write merged observations partitioned by fleet and day; return the folder read back."""
    location = location or run_folder(spark, "fleet_observations")
    obs = merged_observations(spark, tables_dir).withColumn("day", utc_date(F.col("timestamp")))
    write_partitioned_observations(obs, location)
    back = spark.read.schema(PARTITIONED_OBSERVATIONS_SCHEMA).parquet(location)
    return back.select("fleet", "day", *OBSERVATION_COLUMNS)
