"""What happens on which street: delay recovery and speeds matched to the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.geo import finite
from fleetpulse.functions.parse import central_european_hour, coordinate, instant
from fleetpulse.operators.quantiles import exact_quantile
from fleetpulse.operators.streets import nearest_way
from fleetpulse.plans import trams
from fleetpulse.sources.tables import read_fleets, read_table


def street_recovery_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay spikes of trams per street, with the trips they belong to and the steepest drop.

    Spikes farther than 50 m from every way, or without a position, form one
    row without a street, so the counts add up to all spikes. Spikes are
    counted per place and trip before places are matched: each place is
    matched once, and a busy one costs no more than others.
    """
    ways = read_table(spark, tables_dir, "ways")
    counted = trams.spike_events(spark, tables_dir).groupBy("x", "y", "trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay_delta").alias("low")
    )
    per_way = counted.join(nearest_way(counted, ways), ["x", "y"], "left").groupBy("way_id").agg(
        F.sum("n").alias("spikes"), F.countDistinct("trip_id").alias("trips"), F.min("low").alias("min_delta")
    )
    return per_way.join(ways.select("way_id", "name", "highway"), "way_id", "left").select(
        "way_id", "name", "highway", "spikes", "trips", "min_delta"
    )


def street_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and median speed of trams and buses per street and hour of the local day.

    Messages with an unreadable speed, position or time and those with a
    negative speed are left out; those far from every way form one row per
    hour without a street.
    """
    ways = read_table(spark, tables_dir, "ways")
    parts = [
        df.select(
            coordinate(F.col("geometry.coordinates"), 0).alias("x"),
            coordinate(F.col("geometry.coordinates"), 1).alias("y"),
            F.col("properties.last_position.speed").try_cast("double").alias("kmh"),
            central_european_hour(instant(F.col("properties.last_position.origin_timestamp"))).alias("hour"),
        )
        for df in read_fleets(spark, tables_dir, ("trams", "buses", "regbuses")).values()
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(
        finite(F.col("x")) & finite(F.col("y")) & finite(F.col("kmh")) & (F.col("kmh") >= 0) & F.col("hour").isNotNull()
    )
    # Vehicles wait at few places with few speeds, so equal rows are counted before they move.
    counted = rows.groupBy("x", "y", "hour", "kmh").agg(F.count(F.lit(1)).alias("n"))
    speeds = counted.join(nearest_way(counted, ways), ["x", "y"], "left").groupBy("way_id", "hour", "kmh").agg(F.sum("n").alias("n"))
    profile = speeds.groupBy("way_id", "hour").agg(
        F.sum("n").alias("messages"), exact_quantile(F.col("kmh"), 0.5, F.col("n")).alias("median_kmh")
    )
    return profile.join(ways.select("way_id", "name", "highway"), "way_id", "left").select(
        "way_id", "hour", "name", "highway", "messages", "median_kmh"
    )
