"""Approximate dashboards: bounded-memory quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.heavy_hitters import heavy_hitters
from fleetpulse.operators.quantiles import DEFAULT_QUANTILES, approx_quantile_table
from fleetpulse.plans import trams

LOCATION_SCHEMA = "x double, y double"


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Tram delay quantiles, each within 1 / accuracy of its rank."""
    obs = trams.tram_observation_frame(spark, tables_dir).where(F.col("delay").isNotNull())
    return approx_quantile_table(obs, "delay", DEFAULT_QUANTILES, accuracy)


def approx_distinct_trips_per_location(spark: SparkSession, tables_dir: str, lg_entries: int = 12) -> DataFrame:
    """Per tram spike location: exact spikes and a theta-sketch estimate of distinct trips.

    The sketch is exact while a location has fewer than 2^lg_entries distinct
    trips (an empty trip id counts as one) and keeps a relative error near 1 / 2^(lg_entries / 2) beyond.
    """
    spiked = trams.spike_events(spark, tables_dir)
    return spiked.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("spikes"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("t"), "trip_id"), lg_entries)).alias("trips_estimate"),
    )


def approx_heavy_hitter_locations(spark: SparkSession, tables_dir: str, error: float = 0.0025) -> DataFrame:
    """Tram locations holding a large share of all spikes, found in bounded memory."""
    spiked = trams.spike_events(spark, tables_dir)
    # A location key that keeps NULL and NaN coordinates apart.
    keys = spiked.select(F.to_json(F.struct("x", "y"), {"ignoreNullFields": "true"}).alias("key"))
    found = heavy_hitters(keys, error)
    return found.select(F.from_json("key", LOCATION_SCHEMA).alias("p"), "count_estimate").select(
        "p.x", "p.y", "count_estimate"
    )
