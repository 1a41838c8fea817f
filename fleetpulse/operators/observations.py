"""Project position messages to the five fields the delay analysis reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.parse import coordinate, instant

OBSERVATION_COLUMNS = ("timestamp", "trip_id", "x", "y", "delay")


def observation_fields() -> list[Column]:
    """time, trip, position and delay of a landed message (nested layout)."""
    return [
        instant(F.col("properties.last_position.origin_timestamp")).alias("timestamp"),
        F.col("properties.trip.gtfs.trip_id").alias("trip_id"),
        coordinate(F.col("geometry.coordinates"), 0).alias("x"),
        coordinate(F.col("geometry.coordinates"), 1).alias("y"),
        F.col("properties.last_position.delay.actual").alias("delay"),
    ]


def observations(messages: DataFrame, *extra: Column) -> DataFrame:
    """One observation per message: ``timestamp, trip_id, x, y, delay`` plus ``extra``.

    Unreadable or missing fields become NULL; no row is dropped, so an all-NULL
    message yields an all-NULL observation.
    """
    return messages.select(*observation_fields(), *extra)


def merge_fleets(tables: Mapping[str, DataFrame], *extra: Column) -> DataFrame:
    """Observations of several fleet tables in one frame, tagged with ``fleet``."""
    parts = [
        observations(df, *extra).select(F.lit(fleet).alias("fleet"), "*") for fleet, df in tables.items()
    ]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged
