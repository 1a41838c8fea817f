"""Delay spikes and the places where they recur.

A *spike* is a consecutive-message delay change below a threshold (a sharp
recovery of delay). Spikes are pinned to the later message's exact position;
nearby but unequal coordinates stay apart and NULL coordinates form a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import consecutive_pairs, delay_delta

DEFAULT_THRESHOLD = -62
DEFAULT_TOP_K = 25

def hotspot_order() -> list[Column]:
    """Ranking order of hotspots: most spikes first, then steepest drop, then position."""
    return [
        F.col("count").desc(),
        F.col("min_delta").asc_nulls_first(),
        F.col("x").asc_nulls_first(),
        F.col("y").asc_nulls_first(),
    ]


def delay_changes(
    obs: DataFrame,
    keys: Sequence[str] = ("trip_id",),
    carry: Sequence[str] = ("delay",),
    extra: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """One row per consecutive pair: keys, ``trip_msg_order``, x, y, ``delay_delta``.

    ``extra`` names further columns of the later row to keep; carried columns
    stay available as ``prev_<c>``.
    """
    carry = list(dict.fromkeys(["delay", *carry]))
    pairs = consecutive_pairs(obs, keys, carry, max_group_rows)
    fixed = {*keys, "trip_msg_order", "x", "y", "delay_delta"}
    kept = [c for c in dict.fromkeys([*extra, *carry[1:]]) if c not in fixed]
    prev = [f"prev_{c}" for c in carry if c != "delay"]
    return pairs.select(
        *keys, "trip_msg_order", "x", "y", delay_delta(pairs).alias("delay_delta"), *kept, *prev
    )


def threshold_value(threshold: int | float | DataFrame) -> tuple[DataFrame | None, Column]:
    """A threshold given as a number or as a one-row frame with a ``threshold`` column."""
    if isinstance(threshold, DataFrame):
        return threshold.select(F.col("threshold").alias("_threshold")), F.col("_threshold")
    return None, F.lit(threshold)


def spikes(changes: DataFrame, threshold: int | float | DataFrame = DEFAULT_THRESHOLD) -> DataFrame:
    """Changes strictly below the threshold; NULL changes and a NULL threshold never qualify."""
    one_row, limit = threshold_value(threshold)
    if one_row is None:
        return changes.where(F.col("delay_delta") < limit)
    # The calibrated threshold is a single row, so broadcasting it is safe.
    return changes.crossJoin(F.broadcast(one_row)).where(F.col("delay_delta") < limit).drop("_threshold")


def spike_locations(spiked: DataFrame, *by: str) -> DataFrame:
    """Spike count and steepest drop per exact location (and ``by`` columns).

    A hot location is harmless: counting and minimum combine map-side before
    the shuffle, so each task sends one partial row per location.
    """
    return spiked.groupBy(*by, "x", "y").agg(
        F.count(F.lit(1)).alias("count"), F.min("delay_delta").alias("min_delta")
    ).select(*by, "count", "min_delta", "x", "y")


def top_locations(locations: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` locations with the most spikes (ties: steepest drop, then x, y)."""
    return locations.orderBy(*hotspot_order()).limit(k)


def top_locations_per(locations: DataFrame, by: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """The top ``k`` locations within each ``by`` group, with ``rank`` from 1.

    The rank filter lets Spark cut each group to ``k`` rows per task before the
    shuffle, so even a group holding most locations moves only ``k`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*hotspot_order())
    return (
        locations.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*by, "rank", "count", "min_delta", "x", "y")
    )


def recovery_hotspots(
    obs: DataFrame,
    threshold: int | float | DataFrame = DEFAULT_THRESHOLD,
    k: int = DEFAULT_TOP_K,
    keys: Sequence[str] = ("trip_id",),
    max_group_rows: int | None = None,
) -> DataFrame:
    """``count, min_delta, x, y`` of the ``k`` locations with the most spikes."""
    changes = delay_changes(obs, keys, max_group_rows=max_group_rows)
    return top_locations(spike_locations(spikes(changes, threshold)), k)
