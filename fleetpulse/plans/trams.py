"""The tram delay-recovery analysis and its calibration, as batch jobs.

Each job takes a SparkSession and the folder holding the landed tables
(``trams.parquet`` and friends) and returns a lazy DataFrame; jobs that must
leave a table behind write it first and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import histogram as hist
from fleetpulse.operators import spikes as sp
from fleetpulse.operators.observations import OBSERVATION_COLUMNS, observations
from fleetpulse.operators.quantiles import DEFAULT_QUANTILES, quantile_table, trimmed_threshold
from fleetpulse.operators.sequence import TRIP_ORDER, sequence
from fleetpulse.workspace import run_folder, shared_root
from fleetpulse.sources.tables import read_table


def tram_observation_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations(read_table(spark, tables_dir, "trams"))


def tram_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tram message as ``timestamp, trip_id, x, y, delay``."""
    return tram_observation_frame(spark, tables_dir)


def negative_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tram observations with a negative delay (ahead of schedule)."""
    return tram_observation_frame(spark, tables_dir).where(F.col("delay") < 0)


def trimmed_negative_delays(spark: SparkSession, tables_dir: str, trim: float = 0.01) -> DataFrame:
    """Negative-delay observations strictly above the exact ``trim`` quantile."""
    neg = negative_delays(spark, tables_dir)
    cut = neg.agg(F.percentile("delay", F.lit(trim)).alias("_cut"))
    # A single-row cut: broadcasting it is safe.
    return neg.crossJoin(F.broadcast(cut)).where(F.col("delay") > F.col("_cut")).select(*OBSERVATION_COLUMNS)


def delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of all tram delays."""
    return quantile_table(tram_observation_frame(spark, tables_dir), "delay", DEFAULT_QUANTILES)


def delay_threshold(spark: SparkSession, tables_dir: str, trim: float = 0.01, q: float = 0.05) -> DataFrame:
    """The spike threshold from delay levels: the q quantile of negative delays after trimming."""
    return trimmed_threshold(negative_delays(spark, tables_dir), "delay", trim, q)


def tram_changes(spark: SparkSession, tables_dir: str, max_group_rows: int | None = None) -> DataFrame:
    return sp.delay_changes(tram_observation_frame(spark, tables_dir), max_group_rows=max_group_rows)


def delta_threshold(spark: SparkSession, tables_dir: str, trim: float = 0.01, q: float = 0.05) -> DataFrame:
    """The spike threshold from delay decreases: the steepest q share after trimming."""
    decreases = tram_changes(spark, tables_dir).where(F.col("delay_delta") < 0)
    return trimmed_threshold(decreases, "delay_delta", trim, q)


def delay_histogram(spark: SparkSession, tables_dir: str, bins: int = hist.DEFAULT_BINS) -> DataFrame:
    """Trimmed negative tram delays in equal-width bins."""
    return hist.histogram(trimmed_negative_delays(spark, tables_dir), "delay", bins)


def delta_histogram(spark: SparkSession, tables_dir: str, bins: int = hist.DEFAULT_BINS) -> DataFrame:
    """All tram delay changes in equal-width bins."""
    return hist.histogram(tram_changes(spark, tables_dir), "delay_delta", bins)


def delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay change between consecutive messages of each tram trip."""
    return tram_changes(spark, tables_dir).select("trip_id", "trip_msg_order", "x", "y", "delay_delta")


def rank_delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tram delay changes numbered steepest drop first.

    A global numbering is one ordered sequence without group keys; the split
    sequencer range-partitions it so no single task holds all changes. It
    reads them several times, so they are written once first.
    """
    shared_root(spark)
    changes = delay_changes(spark, tables_dir).checkpoint()
    ranked = sequence(changes, (), ("delay_delta", "trip_id", "trip_msg_order"), (), "position")
    return ranked.select(
        F.col("position").cast("long"), "trip_id", "trip_msg_order", "x", "y", "delay_delta"
    )


def spike_events(spark: SparkSession, tables_dir: str, threshold: int = sp.DEFAULT_THRESHOLD) -> DataFrame:
    """Every tram delay change below the threshold."""
    return sp.spikes(delay_changes(spark, tables_dir), threshold)


def spike_locations(spark: SparkSession, tables_dir: str, threshold: int = sp.DEFAULT_THRESHOLD) -> DataFrame:
    """Spike count and steepest drop at every tram location with a spike."""
    return sp.spike_locations(spike_events(spark, tables_dir, threshold))


def recovery_hotspots(
    spark: SparkSession, tables_dir: str, threshold: int = sp.DEFAULT_THRESHOLD, k: int = sp.DEFAULT_TOP_K
) -> DataFrame:
    """The k tram locations where delay most often drops below the threshold."""
    return sp.top_locations(spike_locations(spark, tables_dir, threshold), k)


def recovery_hotspots_calibrated(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Hotspots with the threshold calibrated from delay levels."""
    changes = delay_changes(spark, tables_dir)
    return sp.top_locations(sp.spike_locations(sp.spikes(changes, delay_threshold(spark, tables_dir))), k)


def recovery_hotspots_by_change_quantile(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Hotspots where a spike is among the steepest 5% of delay decreases."""
    changes = delay_changes(spark, tables_dir)
    return sp.top_locations(sp.spike_locations(sp.spikes(changes, delta_threshold(spark, tables_dir))), k)


def trip_run_hotspots(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Hotspots with trips keyed by trip id and scheduled start, so days never pair."""
    obs = observations(
        read_table(spark, tables_dir, "trams"), F.col("properties.trip.start_timestamp").alias("start_timestamp")
    )
    return sp.recovery_hotspots(obs, keys=("trip_id", "start_timestamp"), k=k)


def threshold_sweep(
    spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = (-30, -45, -62, -90, -120, -180, -240, -300)
) -> DataFrame:
    """Spikes, spike locations and the busiest location's count for several thresholds.

    Changes are grouped once per location and per threshold band, so the sweep
    costs one aggregation however many thresholds it has.
    """
    changes = delay_changes(spark, tables_dir)
    loosest = max(thresholds)
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    # Per location, how many changes fall below each threshold: group once, then
    # fan the (small) per-location histogram out to the thresholds.
    per_loc = (
        changes.where(F.col("delay_delta") < loosest)
        .groupBy("x", "y", "delay_delta")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_t = (
        per_loc.crossJoin(F.broadcast(grid))
        .where(F.col("delay_delta") < F.col("threshold"))
        .groupBy("threshold", "x", "y")
        .agg(F.sum("n").alias("n"))
        .groupBy("threshold")
        .agg(F.sum("n").alias("spikes"), F.count(F.lit(1)).alias("locations"), F.max("n").alias("top_count"))
    )
    # One row per threshold: broadcast.
    return grid.join(F.broadcast(per_t), "threshold", "left").select(
        "threshold",
        F.coalesce("spikes", F.lit(0)).cast("long").alias("spikes"),
        F.coalesce("locations", F.lit(0)).cast("long").alias("locations"),
        F.coalesce("top_count", F.lit(0)).cast("long").alias("top_count"),
    )


def number_observations(obs: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """The trip time series: every observation numbered within its trip (NULL trip is one group)."""
    numbered = sequence(obs, ("trip_id",), TRIP_ORDER, (), "trip_msg_order", max_group_rows)
    return numbered.select("trip_msg_order", *OBSERVATION_COLUMNS)


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop the catalog table ``name`` if present and recreate it from ``df`` at ``location``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def build_trip_series(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild table ``trams_delays``: every tram message numbered within its trip."""
    location = location or run_folder(spark, "trams_delays")
    return replace_table(number_observations(tram_observation_frame(spark, tables_dir)), "trams_delays", location)


def pairs_from_series(series: DataFrame) -> DataFrame:
    """Delay changes from a stored, numbered trip series.

    Rows n and n+1 of a trip meet in an equi-join on (trip_id, number). Each
    key value matches one row, so the join spreads evenly even when one trip is
    huge.
    """
    later = series.where(F.col("trip_id").isNotNull()).alias("later")
    earlier = series.where(F.col("trip_id").isNotNull()).select(
        F.col("trip_id").alias("_e_trip"),
        (F.col("trip_msg_order") + 1).alias("_e_next"),
        F.col("delay").alias("_e_delay"),
    )
    joined = later.join(
        earlier, (F.col("trip_id") == F.col("_e_trip")) & (F.col("trip_msg_order") == F.col("_e_next")), "inner"
    )
    return joined.select(
        "trip_id",
        "trip_msg_order",
        "x",
        "y",
        (F.col("delay").cast("long") - F.col("_e_delay").cast("long")).alias("delay_delta"),
    )
