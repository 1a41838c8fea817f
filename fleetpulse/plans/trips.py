"""Trip-level reports on the tram table: runs, routes, stops, gaps, jumps and layovers.

All of them order a trip's messages with the skew-safe sequencer, so even a
trip id holding a large share of the rows is numbered across many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.geo import finite, haversine_m
from fleetpulse.functions.parse import central_european_hour, instant, integer_text, seconds_between, utc_date
from fleetpulse.functions.schema import MESSAGE_SCHEMA, flat_leaves
from fleetpulse.operators import spikes as sp
from fleetpulse.operators.observations import observations
from fleetpulse.operators.sequence import TRIP_ORDER, consecutive_pairs, sequence
from fleetpulse.plans import feed, trams
from fleetpulse.workspace import path_exists, run_folder
from fleetpulse.sources.tables import read_table


def _trams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trams")


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in TRIP_ORDER])


def trip_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip run (trip id, scheduled start): messages, first/last delay, extremes, net change, spikes."""
    obs = observations(
        _trams(spark, tables_dir), instant(F.col("properties.trip.start_timestamp")).alias("start")
    ).where(F.col("trip_id").isNotNull())
    seq = sequence(obs, ("trip_id", "start"), TRIP_ORDER, ("delay",), "_n")
    step = F.col("delay").cast("long") - F.col("prev_delay").cast("long")
    return seq.groupBy("trip_id", "start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by("delay", F.col("_n")).alias("first_delay"),
        F.max_by("delay", F.col("_n")).alias("last_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(step < sp.DEFAULT_THRESHOLD).alias("spikes"),
    ).select(
        "trip_id",
        "start",
        "messages",
        "first_delay",
        "last_delay",
        "min_delay",
        "max_delay",
        (F.col("last_delay").cast("long") - F.col("first_delay").cast("long")).alias("net_change"),
        "spikes",
    )


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay statistics per tram route (NULL route is one route)."""
    rows = _trams(spark, tables_dir).select(
        F.col("properties.trip.gtfs.route_id").alias("route"),
        F.col("properties.last_position.delay.actual").alias("delay"),
        F.col("properties.trip.gtfs.trip_id").alias("trip_id"),
    )
    d = F.col("delay")
    # Both quantiles from one counter map per route.
    return rows.groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(d).alias("delays"),
        F.avg(d).alias("mean_delay"),
        F.percentile(d, F.array(F.lit(0.5), F.lit(0.95))).alias("_q"),
        (F.count_if(d < 0) / F.nullif(F.count(d), F.lit(0))).alias("early_share"),
        F.countDistinct("trip_id").alias("trips"),
    ).select(
        "route", "messages", "delays", "mean_delay",
        F.col("_q")[0].alias("median_delay"), F.col("_q")[1].alias("p95_delay"),
        "early_share", "trips",
    )


def route_spike_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tram route (of the later message): pairs, spikes, spike share and steepest spike."""
    obs = observations(_trams(spark, tables_dir), F.col("properties.trip.gtfs.route_id").alias("route"))
    changes = sp.delay_changes(obs, extra=("route",))
    is_spike = F.col("delay_delta") < sp.DEFAULT_THRESHOLD
    return changes.groupBy("route").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(is_spike).alias("spikes"),
        F.min(F.when(is_spike, F.col("delay_delta"))).alias("min_delta"),
    ).select("route", "pairs", "spikes", (F.col("spikes") / F.col("pairs")).alias("spike_share"), "min_delta")


def stop_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay at each tram stop, named from the stop table."""
    rows = _trams(spark, tables_dir).select(
        F.col("properties.last_position.last_stop.id").alias("stop_id"),
        integer_text(F.col("properties.last_position.delay.last_stop_departure")).alias("dep"),
    ).where(F.col("stop_id").isNotNull())
    per_stop = rows.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("dep").alias("delays"),
        F.avg("dep").alias("mean_dep"),
        F.percentile("dep", F.lit(0.5)).alias("median_dep"),
    )
    stops = read_table(spark, tables_dir, "stops").select("stop_id", "stop_name")
    return per_stop.join(stops, "stop_id", "left").select(
        "stop_id", "stop_name", "messages", "delays", "mean_dep", "median_dep"
    )


def _spikes_with(
    spark: SparkSession, tables_dir: str, extra: dict[str, Column] | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Tram spikes keeping the later row's time, ``extra`` columns and carried previous values."""
    extra = extra or {}
    obs = observations(_trams(spark, tables_dir), *[c.alias(n) for n, c in extra.items()])
    changes = sp.delay_changes(obs, carry=carry, extra=("timestamp", *extra))
    return sp.spikes(changes)


def hotspot_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tram spike location: spikes, distinct trips, distinct runs, steepest drop."""
    spiked = _spikes_with(spark, tables_dir, {"start_timestamp": F.col("properties.trip.start_timestamp")})
    return spiked.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("spikes"),
        F.countDistinct("trip_id").alias("trips"),
        F.countDistinct(F.struct("trip_id", "start_timestamp")).alias("runs"),
        F.min("delay_delta").alias("min_delta"),
    )


def recurring_hotspot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tram spike location: spikes, distinct UTC days, first and last day."""
    spiked = _spikes_with(spark, tables_dir).where(F.col("timestamp").isNotNull())
    day = utc_date(F.col("timestamp"))
    return spiked.withColumn("day", day).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("spikes"),
        F.countDistinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def hotspots_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spikes per tram location and local (Central European) hour of day."""
    spiked = _spikes_with(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return spiked.groupBy(central_european_hour(F.col("timestamp")).alias("hour"), "x", "y").agg(
        F.count(F.lit(1)).alias("spikes"), F.min("delay_delta").alias("min_delta")
    )


def recovery_rate_hotspots(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Spike locations ranked by the fastest delay recovery per second."""
    spiked = _spikes_with(spark, tables_dir, carry=("timestamp",))
    secs = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    rate = F.when(secs != 0, F.col("delay_delta") / secs)
    per_loc = spiked.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("count"), F.min("delay_delta").alias("min_delta"), F.min(rate).alias("steepest_rate")
    )
    return per_loc.orderBy(
        F.col("steepest_rate").asc_nulls_last(),
        F.col("count").desc(),
        F.col("x").asc_nulls_first(),
        F.col("y").asc_nulls_first(),
    ).limit(k)


def message_gap_report(spark: SparkSession, tables_dir: str, gap_s: float = 300.0) -> DataFrame:
    """Consecutive tram messages more than ``gap_s`` seconds apart."""
    pairs = consecutive_pairs(trams.tram_observation_frame(spark, tables_dir), carry=("timestamp",))
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return pairs.select("trip_id", "trip_msg_order", gap.alias("gap_s")).where(F.col("gap_s") > F.lit(gap_s))


def position_jump_report(spark: SparkSession, tables_dir: str, max_kmh: float = 120.0) -> DataFrame:
    """Consecutive tram fixes implying a speed above ``max_kmh``."""
    pairs = consecutive_pairs(trams.tram_observation_frame(spark, tables_dir), carry=("timestamp", "x", "y"))
    complete = (
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("prev_x").isNotNull() & F.col("prev_y").isNotNull() & F.col("prev_timestamp").isNotNull()
        & (F.col("timestamp") > F.col("prev_timestamp"))
    )
    jumps = pairs.where(complete).select(
        "trip_id",
        "trip_msg_order",
        haversine_m(F.col("prev_x"), F.col("prev_y"), F.col("x"), F.col("y")).alias("distance_m"),
        seconds_between(F.col("timestamp"), F.col("prev_timestamp")).alias("elapsed_s"),
    ).withColumn("speed_kmh", F.col("distance_m") / F.col("elapsed_s") * 3.6)
    return jumps.where(finite(F.col("distance_m")) & (F.col("speed_kmh") > F.lit(max_kmh)))


def stationary_vehicle_periods(spark: SparkSession, tables_dir: str, min_messages: int = 3) -> DataFrame:
    """Maximal runs of consecutive tram messages of a trip at one exact position.

    Gaps and islands: within a trip, rows at one position that are consecutive
    keep ``number - number within (trip, position)`` constant. The second
    numbering uses the same skew-safe sequencer, keyed by trip and position.
    """
    obs = trams.tram_observation_frame(spark, tables_dir).where(F.col("trip_id").isNotNull())
    numbered = sequence(obs, ("trip_id",), TRIP_ORDER, (), "n")
    placed = numbered.where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    )
    islands = sequence(placed, ("trip_id", "x", "y"), ("n",), (), "m").withColumn("_island", F.col("n") - F.col("m"))
    periods = islands.groupBy("trip_id", "x", "y", "_island").agg(
        F.min("n").alias("first_order"),
        F.max("n").alias("last_order"),
        F.count(F.lit(1)).alias("messages"),
        F.min_by("timestamp", F.col("n")).alias("_t0"),
        F.max_by("timestamp", F.col("n")).alias("_t1"),
    )
    return periods.where(F.col("messages") >= min_messages).select(
        "trip_id", "first_order", "last_order", "x", "y", "messages",
        seconds_between(F.col("_t1"), F.col("_t0")).alias("seconds"),
    )


def distinct_fleet_messages(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the tram table without redelivered copies; return it flattened."""
    location = location or run_folder(spark, "distinct_trams")
    _trams(spark, tables_dir).dropDuplicates().write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location).select(*flat_leaves())


def sample_trips_per_route(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every tram row of a reproducible random choice of whole trip runs.

    A run is chosen when a seeded hash of (trip id, scheduled start) falls below
    ``fraction``; the choice needs no shuffle and is the same on every rerun.
    """
    rows = _trams(spark, tables_dir)
    trip = F.col("properties.trip.gtfs.trip_id")
    start = F.col("properties.trip.start_timestamp")
    h = F.xxhash64(F.lit(seed), trip, F.coalesce(start, F.lit("\u0000null")))
    u = F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.where(trip.isNotNull() & (u < F.lit(fraction))).select(*flat_leaves())


def tram_recovery_analysis(
    spark: SparkSession, tables_dir: str, root: str | None = None, roads_dir: str | None = None
) -> DataFrame:
    """The whole analysis job: trip series table, calibration, ranking and map layers.

    Writes ``trams_delays`` (replaced whole), the level calibration and the map
    layers under ``root`` (new folders; an existing one is never overwritten)
    and returns the 25 hotspots (threshold -62). The
    ranking pairs messages from the stored series by an equi-join on (trip,
    number), which spreads evenly whatever the trip sizes. ``roads_dir`` holds
    the road network where it is not among the tables.
    """
    from fleetpulse.operators import roads as rd

    root = root or run_folder(spark, "tram_recovery_analysis")
    series = trams.replace_table(
        trams.number_observations(trams.tram_observation_frame(spark, tables_dir)),
        "trams_delays",
        f"{root}/trams_delays",
    )
    trams.delay_threshold(spark, tables_dir).write.mode("errorifexists").parquet(f"{root}/calibration")
    hotspots = sp.top_locations(sp.spike_locations(sp.spikes(trams.pairs_from_series(series))))
    hotspots.write.mode("errorifexists").parquet(f"{root}/hotspots")
    hot = spark.read.parquet(f"{root}/hotspots")
    roads = rd.major_roads(read_table(spark, roads_dir or tables_dir, "ways"))
    rd.map_layers(hot, roads).write.mode("errorifexists").parquet(f"{root}/map_layers")
    return hot


def collect_and_rank_hotspots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """From the feed to the hotspots: land all topics in their tables, then analyse the landed trams.

    A rerun on the same ``root`` lands only records that arrived since, and
    analyses all of them. The landed tables are ``<root>/tables/<topic>``;
    every run keeps its trip series, calibration and map layers in a folder of
    its own under ``<root>/analysis``.
    """
    root = root or run_folder(spark, "collect_and_rank")
    feed.collect_fleets(spark, tables_dir, root)
    if not path_exists(spark, f"{root}/tables/trams"):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{root}/tables/trams")
    return tram_recovery_analysis(spark, root, f"{root}/analysis/{uuid.uuid4().hex}", roads_dir=tables_dir)


def hotspot_daily_snapshots(spark: SparkSession, tables_dir: str, location: str | None = None, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Each UTC day's top tram hotspots, written to a history table partitioned by day.

    Rerunning replaces only the days present in the input.
    """
    location = location or run_folder(spark, "hotspot_history")
    spiked = _spikes_with(spark, tables_dir).where(F.col("timestamp").isNotNull())
    per_day = sp.spike_locations(spiked.withColumn("day", utc_date(F.col("timestamp"))), "day")
    # A day without spikes leaves one row without a rank, which replaces an older snapshot of that day.
    days = trams.tram_observation_frame(spark, tables_dir).where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day")
    ).distinct()
    top = days.join(sp.top_locations_per(per_day, ["day"], k), "day", "left")
    (
        top.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(location)
    )
    back = spark.read.schema("rank int, count bigint, min_delta bigint, x double, y double, day date").parquet(location)
    return back.where(F.col("rank").isNotNull()).select("day", "rank", "count", "min_delta", "x", "y")


def segment_recovery_hotspots(spark: SparkSession, tables_dir: str, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Recovery hotspots by stop segment instead of exact coordinates.

    Each spike is placed on the segment its later message reports, from the
    last stop passed to the next stop. Segments pool the GPS noise that splits
    one physical place into many exact coordinates. Per segment: spikes,
    distinct trips, steepest drop; the top ``k`` by spikes, then steepest drop,
    then stop ids.
    """
    spiked = _spikes_with(
        spark,
        tables_dir,
        {
            "from_stop": F.col("properties.last_position.last_stop.id"),
            "to_stop": F.col("properties.last_position.next_stop.id"),
        },
    )
    per_segment = spiked.groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("spikes"),
        F.countDistinct("trip_id").alias("trips"),
        F.min("delay_delta").alias("min_delta"),
    )
    return per_segment.orderBy(
        F.col("spikes").desc(),
        F.col("min_delta").asc_nulls_first(),
        F.col("from_stop").asc_nulls_first(),
        F.col("to_stop").asc_nulls_first(),
    ).limit(k)


def hotspot_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spikes per tram location and UTC week (weeks start on Monday), with the change from the week before.

    One row per location and week with spikes: ``spikes``, ``previous_spikes``
    (the location's count in the preceding calendar week, 0 if none) and
    ``change``. New hotspots show a large positive change, fading ones appear
    with their last week. The window per location spans its weeks only.
    """
    spiked = _spikes_with(spark, tables_dir).where(F.col("timestamp").isNotNull())
    day = utc_date(F.col("timestamp"))
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    weekly = spiked.groupBy("x", "y", week.alias("week_start")).agg(F.count(F.lit(1)).alias("spikes"))
    w = Window.partitionBy("x", "y").orderBy("week_start")
    prior_week = F.lag("week_start").over(w)
    prior = F.when(F.date_add(prior_week, 7) == F.col("week_start"), F.lag("spikes").over(w)).otherwise(F.lit(0))
    return weekly.select(
        "x", "y", "week_start", "spikes",
        prior.cast("long").alias("previous_spikes"),
        (F.col("spikes") - prior).cast("long").alias("change"),
    )
