"""Map-ready outputs: major roads, map layers, nearest stop and road, grid cells, tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.geo import MERCATOR_MAX_LAT, finite, haversine_m, tile_x, tile_y
from fleetpulse.operators import roads as rd
from fleetpulse.operators import spikes as sp
from fleetpulse.plans import trams
from fleetpulse.sources.tables import read_table


def major_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major roads inside the map area, kept whole."""
    return rd.major_roads(read_table(spark, tables_dir, "ways"))


def hotspot_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Major-road vertices plus the 25 tram recovery hotspots, one table for a map."""
    return rd.map_layers(trams.recovery_hotspots(spark, tables_dir), major_roads(spark, tables_dir))


def _ranked_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.ranked(trams.recovery_hotspots(spark, tables_dir))


def hotspot_nearest_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked tram hotspot with its nearest timetable stop.

    The ranking has at most 25 rows, so it is broadcast to the stop scan; each
    stop is measured against every hotspot and the nearest kept per hotspot.
    """
    hot = _ranked_hotspots(spark, tables_dir)
    stops = read_table(spark, tables_dir, "stops").select("stop_id", "stop_name", "stop_lat", "stop_lon")
    located = hot.where(finite(F.col("x")) & finite(F.col("y"))).select(
        "rank", F.col("x").alias("_hx"), F.col("y").alias("_hy")
    )
    dist = haversine_m(F.col("_hx"), F.col("_hy"), F.col("stop_lon"), F.col("stop_lat"))
    nearest = (
        stops.crossJoin(F.broadcast(located))
        .groupBy("rank")
        .agg(F.min(F.struct(dist.alias("d"), F.col("stop_id"), F.col("stop_name"))).alias("_n"))
    )
    # At most k rows per side.
    return hot.join(F.broadcast(nearest), "rank", "left").select(
        "rank",
        "x",
        "y",
        "count",
        F.col("_n.stop_id").alias("stop_id"),
        F.col("_n.stop_name").alias("stop_name"),
        F.col("_n.d").alias("distance_m"),
    )


def hotspot_nearest_major_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked tram hotspot with the nearest major road (no map box) and its distance."""
    hot = _ranked_hotspots(spark, tables_dir)
    roads = rd.major_roads(read_table(spark, tables_dir, "ways"), box=None)
    vertices = rd.road_vertices(roads, "highway").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    located = hot.where(finite(F.col("x")) & finite(F.col("y"))).select(
        "rank", F.col("x").alias("_hx"), F.col("y").alias("_hy")
    )
    dist = haversine_m(F.col("_hx"), F.col("_hy"), F.col("x"), F.col("y"))
    nearest = (
        vertices.crossJoin(F.broadcast(located))
        .groupBy("rank")
        .agg(F.min(F.struct(dist.alias("d"), F.col("way_id"), F.col("highway"))).alias("_n"))
    )
    # At most k rows per side.
    return hot.join(F.broadcast(nearest), "rank", "left").select(
        "rank",
        "x",
        "y",
        F.col("_n.way_id").alias("way_id"),
        F.col("_n.highway").alias("highway"),
        F.col("_n.d").alias("distance_m"),
    )


def grid_cell_hotspots(spark: SparkSession, tables_dir: str, cell: float = 0.001, k: int = sp.DEFAULT_TOP_K) -> DataFrame:
    """Recovery hotspots with positions pooled into square cells of ``cell`` degrees."""
    spiked = trams.spike_events(spark, tables_dir).where(finite(F.col("x")) & finite(F.col("y")))
    cells = spiked.select(
        F.floor(F.col("x") / F.lit(cell)).cast("long").alias("cx"),
        F.floor(F.col("y") / F.lit(cell)).cast("long").alias("cy"),
        "delay_delta",
        "trip_id",
    )
    agg = cells.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("delay_delta").alias("min_delta"),
        F.countDistinct("trip_id").alias("trips"),
    )
    return agg.orderBy(F.col("count").desc(), F.col("min_delta").asc(), F.col("cx").asc(), F.col("cy").asc()).limit(k)


def hotspot_heat_tiles(spark: SparkSession, tables_dir: str, zooms: tuple[int, ...] = (12, 13, 14, 15, 16)) -> DataFrame:
    """Spike counts per Web Mercator tile at several zoom levels."""
    spiked = trams.spike_events(spark, tables_dir).where(
        finite(F.col("x")) & finite(F.col("y")) & (F.abs(F.col("y")) <= F.lit(MERCATOR_MAX_LAT))
    )
    per_zoom = spiked.select(
        F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom"), "x", "y", "delay_delta"
    )
    tiles = per_zoom.select(
        F.col("zoom").cast("int").alias("zoom"),
        tile_x(F.col("x"), F.col("zoom")).alias("tile_x"),
        tile_y(F.col("y"), F.col("zoom")).alias("tile_y"),
        "delay_delta",
    )
    return tiles.groupBy("zoom", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("spikes"), F.min("delay_delta").alias("min_delta")
    )


def hotspot_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotspot map as GeoJSON features: major roads in the map area plus the 25 tram hotspots."""
    return rd.geojson_features(trams.recovery_hotspots(spark, tables_dir), major_roads(spark, tables_dir))
