"""Road backdrop for the hotspot map: major-road selection and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.spikes import hotspot_order

# Road classes drawn on the map; matched as case-sensitive substrings of the
# ``highway`` tag, so ``primary_link`` and ``service_road`` match as well.
MAJOR_ROAD_PATTERN = "motorway|trunk|primary|secondary|road"

# The map area: longitude and latitude bounds, inclusive.
MAP_BOX = (14.30, 14.57, 50.00, 50.18)


def major_roads(
    ways: DataFrame, box: tuple[float, float, float, float] | None = MAP_BOX, pattern: str = MAJOR_ROAD_PATTERN
) -> DataFrame:
    """Major roads with at least one vertex inside ``box`` (all roads if ``box`` is None).

    Kept ways are whole, with every vertex; a vertex with a NULL coordinate is
    never inside the box.
    """
    kept = ways.where(F.col("highway").rlike(pattern))
    if box is not None:
        x0, x1, y0, y1 = box
        kept = kept.where(
            F.exists(
                "points",
                lambda p: p["x"].between(F.lit(x0), F.lit(x1)) & p["y"].between(F.lit(y0), F.lit(y1)),
            )
        )
    return kept.select("way_id", "highway", "points")


def road_vertices(roads: DataFrame, *keep: str) -> DataFrame:
    """One row per vertex: ``way_id``, ``keep`` columns, ``seq`` (from 0), ``x, y``."""
    return roads.select("way_id", *keep, F.posexplode("points").alias("seq", "p")).select(
        "way_id", *keep, F.col("seq").cast("int").alias("seq"), F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )


def ranked(hotspots: DataFrame) -> DataFrame:
    """Number a (small, already limited) hotspot ranking from 1 in its order."""
    w = Window.orderBy(*hotspot_order())
    return hotspots.withColumn("rank", F.row_number().over(w).cast("int"))


def map_layers(hotspots: DataFrame, roads: DataFrame) -> DataFrame:
    """``layer, feature_id, seq, x, y``: road vertices plus one row per ranked hotspot."""
    road_rows = road_vertices(roads).select(
        F.lit("road").alias("layer"), F.col("way_id").cast("long").alias("feature_id"), "seq", "x", "y"
    )
    hot_rows = ranked(hotspots).select(
        F.lit("hotspot").alias("layer"),
        F.col("rank").cast("long").alias("feature_id"),
        F.lit(0).cast("int").alias("seq"),
        "x",
        "y",
    )
    return road_rows.unionByName(hot_rows)


def geojson_features(hotspots: DataFrame, roads: DataFrame) -> DataFrame:
    """One GeoJSON ``Feature`` per road (LineString) and per ranked hotspot (Point), as text.

    ``layer, feature_id, feature``: the text loads directly into web-map
    dashboards. Vertices or hotspots without coordinates are left out of the
    geometry (a hotspot at an unknown place has a NULL geometry).
    """
    road_geometry = F.struct(
        F.lit("LineString").alias("type"),
        F.transform(
            F.filter("points", lambda p: p["x"].isNotNull() & p["y"].isNotNull()),
            lambda p: F.array(p["x"], p["y"]),
        ).alias("coordinates"),
    )
    road_rows = roads.select(
        F.lit("road").alias("layer"),
        F.col("way_id").cast("long").alias("feature_id"),
        F.to_json(
            F.struct(
                F.lit("Feature").alias("type"),
                road_geometry.alias("geometry"),
                F.struct(F.col("way_id"), F.col("highway")).alias("properties"),
            )
        ).alias("feature"),
    )
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    point = F.when(located, F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates")))
    hot_rows = ranked(hotspots).select(
        F.lit("hotspot").alias("layer"),
        F.col("rank").cast("long").alias("feature_id"),
        F.to_json(
            F.struct(
                F.lit("Feature").alias("type"),
                point.alias("geometry"),
                F.struct("rank", "count", "min_delta").alias("properties"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("feature"),
    )
    return road_rows.unionByName(hot_rows)
