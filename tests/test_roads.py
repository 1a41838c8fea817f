"""Major-road selection and map layers on made-up ways."""

from fleetpulse.operators.roads import major_roads, map_layers

WAYS = "way_id long, highway string, points array<struct<x: double, y: double>>"
INSIDE = [(14.40, 50.10)]
OUTSIDE = [(13.00, 49.00)]


def ways(spark):
    # Made-up ways: tag variants as they land, inside and outside the map box.
    rows = [
        (1, "primary", INSIDE),
        (2, "primary_link", INSIDE),
        (3, "primary;secondary", INSIDE),
        (4, " secondary", INSIDE),
        (5, "service_road", INSIDE),
        (6, "Primary", INSIDE),
        (7, None, INSIDE),
        (8, "residential", INSIDE),
        (9, "motorway", OUTSIDE),
        (10, "trunk", OUTSIDE + INSIDE),
        (11, "road", [(None, 50.1), (14.4, None)]),
    ]
    return spark.createDataFrame([(i, h, [{"x": x, "y": y} for x, y in p]) for i, h, p in rows], WAYS)


def test_major_roads_in_the_box(spark):
    kept = sorted(r.way_id for r in major_roads(ways(spark)).collect())
    assert kept == [1, 2, 3, 4, 5, 10]


def test_major_roads_without_box(spark):
    kept = sorted(r.way_id for r in major_roads(ways(spark), box=None).collect())
    assert kept == [1, 2, 3, 4, 5, 9, 10, 11]


def test_map_layers_rows(spark):
    hot = spark.createDataFrame(
        [(3, -100, 14.41, 50.09), (5, -90, None, None)], "count long, min_delta long, x double, y double"
    )
    rows = map_layers(hot, major_roads(ways(spark))).collect()
    roads = [r for r in rows if r.layer == "road"]
    spots = sorted((r.feature_id, r.seq, r.x, r.y) for r in rows if r.layer == "hotspot")
    assert len(roads) == 7  # one vertex each, two for way 10
    assert sorted((r.feature_id, r.seq) for r in roads if r.feature_id == 10) == [(10, 0), (10, 1)]
    # Ranked by count: the 5-spike place (NULL position) first.
    assert spots == [(1, 0, None, None), (2, 0, 14.41, 50.09)]


def test_geojson_features(spark):
    import json

    from fleetpulse.operators.roads import geojson_features

    hot = spark.createDataFrame(
        [(3, -100, 14.41, 50.09), (5, -90, None, None)], "count long, min_delta long, x double, y double"
    )
    rows = geojson_features(hot, major_roads(ways(spark))).collect()
    features = {(r.layer, r.feature_id): json.loads(r.feature) for r in rows}
    assert len([k for k in features if k[0] == "road"]) == 6
    road = features[("road", 10)]
    assert road["geometry"] == {"type": "LineString", "coordinates": [[13.0, 49.0], [14.4, 50.1]]}
    assert road["properties"] == {"way_id": 10, "highway": "trunk"}
    assert features[("hotspot", 2)]["geometry"] == {"type": "Point", "coordinates": [14.41, 50.09]}
    assert features[("hotspot", 1)]["geometry"] is None
    assert features[("hotspot", 1)]["properties"] == {"rank": 1, "count": 5, "min_delta": -90}
