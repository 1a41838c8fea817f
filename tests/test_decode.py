"""Decoding of position messages and the observation projection."""

import json

from pyspark.sql import functions as F

from fleetpulse.functions.schema import MESSAGE_SCHEMA, leaf_paths

# A complete message with invented values, used as the base of each case.
FULL = {
    "geometry": {"coordinates": [14.41, 50.09], "type": "Point"},
    "properties": {
        "last_position": {
            "bearing": 90,
            "delay": {"actual": 50, "last_stop_arrival": "55", "last_stop_departure": "52"},
            "is_canceled": False,
            "last_stop": {"arrival_time": "2024-01-01T10:59:00+01:00", "departure_time": "2024-01-01T10:59:30+01:00", "id": "S4", "sequence": 4},
            "next_stop": {"arrival_time": "2024-01-01T11:02:00+01:00", "departure_time": "2024-01-01T11:02:30+01:00", "id": "S5", "sequence": 5},
            "origin_timestamp": "2024-01-01T11:01:00+01:00",
            "shape_dist_traveled": "2.4", "speed": "28", "state_position": "on_track", "tracking": True,
        },
        "trip": {
            "agency_name": {"real": "Example Transit", "scheduled": "Example Transit"},
            "cis": {"line_id": "9", "trip_number": "101"},
            "gtfs": {"route_id": "R9", "route_short_name": "9", "route_type": 0, "trip_headsign": "Náměstí", "trip_id": "A", "trip_short_name": "9a"},
            "origin_route_name": "9", "sequence_id": 1,
            "start_timestamp": "2024-01-01T10:50:00+01:00", "vehicle_registration_number": 1001,
            "vehicle_type": {"description_cs": "tramvaj", "description_en": "tram", "id": 2},
            "wheelchair_accessible": True, "air_conditioned": False,
        },
    },
    "type": "Feature",
}


def variant(change):
    msg = json.loads(json.dumps(FULL))
    change(msg)
    return json.dumps(msg, ensure_ascii=False)


def test_schema_has_forty_leaves_in_order():
    paths = leaf_paths(MESSAGE_SCHEMA)
    assert len(paths) == 40
    assert paths[0] == "geometry.coordinates" and paths[-1] == "type"
    assert "properties.trip.gtfs.trip_id" in paths


def test_time_and_coordinate_readers(spark):
    from fleetpulse.functions.parse import coordinate, instant

    df = spark.createDataFrame(
        [
            ("2026-03-16T12:53:19.169+01:00", ["14.5", "50.1"]),
            ("2026-03-16T11:53:19Z", ["NaN", "1"]),
            ("2026-03-16 11:53:19", ["14,41", ""]),
            ("2026-02-30T10:00:00+01:00", []),
        ],
        "t string, c array<string>",
    )
    rows = df.select(
        F.unix_micros(instant(F.col("t"))).alias("m"), coordinate(F.col("c"), 0).alias("x"), coordinate(F.col("c"), 1).alias("y")
    ).collect()
    assert rows[0].m == 1773661999169000 and rows[0].x == 14.5
    assert rows[1].m == 1773661999000000 and rows[1].x != rows[1].x and rows[1].y == 1.0
    assert rows[2].m is None and rows[2].x is None and rows[2].y is None
    assert rows[3].m is None and rows[3].x is None
