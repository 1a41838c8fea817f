"""The fixed schema of one vehicle-position message and helpers to flatten it.

Every topic of the feed carries the same GeoJSON-like ``Feature``: a point
geometry, the vehicle's last position and the trip it serves. The schema is
declared once and used to decode every payload, so no field is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_STOP = _struct(
    ("arrival_time", StringType()),
    ("departure_time", StringType()),
    ("id", StringType()),
    ("sequence", IntegerType()),
)

# Field names, order and types of the feed's position message, as published by
# the feed: 40 leaves in 11 structs.
MESSAGE_SCHEMA = _struct(
    ("geometry", _struct(("coordinates", ArrayType(StringType())), ("type", StringType()))),
    (
        "properties",
        _struct(
            (
                "last_position",
                _struct(
                    ("bearing", IntegerType()),
                    (
                        "delay",
                        _struct(
                            ("actual", IntegerType()),
                            ("last_stop_arrival", StringType()),
                            ("last_stop_departure", StringType()),
                        ),
                    ),
                    ("is_canceled", BooleanType()),
                    ("last_stop", _STOP),
                    ("next_stop", _STOP),
                    ("origin_timestamp", StringType()),
                    ("shape_dist_traveled", StringType()),
                    ("speed", StringType()),
                    ("state_position", StringType()),
                    ("tracking", BooleanType()),
                ),
            ),
            (
                "trip",
                _struct(
                    ("agency_name", _struct(("real", StringType()), ("scheduled", StringType()))),
                    ("cis", _struct(("line_id", StringType()), ("trip_number", StringType()))),
                    (
                        "gtfs",
                        _struct(
                            ("route_id", StringType()),
                            ("route_short_name", StringType()),
                            ("route_type", IntegerType()),
                            ("trip_headsign", StringType()),
                            ("trip_id", StringType()),
                            ("trip_short_name", StringType()),
                        ),
                    ),
                    ("origin_route_name", StringType()),
                    ("sequence_id", IntegerType()),
                    ("start_timestamp", StringType()),
                    ("vehicle_registration_number", IntegerType()),
                    (
                        "vehicle_type",
                        _struct(
                            ("description_cs", StringType()),
                            ("description_en", StringType()),
                            ("id", IntegerType()),
                        ),
                    ),
                    ("wheelchair_accessible", BooleanType()),
                    ("air_conditioned", BooleanType()),
                ),
            ),
        ),
    ),
    ("type", StringType()),
)

# A raw record as a Kafka source returns it.
FEED_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def leaf_paths(schema: StructType = MESSAGE_SCHEMA, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field, in schema order."""
    paths: list[str] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            paths.extend(leaf_paths(field.dataType, path + "."))
        else:
            paths.append(path)
    return paths


def flat_name(path: str) -> str:
    """``properties.trip.gtfs.trip_id`` -> ``properties_trip_gtfs_trip_id``."""
    return path.replace(".", "_")


def flat_leaves(root: str | None = None) -> list[Column]:
    """One column per message leaf, named by its full path with underscores.

    ``root`` names a struct column holding the message; by default the three
    message columns sit at the top level, as in a landed fleet table.
    """
    base = f"{root}." if root else ""
    return [F.col(base + path).alias(flat_name(path)) for path in leaf_paths()]


def decode(payload: Column) -> Column:
    """Parse UTF-8 JSON text against the message schema.

    Field names are case-sensitive and unknown keys are ignored. A payload that
    is not a JSON object decodes to a struct whose fields are all NULL (or to
    NULL when the text is empty); a field of the wrong type becomes NULL while
    its siblings survive; numbers that fill text fields keep their text.
    """
    return F.from_json(payload, MESSAGE_SCHEMA)


def payload_text(value: Column) -> Column:
    """The binary payload read as UTF-8 text."""
    return value.cast("string")
