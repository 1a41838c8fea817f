"""Match positions to the nearest street.

Streets are cut into the straight pieces between their vertices and entered in
every grid cell from which they can be reached within the search distance. A
position then meets only the pieces of its own cell. Rows of cells are equally
high; in each row, longitudes are scaled by the row's smallest cosine, so a
cell is never narrower than the search distance, at any latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.geo import finite

METRES_PER_DEGREE = 111_194.93
#: Height of a row of cells in degrees of latitude, about 111 m.
CELL = 0.001
#: Streets less than this farther away than the nearest one tie with it.
TIE_M = 0.001


def pieces(ways: DataFrame) -> DataFrame:
    """``way_id, ax, ay, bx, by``: the lines between neighbouring vertices of ``ways``.

    Every usable vertex starts one piece, which has no length where the next
    vertex is missing. Vertices with a NULL or non-finite coordinate are left
    out together with the lines that touch them.
    """
    usable = finite(F.col("ax")) & finite(F.col("ay"))
    goes_on = finite(F.col("nx")) & finite(F.col("ny"))
    points = F.col("points")
    following = F.concat(F.slice(points, F.lit(2), F.greatest(F.size(points), F.lit(1))), F.array(F.lit(None)))
    return (
        ways.select("way_id", F.inline(F.arrays_zip(points.alias("a"), following.alias("b"))))
        .select("way_id", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"), F.col("b.x").alias("nx"), F.col("b.y").alias("ny"))
        .where(usable)
        .select(
            "way_id", "ax", "ay",
            F.when(goes_on, F.col("nx")).otherwise(F.col("ax")).alias("bx"),
            F.when(goes_on, F.col("ny")).otherwise(F.col("ay")).alias("by"),
        )
    )


def _row_scale(row: Column) -> Column:
    """The smallest cosine of latitude within a row of cells."""
    return F.least(F.abs(F.cos(F.radians(row * CELL))), F.abs(F.cos(F.radians((row + 1) * CELL))))


def _reached_cells(lines: DataFrame, within: float) -> DataFrame:
    """``lines`` once for every cell (``row, cell``) that holds a place within ``within`` metres."""
    reach = F.lit(within / METRES_PER_DEGREE * 1.001)
    low, high = F.least("ay", "by") - reach, F.greatest("ay", "by") + reach
    rows = lines.withColumn("row", F.explode(F.sequence(F.floor(low / CELL), F.floor(high / CELL))))

    def at(latitude: Column) -> Column:
        """Longitude where the line, held to its own ends, crosses a latitude."""
        share = (latitude - F.col("ay")) / F.when(F.col("by") != F.col("ay"), F.col("by") - F.col("ay"))
        return F.col("ax") + F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * (F.col("bx") - F.col("ax"))

    level = F.col("by") == F.col("ay")
    enter = F.when(level, F.col("ax")).otherwise(at(F.col("row") * CELL - reach))
    leave = F.when(level, F.col("bx")).otherwise(at((F.col("row") + 1) * CELL + reach))
    scale = _row_scale(F.col("row"))
    first = F.floor((F.least(enter, leave) * scale - reach) / CELL)
    last = F.floor((F.greatest(enter, leave) * scale + reach) / CELL)
    return rows.withColumn("cell", F.explode(F.sequence(first, last)))


def distance_m(x: Column, y: Column) -> Column:
    """Metres from a position to the piece of its row, on a plane around the position."""
    across = F.cos(F.radians(y))
    ax, ay = (F.col("ax") - x) * across, F.col("ay") - y
    dx, dy = (F.col("bx") - F.col("ax")) * across, F.col("by") - F.col("ay")
    size = dx * dx + dy * dy
    share = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / size))).otherwise(0.0)
    return F.sqrt(F.pow(ax + share * dx, 2) + F.pow(ay + share * dy, 2)) * METRES_PER_DEGREE


def nearest_way(positions: DataFrame, ways: DataFrame, within: float = 50.0) -> DataFrame:
    """``x, y, way_id`` for each distinct position that has a way within ``within`` metres.

    ``positions`` has ``x, y`` (longitude, latitude); rows with a NULL or
    non-finite coordinate and positions far from every way are left out.
    ``ways`` has ``way_id, points``. Of ways that are equally near, the least
    ``way_id`` is taken.
    """
    x, y = F.col("x"), F.col("y")
    places = positions.select("x", "y").where(finite(x) & finite(y)).distinct().withColumn("row", F.floor(y / CELL))
    places = places.withColumn("cell", F.floor(x * _row_scale(F.col("row")) / CELL))
    met = places.join(_reached_cells(pieces(ways), within), ["row", "cell"]).select("x", "y", "way_id", distance_m(x, y).alias("m"))
    near = met.where(F.col("m") <= within).groupBy("x", "y", "way_id").agg(F.min("m").alias("m"))
    nearest = F.min("m").over(Window.partitionBy("x", "y"))
    return near.withColumn("nearest", nearest).where(F.col("m") < F.col("nearest") + TIE_M).groupBy("x", "y").agg(
        F.min("way_id").alias("way_id")
    )
