"""Heavy hitters in bounded memory with Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(keys: DataFrame, error: float) -> DataFrame:
    """``key, count_estimate, total`` for every key that may hold ``error`` of the rows.

    ``keys`` has one string column ``key`` (never NULL). Keys holding at least
    ``2 * error`` of the rows always appear; keys below ``error`` never do.
    Estimates are off by less than ``error`` of the rows. Every task keeps a
    sketch of fixed size, so memory grows neither with rows nor with keys.
    """
    # The sketch errs by at most 3.5 / tracked of the rows, far less than the half error kept between the cut and either bound.
    tracked, cut = math.ceil(32 / error), 1.5 * error
    found = keys.agg(
        F.expr(f"approx_top_k(key, {math.ceil(1 / error)}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    return found.select(F.explode("top").alias("t"), "total").select(
        F.col("t.item").alias("key"), F.col("t.count").alias("count_estimate"), "total"
    ).where(F.col("count_estimate") >= cut * F.col("total"))
