"""Equal-width histograms as tables, the data behind a distribution chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 100


def histogram(values: DataFrame, column: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """``bin int, lo double, hi double, count bigint`` over the non-NULL integer values.

    Bins span min to max; the last bin is closed. Bin indexes use exact integer
    arithmetic, ``least((v - min) * bins div (max - min), bins - 1)``. A
    constant sample goes to the middle bin and its range is widened by 0.5 on
    each side. Every bin appears, empty ones with count 0; no values, no rows.
    """
    v = F.col(column).cast("long")
    # One row per distinct value: the range and the bins both read these counts, the rows are scanned once.
    present = values.select(v.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_rows"))
    # One row: the range of the sample.
    bounds = present.agg(F.min("_v").alias("_a"), F.max("_v").alias("_b"), F.count(F.lit(1)).alias("_n"))
    span = F.col("_b") - F.col("_a")
    bin_of = F.when(span == 0, F.lit(bins // 2)).otherwise(
        F.least(F.expr(f"((_v - _a) * {bins}) div (_b - _a)"), F.lit(bins - 1))
    )
    counts = (
        present.crossJoin(F.broadcast(bounds))
        .select(bin_of.cast("int").alias("bin"), "_rows")
        .groupBy("bin")
        .agg(F.sum("_rows").alias("count"))
    )
    lo_edge = F.when(span == 0, F.col("_a") - 0.5).otherwise(F.col("_a").cast("double"))
    hi_edge = F.when(span == 0, F.col("_b") + 0.5).otherwise(F.col("_b").cast("double"))
    width = hi_edge - lo_edge
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.crossJoin(F.broadcast(bounds.where(F.col("_n") > 0)))
        .join(counts, "bin", "left")
        .select(
            "bin",
            (lo_edge + F.col("bin") * width / bins).alias("lo"),
            (lo_edge + (F.col("bin") + 1) * width / bins).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
