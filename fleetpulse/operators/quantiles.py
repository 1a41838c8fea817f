"""Exact and approximate quantiles, and threshold calibration.

Exact quantiles use linear interpolation between closest ranks: for n sorted
values v0..v(n-1) the q quantile sits at position q(n-1). ``F.percentile``
computes this with a partial aggregate that keeps one counter per distinct
value, which stays small for integer delays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def exact_quantile(values: Column, q: float, copies: Column | int = 1) -> Column:
    """Aggregate: the exact ``q`` quantile with linear interpolation; NULL for no values.

    ``copies`` is how often a row's value counts.
    """
    return F.percentile(values, F.lit(q), copies)


def quantile_table(values: DataFrame, column: str, qs: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """One row per q: ``q double, value double`` over the non-NULL values of ``column``."""
    qs = [float(q) for q in qs]
    agg = values.agg(F.percentile(F.col(column), F.array(*[F.lit(q) for q in qs])).alias("_vals"))
    return agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_vals").select(
        "q", F.element_at(F.col("_vals"), F.col("_i") + 1).cast("double").alias("value")
    )


def approx_quantile_table(
    values: DataFrame, column: str, qs: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`quantile_table`, in bounded memory: each value has a rank within
    ``1 / accuracy`` of the requested one (Greenwald-Khanna summaries, merged
    across tasks). The result is always one of the input values."""
    qs = [float(q) for q in qs]
    agg = values.agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), accuracy).alias("_vals")
    )
    return agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_vals").select(
        "q", F.element_at(F.col("_vals"), F.col("_i") + 1).alias("value")
    )


def trimmed_threshold(
    values: DataFrame, column: str, trim: float = 0.01, q: float = 0.05, by: Sequence[str] = ()
) -> DataFrame:
    """Cut the lowest ``trim`` share away as outliers, then take the ``q`` quantile.

    ``cut`` is the exact ``trim`` quantile; values strictly above it are kept;
    ``threshold`` is the exact ``q`` quantile of those (NULL when none is kept,
    as for a constant or single value). One row, or one per ``by`` group.

    Rows are counted per distinct value first. Both quantiles read those
    counts, so the rows are scanned once and never shuffled by group.
    """
    by = list(by)
    v = F.col(column)
    counted = values.groupBy(*by, column).agg(F.count(F.lit(1)).alias("_rows"))
    cuts = counted.groupBy(*by).agg(F.percentile(v, F.lit(trim), F.col("_rows")).alias("cut"))
    if by:
        joined = counted.join(cuts, by, "inner")
    else:
        # The cut is a single row.
        joined = counted.crossJoin(F.broadcast(cuts))
    kept = joined.where(v > F.col("cut")).groupBy(*by).agg(
        F.sum("_rows").alias("kept"), F.percentile(v, F.lit(q), F.col("_rows")).alias("threshold")
    )
    if by:
        out = cuts.join(kept, by, "left")
    else:
        out = cuts.crossJoin(kept)
    return out.select(
        *by,
        F.col("cut").cast("double").alias("cut"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        F.col("threshold").cast("double").alias("threshold"),
    )


def exact_quantile_by_rank(values: DataFrame, by: Sequence[str], column: str, q: float, name: str) -> DataFrame:
    """Exact ``q`` quantile per ``by`` group for values of unbounded cardinality.

    ``F.percentile`` keeps one counter per distinct value in one buffer per
    group; for fine-grained doubles (lags in microseconds) that grows with the
    data. Here each group's values are ranked with the skew-safe sequencer,
    and only the two ranks around position q(n-1) are kept and interpolated.
    Returns ``by`` and ``name`` for groups with at least one non-NULL value.
    """
    from fleetpulse.operators.sequence import sequence

    by = list(by)
    present = values.where(F.col(column).isNotNull()).select(*by, column)
    counts = present.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = sequence(present, by, (column,), (), "_r")
    pos = F.lit(q) * (F.col("_n") - 1)
    lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
    keys = [f"_k{i}" for i in range(len(by))]
    joined = ranked.join(
        counts.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], "_n"),
        [F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)] or F.lit(True),
        "inner",
    )
    picked = joined.where((F.col("_r") == lo) | (F.col("_r") == hi)).groupBy(*by).agg(
        F.max(F.when(F.col("_r") == lo, F.col(column))).alias("_lo"),
        F.max(F.when(F.col("_r") == hi, F.col(column))).alias("_hi"),
        F.first(pos - F.floor(pos)).alias("_frac"),
    )
    return picked.select(
        *by, (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).cast("double").alias(name)
    )
