"""Grouped delay statistics shared by the fleet, route and vehicle-type reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_stats(delay: Column, *quantiles: tuple[str, float]) -> list[Column]:
    """messages, delays (non-NULL), mean_delay and exact quantiles named in ``quantiles``."""
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count(delay).alias("delays"),
        F.avg(delay).cast("double").alias("mean_delay"),
        *[F.percentile(delay, F.lit(q)).cast("double").alias(name) for name, q in quantiles],
    ]


def normalised_label(text: Column) -> Column:
    """Trim surrounding white space and lower-case, so ``Tram``, ``tram`` and ``tram `` agree."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
