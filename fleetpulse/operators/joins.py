"""Joins that stay spread over tasks when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Give every row its group's columns; ``groups`` holds one row per key.

    The extra hashed key makes Spark shuffle both sides for this join, also
    where ``groups`` comes partitioned from its aggregate. Adaptive execution
    can then split a group that holds a large share of the rows.
    """
    tag = F.xxhash64(*keys)
    return rows.withColumn("_tag", tag).join(groups.withColumn("_tag", tag), ["_tag", *keys], how).drop("_tag")
