"""Number rows within groups in a fixed order and look back one row.

This is the heart of the analysis: a trip's messages are ordered by time and
each message is compared with the one before it. The plain way, a window
partitioned by trip, sends every trip to one task. That is right for ordinary
trips, but a single trip id (or the NULL trip id, or a run of redelivered
copies) may hold a large share of all rows, and one task would then have to
sort and buffer all of it.

``sequence`` therefore splits the work:

* A cheap partial aggregate counts rows per group, and one small job reads
  how many groups exceed ``max_group_rows`` (*hot* groups) and how many rows
  they hold. Without hot groups the plan is the plain window: one shuffle.
* Otherwise ordinary groups still take the window; hot keys (at most
  ``rows / max_group_rows`` of them, so broadcast with a proven size bound)
  route their rows to a split path.
* Hot rows are range-partitioned on (key, order, row tag) into
  ``hot rows / max_group_rows`` partitions. Spark's range partitioner samples
  the keys, so a hot group spreads over many partitions and every partition
  holds a contiguous slice of the global order. Each slice is numbered
  locally; then a fix-up table with one row per (partition, group) slice
  carries the row offset and the last values of the preceding slice. That
  table has at most ``partitions + hot groups`` rows and is broadcast. The
  numbered slices are checkpointed, so both reads of them agree even when
  the input's row order is not stable across recomputation.

Ordering is ascending with NULLs first on every order column. Rows that tie on
all order columns are interchangeable for every result computed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.workspace import shared_root

TRIP_ORDER = ("timestamp", "delay", "x", "y")

# Largest group that one task numbers on its own; larger groups are split.
# A session can override it with this setting, e.g. to match executor memory.
DEFAULT_MAX_GROUP_ROWS = 2_000_000
MAX_GROUP_ROWS_SETTING = "fleetpulse.sequence.maxGroupRows"


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def _null_safe_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str) -> DataFrame:
    cond = None
    for lcol, rcol in pairs:
        term = F.col(lcol).eqNullSafe(F.col(rcol))
        cond = term if cond is None else cond & term
    return left.join(right, cond, how) if cond is not None else left.crossJoin(right)


def number_type(number_name: str) -> str:
    return "int" if number_name == "trip_msg_order" else "bigint"


def sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = TRIP_ORDER,
    carry: Sequence[str] = ("delay",),
    number_name: str = "trip_msg_order",
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``number_name`` (from 1) and ``prev_<c>`` for each ``carry`` column.

    Rows are numbered within each group of ``keys`` (NULL is a key value) by
    ``order`` ascending, NULLs first. ``prev_<c>`` is ``c`` of the preceding row
    of the same group, NULL for a group's first row. With no ``keys`` the whole
    frame is one group. Numbers are bigint; only ``trip_msg_order``, which
    counts one trip's messages, is an int.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    columns = df.columns
    if max_group_rows is None:
        max_group_rows = int(df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    if not keys:
        total = df.count()
        return _sequence_split(df, keys, order, carry, number_name, columns, _slices(total, max_group_rows))

    hot_marks = [f"_hot_key{i}" for i in range(len(keys))]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot = sizes.where(F.col("_group_rows") > F.lit(max_group_rows))
    # One small job: how many hot groups, and how many rows they hold.
    stats = hot.agg(F.count(F.lit(1)).alias("groups"), F.sum("_group_rows").alias("rows")).first()

    w = Window.partitionBy(*keys).orderBy(*_asc(order))

    def numbered(frame: DataFrame) -> DataFrame:
        return frame.select(
            *columns,
            F.row_number().over(w).cast(number_type(number_name)).alias(number_name),
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        )

    if stats["groups"] == 0:
        return numbered(df)

    # At most rows / max_group_rows keys are hot: safe to broadcast.
    marks = hot.select(*[F.col(k).alias(m) for k, m in zip(keys, hot_marks)], F.lit(True).alias("_hot"))
    tagged = _null_safe_join(df, F.broadcast(marks), list(zip(keys, hot_marks)), "left").drop(*hot_marks)
    ordinary = numbered(tagged.where(F.col("_hot").isNull()))
    split = _sequence_split(
        tagged.where(F.col("_hot")).drop("_hot"),
        keys,
        order,
        carry,
        number_name,
        columns,
        _slices(stats["rows"], max_group_rows),
    )
    return ordinary.unionByName(split)


# Upper bound on range partitions; a tiny limit then gives larger slices.
MAX_SLICES = 200_000


def _slices(rows: int, max_group_rows: int) -> int:
    """Range partitions needed so that a slice holds about ``max_group_rows`` rows."""
    return min(MAX_SLICES, max(1, -(-int(rows) // max(1, max_group_rows))))


def _sequence_split(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    number_name: str,
    columns: list[str],
    slices: int,
) -> DataFrame:
    """Number groups that may be too large for one task (see module notes)."""
    tagged = df.withColumn("_row_tag", F.monotonically_increasing_id())
    sort_cols = [*_asc(keys), *_asc(order), F.col("_row_tag").asc()]
    ranged = tagged.repartitionByRange(slices, *sort_cols).withColumn("_slice", F.spark_partition_id())

    wl = Window.partitionBy("_slice", *keys).orderBy(*_asc(order), F.col("_row_tag").asc())
    # The slices are read twice below (for the fix-up table and for the rows).
    # Row tags and slice ids are only stable within one computation, so the
    # numbered slices are checkpointed once to the shared checkpoint folder.
    shared_root(df.sparkSession)
    local = ranged.select(
        *columns,
        "_slice",
        F.row_number().over(wl).alias("_local_n"),
        *[F.lag(c).over(wl).alias(f"_local_prev_{c}") for c in carry],
    ).checkpoint(eager=True)

    # One row per (slice, group): at most partitions + groups rows, where the
    # groups here are hot keys only (or the single whole-frame group).
    last = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.lit(None)
    slices = local.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_slice_rows"),
        F.max_by(last, F.col("_local_n")).alias("_slice_last"),
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    fix_keys = [f"_fix_key{i}" for i in range(len(keys))]
    fix = slices.select(
        F.col("_slice").alias("_fix_slice"),
        *[F.col(k).alias(f) for k, f in zip(keys, fix_keys)],
        F.coalesce(
            F.sum("_slice_rows").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_slice_last").over(ws).alias("_before"),
    )
    joined = _null_safe_join(
        local, F.broadcast(fix), [("_slice", "_fix_slice"), *zip(keys, fix_keys)], "inner"
    )
    first = F.col("_local_n") == 1
    return joined.select(
        *columns,
        (F.col("_offset") + F.col("_local_n")).cast(number_type(number_name)).alias(number_name),
        *[
            F.when(first, F.col("_before").getField(c)).otherwise(F.col(f"_local_prev_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def consecutive_pairs(
    obs: DataFrame,
    keys: Sequence[str] = ("trip_id",),
    carry: Sequence[str] = ("delay",),
    max_group_rows: int | None = None,
    trip_column: str = "trip_id",
) -> DataFrame:
    """Every row that has a predecessor in its trip, with the predecessor's values.

    Rows whose ``trip_column`` is NULL never pair: they belong to no trip.
    Other keys may be NULL and then act as ordinary values. A trip of n rows
    yields n - 1 pairs, numbered by the later row.
    """
    trips = obs.where(F.col(trip_column).isNotNull())
    numbered = sequence(trips, keys, TRIP_ORDER, carry, "trip_msg_order", max_group_rows)
    return numbered.where(F.col("trip_msg_order") > 1)


def delay_delta(pairs: DataFrame) -> Column:
    """Later delay minus earlier delay, widened to bigint; NULL if either is NULL."""
    return F.col("delay").cast("long") - F.col("prev_delay").cast("long")
