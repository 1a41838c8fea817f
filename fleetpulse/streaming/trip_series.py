"""Keep the numbered trip series current as tram messages land, without rebuilding it.

A message can renumber its whole trip, but no other. Each batch therefore
writes new versions of the trips that it touches to a folder of its own, with a
list of these trips; readers take the newest version of every trip. Files of
earlier batches are never changed, so a batch that is cut short or run again
leaves nothing behind, and the table needs no row-level updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.observations import OBSERVATION_COLUMNS, observations
from fleetpulse.plans.trams import number_observations
from fleetpulse.streaming import published

SERIES_SCHEMA = "trip_msg_order int, timestamp timestamp, trip_id string, x double, y double, delay int"


def current_series(spark: SparkSession, root: str, trips: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """The newest version of every trip under ``root``, or of those in ``trips`` (``trip_id``), from batches earlier than ``before``."""
    batches = [b for b in published.complete_batches(spark, f"{root}/trips") if before is None or b < before]
    if not batches:
        return spark.createDataFrame([], SERIES_SCHEMA)

    def read(part: str, schema: str, ids: list[int]) -> DataFrame:
        folders = [f"{root}/{part}/batch={b}" for b in ids]
        return spark.read.schema(f"{schema}, batch bigint").option("basePath", f"{root}/{part}").parquet(*folders)

    newest = read("trips", "trip_id string", batches).groupBy("trip_id").agg(F.max("batch").alias("newest"))
    newest = newest.withColumnRenamed("trip_id", "known")
    if trips is not None:
        newest = newest.join(trips, F.col("known").eqNullSafe(F.col("trip_id")), "left_semi")
    # At most one row per batch. Folders without a wanted version are not read.
    used = [r.newest for r in newest.select("newest").distinct().collect()]
    if not used:
        return spark.createDataFrame([], SERIES_SCHEMA)
    versions = read("series", SERIES_SCHEMA, used)
    current = F.col("trip_id").eqNullSafe(F.col("known")) & (F.col("batch") == F.col("newest"))
    return versions.join(newest, current, "left_semi").drop("batch")


def merge_batch(messages: DataFrame, root: str, batch_id: int) -> None:
    """Renumber the trips that ``messages`` touches and publish them as batch ``batch_id``."""
    spark = messages.sparkSession
    added = observations(messages)
    trips = added.select("trip_id").distinct()
    before = current_series(spark, root, trips, batch_id).select(*OBSERVATION_COLUMNS)
    published.publish(number_observations(before.unionByName(added)), f"{root}/series", batch_id)
    # Written last: a batch counts once its list of trips is complete.
    published.publish(trips, f"{root}/trips", batch_id)


def start_trip_series(messages: DataFrame, root: str, once: bool = True, every: str | None = None) -> StreamingQuery:
    """Merge a stream of landed tram messages into the series under ``root``, resuming from its checkpoint."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, root, batch_id)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
