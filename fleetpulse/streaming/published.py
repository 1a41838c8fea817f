"""Tables that a streaming query republishes batch by batch.

Each batch writes a new folder ``batch=<id>`` and touches no earlier one, so
readers and a restarted query always find the last complete state. A batch
that is run again replaces its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.workspace import path_exists


def publish(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def publish_next(rows: DataFrame, path: str) -> None:
    """Publish ``rows`` as the newest state of a table that whole runs replace."""
    publish(rows, path, max(complete_batches(rows.sparkSession, path), default=-1) + 1)


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose folders were written to their end, ascending."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folders = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    ids = [f.getPath().getName().removeprefix("batch=") for f in folders]
    return sorted(int(i) for i in ids if i.isdigit() and path_exists(spark, f"{path}/batch={i}/_SUCCESS"))


def latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The last complete batch (earlier than ``before``), for tables that each batch writes whole."""
    ids = [i for i in complete_batches(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={ids[-1]}")


def upserted(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of every key, for tables where each batch writes its changed rows."""
    ids = complete_batches(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/batch={i}" for i in ids]
    rows = spark.read.schema(f"{schema}, batch bigint").option("basePath", path).parquet(*folders)
    names = [c for c in rows.columns if c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*names), "batch").alias("row"))
    return newest.select("row.*")
