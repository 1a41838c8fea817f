"""Batch access to stored tables: Parquet files or folders, landed tables, or a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import FLEETS
from fleetpulse.workspace import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``.

    That is ``<tables_dir>/<name>.parquet``, or else ``<tables_dir>/tables/<name>``
    where the collection job lands it. A ``tables_dir`` without a slash is a
    database of the session's catalog.
    """
    if "/" not in tables_dir:
        return spark.table(f"{tables_dir}.{name}")
    landed = f"{tables_dir.rstrip('/')}/tables/{name}"
    if path_exists(spark, landed) and not path_exists(spark, table_path(tables_dir, name)):
        return spark.read.parquet(landed)
    return spark.read.parquet(table_path(tables_dir, name))


def read_fleets(spark: SparkSession, tables_dir: str, fleets: tuple[str, ...] = FLEETS) -> dict[str, DataFrame]:
    """Every fleet table of the folder, keyed by fleet (the table name)."""
    return {fleet: read_table(spark, tables_dir, fleet) for fleet in fleets}
