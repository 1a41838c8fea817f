"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_groups as join_groups
from fleetpulse.workspace import run_folder


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared storage and read it back.

    Cuts the lineage: later steps read finished files, so a lost executor
    costs only the tasks it ran, and no step before this one runs twice.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_training_fold(doc_id: str = "doc_id") -> Column:
    """True for the four fifths of documents whose labels a model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` training rows of each class as ``doc_id, label, weight``.

    Rows are drawn by a hash of their id. ``weight`` is the number of training
    rows that a drawn row stands for, so weighted shares equal those of all
    labelled training rows. A document labelled more than once counts with its
    highest label.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & in_training_fold())
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    )
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = None
    for value in (0.0, 1.0):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        weight = max(1.0, totals.get(value, 0) / per_class)
        part = part.withColumn("weight", F.lit(float(weight)))
        drawn = part if drawn is None else drawn.unionByName(part)
    return drawn


def read_small_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """A dictionary that computes missing values and starts afresh at ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
