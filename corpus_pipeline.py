"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame. ``run`` writes every stage's result
to the shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.exact_duplicates import find_exact_duplicates
from fleetpulse.llm.near_duplicates import find_near_duplicates
from fleetpulse.llm.packing import pack
from fleetpulse.llm.secret_formats import mask_secrets
from fleetpulse.llm.toxicity import score_toxicity


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, and the name of that column.

    Ids may be missing or repeated, so stages decide about rows by this number.
    It is the row's place in its Parquet file, which no rerun changes; a table
    that is not read straight from files is stored first.
    """
    number = "row_number" + "_" * max(map(len, docs.columns))
    places = [F.col("_metadata.file_path").alias(number + "file"), F.col("_metadata.row_index").alias(number)]
    try:
        placed = docs.select("*", *places)
    except AnalysisException:
        placed = common.stored(docs, "documents").select("*", *places)
    # One row per file.
    files = sorted(r[0] for r in placed.select(number + "file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), f"{number}before bigint, {number}file string")
    place = F.col(number + "before") * (1 << 40) + F.col(number)
    return placed.join(F.broadcast(numbers), number + "file").select(*docs.columns, place.alias(number)), number


def _kept(rows: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is the ``doc_id`` of a row of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias(number)), number, "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, judged row by row.

    Null texts are clean, repeated rows are judged alike, and rows without an
    id are judged like others. An empty table stays empty.
    """
    rows, number = _numbered(docs)
    scores = score_toxicity(rows, common.table(spark, sf_dir, "labels"), keep=(number,))
    return _kept(rows, number, scores.where("score >= 0.5").select(F.col(number).alias("doc_id")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each distinct text, whatever the ids of its copies.

    Null and empty texts are one text, of which one row stays. An empty table stays empty.
    """
    rows, number = _numbered(docs)
    return _kept(rows, number, find_exact_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, whatever their ids.

    Repeated rows are near copies of each other. An empty table stays empty.
    """
    rows, number = _numbered(docs)
    return _kept(rows, number, find_near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).where("not kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with asterisks in place of credentials. Null texts, ids and repeated rows stay as they are."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and places in sequences of 1024 tokens.

    Null texts are packed as empty ones, repeated rows again; an empty table gives no pieces.
    """
    return pack(docs, common.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the table ``documents`` through all stages."""
    docs = common.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), "corpus")
    return docs
