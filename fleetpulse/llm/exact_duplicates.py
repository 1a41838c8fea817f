"""Find equal documents by comparing recipes of content-defined chunks.

A text is cut where its content says so, behind certain two-letter endings, so
equal passages are cut alike. Each chunk gets an identifier, and a document's
ordered list of identifiers is its recipe. Only recipes are compared between
documents. The chunks themselves move once, to prove that no two different
chunks share an identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A chunk has 256 to 4096 characters and ends behind a letter that follows "e" and precedes white space.
CHUNK = r"(?s).{256,4095}?e\w(?=\s)|.{1,4096}"


def normalised(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def shared_identifiers(texts: DataFrame) -> DataFrame:
    """Identifiers (``id``) that stand for more than one chunk of ``texts`` (``text``, normalised)."""
    contents = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    return contents.groupBy(chunk_id(F.col("chunk")).alias("id")).count().where("count > 1").select("id")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) whose texts are equal but for the case of A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    id of the group, whose row stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null texts count as empty, and all
    empty texts are one group. Rows that repeat an id and its text share one
    answer. Rows with a null id are counted and take the group's largest id;
    they stay only where no row of the group has an id. Other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    unclear = common.stored(shared_identifiers(texts), "unclear_chunks")
    recipes = texts.select(
        "doc_id",
        F.transform(chunks(F.col("text")), chunk_id).alias("recipe"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )
    if unclear.isEmpty():
        recipes = recipes.withColumn("exact", F.lit(""))
    else:
        # Recipes with an unclear identifier are also told apart by the text's hash.
        listed = recipes.select("recipe").distinct().withColumn("id", F.explode("recipe"))
        doubtful = listed.join(unclear, "id").select("recipe", F.lit(True).alias("doubtful")).distinct()
        recipes = common.join_groups(recipes, doubtful, ["recipe"], "left").withColumn(
            "exact", F.when(F.col("doubtful"), F.col("text_sha256")).otherwise("")
        )
    groups = recipes.groupBy("recipe", "exact").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return common.join_groups(recipes, groups, ["recipe", "exact"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


#: What find_exact_duplicates returns for a table ``documents``, by comparing whole texts.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM texts WINDOW w AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group."""
    return find_exact_duplicates(common.table(spark, tables_dir, "documents"))
