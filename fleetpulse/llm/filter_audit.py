"""Show how text filters interact, whatever order they run in.

Every document becomes one bit mask of the filters it fails. All later work is
done on counts per language and mask. A recursive query extends each prefix of
filters by every unused one, so the metrics of a step are computed once for all
orders that start with the same filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common

CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Letter and bit of each filter: few words, repetitive, capitals, marks, copy.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

#: ``cells``: per part the array of its masks with their counts. Each level applies one more filter:
#: it removes what fails this filter and none of those applied before. ``unused`` lists the filters left
#: for each set of applied ones.
STEPS_SQL = """
WITH RECURSIVE steps AS (
    SELECT part, '' AS prefix, '' AS letter, 0 AS applied, 0 AS step, 0L AS kept, 0L AS removed, 0L AS redundant,
           0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {cells}
  UNION ALL
    SELECT part, concat(prefix, f.letter), f.letter, applied | f.bit, step + 1,
           aggregate(masks, 0L, (t, m) -> t + if(m.mask & (applied | f.bit) = 0, m.docs, 0L)),
           aggregate(masks, 0L, (t, m) -> t + if(m.mask & f.bit != 0 AND m.mask & applied = 0, m.docs, 0L)),
           aggregate(masks, 0L, (t, m) -> t + if(m.mask & f.bit != 0 AND m.mask & applied != 0, m.docs, 0L)),
           aggregate(masks, 0L, (t, m) -> t + if(m.mask = f.bit, m.docs, 0L)),
           aggregate(masks, 0L, (t, m) -> t + if(m.mask & f.bit != 0 AND m.mask & applied = 0, m.good, 0L)),
           aggregate(masks, 0L, (t, m) -> t + if(m.mask & f.bit != 0 AND m.mask & applied = 0, m.toxic, 0L))
    FROM steps JOIN {unused} AS f USING (applied) JOIN {cells} USING (part)
)
SELECT * FROM steps WHERE step > 0
"""


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, part, mask, digest`` of texts: bits of the filters that one text decides, and its SHA-256."""
    for batch in batches:
        masks, digests = [], []
        lengths = pc.utf8_length(batch.column("text")).to_pylist()
        for text, length in zip(batch.column("text").cast(pa.binary()), lengths, strict=True):
            raw = text.as_py()
            words = raw.split()  # Of bytes: at the blank and the control characters from tab to carriage return.
            capitals = len(raw) - len(raw.translate(None, CAPITALS))
            fails = {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * capitals > 3 * length,
                "D": len(raw.translate(None, MARKS)) < len(raw),
            }
            masks.append(sum(FILTERS[letter] for letter, failed in fails.items() if failed))
            digests.append(hashlib.sha256(raw).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "mask", "digest"],
        )


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the filters each row of ``docs`` fails, as the bits of ``FILTERS``.

    ``part`` is the language, empty where it is null. A null text is empty. A
    row fails E if the same text stands in any row with a smaller id; a row
    without an id never does.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), common.text_or_empty().alias("text")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = common.stored(
        texts.mapInArrow(_read_texts, f"doc_id {kind}, part string, mask int, digest binary"), "filter_masks"
    )
    first = read.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copy = F.when(F.col("doc_id") > F.col("first_id"), FILTERS["E"]).otherwise(0)
    return common.join_groups(read, first, ["digest"]).select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents per mask, and those labelled good or toxic.

    A document with several labels is good or toxic if any of them says so.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    return common.join_groups(masks, marks, ["doc_id"], "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"),
        *(F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("good", "toxic")),
    )


def interactions(counts: DataFrame) -> DataFrame:
    """Metrics of every step of every filter order, from the counts of :func:`mask_counts`.

    One row per part, order and step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (fails its filter, but was gone already), ``unique_fails``
    (fails no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``,
    the filter's removals summed over all orders. No documents give no rows.
    """
    spark = counts.sparkSession
    cells = common.stored(
        counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks")), "filter_cells"
    )
    unused = spark.createDataFrame(
        [(applied, letter, bit) for applied in range(1 << len(FILTERS)) for letter, bit in FILTERS.items() if not applied & bit],
        "applied int, letter string, bit int",
    )
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # Rows grow with the parts; the depth is that of the filters.
    try:
        steps = common.stored(spark.sql(STEPS_SQL, cells=cells, unused=unused), "filter_steps")
    finally:
        if before is None:
            spark.conf.unset(limit)
        else:
            spark.conf.set(limit, before)
    size = len(FILTERS)
    # A prefix stands for all orders of the filters left after it.
    orders_after = F.element_at(F.array(*(F.lit(factorial(size - s)) for s in range(1, size + 1))), F.col("step"))
    shapley = steps.groupBy("part", "letter").agg(F.sum(F.col("removed") * orders_after).alias("shapley"))
    orders = steps.where(F.col("step") == size).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step")
    ).withColumn("prefix", F.expr("left(filter_order, step)"))
    return orders.join(steps, ["part", "prefix", "step"]).join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters overlap on all documents, for each language and each of their 120 orders."""
    masks = failure_masks(common.table(spark, tables_dir, "documents"))
    return interactions(mask_counts(masks, common.table(spark, tables_dir, "labels")))
