"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learnt from labelled documents: words and word beginnings that
toxic documents hold far more often than clean ones. Every text then gives
densities of lexicon hits, their distance to second-person words, and rates of
capitals, punctuation and disguised spellings. Gradient-boosted trees score
these features, and an isotonic curve turns the trees' output into a
probability. The curve is fitted on the output of trees that did not see the
row in question, so every label serves both steps.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.common import Remembered

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros vuestro".split()
)
#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Labelled documents of each class that the lexicon, trees and curve are fitted on, at most.
SAMPLE_PER_CLASS = 4000
#: Entries of the lexicon, at most; an entry's least log odds, and its least likelihood ratio statistic,
#: which about one in a hundred thousand terms reaches by chance.
LEXICON_SIZE, LEAST_ODDS, LEAST_RATIO = 500, 3.0, 20.0

#: Parts of the labelled rows; each is scored by trees fitted on the others.
PARTS = 3
#: Rarer labels than this leave the curve less weight than the trees' own output.
TRUSTED_LABELS = 10

FEATURES = (
    "hits", "hit_share", "strongest", "distinct_hits", "hits_near_you", "nearest_you", "you_share",
    "caps_share", "exclamations", "questions", "symbols", "disguised_share", "words",
)
_ENDS = re.compile(r"^\W+|\W+$")
_INNER = re.compile(r"[\W_]+")


def fold(word: str) -> str:
    """Lower case, without signs, digits read as the letters they resemble."""
    return _INNER.sub("", _ENDS.sub("", word).lower().translate(LOOKALIKES))


def terms(word: str) -> list[str]:
    """What the lexicon may know a word by: the folded word and its beginnings (marked ``*``)."""
    plain = fold(word)
    return [plain, *[plain[:n] + "*" for n in (4, 5, 6) if len(plain) >= n]] if len(plain) > 2 else []


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Telling terms of labelled documents (``text, label, weight``) with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(terms, 300_000)
        for batch in batches:
            seen = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[label].update({t for w in set(text.split()) for t in known[w]})
            every = list(seen[0.0] | seen[1.0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *[pa.array([seen[k][t] for t in every], pa.int64()) for k in (1.0, 0.0)]],
                ["term", "toxic", "clean"],
            )

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    counts = sample.select("text", "label").mapInArrow(count, "term string, toxic bigint, clean bigint")
    share = toxic / max(1, toxic + clean)
    a, b = F.col("toxic"), F.col("clean")
    odds = F.log((a + 0.5) / (toxic + 1 - a)) - F.log((b + 0.5) / (clean + 1 - b))
    surprise = a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0)
    telling = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
        .select("term", odds.alias("odds"), (2 * surprise).alias("ratio"))
        .where((F.col("odds") >= LEAST_ODDS) & (F.col("ratio") >= LEAST_RATIO))
        .orderBy(F.desc("ratio"), "term").limit(LEXICON_SIZE)
    )
    return {r["term"]: r["odds"] for r in telling.collect()}


def text_features(docs: DataFrame, lexicon: dict[str, float], keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``features`` (in the order of ``FEATURES``) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def describe(word: str) -> int:
        """Strength of a lexicon hit in sixteenths, and flags: you, capitals, disguised."""
        strength = max([shared.value.get(t, 0.0) for t in terms(word)], default=0.0)
        core = _ENDS.sub("", word)
        disguised = any(c.isalpha() for c in core) and not core.isalpha() and bool(re.search(r"[^\W\d_][\d@$!*._]+[^\W\d_]", core))
        return int(strength * 16) << 3 | (core.lower() in SECOND_PERSON) | (len(core) > 2 and core.isupper()) << 1 | disguised << 2

    def row(text: str, codes: np.ndarray, words: list[str]) -> list[float]:
        n = max(1, len(codes))
        hits, you = np.flatnonzero(codes > 7), np.flatnonzero(codes & 1)
        gap = 50.0
        near = 0
        if len(hits) and len(you):
            after = np.searchsorted(you, hits)
            gaps = np.minimum(np.abs(hits - you[np.maximum(after - 1, 0)]), np.abs(you[np.minimum(after, len(you) - 1)] - hits))
            gap, near = min(50.0, float(gaps.min())), int((gaps <= 5).sum())
        size = max(1, len(text))
        return [
            len(hits), len(hits) / n, (codes.max(initial=0) >> 3) / 16, len({words[i] for i in hits}), near, gap, len(you) / n,
            (codes & 2).astype(bool).mean() if len(codes) else 0.0, text.count("!") / size, text.count("?") / size,
            sum(map(text.count, "*#$%&@|")) / size, (codes & 4).astype(bool).mean() if len(codes) else 0.0, np.log1p(len(codes)),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(describe, 400_000)
        for batch in batches:
            features = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                words = text.split()
                features.append(row(text, np.fromiter(map(known.__getitem__, words), np.int64, len(words)), words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(features, pa.list_(pa.float64()))], [*batch.schema.names[:-1], "features"]
            )

    chosen = docs.select("doc_id", *keep, common.text_or_empty().alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, f"{kept}, features array<double>")


def _fit_trees(rows: DataFrame) -> GBTClassificationModel:
    return GBTClassifier(
        labelCol="label", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=5, cacheNodeIds=False
    ).fit(rows.select("label", "weight", array_to_vector("features").alias("features")))


def _tree_output(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' own probability ``raw`` in place of the features."""
    kept = [c for c in rows.columns if c != "features"]
    ready = rows.select(*kept, array_to_vector("features").alias("features"))
    return trees.transform(ready).select(*kept, vector_to_array("probability")[1].alias("raw"))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score ``docs`` (``doc_id, text``) as learnt from ``labels`` (``doc_id, toxic``).

    Returns ``doc_id``, the columns ``keep`` and ``score``, the calibrated
    probability that the text is toxic, for every row. Only training rows are
    learnt from, at most ``per_class`` of each class. Null labels are ignored,
    null texts count as empty, and repeated rows score alike. Without labelled
    documents of both classes there is nothing to tell apart: every score is
    the share of toxic labels, or 0 without any.
    """
    chosen = F.broadcast(common.labelled_sample(labels, "toxic", per_class))
    sample = common.stored(
        docs.select("doc_id", common.text_or_empty().alias("text")).join(chosen, "doc_id"), "toxicity_sample"
    )
    classes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        share = float(next(iter(classes), 0.0))
        return docs.select("doc_id", *keep, F.lit(share).alias("score"))
    lexicon = learn_lexicon(sample)
    # Each part holds its share of either class; a class has at most ``per_class`` rows.
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")) % PARTS
    rows = common.stored(text_features(sample, lexicon, ("label", "weight")).withColumn("part", turn), "toxicity_features")
    trees = _fit_trees(rows)
    if min(classes.values()) < 2:
        unseen = _tree_output(trees, rows)
    else:
        parts = [_tree_output(_fit_trees(rows.where(F.col("part") != p)), rows.where(F.col("part") == p)) for p in range(PARTS)]
        unseen = reduce(DataFrame.unionByName, parts)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="fitted").fit(unseen)
    trust = min(classes.values()) / (min(classes.values()) + TRUSTED_LABELS)
    score = trust * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("fitted"))) + (1 - trust) * F.col("raw")
    return curve.transform(_tree_output(trees, text_features(docs, lexicon, keep))).select("doc_id", *keep, score.alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from learning."""
    scored = score_toxicity(common.table(spark, tables_dir, "documents"), common.table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", (~common.in_training_fold()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
