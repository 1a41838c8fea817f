"""Score the quality of texts from trusted good documents and unlabelled text.

Positive-unlabelled learning: only documents labelled good are examples; all
other documents are a mixture of good and bad in which the share of good ones
(the class prior) is estimated from the two alone. The linear scorer ``g`` minimises

    prior * E_good[loss(g)] + max(0, E_all[loss(-g)] - prior * E_good[loss(-g)])

The second part estimates the loss on bad text and is kept from going below
zero, where it could only fit noise. With the squared loss this risk depends
on the first and second moments of the features alone, so one distributed pass
over all documents is all the training there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.common import Remembered

#: Rates of the text, each cut into steps at these heights.
RATES = (
    "repeated_words", "repeated_neighbours", "repeated_triples", "capitals", "sign_tails", "separators", "digits",
    "long_words", "short_words", "commonest_word",
)
STEPS = (0.01, 0.05, 0.15, 0.3, 0.5, 0.8)
WIDTH = 2 + len(RATES) * (1 + len(STEPS))


def describe(word: str) -> int:
    """A word's hash, with its length and kind in the low bits."""
    core = word.rstrip(".,;:")
    tail = len(core) > 2 and not core[-1].isalnum() and core[-1] == core[-2]
    flags = (core.isupper() and len(core) > 1) | tail << 1 | (not any(map(str.isalnum, word))) << 2 | any(map(str.isdigit, word)) << 3
    return (hash(word) & 0xFFFFFFFFFFFF) << 10 | min(len(word), 63) << 4 | flags


def rates(codes: np.ndarray) -> list[float]:
    if not len(codes):
        return [0.0] * len(RATES)
    n, length = len(codes), codes >> 4 & 63
    names, counts = np.unique(codes >> 10, return_counts=True)
    neighbours = (codes[1:] == codes[:-1]).mean() if n > 1 else 0.0
    triples = codes[2:] * 3 + codes[1:-1] * 1_000_003 + codes[:-2] * 998_244_353
    return [
        1 - len(names) / n, neighbours, 1 - len(np.unique(triples)) / len(triples) if n > 2 else 0.0,
        (codes & 1).mean(), (codes >> 1 & 1).mean(), (codes >> 2 & 1).mean(), (codes >> 3 & 1).mean(),
        (length > 20).mean(), (length < 3).mean(), counts.max() / n,
    ]


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, rates`` of every text: the rates and the logarithm of the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(describe, 400_000)
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                words = text.split()
                codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                found.append([*rates(codes), np.log1p(len(words)) / 10])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))], ["doc_id", "rates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", common.text_or_empty().alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, rates array<float>")


def basis(found: np.ndarray) -> np.ndarray:
    """A constant, the length, and every rate with its steps, one row per text."""
    steps = [(found[:, :-1] > s).astype(float) for s in STEPS]
    return np.hstack([np.ones((len(found), 1)), found[:, -1:], found[:, :-1], *steps])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), len(RATES) + 1)


def _moments(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the outer products of the basis over all texts and over those labelled good."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, WIDTH, WIDTH))
        for batch in batches:
            x = basis(_matrix(batch.column(0)))
            good = x[batch.column(1).to_numpy(zero_copy_only=False)]
            total += np.stack([x.T @ x, good.T @ good])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    cells = features.select("rates", "good").mapInArrow(add, "sums array<double>").select(F.posexplode("sums"))
    sums = np.zeros(2 * WIDTH * WIDTH)
    for r in cells.groupBy("pos").agg(F.sum("col").alias("s")).collect():
        sums[r["pos"]] = r["s"]
    return tuple(sums.reshape(2, WIDTH, WIDTH))


def fit(every: np.ndarray, good: np.ndarray, prior: float, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk; the constant is the first basis function.

    The risk on bad text enters with a factor between 0 and 1: 1 while it is
    positive at the minimum, else the largest factor that keeps it at zero.
    """
    every, good = every / every[0, 0], good / good[0, 0]
    ridge = penalty * np.eye(len(every))

    def solve(factor: float) -> tuple[np.ndarray, float]:
        # Squared loss (1 - g)^2 / 4 on good text, (1 + g)^2 / 4 on bad text.
        curvature = factor * every + prior * (1 - factor) * good + ridge
        w = np.linalg.solve(curvature, prior * (1 + factor) * good[0] - factor * every[0])
        loss = [(w @ m @ w + 2 * w @ m[0] + 1) / 4 for m in (every, good)]
        return w, loss[0] - prior * loss[1]

    low, high = 0.0, 1.0
    weights, bad_risk = solve(high)
    if bad_risk >= 0:
        return weights
    for _ in range(40):
        middle = (low + high) / 2
        weights, bad_risk = solve(middle)
        low, high = (middle, high) if bad_risk >= 0 else (low, middle)
    return weights


def estimate_prior(every: np.ndarray, good: np.ndarray) -> float:
    """Share of good texts in a mixture, from the counts per score of all texts and of the known good ones.

    Good texts alone bring the share of all texts above a score to ``prior``
    times their own share there. The ratio of both shares is therefore no less
    than the prior, and equals it where no bad text scores as high. The
    smallest ratio is taken, over scores that at least half of the good reach.
    """
    all_above, good_above = (np.cumsum(counts[::-1]) / counts.sum() for counts in (every, good))
    reached = good_above >= 0.5
    return float(min(1.0, (all_above[reached] / good_above[reached]).min()))


def _score_counts(features: DataFrame, weights: np.ndarray, bins: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Counts per step of the score of all texts and of those labelled good."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g = np.clip((basis(_matrix(batch.column(0))) @ weights + 2) / 4, 0, 1)
            yield pa.RecordBatch.from_arrays([pa.array((g * (bins - 1)).astype(np.int32)), batch.column(1)], ["bin", "good"])

    counts = np.zeros((2, bins))
    placed = features.select("rates", "good").mapInArrow(place, "bin int, good boolean")
    for r in placed.groupBy("bin").agg(F.count("*").alias("every"), F.count_if("good").alias("known")).collect():
        counts[:, r["bin"]] = r["every"], r["known"]
    return counts[0], counts[1]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id, text``) as learnt from ``labels`` (``doc_id, quality``).

    Returns ``doc_id`` and ``score`` between 0 and 1, an estimate of the
    probability that the text is good, for every row. Examples are all
    training rows labelled 1, and all documents serve as unlabelled text;
    labels of 0 and null labels are ignored. A first scorer, fitted for even
    shares, serves to estimate the prior. Null texts count as empty, repeated
    rows score alike. Without an example the score is 0.5.
    """
    features = common.stored(text_features(docs), "quality_features")
    known = labels.where((F.col("quality") == 1) & common.in_training_fold()).select("doc_id", F.lit(True).alias("good")).distinct()
    marked = features.join(known, "doc_id", "left").withColumn("good", F.col("good").isNotNull())
    every, good = _moments(marked)
    if not good[0, 0]:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    prior = estimate_prior(*_score_counts(marked, fit(every, good, 0.5)))
    weights = fit(every, good, prior)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g = basis(_matrix(batch.column(1))) @ weights
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip((g + 1) / 2, 0, 1))], ["doc_id", "score"])

    return features.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out from learning."""
    scored = score_quality(common.table(spark, tables_dir, "documents"), common.table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", (~common.in_training_fold()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
