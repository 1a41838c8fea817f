import numpy as np
import pytest

from fleetpulse.llm import quality, toxicity
from fleetpulse.llm.quality import basis, fit, score_quality
from fleetpulse.llm.toxicity import fold, score_toxicity


@pytest.mark.parametrize("word, plain", [("That***", "that"), ("i.d.i.0.t!", "idiot"), ("ST*PID", "stpid"), ("...", ""), ("Élève,", "élève")])
def test_folded_spellings(word, plain):
    assert fold(word) == plain


def held_out(spark, data_root, scores, label):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 500
    return np.array([r.predicted for r in rows]), np.array([r[label] for r in rows])


def test_toxicity_of_held_out_documents(spark, data_root):
    predicted, label = held_out(spark, data_root, toxicity.toxicity_scores, "toxic")
    assert predicted[label == 1].mean() > 0.9
    assert predicted[label == 0].mean() < 0.02


def test_quality_of_held_out_documents(spark, data_root):
    predicted, label = held_out(spark, data_root, quality.quality_scores, "quality")
    assert predicted[label == 1].mean() > 0.95
    assert predicted[label == 0].mean() < 0.15


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_odd_rows_and_labels(spark, odd_documents, score, label):
    """Every row gets a score between 0 and 1, whatever the labels hold."""
    schema = f"doc_id bigint, {label} int"
    for known in ([], [(1, 1), (4, None)], [(i, i % 2) for i in range(14)]):
        rows = score(odd_documents.withColumn("score", odd_documents.lang), spark.createDataFrame(known, schema)).collect()
        assert len(rows) == odd_documents.count()
        assert all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == 5}) == 1
    assert score(odd_documents.limit(0), spark.createDataFrame([], schema)).count() == 0


def test_quality_weights_separate_a_mixture():
    """Good texts are known in part; the rest of the mixture is told apart without a bad example."""
    draw = np.random.default_rng(1)
    width = len(quality.RATES) + 1
    good, bad = draw.uniform(0, 0.1, (900, width)), draw.uniform(0, 0.1, (300, width))
    bad[:, 3] = 0.9
    moments = [x.T @ x for x in (basis(np.vstack([good, bad])), basis(good[:200]))]
    weights = fit(*moments, prior=0.75)
    assert (basis(good) @ weights > 0).mean() > 0.97 and (basis(bad) @ weights < 0).mean() > 0.97


def test_distinct_hits_are_counted_to_the_end_of_long_texts(spark):
    # A text and a lexicon made up for the test.
    docs = spark.createDataFrame([(1, "zork " * 1200 + "blarg")], "doc_id bigint, text string")
    features = toxicity.text_features(docs, {"zork": 4.0, "blarg": 4.0}).first().features
    assert dict(zip(toxicity.FEATURES, features, strict=True))["distinct_hits"] == 2


def test_few_labels_still_rank_toxic_texts_higher(spark):
    # Insults made up for the test; three of 30 labelled texts are toxic.
    texts = [f"you blarg{i} zorkface, you zorkface!" if i % 10 == 0 else f"the weather in town{i} is fine" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    toxic = [s for i, s in scores.items() if i % 10 == 0]
    assert min(toxic) > max(s for i, s in scores.items() if i % 10)


def test_prior_of_a_known_mixture():
    """The share of good texts is found without a bad example."""
    draw = np.random.default_rng(2)
    for share in (0.3, 0.6, 0.9):
        good, bad = draw.normal(0.7, 0.15, 20_000), draw.normal(0.2, 0.15, 20_000)
        mixture = np.concatenate([good[: int(20_000 * share)], bad[: int(20_000 * (1 - share))]])
        counts = [np.histogram(x, 100, (-0.5, 1.5))[0] for x in (mixture, draw.normal(0.7, 0.15, 2000))]
        assert abs(quality.estimate_prior(*counts) - share) < 0.06
