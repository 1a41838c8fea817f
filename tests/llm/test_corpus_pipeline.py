import pytest

import corpus_pipeline
from fleetpulse.workspace import run_folder

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN = [" ".join(f"{word}{i}" for i in range(60)) for word in ("apple", "river", "stone", "cloud")]
#: Insults made up for the test.
TOXIC = [f"you zorkface blargh number{i}, you are a zorkface" for i in range(40)]


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with documents of which half are toxic, and labels for all of them."""
    folder = run_folder(spark, "test_corpus")
    texts = [t for i, toxic in enumerate(TOXIC) for t in (toxic, f"a calm text about topic{i} and nothing else")]
    docs = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1 - i % 2, i % 2) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(spark, *docs):
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in docs], SCHEMA)


def left(spark, tables, stage, docs):
    found = STAGES[stage](spark, docs, tables)
    assert found.columns == docs.columns
    return sorted((r.doc_id or 0, r.text) for r in found.collect())


def test_toxic_rows_go_and_clean_ones_with_their_id_stay(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    odd = rows(spark, (907, TOXIC[0] + " indeed"), (907, CLEAN[0]), (None, TOXIC[1]), (None, CLEAN[1]), (900, CLEAN[2]), (900, CLEAN[2]))
    found = left(spark, tables, "toxicity", documents.unionByName(odd))
    assert not [t for _, t in found if "zorkface" in t]
    assert len(found) == len(TOXIC) + 4


@pytest.mark.parametrize("stage", ["exact duplicates", "near duplicates"])
def test_one_row_of_each_text_stays_whatever_the_ids(spark, tables, stage):
    docs = rows(spark, (1, CLEAN[0]), (1, CLEAN[1]), (2, CLEAN[1]), (None, CLEAN[0]), (None, CLEAN[2]), (3, CLEAN[3]), (3, CLEAN[3]))
    assert sorted(t for _, t in left(spark, tables, stage, docs)) == sorted(CLEAN)


def test_secrets_are_hidden_in_every_row(spark, tables):
    # A credential made up for the test.
    docs = rows(spark, (None, "password = hunter2hunter2"), (1, None), (1, "plain"), (1, "plain"))
    found = [r.text for r in STAGES["secrets"](spark, docs, tables).collect()]
    assert len(found) == 4 and found.count("plain") == 2 and None in found
    assert not [t for t in found if t and "hunter2" in t]


def test_every_row_is_packed(spark, tables):
    pieces = STAGES["packing"](spark, rows(spark, (None, None), (1, "plain"), (1, "plain")), tables).collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces) >= 3


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, tables, stage):
    assert STAGES[stage](spark, rows(spark, (1, "x")).limit(0), tables).count() == 0


def test_all_stages(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0
