import random

import duckdb
import pytest

from fleetpulse.llm import exact_duplicates, near_duplicates
from fleetpulse.llm.exact_duplicates import find_exact_duplicates
from fleetpulse.llm.near_duplicates import SHINGLE, Shingles, find_near_duplicates
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_exact_duplicates_equal_the_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    rows = exact_duplicates.exact_duplicates(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, rows)) == sorted(con.execute(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall())


def test_chunks_that_share_an_identifier_do_not_join_documents(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, "ONE"), (3, "ONE"), (4, None), (5, ""), (None, "two")], "doc_id bigint, text string"
    )
    wanted = {(1, 3, 3), (3, 3, 3), (2, 2, 2), (None, 2, 2), (4, 5, 2), (5, 5, 2)}
    for identifier in (exact_duplicates.chunk_id, lambda chunk: exact_duplicates.F.length(chunk).cast("bigint")):
        monkeypatch.setattr(exact_duplicates, "chunk_id", identifier)
        rows = find_exact_duplicates(docs).collect()
        assert len(rows) == 7
        assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == wanted
    assert find_exact_duplicates(docs.limit(0)).count() == 0


def similarity(one, two):
    """Weighted Jaccard similarity of the shingle multisets, counted plainly."""
    from collections import Counter

    bags = []
    for text in (one, two):
        words = text.lower().split()
        width = min(SHINGLE, len(words))
        bags.append(Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1)))
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = []
    for _ in range(12):
        original = draw.choices(vocabulary, k=draw.randint(60, 300))
        texts.append(" ".join(original))
        for changes in (0, 1, 2, 30):
            copy = list(original)
            for place in draw.sample(range(len(copy)), changes):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    links = {(i, j) for i in range(len(texts)) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8}
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r for r in find_near_duplicates(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == group
    assert all(found[i].kept == (group[i] == i) and found[i].class_size == group.count(group[i]) for i in found)


def test_chains_of_versions_stay_whole(spark, monkeypatch):
    """Each version is close to the next one only, so most links miss the centre of their bucket."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**6)}" for _ in range(260)]
    texts = []
    for version in range(40):
        for place in range(7 * version, 7 * version + 7):
            words[place * 37 % 260] = f"v{version}x{place}"
        texts.append(" ".join(words + ["tail"] * (version % 3)))
    assert all(similarity(a, b) >= 0.75 for a, b in zip(texts, texts[1:]))
    group = list(range(len(texts)))
    for i in range(1, len(texts)):
        if similarity(texts[i - 1], texts[i]) >= 0.8:
            group[i] = group[i - 1]
    rows = find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.class_id for r in sorted(rows)] == group


def test_a_repeated_id_joins_the_groups_of_its_texts(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "ab")
    rows = [(1, one), (1, two), (1, two), (2, one + " end"), (3, two + " end"), (4, "alone"), (None, one)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.class_size) for r in found) == [
        (0, 0, 1), (1, 1, 5), (1, 1, 5), (1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 4, 1)
    ]


def test_parity_sketches_never_differ_more_than_their_sets():
    draw = near_duplicates.np.random.default_rng(1)
    for size in (1, 30, 33, 700):
        one = draw.integers(0, 2**63, size).astype("uint64")
        two = one.copy()
        two[: size // 9] += near_duplicates.np.uint64(1)
        bits = [near_duplicates.np.frombuffer(near_duplicates.parity_sketch(x), "u8") for x in (one, two)]
        assert near_duplicates.np.bitwise_count(bits[0] ^ bits[1]).sum() <= 2 * (size // 9)


def test_near_duplicates_of_odd_rows(spark, odd_documents):
    rows = find_near_duplicates(odd_documents.withColumn("node", odd_documents.lang)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.kept and r.class_size == (2 if r.doc_id == 5 else 1) for r in rows)
    assert find_near_duplicates(odd_documents.limit(0)).count() == 0


def test_each_copy_of_a_shingle_is_an_element():
    assert len(set(Shingles().elements("a a a a a a a a").tolist())) == 4
