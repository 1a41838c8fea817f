import re
import zlib
from collections import Counter

import pytest

from fleetpulse.llm import common, spelling_variants
from fleetpulse.llm.spelling_variants import LONGEST, near_words, word_counts
from tests.llm.conftest import ODD_TEXTS


def counted_plainly(rows, misspell):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if misspell and drawn % misspell == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 5}


def one_edit(word):
    """All words of known letters one edit away, with ``?`` for any letter put in."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + "?" + b[1:] for a, b in cuts if b} | {a + "?" + b for a, b in cuts}


def near_plainly(words):
    """Near words through shared patterns: every word also stands under itself with a letter hidden."""
    hidden = {}
    for w in words:
        for i in range(len(w)):
            hidden.setdefault(w[:i] + "?" + w[i + 1 :], set()).add(w)
    near = {}
    for w in words:
        found = {p for p in one_edit(w) if p in words}
        near[w] = found.union(*(hidden.get(p, ()) for p in one_edit(w))) - {w}
    return near


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_a_plain_count(spark, data_root, folder):
    docs = common.table(spark, f"{data_root}/{folder}", "documents")
    words = {w: n for w, n in counted_plainly(docs.select("doc_id", "text").collect(), 97).items() if n >= 3}
    near = near_plainly(words)
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    rows = spelling_variants.document_spellings(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(words) > 1000
    assert {tuple(r) for r in rows} == {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_words_of_any_length_meet(spark):
    # Letter runs made up for the test, around the length from which halves are compared.
    words = {"aaaaa", "aaaab", "aaaaaa", "aaabaa", "zzzzz", "ÿÿÿÿÿ", "ÿÿÿÿ÷"}
    for size in (LONGEST - 1, LONGEST, LONGEST + 1, LONGEST + 2, 3001):
        run = ("thequickbrownfox" * 200)[:size]
        words |= {run, run[1:], run[:-1] + "é", run[: size // 2] + "q" + run[size // 2 :], run[: size // 2] + "q" + run[size // 2 + 1 :]}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    rows = near_words(table).collect()
    assert len(rows) == len(set(rows))
    assert {(r.word, r.near) for r in rows} == {(w, o) for w, others in near_plainly(words).items() for o in others}


def test_odd_texts(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 50)
    nobody = spark.createDataFrame([(None, "Hello hellO")], "doc_id bigint, text string")
    for misspell in (0, 2):
        rows = word_counts(odd_documents.select("doc_id", "text").unionByName(nobody), misspell).collect()
        texts = [*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5]), (None, "Hello hellO")]
        assert dict(map(tuple, rows)) == counted_plainly(texts, misspell)
    empty = word_counts(odd_documents.limit(0))
    assert spelling_variants.spelling_variants(empty).count() == 0
