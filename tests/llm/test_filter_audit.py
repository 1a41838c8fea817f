import re
from itertools import permutations

import pytest

from fleetpulse.llm import common, filter_audit
from fleetpulse.llm.filter_audit import failure_masks, interactions, mask_counts
from tests.llm.conftest import ODD_TEXTS


def failures(docs):
    """The letters of the filters each ``(doc_id, text)`` fails."""
    first = {}
    for i, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = []
    for i, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
            "E": i is not None and i > first[text],
        }
        found.append({letter for letter, yes in failed.items() if yes})
    return found


def audit(docs, good, toxic):
    """Every row of the audit of ``(doc_id, text, lang)``, by running all orders of the filters."""
    failed, rows, shapley = failures([d[:2] for d in docs]), [], {}
    for part in {lang or "" for *_, lang in docs}:
        own = [(i, f) for (i, _, lang), f in zip(docs, failed, strict=True) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                fails = sum(letter in f for _, f in own)
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
                rows.append((
                    part, order, step, len(left), len(removed), fails - len(removed), sum(f == {letter} for _, f in own),
                    sum(i in good for i in removed), sum(i in toxic for i in removed),
                ))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_running_all_orders(spark, data_root, folder):
    docs = common.table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text", "lang").collect()
    labels = common.table(spark, f"{data_root}/{folder}", "labels").collect()
    rows = filter_audit.filter_interactions(spark, f"{data_root}/{folder}").collect()
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    assert len(rows) == 600 * len({d.lang or "" for d in docs})
    assert set(map(tuple, rows)) == audit([tuple(d) for d in docs], good, toxic)


def test_odd_texts_and_labels(spark):
    texts = [*ODD_TEXTS, "One\x1ctwo\x85three\xa0four " * 60, "A b\tc\nd\x0be\x0cf\rg " * 60]
    docs = [(i, t, "x" if i % 2 else None) for i, t in enumerate([*texts, *texts])] + [(None, "a", "x"), (3, "\n", "y"), (3, "\n", "y")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, lang string, mask int")
    letters = [{k for k, bit in filter_audit.FILTERS.items() if r["mask"] & bit} for r in failure_masks(table).collect()]
    assert sorted(map(sorted, letters)) == sorted(map(sorted, failures([d[:2] for d in docs])))
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, None), (None, 1, 1), (2, None, None)], "doc_id bigint, quality int, toxic int")
    rows = interactions(mask_counts(failure_masks(table), labels)).collect()
    assert set(map(tuple, rows)) == audit(docs, {1}, {1})
    assert interactions(mask_counts(failure_masks(table.limit(0)), labels)).count() == 0
