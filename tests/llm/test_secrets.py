import random
import re

import pytest

from fleetpulse.llm.secret_formats import Automaton, base_spans, find_secrets, mask_secrets, other_tokens


def made_up_key(draw, prefix="AKIA"):
    """An access key invented for the tests."""
    return prefix + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))


@pytest.mark.parametrize(
    "text, spans",
    [
        # All credentials here are made up.
        ("token = abcdef1", [(0, 15, "assign")]),
        ("token=abc token: 'abcdef'", [(10, 24, "assign")]),
        ('my "API_KEY": "a/b+c=d" x', [(4, 22, "assign")]),
        ("secret=token = abcdefgh", []),
        ("AKIA" + "B" * 15 + " " + "AKIA" + "B" * 16, [(20, 40, "access")]),
        ("g" + "0a" * 12 + "G " + "f" * 23, [(1, 25, "hex")]),
        ("é password=" + "9f" * 12, [(2, 35, "assign"), (11, 35, "hex")]),
        ("Key toKen=abcdefg paſſword=abcdefg", []),
    ],
)
def test_known_patterns(text, spans):
    assert base_spans(text) == spans


def test_known_patterns_equal_a_plain_search():
    draw = random.Random(5)
    # Pieces of made-up credentials, joined at random.
    pieces = ["token", "Secret", "passwd", "PASSWORD", "api_key", "apikey", "=", ": ", " = ", "'", '"', " ", "\n", "AKIA", "ABC234", "abc", "9f" * 7, "0", "é"]
    plain = [
        ("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    found = 0
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        wanted = [(m.start(), rank, m.end()) for rank, (_, p, group, least) in enumerate(plain) for m in p.finditer(text) if len(m.group(group)) >= least]
        spans = base_spans(text)
        assert spans == [(a, b, plain[rank][0]) for a, rank, b in sorted(wanted)], text
        free = [m.span() for m in other_tokens(text, [])]
        assert [m.span() for m in other_tokens(text, spans)] == [(a, b) for a, b in free if not any(s < b and a < e for s, e, _ in spans)]
        found += len(spans)
    assert found > 1000


def test_automaton_prefers_its_format():
    draw = random.Random(1)
    keys = Automaton([made_up_key(draw) for _ in range(200)])
    assert keys.size < 60
    assert keys.bits(made_up_key(draw)) > keys.bits("international-2024-report") + 2


def test_a_learnt_format_is_found_without_its_prefix_and_words_are_not(spark):
    draw = random.Random(2)
    rows = [(i, f"the report-of-march-2024-final says {made_up_key(draw)} here") for i in range(60)]
    hidden = made_up_key(draw, "ASIA")
    rows += [(100, f"use {hidden} now"), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumnRenamed("doc_id", "doc_id")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found[100] == [(4, 24, "format")]
    assert all([k for _, _, k in found[i]] == ["access"] for i in range(60))
    assert found[101] == found[102] == []
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[100] == "use " + "*" * 20 + " now"
    assert masked[101] is None and len(masked[0]) == len(rows[0][1]) and "AKIA" not in masked[0]
    assert find_secrets(docs.limit(0)).count() == 0
