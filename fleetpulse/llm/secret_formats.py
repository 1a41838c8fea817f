"""Find credentials in texts, by known patterns and by learnt formats.

Known patterns give assigned passwords, access keys and long hexadecimal keys.
The credentials that they find in the corpus, labelled by their pattern, are
examples from which a probabilistic automaton is inferred per label: examples
form a prefix tree, and states whose continuations are statistically
compatible are merged. Every long token of every text is then scored; one that
an automaton explains far better than ordinary words do is also reported, with
or without a telling word in front of it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common

KINDS = ("assign", "access", "hex")
#: Patterns of the known kinds, in that order. Matches must have at least so many characters in the given group.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: A hexadecimal run of the least length, found faster than by dropping the short ones: runs are taken whole.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Examples per kind that the automata are inferred from, at most.
EXAMPLES_PER_KIND = 500
#: Bits per character by which an automaton must explain a token better than ordinary words do.
LEAST_GAIN = 1.0
#: The least average log2 likelihood per character under the automaton itself.
LEAST_BITS = -3.0
END = "$"


def symbol(character: str) -> str:
    """The class of a character; automata read classes, so few examples suffice."""
    if character.isdigit():
        return "0"
    if "a" <= character <= "z":
        return "a" if character <= "f" else "z"
    return "Z" if character.isupper() else character


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of known patterns, leftmost first and non-overlapping per kind."""
    found, small = [], text.lower()
    # A substring search is far faster than the patterns, and most texts hold none of their fixed parts.
    possible = {"assign": any(map(small.__contains__, ("passw", "secret", "token", "api"))), "access": "AKIA" in text}
    for rank, kind in enumerate(KINDS):
        if not possible.get(kind, True):
            continue
        pattern, group, least = PATTERNS[kind]
        matches = (_LONG_HEX if kind == "hex" else pattern).finditer(text)
        found += [(m.start(), rank, m.end()) for m in matches if m.end(group) - m.start(group) >= least]
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(found)]


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states.

    State merging follows the ALERGIA scheme: states are visited from the
    root; a new state joins the first accepted one whose counts of endings and
    next symbols, and those of their successors, agree within Hoeffding's
    bound at level ``alpha``.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self.spread = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[Counter] = [Counter()]
        for example in examples:
            state = 0
            for s in map(symbol, example):
                self.counts[state][s] += 1
                if s not in self.next[state]:
                    self.next[state][s] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][s]
            self.counts[state][END] += 1
        self._merge()

    def _alike(self, one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for s in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][s] / n - self.counts[b][s] / m) > bound:
                    return False
                if s in self.next[a] and s in self.next[b] and bound < 1:
                    pairs.append((self.next[a][s], self.next[b][s]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to those of ``into`` and its successors."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] += self.counts[b]
            for s, child in self.next[b].items():
                if s in self.next[a]:
                    pairs.append((self.next[a][s], child))
                else:
                    self.next[a][s] = child

    def _merge(self) -> None:
        accepted = [0]
        while open_steps := [(a, s) for a in accepted for s in sorted(self.next[a]) if self.next[a][s] not in accepted]:
            source, s = open_steps[0]
            state = self.next[source][s]
            for other in accepted:
                if self._alike(other, state):
                    self.next[source][s] = other
                    self._fold(other, state)
                    break
            else:
                accepted.append(state)
        self.log = {
            a: {s: math.log2((self.counts[a][s] + 0.01) / (self.counts[a].total() + 0.1)) for s in self.counts[a]}
            for a in accepted
        }
        self.size = len(accepted)

    def bits(self, token: str) -> float:
        """Average log2 likelihood per symbol of the token's class string; unseen steps count little."""
        state, total = 0, 0.0
        for s in map(symbol, token):
            total += self.log[state].get(s, -12.0)
            state = self.next[state].get(s, 0)
        return (total + self.log[state].get(END, -12.0)) / (len(token) + 1)


def other_tokens(text: str, spans: list[tuple[int, int, str]]) -> Iterator[re.Match]:
    """Candidate tokens of ``text`` that touch none of its ``spans`` (by start), in one pass over both."""
    passed, reach = 0, 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(spans) and spans[passed][0] < m.end():
            reach = max(reach, spans[passed][1])
            passed += 1
        if reach <= m.start():
            yield m


def examples_and_words(texts: DataFrame, per_kind: int) -> tuple[dict[str, list[str]], list[str]]:
    """Credentials that the known patterns find, by kind, and long words without digits; each at most ``per_kind``.

    Examples are drawn by a hash of their text, from all documents.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: dict[str, dict[str, str]] = {k: {} for k in (*KINDS, "word")}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = base_spans(text)
                for start, end, kind in spans:
                    m = PATTERNS[kind][0].match(text, start)
                    add(lowest[kind], m.group(PATTERNS[kind][1]) if kind == "assign" else text[start:end])
                for m in other_tokens(text, spans):
                    # Tokens with digits could be credentials of a kind not known yet.
                    if not any(map(str.isdigit, m.group())):
                        add(lowest["word"], m.group())
        rows = [(k, t, h) for k, own in lowest.items() for t, h in sorted(own.items(), key=lambda x: x[1])[:per_kind]]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "token", "draw"])

    def add(own: dict[str, str], token: str) -> None:
        own[token] = hashlib.md5(token.encode()).hexdigest()
        if len(own) >= 8 * per_kind:
            kept = sorted(own.items(), key=lambda x: x[1])[:per_kind]
            own.clear()
            own.update(kept)

    found = texts.select("text").mapInArrow(collect, "kind string, token string, draw string").distinct()
    found = common.stored(found, "credential_examples")
    drawn = {}
    for kind in (*KINDS, "word"):
        drawn[kind] = [r["token"] for r in found.where(F.col("kind") == kind).orderBy("draw").limit(per_kind).collect()]
    return drawn, drawn.pop("word")


def scanner(texts: DataFrame, per_kind: int) -> Callable[[str], list[tuple[int, int, str]]]:
    """Learn the formats of the credentials in ``texts`` and return the function that scans a text."""
    examples, words = examples_and_words(texts, per_kind)
    automata = [Automaton(found) for found in examples.values() if len(found) >= 5]
    ordinary = Automaton(words) if words else None

    def learnt(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
        for m in other_tokens(text, spans):
            token = m.group()
            # A format mixes digits and letters; runs of one class are words or numbers.
            if token.isalpha() or token.isdigit() or not any(map(str.isdigit, token)):
                continue
            explained = max(a.bits(token) for a in automata)
            if explained >= LEAST_BITS and (ordinary is None or explained - ordinary.bits(token) >= LEAST_GAIN):
                yield m.start(), m.end(), "format"

    def scan(text: str) -> list[tuple[int, int, str]]:
        spans = base_spans(text)
        return sorted([*spans, *learnt(text, spans)], key=lambda s: s[0]) if automata else spans

    return scan


def find_secrets(docs: DataFrame, per_kind: int = EXAMPLES_PER_KIND) -> DataFrame:
    """All credentials of ``docs`` (``doc_id, text``), one row per document.

    Returns ``doc_id`` and ``spans``, an array of ``start, end, kind`` in
    characters (end exclusive), by start. Kinds are ``assign``, ``access`` and
    ``hex`` for the known patterns and ``format`` for tokens that only a
    learnt automaton recognises; those never overlap the others. Null texts
    count as empty and hold nothing. Without examples only the known patterns
    count. Repeated rows get equal answers; other columns are ignored.
    """
    texts = docs.select("doc_id", common.text_or_empty().alias("text"))
    scan = scanner(texts, per_kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in scan(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, spans array<struct<start:bigint,end:bigint,kind:string>>")


def mask_secrets(docs: DataFrame, per_kind: int = EXAMPLES_PER_KIND) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by as many asterisks.

    A telling word in front of an assigned credential stays. All rows and
    columns are kept, and texts keep their length.
    """
    scan = scanner(docs.select(common.text_or_empty().alias("text")), per_kind)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for row, text in enumerate(texts):
                spans = scan(text) if text else []
                letters = list(text) if spans else []
                for start, end, kind in spans:
                    if kind == "assign":
                        start = PATTERNS[kind][0].match(text, start).start(2)
                    letters[start:end] = "*" * (end - start)
                if spans:
                    texts[row] = "".join(letters)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def listed(spans: str) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(F.expr(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the known patterns' spans, and all spans of every document."""
    found = find_secrets(common.table(spark, tables_dir, "documents"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in KINDS]
    base = F.sha2(listed("filter(spans, s -> s.kind <> 'format')").cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), listed("spans").alias("spans"))
