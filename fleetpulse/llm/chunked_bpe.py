"""Encode and decode texts with a word BPE, reusing chunks that documents share.

A rolling hash over the characters decides where a text is cut, so copies of a
passage are cut alike wherever they stand. A chunk is encoded once per Python
worker and then reused. A cut may fall inside a word; the ids next to the cut
are then wrong, and the text between the last white space before the cut and
the first one after it is encoded again. White space is where both readings
agree: this vocabulary never merges across it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import common
from fleetpulse.llm.common import Remembered

#: Characters in the rolling window, and the share of places that are cut.
WINDOW, MEAN_CHUNK = 16, 512


def cut_places(text: str) -> list[int]:
    """Where to cut ``text``: behind windows whose polynomial hash has its top bits at zero."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    if len(codes) <= WINDOW:
        return [len(codes)]
    mixed = codes * np.uint32(2654435761)
    mixed ^= mixed >> np.uint32(15)
    # Doubling the span each time hashes all windows of 16 characters in four steps.
    span, factor = 1, 0x01000193
    while span < WINDOW:
        mixed = mixed[:-span] * np.uint32(factor) + mixed[span:]
        factor, span = factor * factor % (1 << 32), span * 2
    hits = np.flatnonzero(mixed < np.uint32((1 << 32) // MEAN_CHUNK)) + WINDOW
    places = hits.tolist()
    return places if places and places[-1] == len(codes) else [*places, len(codes)]


class Encoded:
    """Ids and decoded text of a run of whole words, ready to be joined with others."""

    __slots__ = ("count", "ids", "text")

    def __init__(self, count: int, ids: str, text: str) -> None:
        self.count, self.ids, self.text = count, ids, text


class ChunkedBpe:
    """``encode(text)`` gives the number of ids, the decimal ids and the decoded text.

    ``definition`` is a ``tokenizers`` JSON file whose model drops white space
    and has no decoder, so that tokens are joined by single spaces.
    """

    def __init__(self, definition: str, words: int = 300_000, chunks: int = 20_000) -> None:
        from tokenizers import Tokenizer

        self._bpe = Tokenizer.from_str(definition)
        self._bpe.no_truncation()
        self._bpe.no_padding()
        if self._bpe.decoder is not None:
            raise ValueError("this vocabulary needs its own decoder")
        self._word = Remembered(self._encode_word, words)
        self._chunk = Remembered(self._encode_chunk, chunks)

    def _encode_word(self, word: str) -> Encoded:
        ids = self._bpe.encode(word, add_special_tokens=False).ids
        return Encoded(len(ids), " ".join(map(str, ids)), self._bpe.decode(ids, skip_special_tokens=False))

    def _encode_words(self, words: list[str]) -> Encoded:
        parts = [w for w in map(self._word.__getitem__, words) if w.count]
        return Encoded(
            sum([w.count for w in parts]), " ".join([w.ids for w in parts]), " ".join([w.text for w in parts])
        )

    def _encode_chunk(self, chunk: str) -> tuple[str, Encoded | None, str]:
        """The open start, the whole words and the open end of a chunk."""
        words = chunk.replace("\n", " ").split(" ")
        if len(words) == 1:
            return chunk, None, ""
        return words[0], self._encode_words(words[1:-1]), words[-1]

    def encode(self, text: str) -> tuple[int, str, str]:
        parts, broken, start = [], "", 0
        for end in cut_places(text):
            head, body, tail = self._chunk[text[start:end]]
            start = end
            broken += head
            if body is not None:
                parts += (self._word[broken], body)
                broken = tail
        parts = [p for p in (*parts, self._word[broken]) if p.count]
        return sum(p.count for p in parts), " ".join([p.ids for p in parts]), " ".join([p.text for p in parts])


def encode_and_decode(docs: DataFrame, tokenizer: str, with_text: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces), ``decoded_sha256`` (of the decoded text in UTF-8), and with
    ``with_text`` also ``ids`` (the decimal ids) and ``decoded``. Null texts
    count as empty and have no ids. Repeated rows are encoded alike; other
    columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(common.read_small_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ChunkedBpe(definition.value)
        for batch in batches:
            counts, ids_hashes, text_hashes, ids, texts = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                count, numbers, decoded = bpe.encode(text)
                counts.append(count)
                ids_hashes.append(hashlib.sha256(numbers.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_text:
                    ids.append(numbers)
                    texts.append(decoded)
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_text:
                arrays += [pa.array(ids, pa.string()), pa.array(texts, pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    texts = docs.select("doc_id", common.text_or_empty().alias("text"))
    return texts.mapInArrow(run, schema + (", ids string, decoded string" if with_text else ""))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of every document's ids and of the text that they decode to."""
    docs = common.table(spark, tables_dir, "documents")
    return encode_and_decode(docs, common.tokenizer_file("word_bpe_49k.json"), with_text=False)
