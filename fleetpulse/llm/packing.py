"""Pack documents into training sequences, similar documents next to each other.

Each document's distinct token ids are projected to four dimensions, and the
point's place on a Hilbert curve is the document's sort key. Documents are
range-partitioned and sorted along the curve, then laid end to end and cut
into sequences, so a sequence holds related text and only the end of a
partition is not full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.byte_tokens import ByteTokens

DIMENSIONS, BITS = 4, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned cell coordinates.

    Walks from the coarsest bit down: each bit's octant is undone by a
    reflection or an exchange of axes, then the axes are Gray-coded and their
    bits interleaved.
    """
    x = cells.astype(np.uint64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        high = np.uint64(1 << bit)
        low = np.uint64((1 << bit) - 1)
        for axis in range(dims):
            upper = (x[axis] & high) != 0
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            if axis:
                x[axis] ^= swapped
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = (key << np.uint64(1)) | ((x[axis] >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """``doc_id, curve, ids``: each text's ids and the closing ``end_id``, as little-endian 16-bit integers."""
    definition = docs.sparkSession.sparkContext.broadcast(common.read_small_file(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(definition.value)
        last_place = np.zeros(1 << 16, np.int64)
        directions = np.random.default_rng(11).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            ids, points = [], np.zeros((batch.num_rows, DIMENSIONS))
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = np.append(tokens.encode(text), end_id)
                if own.max() >= 1 << 16:
                    raise ValueError("ids of this vocabulary do not fit 16 bits")
                ids.append(own.astype("<u2").tobytes())
                places = np.arange(len(own))
                last_place[own] = places
                # An id counts where it stands last. Sorted, so that equal sets give equal sums.
                seen = np.sort(own[last_place[own] == places].astype(np.uint16))
                points[row] = directions.take(seen, 0).sum(0) / np.sqrt(len(seen))
            # The logistic curve spreads the nearly normal coordinates evenly over the cells.
            cells = ((1 << BITS) - 1) / (1 + np.exp(-1.7 * points))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hilbert_keys(cells, BITS)), pa.array(ids, pa.binary())],
                ["doc_id", "curve", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", common.text_or_empty().alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, curve bigint, ids binary")


def _sizes(tokens: int, length: int) -> list[int]:
    """Sizes of the sequences that hold a partition's last ``tokens``: powers of two, which need no padding."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if tokens >> b & 1]


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Cut ``docs`` (``doc_id, text``) into pieces and place them in sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and with ``with_ids`` the ``ids`` themselves.

    A partition's full sequences hold exactly ``length`` tokens (a power of
    two); what is left over goes to shorter sequences whose sizes are powers
    of two, so nothing is padded. A null or empty text is one ``end_id``. Rows
    that repeat a document are packed again. Other columns are ignored.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def place(pieces: list[tuple], sequence: int) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, total in pieces:
            whole = ids.astype("<u4").tobytes()
            rows.append((doc_id, start, len(ids), zlib.crc32(whole), total, sequence, offset, whole if with_ids else None))
            offset += len(ids)
        return rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        types = None

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays[: None if with_ids else -1], columns[: None if with_ids else -1])

        waiting, held, rows = [], 0, []
        for batch in batches:
            types = types or [batch.schema.field("doc_id").type, *[pa.int64()] * 6, pa.binary()]
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, start = np.frombuffer(raw, "<u2"), 0
                while start < len(ids):
                    piece = ids[start : start + length - held]
                    waiting.append((doc_id, start, piece, len(ids)))
                    start, held = start + len(piece), held + len(piece)
                    if held == length:
                        rows += place(waiting, sequence)
                        waiting, held, sequence = [], 0, sequence + 1
                if len(rows) >= 5000:
                    yield emit(rows)
                    rows = []
        for size in _sizes(held, length):
            taken, room = [], size
            while room:
                doc_id, start, ids, total = waiting.pop(0)
                taken.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    waiting.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            rows += place(taken, sequence)
            sequence += 1
        if rows:
            yield emit(rows)

    written = common.stored(tokenised(docs, tokenizer, end_id), "token_ids")
    along = written.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    schema = f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in columns[1:-1]) + (", ids binary" if with_ids else "")
    return along.select("doc_id", "ids").mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece, without the ids."""
    docs = common.table(spark, tables_dir, "documents")
    return pack(docs, common.tokenizer_file("byte_bpe_50k.json"), with_ids=False)
