"""Group nearly equal documents with weighted MinHash signatures made by darts.

A document is the multiset of its five-word shingles. Darts are thrown at a
line of ranks per copy of a shingle, at places and signature coordinates that
only a hash decides, so equal shingles are hit alike in every document. The
earliest dart of each coordinate is kept. Two documents agree in a coordinate
with the probability of their weighted Jaccard similarity, and the number of
darts a document needs hardly depends on its length.

Documents that agree in a whole band of coordinates meet in a bucket. Each is
first compared with the best-connected documents of its buckets, and links of
enough similarity are followed to groups. That settles all pairs inside a
group. Where a bucket still spans several groups, its members outside the
largest one are held against all others by small parity sketches, which never
rule out a similar pair, and the pairs that remain are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.common import Remembered
from fleetpulse.operators.components import connected_components

SHINGLE, SIMILARITY = 5, 0.8
#: 20 bands of 5 coordinates: documents of similarity 0.8 miss each other in all bands once in 3000 times.
BANDS, ROWS = 20, 5
#: Expected darts per coordinate beyond those that fill every coordinate at all.
SPARE_DARTS = 4
#: Words that are sketched at once.
BLOCK = 400_000
#: A block of parity sketches holds at most so many documents and, unless it is one document, so many bytes.
BLOCK_MEMBERS, BLOCK_BYTES = 1024, 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The finalising step of splitmix64: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """``elements(text)``: one distinct 64-bit number for each copy of each shingle, sorted."""

    def __init__(self) -> None:
        self._word = Remembered(lambda w: xxhash.xxh3_64_intdigest(w), 500_000)

    def elements(self, text: str) -> np.ndarray:
        words = text.lower().split()
        codes = np.fromiter(map(self._word.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE, len(codes))
        if not width:
            return codes
        shingles = np.zeros(len(codes) - width + 1, np.uint64)
        for i in range(width):
            shingles = mix(shingles + codes[i : i + len(shingles)] + _GOLDEN)
        shingles.sort()
        first = np.r_[True, shingles[1:] != shingles[:-1]]
        copy = np.arange(len(shingles)) - np.maximum.accumulate(np.where(first, np.arange(len(shingles)), 0))
        return np.sort(mix(shingles + copy.astype(np.uint64) * _GOLDEN))


def signatures(documents: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Rank of the earliest dart in each coordinate, one row per document."""
    sizes = np.array([len(d) for d in documents])
    alive = np.concatenate(documents) if len(documents) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(documents)), sizes)
    reach = coordinates * (math.log(coordinates) + SPARE_DARTS) / np.maximum(sizes, 1)
    earliest = np.full(len(documents) * coordinates, np.inf)
    rank, throw = np.zeros(len(alive)), 0
    while len(alive):
        throw += 1
        dart = mix(alive + np.uint64(throw * int(_GOLDEN) % (1 << 64)))
        # Gaps between darts are exponential, as for a Poisson process of unit rate.
        rank = rank - np.log(((dart >> np.uint64(12)).astype(float) + 0.5) / (1 << 52))
        kept = rank < reach[owner]
        alive, owner, rank, dart = alive[kept], owner[kept], rank[kept], dart[kept]
        np.minimum.at(earliest, owner * coordinates + (dart & np.uint64(0xFFF)).astype(np.int64) % coordinates, rank)
    return earliest.reshape(len(documents), coordinates)


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    bits = ranks.view(np.uint64).reshape(len(ranks), -1, ROWS)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * _GOLDEN + bits[:, :, row])
    return keys.view(np.int64)


def parity_sketch(elements: np.ndarray) -> bytes:
    """Bits that tell for which places an odd number of elements falls there.

    Two sketches of one length differ in at most as many bits as their sets
    differ in elements. The length in bytes is the least power of two from 8
    on that gives each element two bits. Folding the halves of a sketch with
    exclusive or gives the sketch of half the length.
    """
    width = 8
    while 4 * width < len(elements):
        width *= 2
    places = np.bincount((elements & np.uint64(8 * width - 1)).astype(np.int64), minlength=8 * width)
    return np.packbits((places & 1).astype(np.uint8), bitorder="little").tobytes()


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, size, content, bands, parity``: shingles, a hash of their multiset, band keys (none for empty texts), parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()

        def block(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            keys = band_keys(signatures(sets, BANDS * ROWS))
            content = [int(s.sum(dtype=np.uint64)) ^ len(s) for s in sets]
            bands = [k.tolist() if len(s) else [] for k, s in zip(keys, sets, strict=True)]
            arrays = [
                pa.array(ids, id_type), pa.array(list(map(len, sets)), pa.int64()),
                pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64())),
                pa.array(map(parity_sketch, sets), pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "size", "content", "bands", "parity"])

        for batch in batches:
            id_type, ids, sets, held = batch.schema.field(0).type, [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                sets.append(shingles.elements(text))
                held += len(sets[-1])
                if held >= BLOCK:
                    yield block(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield block(ids, sets)

    return docs.mapInArrow(run, "doc_id bigint, size bigint, content bigint, bands array<bigint>, parity binary")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``key, node, n``: the places of ``nodes`` (``node, bands``) in buckets that hold ``n > 1`` of them."""
    places = nodes.select("node", F.explode("bands").alias("key"))
    crowded = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return common.join_groups(places, crowded, ["key"])


def central_pairs(places: DataFrame) -> DataFrame:
    """``a, b``: every node of ``places`` with two chosen partners of each of its buckets.

    Partners are the bucket's best-connected node, which shares most buckets
    with others and so stands at the centre of a family of copies, and its
    smallest node. The pairs grow with the nodes, not with a bucket's square.
    """
    ties = places.groupBy("node").agg(F.sum("n").alias("ties"))
    ranked = places.join(ties, "node")
    chosen = ranked.groupBy("key").agg(
        F.max(F.struct("ties", F.negate("node").alias("other"))).alias("centre"), F.min("node").alias("first")
    ).select("key", F.explode(F.array(-F.col("centre.other"), F.col("first"))).alias("partner"))
    pairs = common.join_groups(places.select("key", "node"), chosen, ["key"]).where("node <> partner")
    return pairs.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct()


def open_pairs(places: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``a, b``: nodes of different groups that share a bucket and may be similar.

    ``nodes`` has ``node, group, size, parity``. No pair of similarity
    ``least`` or more is missing. A bucket's largest group is not compared
    within itself. Members are compared in blocks of bounded size, so a
    crowded bucket spreads over many tasks, and only pairs whose sketches are
    close enough leave a task.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(width: int, members: list[dict]) -> tuple[np.ndarray, ...]:
            rows = []
            for member in members:
                row = np.frombuffer(member["parity"], np.uint64)
                while row.nbytes > width:
                    row = row[: len(row) // 2] ^ row[len(row) // 2 :]
                rows.append(row)
            return (np.stack(rows), *(np.array([m[c] for m in members], np.int64) for c in ("node", "group", "size")))

        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for row in zip(*batch.columns, strict=True):
                width, left, right = (value.as_py() for value in row)
                if not left or not right:
                    continue
                bits, node, group, size = block(width, right)
                for one_bits, one, one_group, one_size in zip(*block(width, left), strict=True):
                    differing = np.bitwise_count(bits ^ one_bits).sum(axis=1, dtype=np.int64)
                    near = (group != one_group) & ((1 + least) * differing <= (1 - least) * (size + one_size) + 1e-6)
                    others = node[near]
                    found.append(np.stack([np.minimum(others, one), np.maximum(others, one)]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    # A document is also compared at half its sketch's length if a similar one can be that short.
    length = F.length("parity")
    widths = F.when((length > 8) & (least * F.col("size") <= 2 * length), F.array(length, (length / 2).cast("int"))).otherwise(F.array(length))
    slim = nodes.select("node", "group", F.explode(widths).alias("width"))
    members = places.select("key", "node").join(slim, "node")
    counts = members.groupBy("key", "width", "group").agg(F.count("*").alias("n"))
    spans = counts.groupBy("key", "width").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    in_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_MEMBERS), F.floor(F.lit(BLOCK_BYTES) / F.col("width"))))
    spans = spans.select(
        "key", "width", F.col("main.group").alias("main"),
        F.ceil(F.col("n") / in_block).alias("all_blocks"), F.ceil((F.col("n") - F.col("main.n")) / in_block).alias("outer_blocks"),
    )
    members = common.join_groups(members, spans, ["key", "width"])

    def dealt(rows: DataFrame, own: str, other: str, side: int) -> DataFrame:
        """Every row once for each block that its own block meets."""
        return rows.withColumn(own, F.pmod(F.xxhash64("node"), own + "_blocks")).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other + "_blocks") - 1))
        ).select("key", "width", "outer", "all", "node", F.lit(side).alias("side"))

    placed = dealt(members.where("group <> main"), "outer", "all", 0).unionByName(dealt(members, "all", "outer", 1))
    member = F.struct("node", "group", "size", "parity")
    blocks = placed.join(nodes, "node").groupBy("key", "width", "outer", "all").agg(
        F.collect_list(F.when(F.col("side") == 0, member)).alias("left"), F.collect_list(F.when(F.col("side") == 1, member)).alias("right")
    )
    return blocks.select("width", "left", "right").mapInArrow(compare, "a bigint, b bigint").distinct()


def similar_pairs(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts have a weighted Jaccard similarity of at least ``least``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingles()
        for batch in batches:
            sets = [own.elements(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.sort(np.concatenate([a, b]))
                common_elements = int((both[1:] == both[:-1]).sum())
                alike.append(common_elements >= least * (len(both) - common_elements))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The wanted ids grow with the documents, so the plan must not depend on their fitting into memory.
    sets = common.stored(
        docs.join(wanted.hint("merge"), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(shingle, "node bigint, elements binary"),
        "near_duplicate_shingles",
    )
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("one")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("elements").alias("two")), "b"
    )
    return joined.select("a", "b", "one", "two").mapInArrow(compare, "a bigint, b bigint")


def find_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Group ``docs`` (``doc_id bigint, text``) that are linked by near copies.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the
    smallest id of its group), ``class_size`` and ``kept`` (true for that
    smallest id). Two texts are linked if the weighted Jaccard similarity of
    their five-word shingles, lower-cased and split at white space, is at
    least ``least``; shorter texts are one shingle. Texts with equal shingles
    are one node of the search, however many there are.

    Null and empty texts have no shingles and stay alone. Rows that repeat an
    id share its group. Rows with a null id are returned alone and kept. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), common.text_or_empty().alias("text"))
    drawn = common.stored(sketches(texts), "near_duplicate_sketches")
    words = drawn.where("size > 0 and doc_id is not null")
    equal = words.groupBy("size", "content").agg(F.min("doc_id").alias("node"))
    placed = common.stored(common.join_groups(words, equal, ["size", "content"]), "near_duplicate_nodes")
    nodes = placed.where("doc_id = node").dropDuplicates(["node", "size", "content"])
    places = common.stored(shared_buckets(nodes), "near_duplicate_buckets")
    texts = texts.where("doc_id is not null")

    def linked(pairs: DataFrame) -> DataFrame:
        return common.stored(similar_pairs(texts, common.stored(pairs, "near_duplicate_pairs"), least), "near_duplicate_links")

    def grouped(links: DataFrame) -> DataFrame:
        ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        groups = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        return common.join_groups(nodes, groups, ["node"], "left").withColumn("group", F.coalesce("component", "node"))

    links = linked(central_pairs(places))
    first = common.stored(grouped(links).select("node", "group", "size", "parity"), "near_duplicate_groups")
    further = linked(open_pairs(places, first, least))
    groups = first if further.isEmpty() else grouped(links.unionByName(further))
    members = common.join_groups(placed.select("doc_id", "node"), groups.select("node", "group").distinct(), ["node"]).select(
        "doc_id", F.col("group").alias("class_id")
    )
    alone = drawn.where("size = 0 or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    every = members.unionByName(alone)
    sizes = every.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return common.join_groups(every.where("class_id is not null"), sizes, ["class_id"]).unionByName(
        every.where("class_id is null").withColumn("class_size", F.lit(1).cast("bigint"))
    ).select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return find_near_duplicates(common.table(spark, tables_dir, "documents"))
