"""Link nearly parallel embeddings with hash tables over the E8 lattice.

Each table projects vectors to twice eight random dimensions and rounds both
parts to the nearest point of the E8 lattice, the densest packing in eight
dimensions. A vector is placed in the cell of its two points and in the two
cells beside it where one part takes its second-nearest point. Vectors that
share a cell are compared exactly; links are followed to components, and
inside a component all links are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import common
from fleetpulse.llm.near_duplicates import mix
from fleetpulse.operators.components import connected_components

COSINE = 0.93
#: With 10 tables, vectors at cosine 0.93 miss each other in all of them about once in a thousand times.
TABLES, SCALE = 10, 2.5
#: Vectors that are compared at once; larger groups are split into pairs of such blocks.
BLOCK = 1024


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest and second candidate E8 point of each row, doubled to integers.

    E8 is the union of D8 (integers of even sum) and D8 shifted by one half;
    each half gives its nearest point, and the closer of the two is first.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(1) % 2)
        rest = (y - near)[odd]
        worst = np.abs(rest).argmax(1)
        near[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return tuple((2 * np.where(f, whole, half)).astype(np.int64) for f in (first, ~first))


def cells(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Keys of the three cells in every table for each row of unit vectors."""
    draw, keys = np.random.default_rng(17), []
    for number in range(tables):
        parts = []
        for _ in range(2):
            plane = np.linalg.qr(draw.standard_normal((max(8, unit.shape[1]), 8)))[0][: unit.shape[1]]
            # The lattice's scale fits 64 dimensions; projections shrink as dimensions grow.
            points = nearest_points(unit @ plane * SCALE * np.sqrt(unit.shape[1] / 64) + draw.uniform(0, 2, 8))
            parts.append([_hash(p) for p in points])
        for one, two in ((0, 0), (0, 1), (1, 0)):
            keys.append(mix(parts[0][one] + mix(parts[1][two] + np.uint64(number))))
    return np.stack(keys, 1).view(np.int64)


def _hash(points: np.ndarray) -> np.ndarray:
    key = np.zeros(len(points), np.uint64)
    for column in points.T:
        key = mix(key + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return key


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that share the first column, which is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(starts, starts[1:], strict=False):
            if held and held[0].column(0)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def compare(groups: DataFrame, least: float) -> DataFrame:
    """Compare the vectors of each group: ``group, node, copies, unit`` to ``node, root, links``.

    ``root`` is a node that links lead to within the compared block, ``links``
    the number of vectors linked there. A group is cut into blocks, and every
    pair of blocks is one unit of work, so no task holds a whole large group.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    placed = common.join_groups(groups, sizes, ["group"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own, other = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = placed.withColumn("own", own).withColumn("other", other).select(
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
        "node", "copies", "unit", "own", (F.col("own") == F.col("other")).alias("same"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            table = table.combine_chunks()
            node, copies, own, same = (table.column(c).to_numpy() for c in ("node", "copies", "own", "same"))
            unit = _vectors(table.column("unit").chunk(0)) if len(node) > 1 else None
            if unit is None:
                continue
            linked = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            if not same[0]:
                linked &= own[:, None] != own[None, :]
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            root, before = np.arange(len(some)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None, :], len(some)).min(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[some][root]), pa.array(linked @ copies[some])], ["node", "root", "links"]
            )

    return pairs.repartition("work").sortWithinPartitions("work").mapInArrow(run, "node bigint, root bigint, links bigint")


def find_neighbours(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Link ``vectors`` (``vec_id, embedding, label``) of equal label and cosine of at least ``least``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links
    lead to) and ``kept`` (true for that smallest id). Vectors of different
    lengths never link. Null, empty or zero vectors, vectors with null or
    non-finite components, and vectors without label or id stay alone. Equal
    vectors are searched for once, however many there are. Rows that repeat
    an id count as further vectors. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    marked = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    equal = marked.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(3).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vector = _vectors(part.column(3))
                vector = vector / np.abs(vector).max(1, keepdims=True)
                unit = vector / np.linalg.norm(vector, axis=1, keepdims=True)
                arrays = [part.column(0), part.column(1), part.column(2), pa.array(list(unit)), pa.array(list(cells(unit)))]
                yield pa.RecordBatch.from_arrays(arrays, ["node", "copies", "label", "unit", "cells"])

    label = vectors.schema["label"].dataType.simpleString()
    schema = f"node bigint, copies bigint, label {label}, unit array<double>, cells array<bigint>"
    nodes = common.stored(equal.select("node", "copies", "label", "embedding").mapInArrow(place, schema), "lattice_cells")
    placed = nodes.withColumn("cell", F.explode(F.array_distinct("cells")))
    grouped = placed.select(F.xxhash64("label", F.size("unit"), "cell").alias("group"), "node", "copies", "unit")
    links = common.stored(
        compare(grouped, least).select(F.col("node").alias("src"), F.col("root").alias("dst")).where("src <> dst").distinct(),
        "lattice_links",
    )
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    components = common.stored(connected_components(linked, links), "lattice_components")
    inside = nodes.join(components, "node").select(F.col("component").alias("group"), "node", "copies", "unit")
    counts = compare(inside, least).groupBy("node").agg(F.sum("links").alias("links"))
    answers = nodes.select("node", "copies").join(components, "node", "left").join(counts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    known = common.join_groups(marked.where("usable"), equal, ["label", "embedding"]).select("vec_id", "node")
    found = common.join_groups(known, answers, ["node"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and their component."""
    return find_neighbours(common.table(spark, tables_dir, "embeddings"))
