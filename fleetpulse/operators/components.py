"""Connected components of a large graph with DataFrame joins and aggregates.

Large-star / small-star alternation (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every round links nodes to the smallest label in
their neighbourhood, and the graph converges to one star per component,
centred on its smallest node, in O(log^2 n) rounds. Each round is two
aggregates and two joins. Neighbours of a node are reduced to the smallest one
map-side, and the joins shuffle anew, so that adaptive execution can split a
node of very high degree. The edge set is checkpointed
each round, so lineage stays short and a lost executor replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_groups
from fleetpulse.workspace import shared_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = join_groups(both.where(F.col("v") > F.col("u")), low, ["u"]).select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )
    return linked.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).distinct()
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = join_groups(oriented, low, ["u"]).select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    )
    return linked.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node; the component is its smallest node.

    ``nodes`` has a ``node bigint`` column; ``edges`` has ``src, dst bigint``
    (undirected, any orientation, repeats allowed).
    """
    shared_root(nodes.sparkSession)
    current = (
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        same = (
            nxt.join(current, ["src", "dst"], "left_anti").isEmpty()
            and current.join(nxt, ["src", "dst"], "left_anti").isEmpty()
        )
        current = nxt
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("label"))
    ).groupBy("node").agg(F.min("label").alias("label"))
    return nodes.join(labels, "node", "left").select(
        "node", F.least(F.coalesce("label", "node"), F.col("node")).alias("component")
    )
