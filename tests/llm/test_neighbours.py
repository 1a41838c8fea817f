import numpy as np
import pytest

from fleetpulse.llm import lattice_neighbours
from fleetpulse.llm.lattice_neighbours import cells, embedding_neighbours, find_neighbours, nearest_points


def brute_force(rows, least=0.93):
    """``vec_id: (n_links, component_id)`` from every pair."""
    ids = [r.vec_id for r in rows]
    links = {i: set() for i in range(len(rows))}
    usable = [
        i for i, r in enumerate(rows)
        if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)
    ]
    unit = {i: np.array(rows[i].embedding, float) / np.linalg.norm(np.array(rows[i].embedding, float)) for i in usable}
    for i in usable:
        for j in usable:
            if i < j and rows[i].label == rows[j].label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least:
                links[i].add(j)
                links[j].add(i)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += links[k := todo.pop()] - seen
            seen |= links[k]
        found[ids[i]] = (len(links[i]), min(ids[k] for k in seen))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_equal_brute_force(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_neighbours(spark, f"{data_root}/{folder}").collect()}
    assert found == brute_force(rows)


def test_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(lattice_neighbours, "BLOCK", 4)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((3, 16))
    vectors = [(i, (centres[i % 3] + draw.standard_normal(16) * 0.1).tolist(), i % 2, None) for i in range(60)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], vectors[0][1], vectors[0][1]]
    vectors += [(100 + i, v, 0, None) for i, v in enumerate(odd)] + [(200, vectors[0][1], None, None)]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int, node string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in find_neighbours(frame).collect()}
    assert found == brute_force(frame.collect())
    assert find_neighbours(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_share_a_cell():
    draw = np.random.default_rng(3)
    one = draw.standard_normal((3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = draw.standard_normal((3000, 64))
    side -= (side * one).sum(1, keepdims=True) * one
    two = 0.93 * one + np.sqrt(1 - 0.93**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = [bool(set(a) & set(b)) for a, b in zip(cells(one).tolist(), cells(two).tolist(), strict=True)]
    assert np.mean(met) > 0.99


def test_nearest_point_is_in_the_lattice():
    points, _ = nearest_points(np.random.default_rng(2).uniform(-3, 3, (500, 8)))
    assert (np.ptp(points % 2, axis=1) == 0).all() and (points.sum(1) % 4 == 0).all()
