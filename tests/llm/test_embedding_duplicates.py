"""Near-duplicate embeddings against a comparison of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import embedding_duplicates as module
from linkrank.llm.embedding_duplicates import CoverTree, coarse_cells, distances, embedding_duplicates, linked_points

SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def clustered(seed, points, width=12, spread=0.15):
    """Random directions, with tight and loose clusters of sizes from one to many."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(points // 10, width))
    chosen = (rng.random(points) ** 3 * len(centres)).astype(int)
    return centres[chosen] + rng.normal(size=(points, width)) * spread * rng.random((points, 1))


def plain_version(rows, cosine):
    """{vec_id: (links, component)} from every pair."""
    def usable(v, label):
        return label is not None and v and all(c is not None and math.isfinite(c) for c in v) and any(v)

    near = {i: set() for i, _, _ in rows}
    good = [(i, np.array(v, dtype=np.float32).astype(float), label) for i, v, label in rows if usable(v, label)]
    for n, (i, v, label) in enumerate(good):
        for j, w, other in good[:n]:
            if label == other and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= cosine:
                near[i].add(j)
                near[j].add(i)
    component = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in component:
                component[k] = i
                todo.extend(near[k])
    return {i: (len(near[i]), component[i]) for i in near}


def check(spark, rows, cosine=0.93):
    found = embedding_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), cosine).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_version(rows, cosine)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_equal_all_pairs(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(clustered(1, 500))]
    rows += [(1000 + i, rows[4][1], 1) for i in range(40)]  # one vector many times
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 12, 1), (2003, [nan] + [1.0] * 11, 1), (2004, [inf] * 12, 1)]
    rows += [(2005, [None] + [1.0] * 11, 1), (2006, rows[4][1], None), (2007, rows[4][1][:3], 1), (2008, [3e38] * 12, 1), (2009, [1e-38] * 12, 1)]
    check(spark, rows)


@pytest.mark.parametrize("cells", [1, 1_000])
def test_groups_of_many_blocks(spark, monkeypatch, cells):
    """The same links whether blocks come from one cell or from many."""
    monkeypatch.setattr(module, "BLOCK_POINTS", 40)
    monkeypatch.setattr(module, "MAX_CELLS", cells)
    rows = [(i, v.tolist(), int(i % 5 == 0)) for i, v in enumerate(clustered(2, 600, width=4))]
    check(spark, rows)


def test_trees_cover_their_points_with_halving_radii():
    points = unit(clustered(3, 400))
    tree = CoverTree.over(points)
    assert sorted(tree.order) == list(range(400))
    for node in range(len(tree.start)):
        inside = points[tree.order[tree.start[node] : tree.end[node]]]
        assert distances(inside[:1], inside).max() <= tree.radius[node] + 1e-7
        for child in range(tree.child[node], tree.last[node]):
            assert tree.radius[child] <= 2 ** (math.ceil(math.log2(tree.radius[node])) - 1) + 1e-7
    assert 1 < len(coarse_cells(unit(clustered(3, 400, spread=0.01)), 60)) <= 60


@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.999])
def test_walk_of_two_trees(cosine):
    x, y = unit(clustered(4, 300)), unit(clustered(4, 200))
    weights = np.arange(1, 301), np.arange(5, 205)
    linked = x @ y.T >= cosine
    links, component = linked_points(x, y, *weights, cosine)
    assert (links == np.concatenate((linked @ weights[1], weights[0] @ linked))).all()
    for i, j in zip(*np.nonzero(linked)):
        assert component[i] == component[300 + j]
    assert max(Counter(component).values()) > 1
    links, component = linked_points(x, None, weights[0], None, cosine)
    assert (links == (x @ x.T >= cosine) @ weights[0]).all()


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 1.0], 1)]
    found = sorted(tuple(-1 if v is None else v for v in r) for r in embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(-1, 0, -1, True), (1, 2, 1, True), (1, 2, 1, True), (3, 2, 1, False), (4, 0, 4, True)]
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
