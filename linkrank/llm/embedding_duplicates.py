"""Near-duplicate embeddings: every pair above a cosine, found by dual traversal of cover trees.

Vectors are compared within groups only (rows with equal labels).  Equal vectors
are one point with a weight.  The points of a group are dealt into blocks, and
each block gets a cover tree: nested levels of centres whose radii halve, every
node with the distance to its farthest point.  Two trees are walked together.
A pair of nodes that is too far apart for any link is left, a pair so close that
all its points link is counted whole, and only the pairs between are opened.
No list of pairs ever leaves a task: it returns, for every point, how many
vectors it links with and one point of its component.

Groups of more than one block first get coarse cells: a cover tree over a bounded
sample of their points.  Points go to the block of their nearest cell, and blocks
of cells whose covering radii, measured over all points, leave no room for a link
never meet.  The sample decides how much work is saved, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.operators.components import connected_components
from linkrank.operators.pagerank import hot_keys, split_lookup
from linkrank.session import shuffle_partitions

#: Points in a block, about; a block's tree and its comparisons fit into one task.
BLOCK_POINTS = 2_048
#: Points sampled for the cells of all large groups together, and the most cells they get.
SAMPLE_POINTS, MAX_CELLS = 20_000, 1_024
#: Rounding errors of distances stay below this; pairs closer to a bound are compared exactly.
MARGIN = 1e-6
#: Rows of a matrix product at a time.
TILE = 512


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


@dataclass
class CoverTree:
    """Nodes of a cover tree over unit vectors.

    ``order`` lists the points so that every node holds the slice from ``start``
    to ``end``, its centre first.  The children of a node lie side by side from
    ``child`` to ``last``; a node without children has child = last.
    """

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    last: np.ndarray
    radius: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        nodes = [[0, len(points), 0, 0, 0.0]]
        done = 0
        while done < len(nodes):
            start, end = nodes[done][:2]
            rest, at = order[start:end].copy(), start
            radius = nodes[done][4] = float(distances(points[rest], points[rest[:1]]).max()) if end - start > 1 else 0.0
            if radius > MARGIN:
                # The next level down whose radius is smaller than what this node covers.
                reach = 2.0 ** (np.ceil(np.log2(radius)) - 1)
                nodes[done][2] = len(nodes)
                while len(rest):
                    # Centres among the next few points: those that no centre before them covers.
                    tile = points[rest] @ points[rest[:TILE]].T >= 1 - reach**2 / 2
                    np.fill_diagonal(tile, True)
                    centres = []
                    for i in range(tile.shape[1]):
                        if not tile[i, centres].any():
                            centres.append(i)
                    covered = tile[:, centres]
                    nearest = np.where(covered.any(axis=1), covered.argmax(axis=1), len(centres))
                    nearest[centres] = np.arange(len(centres))
                    # Centres come before the other points, so that each leads its group.
                    first = np.ones(len(rest), dtype=np.int8)
                    first[centres] = 0
                    rest = rest[np.lexsort((first, nearest))]
                    for size in np.bincount(nearest, minlength=len(centres) + 1)[: len(centres)].tolist():
                        nodes.append([at, at + size, 0, 0, 0.0])
                        at += size
                    taken = at - (end - len(rest))
                    order[at - taken : at], rest = rest[:taken], rest[taken:]
                nodes[done][3] = len(nodes)
            done += 1
        columns = list(zip(*nodes))
        return cls(order, *(np.array(c, dtype=np.int64) for c in columns[:4]), np.array(columns[4]))

    def width(self, nodes: np.ndarray) -> np.ndarray:
        """How many nodes take the place of each node when it is opened."""
        return np.maximum(self.last[nodes] - self.child[nodes], 1)

    def opened(self, node: int) -> np.ndarray:
        """The children of a node, or the node itself where it has none."""
        return np.arange(self.child[node], self.last[node]) if self.last[node] else np.array([node])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the components of every a[i] and b[i] together; ``root`` names each point's component."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root[root] != root).any():
            root[:] = root[root]


def linked_points(
    x: np.ndarray, y: np.ndarray | None, x_weight: np.ndarray, y_weight: np.ndarray | None, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the points that each point links with, and the components, over ``x`` and then ``y``.

    Points are unit vectors.  Links join a point of ``x`` with one of ``y``; without
    ``y``, they join the points of ``x``, each of which links with itself as well.
    """
    limit = np.sqrt(max(2 - 2 * cosine, 0))
    a = CoverTree.over(x)
    b = a if y is None else CoverTree.over(y)
    shift = 0 if y is None else len(x)
    order = a.order if y is None else np.concatenate((a.order, b.order + shift))
    weight = (x_weight if y is None else np.concatenate((x_weight, y_weight)))[order]
    before = np.concatenate(([0], np.cumsum(weight)))
    x = x[a.order]
    y = x if y is None else y[b.order]
    # Changes at the ends of slices; their running total is the weight linked with a point.
    steps = np.zeros(len(order) + 1, dtype=np.int64)
    root = np.arange(len(order))

    def count(start_u: np.ndarray, end_u: np.ndarray, start_v: np.ndarray, end_v: np.ndarray) -> None:
        """All points of each slice u link with all points of slice v beside it."""
        np.add.at(steps, start_u, before[end_v] - before[start_v])
        np.subtract.at(steps, end_u, before[end_v] - before[start_v])
        other = start_u != start_v
        np.add.at(steps, start_v[other], (before[end_u] - before[start_u])[other])
        np.subtract.at(steps, end_v[other], (before[end_u] - before[start_u])[other])
        for start, end in ((start_u, end_u), (start_v, end_v)):
            for first, last in set(zip(start[end - start > 1].tolist(), end[end - start > 1].tolist())):
                _join(root, np.full(last - first, first), np.arange(first, last))
        _join(root, start_u, start_v)

    def judge(i: np.ndarray, j: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Count the pairs of nodes whose points all link; returns those still to be opened."""
        apart, cover = np.sqrt(np.maximum(2 - 2 * cosines, 0)), a.radius[i] + b.radius[j]
        single = (a.end[i] - a.start[i] == 1) & (b.end[j] - b.start[j] == 1)
        whole = np.where(single, cosines >= cosine, apart + cover <= limit - MARGIN)
        count(a.start[i[whole]], a.end[i[whole]], b.start[j[whole]] + shift, b.end[j[whole]] + shift)
        between = ~single & ~whole & (apart - cover <= limit + MARGIN)
        return np.column_stack((i[between], j[between]))

    def opened_wide(u: int, v: int) -> Iterator[np.ndarray]:
        """Matrix products over the children of two nodes."""
        left, right = a.opened(u), b.opened(v)
        for tile in range(0, len(left), TILE):
            rows = left[tile : tile + TILE]
            columns = right[tile:] if shift == 0 and u == v else right
            near = x[a.start[rows]] @ y[b.start[columns]].T
            reach = np.minimum(limit + MARGIN + a.radius[rows] + b.radius[columns].max(), 2)
            i, j = np.nonzero(near >= 1 - reach[:, None] ** 2 / 2)
            if columns is not right:
                # Children of one node are met once.
                i, j = i[i <= j], j[i <= j]
            yield judge(rows[i], columns[j], near[i, j])

    def opened_narrow(pairs: np.ndarray) -> np.ndarray:
        """The children of many pairs of nodes at once."""
        (u, v), (m, n) = pairs.T, (a.width(pairs[:, 0]), b.width(pairs[:, 1]))
        pair = np.repeat(np.arange(len(pairs)), m * n)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(m * n) - m * n, m * n)
        i = np.where(a.last[u] > 0, a.child[u], u)[pair] + at // n[pair]
        j = np.where(b.last[v] > 0, b.child[v], v)[pair] + at % n[pair]
        if shift == 0:
            once = (u != v)[pair] | (i <= j)
            i, j = i[once], j[once]
        return judge(i, j, np.einsum("ij,ij->i", x[a.start[i]], y[b.start[j]]))

    waiting = [np.zeros((1, 2), dtype=np.int64)]
    while waiting:
        pairs = waiting.pop()
        closed = (a.last[pairs[:, 0]] == 0) & (b.last[pairs[:, 1]] == 0)
        for u, v in pairs[closed].tolist():
            # Points closer than the margin: compared one by one.
            i, j = np.nonzero(x[a.start[u] : a.end[u]] @ y[b.start[v] : b.end[v]].T >= cosine)
            i, j = i + a.start[u], j + b.start[v] + shift
            if shift == 0 and u == v:
                i, j = i[i <= j], j[i <= j]
            count(i, i + 1, j, j + 1)
        pairs = pairs[~closed]
        wide = a.width(pairs[:, 0]) * b.width(pairs[:, 1]) > TILE
        for u, v in pairs[wide].tolist():
            waiting.extend(p for p in opened_wide(u, v) if len(p))
        narrow = pairs[~wide]
        for start in range(0, len(narrow), TILE // 8):
            found = opened_narrow(narrow[start : start + TILE // 8])
            if len(found):
                waiting.append(found)
    links, component = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=np.int64)
    links[order], component[order] = np.cumsum(steps[:-1]), order[root]
    return links, component


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, in double precision; scaled twice, as squares of tiny or huge components vanish."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(cosine: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        low, high = pair["low"].iat[0], pair["high"].iat[0]
        sides = [pair[pair["block"] == block] for block in dict.fromkeys((low, high))]
        if any(side.empty for side in sides):
            return pd.DataFrame({"node": [], "links": [], "peer": []}, dtype="int64")
        points, weights = [_unit(side["vector"]) for side in sides], [side["copies"].to_numpy() for side in sides]
        if low == high:
            points, weights = [*points, None], [*weights, None]
        links, component = linked_points(*points, *weights, cosine)
        nodes = pd.concat([side["node"] for side in sides]).to_numpy()
        found = pd.DataFrame({"node": nodes, "links": links, "peer": nodes[component]})
        return found[found["links"] > 0]

    return compare


def coarse_cells(sample: np.ndarray, most: int) -> np.ndarray:
    """Centres of up to ``most`` cells: the widest nodes of the sample's cover tree are opened while that leaves few enough."""
    tree = CoverTree.over(sample)
    cells = [0]
    while True:
        widest = max(cells, key=lambda node: tree.radius[node])
        children = tree.opened(widest)
        if len(children) == 1 or len(cells) + len(children) - 1 > most:
            return sample[tree.order[tree.start[cells]]]
        cells = [c for c in cells if c != widest] + children.tolist()


def _placed(points: DataFrame, sizes: DataFrame) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """``points`` with ``cell`` and ``away``, the distance to the cell's centre; and the centres of groups with several cells."""
    large = {r["group"]: r["count"] for r in sizes.where(F.col("count") > BLOCK_POINTS).orderBy(F.desc("count"), "group").limit(MAX_CELLS).collect()}
    total, centres = sum(large.values()), {}
    if large:
        share = min(1.0, SAMPLE_POINTS / total)
        drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = points.where(F.col("group").isin(list(large)) & drawn).select("group", "vector").toPandas()
        for group, rows in sample.groupby("group"):
            most = min(2 * large[group] // BLOCK_POINTS, MAX_CELLS * large[group] // total)
            found = coarse_cells(_unit(rows["vector"]), most)
            if len(found) > 1:
                centres[group] = found

    @F.pandas_udf("cell int, away double")
    def place(group: pd.Series, vector: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": np.zeros(len(group), np.int32), "away": np.zeros(len(group))})
        for name, rows in vector.groupby(group.to_numpy()):
            if name in centres:
                apart = distances(_unit(rows), centres[name])
                out.loc[rows.index, "cell"] = apart.argmin(axis=1).astype(np.int32)
                out.loc[rows.index, "away"] = apart.min(axis=1)
        return out

    if not centres:
        return points.withColumns({"cell": F.lit(0), "away": F.lit(0.0)}), centres
    return stored(points.withColumn("place", place("group", "vector")).select(*points.columns, "place.*"), "placed-vectors"), centres


def _meetings(placed: DataFrame, sizes: DataFrame, centres: dict[str, np.ndarray], limit: float) -> DataFrame:
    """Per group and cell (``place``): its blocks, and the ranges of blocks (first, last) that its points must meet."""
    schema = "place string, start long, blocks long, meets array<struct<first: long, last: long>>"
    blocks = F.ceil(F.col("count") / BLOCK_POINTS)
    whole = sizes.where(~F.col("group").isin(list(centres))).select(
        F.concat(F.lit("0|"), "group").alias("place"),
        F.lit(0).cast("long").alias("start"),
        blocks.alias("blocks"),
        F.array(F.struct(F.lit(0).cast("long").alias("first"), (blocks - 1).alias("last"))).alias("meets"),
    )
    if not centres:
        return whole
    figures = placed.where(F.col("group").isin(list(centres))).groupBy("group", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius"))
    rows = []
    for group, cells in figures.toPandas().groupby("group"):
        counts = -(-cells["n"].to_numpy() // BLOCK_POINTS)
        starts = np.cumsum(counts) - counts
        middles, radius = centres[group][cells["cell"]], cells["radius"].to_numpy()
        meet = distances(middles, middles) - radius[:, None] - radius <= limit + MARGIN
        for i, cell in enumerate(cells["cell"]):
            ranges = [(int(starts[j]), int(starts[j] + counts[j] - 1)) for j in np.flatnonzero(meet[i] | (np.arange(len(counts)) == i))]
            rows.append((f"{cell}|{group}", int(starts[i]), int(counts[i]), ranges))
    return whole.union(placed.sparkSession.createDataFrame(rows, schema))


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two rows link if
    their labels are equal and not null and the cosine of their embeddings, in
    double precision, is ``cosine`` or more.  ``n_links`` counts the rows that a
    row links with, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that bears it.  Embeddings that are null, empty or all
    zero, or that hold null or non-finite components, link with nothing, nor do
    those of different lengths.  Rows without an id are kept and link with
    nothing.  Rows sharing an id and an embedding link with each other.
    """
    if not 0 < cosine < 1:
        raise ValueError(f"cosine must lie between 0 and 1, got {cosine!r}")
    x = F.col("embedding")
    usable = F.exists(x, lambda c: c != 0) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    group = F.when(usable & F.col("vec_id").isNotNull(), F.concat_ws("|", F.size(x), F.col("label").cast("string")))
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(F.col("label").isNotNull(), group).alias("group"),
        x.alias("vector"),
        # 128 bits stand for a label and an embedding.
        F.concat_ws("|", F.xxhash64("label", x), F.xxhash64(x, "label")).alias("key"),
    )
    linked = rows.where("group is not null")
    points = stored(
        linked.groupBy("key").agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("group").alias("group"), F.first("vector").alias("vector")
        ),
        "distinct-vectors",
    )
    sizes = points.groupBy("group").count()
    placed, centres = _placed(points, sizes)
    meetings = _meetings(placed, sizes, centres, np.sqrt(2 - 2 * cosine))
    n = shuffle_partitions(vectors.sparkSession)
    placed = placed.select(F.concat_ws("|", "cell", "group").alias("place"), "group", "node", "copies", "vector")
    dealt = split_lookup(placed, "place", meetings, hot_keys(placed, "place", n)).withColumn(
        "block", F.col("start") + F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    met = F.explode(F.flatten(F.transform("meets", lambda r: F.sequence(r["first"], r["last"])))).alias("other")
    pairs = dealt.select("group", "block", met, "node", "copies", "vector").select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector"
    )
    found = stored(pairs.groupBy("group", "low", "high").applyInPandas(_compare(cosine), "node long, links long, peer long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    figures = (
        found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left").join(points.select("node", "key"), "node")
    ).select("key", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    alone = rows.where("group is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    keys = linked.select("vec_id", "key")
    return (
        split_lookup(keys, "key", figures, hot_keys(keys, "key", n))
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
