"""Vectors with a cosine of at least a threshold, found exactly by a dual traversal of cover trees.

Equal vectors are one node with a number of copies. Nodes are dealt into blocks of near ones, and each block
gets a cover tree: nested levels whose radii halve, where every node knows how far its vectors reach. Two
blocks are compared by walking their trees together. On the unit sphere, the distance of two centres less
both reaches bounds what lies between: pairs of tree nodes too far apart are left out, pairs that are near
as a whole are counted as a whole, and only the rest goes down to the next level or to single vectors.

A comparison returns how many links each vector has and one link that leads to the rest of its group, never
all pairs. Bounds prune by the structure that vectors have: in high dimensions, vectors without any are all
equally far from each other, and then the work grows with the square of their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postweave.llm.components import connected_components
from postweave.llm.staging import staged

MOST_CELLS = 2048
TILE = 1024
WHOLE = 1 << 22
# Margins for the rounding of distances, of cosines, and of cosines in single precision.
SLACK, EDGE, ROUGH = 1e-6, 1e-12, 1e-4
NODE = np.dtype([("centre", "i8"), ("reach", "f8"), ("start", "i8"), ("end", "i8"), ("first", "i8"), ("last", "i8")])


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; a power of two keeps squares of extreme values in range."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    vectors = np.ldexp(vectors, -exponent[:, None])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _chord(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the first centre within ``radius``; centres, picked in order, are farther apart."""
    owner = np.full(len(points), -1)
    least = 1 - radius * radius / 2
    for at in range(0, len(points), TILE):
        rows = at + np.flatnonzero(owner[at:at + TILE] < 0)
        near = points[rows] @ points[rows].T >= least
        free, picked = np.ones(len(rows), bool), []
        for i in range(len(rows)):
            if free[i]:
                picked.append(i)
                mine = near[i] & free
                mine[i] = True
                owner[rows[mine]] = rows[i]
                free &= ~mine
        for start in range(at + TILE, len(points), 8 * TILE) if picked else ():
            rest = start + np.flatnonzero(owner[start:start + 8 * TILE] < 0)
            near = points[rows[picked]] @ points[rest].T >= least
            hit = near.any(axis=0)
            owner[rest[hit]] = rows[picked][near.argmax(axis=0)[hit]]
    return owner


def build_tree(points: np.ndarray, widest: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points, and the nodes of a cover tree over them in that order.

    The levels below the root have radii of ``widest``, half of it, and so on.

    A node covers the points ``start:end``, all within ``reach`` of ``centre``, its first point, which is also
    the centre of its first child. Children are the nodes ``first:last``.
    """
    order = np.arange(len(points))
    nodes, steps, at = [[0, 0.0, 0, len(points), 0, 0]], [widest], 0
    if len(points):
        nodes[0][1] = float(_chord(points @ points[0]).max())
    while at < len(nodes):
        _, reach, start, end, _, _ = nodes[at]
        step = steps[at]
        while end - start > 1:
            members = order[start:end].copy()
            owner = _net(points[members], step) if step > SLACK else np.arange(end - start)
            if owner.any():
                sort = np.argsort(owner, kind="stable")
                order[start:end] = members[sort]
                cuts = np.r_[0, np.flatnonzero(np.diff(owner[sort])) + 1]
                far = _chord(np.einsum("ij,ij->i", points[members[sort]], points[members[owner[sort]]]))
                reaches = np.maximum.reduceat(far, cuts)
                ends = np.r_[cuts[1:], end - start]
                nodes[at][4:] = len(nodes), len(nodes) + len(cuts)
                nodes += [[start + a, float(r) if b - a > 1 else 0.0, start + a, start + b, 0, 0]
                          for a, b, r in zip(cuts.tolist(), ends.tolist(), reaches)]
                steps += [step / 2] * len(cuts)
                break
            step /= 2
        at += 1
    return order, np.array([tuple(n) for n in nodes], NODE)


class Block:
    """Vectors of one block in tree order, with their ids and numbers of copies."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.points = np.frombuffer(row["points"], float).reshape(len(self.ids), -1)
        self.nodes = np.frombuffer(row["nodes"], NODE)
        self.weight = np.r_[0, np.cumsum(self.copies)]

    def children(self, node: int) -> np.ndarray:
        """Children by reach, so that one bound serves those next to each other; a leaf is its own child."""
        first, last = self.nodes[node]["first"], self.nodes[node]["last"]
        return first + np.argsort(self.nodes["reach"][first:last], kind="stable") if last else np.array([node])


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    sizes = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


class Links:
    """Links between two blocks, or within one: a number for each vector, and the groups that they join."""

    def __init__(self, left: Block, right: Block, threshold: float):
        self.left, self.right, self.threshold = left, right, threshold
        self.shift = 0 if left is right else len(left.ids)
        self.counts = np.zeros(len(left.ids), np.int64), np.zeros(len(right.ids), np.int64)
        self.root = np.arange(self.shift + len(right.ids))
        self._walk()

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def _tiles(self, a: np.ndarray, b: np.ndarray, least):
        """``(rows of a, rows of b, their cosines)`` of every tile that may hold one of ``least(rows, rows)``.

        Single precision, at half the cost, rules out most tiles.
        """
        own, other = self.left.points[a], self.right.points[b]
        rough = own.astype(np.float32), other.astype(np.float32)
        for i in range(0, len(a), TILE):
            for j in range(0, len(b), TILE):
                x, y = slice(i, i + TILE), slice(j, j + TILE)
                bound = least(x, y)
                if (rough[0][x] @ rough[1][y].T).max() >= bound - ROUGH:
                    cosine = own[x] @ other[y].T
                    p, q = np.nonzero(cosine >= bound)
                    yield p + i, q + j, cosine[p, q]

    def _single(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compares the vectors ``a`` of the left block with ``b`` of the right one."""
        for p, q, _ in self._tiles(a, b, lambda x, y: self.threshold - EDGE):
            self._link(a[p], b[q])

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.counts[0], a, self.right.copies[b])
        np.add.at(self.counts[1], b, self.left.copies[a])
        self._join(a, b + self.shift)

    def _whole(self, a: np.ndarray, b: np.ndarray) -> None:
        """Links all vectors of the tree nodes ``a`` with all of their partners in ``b``."""
        for side, own, other, mine, theirs in ((0, self.left, self.right, a, b), (1, self.right, self.left, b, a)):
            gain = np.zeros(len(own.ids) + 1, np.int64)
            links = other.weight[other.nodes["end"][theirs]] - other.weight[other.nodes["start"][theirs]]
            np.add.at(gain, own.nodes["start"][mine], links)
            np.subtract.at(gain, own.nodes["end"][mine], links)
            self.counts[side][:] += np.cumsum(gain)[:-1]
            one = np.unique(mine)
            start, end = own.nodes["start"][one], own.nodes["end"][one]
            self._join(_spans(start, end) + side * self.shift, np.repeat(start, end - start) + side * self.shift)
        self._join(self.left.nodes["start"][a], self.right.nodes["start"][b] + self.shift)

    def _walk(self) -> None:
        left, right = self.left, self.right
        most = float(_chord(np.array(self.threshold)))
        todo = [(0, 0)]
        while todo:
            i, j = todo.pop()
            down, across = left.children(i), right.children(j)
            far = left.nodes["reach"][down], right.nodes["reach"][across]
            least = lambda x, y: 1 - min(2, most + SLACK + far[0][x].max() + far[1][y].max()) ** 2 / 2
            for p, q, cosine in self._tiles(left.nodes["centre"][down], right.nodes["centre"][across], least):
                apart, reach = _chord(cosine), far[0][p] + far[1][q]
                p, q = down[p], across[q]
                near = apart + reach <= most - SLACK
                if near.any():
                    self._whole(p[near], q[near])
                open_ = ~near & (apart - reach <= most + SLACK)
                todo += self._down(p[open_], q[open_])

    def _down(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        """Compares the vectors of small pairs of tree nodes at once and returns the large ones."""
        size = lambda block, nodes: block.nodes["end"][nodes] - block.nodes["start"][nodes]
        large = (size(self.left, a) * size(self.right, b) > WHOLE) & (
            (self.left.nodes["last"][a] > 0) | (self.right.nodes["last"][b] > 0))
        small = a[~large], b[~large]
        blocks = self.left, self.right
        by = int(len(np.unique(small[1])) < len(np.unique(small[0])))
        order = np.argsort(small[by], kind="stable")
        one, others = small[by][order], small[1 - by][order]
        starts = np.flatnonzero(np.diff(one, prepend=-1))
        for s, e in zip(starts, np.r_[starts[1:], len(one)]):
            node, partners = blocks[by].nodes[one[s]], blocks[1 - by].nodes[others[s:e]]
            points = np.arange(node["start"], node["end"]), _spans(partners["start"], partners["end"])
            self._single(points[by], points[1 - by])
        return list(zip(a[large].tolist(), b[large].tolist()))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(float).reshape(len(column), -1)


def _planted(threshold: float):
    # A level wider than a link is long rules nothing out that the choice of blocks has not.
    widest = float(_chord(np.array(threshold)))

    def run(table: pa.Table) -> pa.Table:
        points = units(_matrix(table.column("embedding")))
        order, nodes = build_tree(points, widest)
        pick = lambda name: table.column(name).to_numpy()[order].tobytes()
        return pa.table({
            "block": table.column("block").slice(0, 1), "centre": [points[order[0]].tolist()], "reach": [float(nodes[0]["reach"])],
            "ids": [pick("node")], "copies": [pick("copies")], "points": [points[order].tobytes()], "nodes": [nodes.tobytes()]})
    return run


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        blocks = [Block(row) for row in table.to_pylist()]
        links = Links(blocks[0], blocks[-1], threshold)
        ids = np.concatenate([b.ids for b in blocks])
        counts = np.concatenate(links.counts[:len(blocks)])
        held = np.flatnonzero(counts)
        return pa.table({"node": ids[held], "links": counts[held], "peer": ids[links.root[held]]})
    return run


def _partners(blocks: DataFrame, threshold: float):
    """For a block's name, the blocks that may hold a vector near one of its own."""
    rows = blocks.select("block", "centre", "reach").collect()
    names = np.array([r.block for r in rows])
    place = {name: i for i, name in enumerate(names)}
    most = float(_chord(np.array(threshold))) + SLACK

    @F.pandas_udf("array<string>")
    def partners(block: pd.Series) -> pd.Series:
        out = []
        for name in block:
            own = rows[place[name]]
            like = np.array([i for i, r in enumerate(rows) if len(r.centre) == len(own.centre)])
            apart = _chord(np.array([rows[i].centre for i in like]) @ np.array(own.centre))
            out.append(names[like[apart - own.reach - np.array([rows[i].reach for i in like]) <= most]].tolist())
        return pd.Series(out)

    return partners


def _cells(sample: list[list[float]]):
    """Number of the nearest sampled vector with as many components."""
    by_width = {}
    for i, vector in enumerate(sample):
        by_width.setdefault(len(vector), []).append((i, vector))
    by_width = {width: (np.array([i for i, _ in rows]), units(np.array([v for _, v in rows], float)))
                for width, rows in by_width.items()}

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        out = np.full(len(vectors), -1)
        widths = vectors.map(len).to_numpy()
        for width in np.unique(widths):
            if width in by_width:
                rows = np.flatnonzero(widths == width)
                numbers, centres = by_width[width]
                out[rows] = numbers[np.argmax(units(np.stack(vectors.iloc[rows]).astype(float)) @ centres.T, axis=1)]
        return pd.Series(out)

    return cell


def near_vectors(vectors: DataFrame, threshold: float = 0.9, block_rows: int = 8192, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    Two rows are linked if the cosine of their vectors, in double precision, is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row with that id. Null and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different length. A null id names no component and is not kept. Rows
    that repeat link with each other.

    Blocks hold about ``block_rows`` vectors, or more where that would make over twice ``MOST_CELLS`` blocks,
    so that what all tasks know of the blocks stays small.
    """
    value = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("vec_id"), value.alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    total = usable.count()
    rows_each = max(block_rows, -(-total // MOST_CELLS))
    sample = usable.orderBy(F.xxhash64("vec_id"), "embedding").limit(-(-total // rows_each)).collect()
    nodes = staged(usable.groupBy("embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
                   .select(F.monotonically_increasing_id().alias("node"), "embedding", "copies", "least",
                           _cells([r.embedding for r in sample])("embedding").alias("cell")), "vector-nodes")
    cell = ["cell", F.size("embedding").alias("width")]
    parts = nodes.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / rows_each).alias("parts"))
    block = F.concat_ws(":", "width", "cell", F.pmod(F.xxhash64("node"), "parts"))
    kind = vectors.schema[vector_col].dataType.simpleString()
    dealt = nodes.select("node", "embedding", "copies", *cell).join(parts, ["cell", "width"]).select(
        block.alias("block"), "node", "copies", "embedding")
    blocks = staged(dealt.groupBy("block").applyInArrow(
        _planted(threshold), "block string, centre array<double>, reach double, ids binary, copies binary, points binary, nodes binary"),
        f"cover-trees-{kind[6:-1]}")
    pairs = (blocks.withColumn("partner", F.explode(_partners(blocks, threshold)("block")))
             .select(F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"),
                     "block", "ids", "copies", "points", "nodes"))
    found = staged(pairs.groupBy("one", "other").applyInArrow(_compared(threshold), "node long, links long, peer long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    linked = (nodes.select("node", "embedding", "least").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = linked.join(names, "component").select("embedding", "links", "component_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
