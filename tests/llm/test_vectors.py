"""Near vectors and clusters against all distances, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postweave.llm.cover_tree import build_tree, near_vectors, units
from postweave.llm.pivot_clusters import cluster_vectors

COLUMNS = "vec_id long, embedding array<float>"


def vectors(seed, count, width, noise):
    """Vectors around a few directions, copies and scaled copies among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    out = [(centres[rng.integers(6)] + rng.normal(size=width) * noise * rng.random()) for _ in range(count)]
    for i in range(0, count - 1, 9):
        out[i + 1] = out[i] * rng.choice([1.0, 4.0])
    return [(int(i) * 3, [float(np.float32(x)) for x in v]) for i, v in enumerate(out)]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def linked(rows, threshold):
    """Result for every row from the cosines of all pairs."""
    own = [i for i, (_, v) in enumerate(rows) if usable(v)]
    links = {i: [] for i in range(len(rows))}
    for i in own:
        for j in own:
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if i != j and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= threshold:
                links[i].append(j)
    out = []
    for i, (vec, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec, len(links[i]), None if vec is None else least, vec is not None and vec == least))
    return out


ODD = [(1, None), (2, []), (4, [0.0] * 8), (5, [1.0] * 7 + [None]), (7, [1.0] * 7 + [float("nan")]), (8, [float("inf")] * 8),
       (10, [3e38] * 8), (11, [1e-40] * 8), (13, [1.0, 2.0]), (14, [2.0, 4.0]), (0, [1.0] * 8), (0, [1.0] * 8), (None, [1.0] * 8),
       (None, [5.0, -5.0])]


@pytest.mark.parametrize("noise", [0.3, 2.0])
def test_near_vectors_equal_all_pairs(spark, noise):
    rows = vectors(5, 150, 8, noise) + ODD
    frame = spark.createDataFrame(rows, COLUMNS).withColumn("node", F.lit("clash")).withColumn("links", F.lit(1))
    for block_rows in (25, 8192):
        got = near_vectors(frame, block_rows=block_rows).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, linked(rows, 0.9)))
    assert near_vectors(frame.limit(0)).collect() == []


def test_tree_nodes_reach_their_points():
    points = units(np.array([v for _, v in vectors(2, 400, 5, 0.4)]))
    order, nodes = build_tree(points)
    points = points[order]
    assert sorted(order) == list(range(400)) and (nodes["end"] - nodes["start"])[nodes["last"] == 0].tolist().count(1) == 400
    for node in nodes:
        far = np.linalg.norm(points[node["start"]:node["end"]] - points[node["centre"]], axis=1)
        assert far.max() <= node["reach"] + 1e-6


def clustered(rows, clusters, rounds, width):
    """Result for every usable row from all distances in Python's whole numbers."""
    limit = math.isqrt(2 ** 62 // width) // 2
    kept = [(i, [max(-limit, min(limit, math.floor(1024 * x))) for x in v], v) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda i: (i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "")
    centres = [v for _, v, _ in sorted(kept, key=lambda r: (name(r[0]), r[2]))[:clusters]]
    for last in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v, _ in kept]
        if last < rounds:
            for n in range(len(centres)):
                mine = [v for (_, v, _), (_, m) in zip(kept, near) if m == n]
                centres[n] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centres[n]
    most = 2 ** 63 - 1
    total = lambda n=None: min(most, sum(d for d, m in near if n in (None, m)))
    digest = lambda n: hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()
    return [(i, n, d, total(n), total(), digest(n)) for (i, _, _), (d, n) in zip(kept, near)]


@pytest.mark.parametrize("odd", [[], ODD])
def test_clusters_equal_all_distances(spark, odd):
    rows = vectors(8, 120, 8, 0.8) + odd
    frame = spark.createDataFrame(rows, COLUMNS).withColumn("cluster", F.lit("clash")).withColumn("point", F.lit(1))
    got = cluster_vectors(frame, clusters=5, rounds=4, dims=8).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, clustered(rows, 5, 4, 8)))
    assert cluster_vectors(frame.limit(0)).collect() == []
    assert len(cluster_vectors(frame.limit(3), dims=8).select("cluster").distinct().collect()) <= 3
