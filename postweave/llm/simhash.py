"""SimHash fingerprints of word shingles, and documents whose fingerprints differ in few bits.

Fingerprints are compared exactly, in tiles of numpy exclusive-or and bit counts. Two fingerprints
within ``radius`` bits agree on all but ``radius`` of ``radius + 6`` slices of their 64 bits, so each
choice of agreeing slices is a key, and only fingerprints under one key are compared. Equal texts are
one fingerprint from the start, so groups of copies cost nothing here, and a key leaves so few free
bits that the fingerprints below it are bounded whatever the corpus holds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from postweave.llm.components import connected_components
from postweave.llm.staging import staged

TILE = 1024
SLICE_SPARE = 6


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: ASCII lower case, white-space words, XXH64 (seed 42) of joined shingles.

    A bit is set if it is set in over half of the shingles, repeats included. A text with fewer words
    is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    last = len(words) - size + 1
    for at in range(0, last, 1 << 15):
        to = min(last, at + (1 << 15))
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(
            starts[at:to].tolist(), ends[at + size - 1:to + size - 1].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the 64 bits are stored as a signed long."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _slice_masks(radius: int) -> list[int]:
    """One mask for every choice of slices on which two close fingerprints must agree."""
    slices = radius + SLICE_SPARE
    edges = [round(64 * i / slices) for i in range(slices + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, slices - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` indices over the given links."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def tile_links(values: np.ndarray, radius: int) -> np.ndarray:
    """Root index of each fingerprint among those that links of at most ``radius`` bits join.

    ``values`` are sorted by their number of set bits; a tile pair whose numbers differ by more than
    the radius cannot hold a link and is skipped, and so is every later tile.
    """
    weight = np.bitwise_count(values)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(values), TILE):
        rows = values[i:i + TILE]
        for j in range(i, len(values), TILE):
            if int(weight[j]) - int(weight[i:i + TILE][-1]) > radius:
                break
            near = np.bitwise_count(rows[:, None] ^ values[None, j:j + TILE]) <= radius
            a, b = np.nonzero(near)
            keep = a + i < b + j
            left.append(a[keep] + i)
            right.append(b[keep] + j)
    return _roots(len(values), np.concatenate(left), np.concatenate(right))


def _links(radius: int):
    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        part, value, node = (table.column(c).to_numpy() for c in ("part", "value", "node"))
        value = value.view(np.uint64)
        key = value & np.array(_slice_masks(radius), np.int64).view(np.uint64)[part]
        order = np.lexsort((value, np.bitwise_count(value), key, part))
        part, key, value, node = part[order], key[order], value[order], node[order]
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(part)]
        found = set()
        for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            root = tile_links(value[s:e], radius)
            moved = np.flatnonzero(root != np.arange(e - s))
            found.update(zip(node[s:e][moved].tolist(), node[s:e][root[moved]].tolist()))
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits; a component is
    named by the smallest id reachable over links. A null text is empty, and texts without words
    share fingerprint 0. Rows with a null id keep a null component. Repeated rows stay repeated.
    """
    prints = staged(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(_slice_masks(radius))]))
    dealt = (nodes.select("node", F.col("fingerprint").alias("value"), keys.alias("k"))
             .select("k.part", "k.key", "value", "node").repartition("part", "key")
             .select("part", "value", "node"))
    roots = connected_components(dealt.mapInArrow(_links(radius), "a long, b long"))
    named = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
