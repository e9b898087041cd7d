"""Removes long byte strings that already occurred earlier in a corpus.

Every string of ``LENGTH`` bytes holds one anchor, the place of the smallest hash of ``GRAM`` bytes in
it, and equal strings hold it at the same offset. So repeats are found from anchors, about one per 39
bytes:

1. Anchors are compared by hashes of their surroundings. A later anchor with equal surroundings lies in
   a repeat; one that only shares a side with another is doubtful.
2. The surroundings of doubtful anchors are fetched and searched by an enhanced suffix array: a stack
   scan over its common prefixes gives the tree of intervals, each a repeated string with all its
   occurrences, and those whose left neighbours differ are maximal.
3. Each text loses the bytes that lie in a repeat but for its first occurrence.

Copies inside one partition are settled before anything is shuffled, so a passage that half of all
documents share sends one anchor per partition. Documents stand in the order of their integer ids;
rows with one id and one text are one document, rows with one id and other texts follow each other. A
null id comes first, a null text is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from postweave.llm.bytetext import mix, prefix_hashes, span_hashes, utf8
from postweave.llm.staging import staged, text_blocks

LENGTH = 100
GRAM = 24
REACH = LENGTH - GRAM
SIDE = (REACH + 1) // 2
SEGMENT = LENGTH + REACH
CHUNK = 1 << 19
PLACE_BITS = 20
BLOCK_BYTES = 8 << 20
GROUP_BYTES = 4
ANCHOR = np.dtype([("around", "<u8"), ("left", "<u4"), ("right", "<u4"), ("doc", "<i8"), ("version", "<u4"), ("at", "<u4")])
MARK = np.dtype([("doc", "<i8"), ("version", "<u4"), ("at", "<u4"), ("length", "<u4")])
DOUBTFUL = 0
NO_ID = -(1 << 63)
REMOVED = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray):
    """Yields ``(places, key, around, left, right)`` for each chunk of the texts' bytes.

    ``key`` hashes the anchor itself, ``around`` all bytes that a string through it can reach, and
    ``left`` and ``right`` the anchor with half of that on one side; at a text's edge a side is its
    place, which equals no other.
    """
    for first in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        low, high = max(first - REACH, 0), min(first + CHUNK + 2 * LENGTH, len(data))
        prefix = prefix_hashes(data[low:high])
        at = np.arange(first - low, high - low - GRAM + 1)
        gram = span_hashes(prefix, at, at + GRAM)
        ranked = (gram >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(at), dtype=np.uint64)
        starts = np.arange(first, min(first + CHUNK, len(data) - LENGTH + 1))
        chosen = _lowest(ranked, REACH + 1)[:len(starts)] & np.uint64((1 << PLACE_BITS) - 1)
        row = np.searchsorted(offsets, starts, "right")
        chosen = chosen[starts + LENGTH <= offsets[row]].astype(np.int64)
        if not len(chosen):
            continue
        chosen = chosen[np.r_[True, chosen[1:] != chosen[:-1]]]
        place = chosen + first
        row = np.searchsorted(offsets, place, "right")
        begin = np.maximum(place - REACH, offsets[row - 1]) - low
        end = np.minimum(place + LENGTH, offsets[row]) - low
        here = place - low
        around = mix(span_hashes(prefix, begin, end) + (here - begin).astype(np.uint64))
        sides = []
        for a, b in ((here - SIDE, here + GRAM), (here, here + GRAM + SIDE)):
            inside = (a >= begin) & (b <= end)
            hashed = span_hashes(prefix, np.where(inside, a, here), np.where(inside, b, here + GRAM))
            sides.append(np.where(inside, hashed, mix(around + np.uint64(len(sides) + 1))).astype(np.uint32))
        yield place, gram[chosen], around, *sides


def _texts(batch) -> tuple:
    """Bytes, offsets, ids and versions (a hash of the text) of the rows of ``(doc_id, text)``."""
    data, offsets = utf8(batch.column("text"))
    ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    versions = np.array([int.from_bytes(hashlib.blake2b(data[a:b], digest_size=4).digest(), "little")
                         for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.uint32)
    return data, offsets, ids, versions


def _in_order(found: np.ndarray) -> np.ndarray:
    """Indices of the anchors by surroundings and place, each place once."""
    order = np.lexsort((found["at"], found["version"], found["doc"], found["around"]))
    rows = found[order]
    same = np.logical_and.reduce([rows[f][1:] == rows[f][:-1] for f in ("around", "doc", "version", "at")])
    return order[np.r_[True, ~same]] if len(order) else order


def _again(found: np.ndarray) -> np.ndarray:
    """Which anchors, in order, have the surroundings of the one before."""
    return np.r_[False, found["around"][1:] == found["around"][:-1]] if len(found) else np.zeros(0, bool)


def _marks(found: np.ndarray, length) -> np.ndarray:
    out = np.empty(len(found), MARK)
    for name in ("doc", "version", "at"):
        out[name] = found[name]
    out["length"] = length
    return out


def _dealt(rows: np.ndarray, to: np.ndarray, kind: int) -> pa.RecordBatch:
    """Rows packed into one binary value for each destination."""
    order = np.argsort(to, kind="stable")
    rows, to = rows[order], to[order]
    edges = np.r_[0, np.flatnonzero(to[1:] != to[:-1]) + 1, len(to)] if len(to) else np.zeros(1, int)
    return pa.RecordBatch.from_arrays(
        [pa.array(to[edges[:-1]], pa.int64()), pa.array([kind] * (len(edges) - 1), pa.int32()),
         pa.array([rows[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["home", "kind", "packed"])


def _unpacked(values, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in values), kind)


def _send_anchors(homes: int):
    """Anchors to the home of their key; repeats settled within the partition to that of their text."""
    def run(batches):
        kept, keys = [np.zeros(0, ANCHOR)], [np.zeros(0, np.uint64)]
        for batch in batches:
            data, offsets, ids, versions = _texts(batch)
            for place, key, around, left, right in anchors(data, offsets):
                row = np.searchsorted(offsets, place, "right") - 1
                new = np.empty(len(place), ANCHOR)
                new["around"], new["left"], new["right"] = around, left, right
                new["doc"], new["version"], new["at"] = ids[row], versions[row], place - offsets[row]
                kept.append(new)
                keys.append(key)
        found, keys = np.concatenate(kept), np.concatenate(keys)
        kept.clear()
        order = _in_order(found)
        found, keys = found[order], keys[order]
        again = _again(found)
        yield _dealt(_marks(found[again], SEGMENT), found["doc"][again] % homes, 1)
        yield _dealt(found[~again], (keys[~again] % np.uint64(homes)).astype(np.int64), 0)
    return run


def _match_anchors(homes: int):
    """Marks of repeats and of doubtful anchors, to the home of their text."""
    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        kind = table.column("kind").to_numpy()
        settled = _unpacked(table.column("packed").filter(pa.array(kind == 1)), MARK)
        found = _unpacked(table.column("packed").filter(pa.array(kind == 0)), ANCHOR)
        found = found[_in_order(found)]
        again = _again(found)
        first = found[~again]
        shared = np.zeros(len(first), bool)
        for side in ("left", "right"):
            order = np.argsort(first[side], kind="stable")
            same = first[side][order][1:] == first[side][order][:-1]
            shared[order[1:][same]] = shared[order[:-1][same]] = True
        marks = np.concatenate([settled, _marks(found[again], SEGMENT), _marks(first[shared], DOUBTFUL)])
        yield _dealt(marks, marks["doc"] % homes, 0)
    return run


def _placed(texts, marks) -> tuple:
    """The texts of a home and the rows and marks that belong together."""
    data, offsets, ids, versions = _texts(texts)
    marks = _unpacked(marks.column("packed"), MARK)
    marks = marks[np.lexsort((marks["at"], marks["version"], marks["doc"]))]
    names = np.rec.fromarrays([ids, versions], dtype=[("doc", "<i8"), ("version", "<u4")])
    known = np.rec.fromarrays([marks["doc"], marks["version"]], dtype=names.dtype)
    low, high = np.searchsorted(known, names), np.searchsorted(known, names, "right")
    row = np.repeat(np.arange(len(ids)), high - low)
    mark = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[row]
    return data, offsets, ids, versions, row, marks[mark]


def _fetch(key, texts: pa.Table, marks: pa.Table) -> pa.Table:
    """Surroundings of doubtful anchors, with the hash of the anchor as their group."""
    names = ["gram", "doc", "version", "begin", "bytes"]
    if not texts.num_rows or not marks.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())], names)
    data, offsets, ids, versions, row, marks = _placed(texts, marks)
    pick = marks["length"] == DOUBTFUL
    row, at = row[pick], offsets[row[pick]] + marks["at"][pick]
    begin, end = np.maximum(at - REACH, offsets[row]), np.minimum(at + LENGTH, offsets[row + 1])
    raw = data.tobytes()
    grams = [int.from_bytes(hashlib.blake2b(raw[p:p + GRAM], digest_size=8).digest(), "little", signed=True)
             for p in at.tolist()]
    return pa.table([pa.array(grams, pa.int64()), pa.array(ids[row]), pa.array(versions[row], pa.int64()),
                     pa.array(begin - offsets[row]),
                     pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())], names)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings ``data[start:end]`` by group, and the common prefix of each with the one
    before; strings of different groups have none. The bytes are those of UTF-8, so 255 is free."""
    width = int((ends - starts).max(initial=1))
    padded = np.concatenate([data.astype(np.uint8) + np.uint8(1), np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = 0
    digits = (group[:, None] // 255 ** np.arange(GROUP_BYTES)[::-1] % 255 + 1).astype(np.uint8)
    rows = np.hstack([digits, rows])
    width += GROUP_BYTES
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    common = np.zeros(len(order), np.int64)
    for a in range(1, len(order), 1 << 15):
        b = min(a + (1 << 15), len(order))
        here, before = rows[order[a:b]], rows[order[a - 1:b - 1]]
        differ = (here != before) | (here == 0)
        common[a:b] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.maximum(common - GROUP_BYTES, 0)


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(first, last, length)`` of every interval of a suffix array that is a maximal repeat.

    The stack holds the open intervals of the common-prefix tree; one closes where the common prefix
    gets shorter. It is maximal to the right by then, and to the left if its occurrences have different
    bytes before them (a negative one differs from all).
    """
    turn = np.r_[False, (left[1:] != left[:-1]) | (left[1:] < 0) | (left[:-1] < 0)] if len(left) else np.zeros(0, bool)
    turns = np.cumsum(turn)
    group = np.cumsum(common < least)
    size, diverse = np.bincount(group), np.bincount(group, turn & (common >= least))
    worth = np.flatnonzero((size > 1)[group] & (diverse > 0)[group])
    found, stack = [], []

    def close(down_to: int, last: int) -> int:
        start = last
        while stack and stack[-1][1] > down_to:
            start, length = stack.pop()
            if turns[last] > turns[start]:
                found.append((start, last, length))
        return start

    previous = -1
    for i, height in zip(worth.tolist(), common[worth].tolist()):
        if height < least:
            close(0, previous)
        else:
            start = close(height, previous) if stack and stack[-1][1] > height else previous
            if not stack or stack[-1][1] < height:
                stack.append((start, height))
        previous = i
    close(0, previous)
    return found


def _search(homes: int):
    """Marks of all but the first occurrence of every maximal repeat among fetched surroundings."""
    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([(c, "ascending") for c in ("gram", "doc", "version", "begin")])
        data, offsets = utf8(table.column("bytes"))
        doc, version, begin, gram = (table.column(c).to_numpy() for c in ("doc", "version", "begin", "gram"))
        edges = np.r_[0, np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram)]
        # Surroundings of neighbouring anchors overlap; a place belongs to the last that reaches it.
        follows = (gram[1:] == gram[:-1]) & (doc[1:] == doc[:-1]) & (version[1:] == version[:-1])
        until = np.append(np.where(follows, begin[1:] - begin[:-1], SEGMENT), SEGMENT)
        number = np.cumsum(np.r_[0, gram[1:] != gram[:-1]])
        low = 0
        for cut in edges[1:].tolist():
            if cut < len(gram) and offsets[cut] - offsets[low] < CHUNK:
                continue
            span = np.minimum(np.diff(offsets[low:cut + 1]) - LENGTH + 1, until[low:cut])
            owner = np.repeat(np.arange(low, cut), span)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(span) - span, span)
            starts = offsets[owner] + inner
            order, common = suffix_array(data[offsets[low]:offsets[cut]], starts - offsets[low],
                                         offsets[owner + 1] - offsets[low], number[owner] - number[low])
            owner, inner, starts = owner[order], inner[order], starts[order]
            left = np.where(inner > 0, data[starts - 1].astype(np.int64), -1)
            place = begin[owner] + inner
            rank = np.empty(len(order), np.int64)
            rank[np.lexsort((place, version[owner], doc[owner]))] = np.arange(len(order))
            length = np.zeros(len(order), np.int64)
            for a, b, size in sorted(maximal_repeats(common, left, LENGTH), key=lambda r: r[2]):
                first = a + int(rank[a:b + 1].argmin())
                before = length[first]
                length[a:b + 1] = size
                length[first] = before
            hit = np.flatnonzero(length)
            marks = np.empty(len(hit), MARK)
            marks["doc"], marks["version"], marks["at"], marks["length"] = (
                doc[owner[hit]], version[owner[hit]], place[hit], length[hit])
            yield _dealt(marks, marks["doc"] % homes, 1)
            low = cut
    return run


def _remove(key, texts: pa.Table, marks: pa.Table) -> pa.Table:
    """Each text without its repeated bytes, and how much went."""
    if not texts.num_rows:
        texts = texts.select(["doc_id", "row"])
        return pa.table([texts.column("doc_id"), *[pa.array([], pa.int64())] * 3, pa.array([], pa.binary()),
                         texts.column("row")], REMOVED)
    settled = marks.filter(pc.equal(marks.column("kind"), 0)) if marks.num_rows else marks
    exact = marks.filter(pc.equal(marks.column("kind"), 1)) if marks.num_rows else marks
    data, offsets, *_ = _texts(texts)
    change = np.zeros(len(data) + 1, np.int32)
    for part, around in ((settled, True), (exact, False)):
        _, _, _, _, row, found = _placed(texts, part)
        keep = found["length"] != DOUBTFUL
        row, at, size = row[keep], offsets[row[keep]] + found["at"][keep], found["length"][keep].astype(np.int64)
        begin = np.maximum(at - REACH, offsets[row]) if around else at
        end = np.minimum(at + LENGTH if around else at + size, offsets[row + 1])
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
    gone = np.cumsum(change[:-1]) > 0
    begins = gone & ~np.r_[False, gone[:-1]]
    edges = np.unique(offsets[:-1][np.diff(offsets) > 0])
    begins[edges] = gone[edges]
    removed, spans = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, begins))
    kept = np.split(data[~gone], (offsets - removed)[1:-1])
    return pa.table([texts.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed).astype(np.int64)),
                     pa.array(np.diff(spans).astype(np.int64)), pa.array([k.tobytes() for k in kept], pa.binary()),
                     texts.column("row")], REMOVED)


DEALT = "home long, kind int, packed binary"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row with what is left of its text.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes) and row
    (a struct of the other input columns). A byte goes if a string of ``LENGTH`` bytes that covers it also
    starts earlier, in a document with a smaller id or further left.
    """
    homes = text_blocks(docs, text_col, BLOCK_BYTES) | 1
    ids = F.col(id_col).cast("long")
    others = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    texts = docs.select(
        F.pmod(F.coalesce(ids, F.lit(NO_ID)), F.lit(homes)).alias("home"),
        ids.alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.struct(F.lit(0).alias("_"), *others).alias("row"))
    sent = texts.select("doc_id", "text").mapInArrow(_send_anchors(homes), DEALT)
    marks = staged(sent.repartition(homes, "home").mapInArrow(_match_anchors(homes), DEALT), "repeat-marks")
    by_home = texts.groupBy("home")
    around = by_home.cogroup(marks.groupBy("home")).applyInArrow(
        _fetch, "gram long, doc long, version long, begin long, bytes binary")
    exact = around.repartition(homes, "gram").mapInArrow(_search(homes), DEALT)
    removed = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").add(
        texts.schema["row"])
    return by_home.cogroup(marks.unionByName(exact).groupBy("home")).applyInArrow(
        _remove, removed)


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` of every row."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return remove_repeats(narrow).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
