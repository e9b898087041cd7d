"""Cuts tokenised documents into pieces and packs them into training sequences of balanced cost.

A whole run of ``max_tokens`` of one document is a sequence of its own. What is left of each document
is packed in groups, largest first, into the cheapest sequence that still has room for it, where a
piece of n tokens costs ``n + n * n / max_tokens``: a linear part for the layers and a quadratic one
for attention inside the piece. What fits nowhere whole is cut. Groups are packed where their rows are
read, so nothing is shuffled and a lost executor only repeats its own groups.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

# How the byte-level BPE vocabulary splits text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def token_encoder(folder: str):
    """A function from text to token ids.

    Strings that look like special tokens are ordinary text.
    """
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return partial(coding.encode_to_numpy, disallowed_special=())


def room_plan(tokens: int, max_tokens: int) -> list[int]:
    """Sequence lengths that hold ``tokens`` without padding: full ones, then falling powers of two."""
    full, rest = divmod(tokens, max_tokens)
    return [max_tokens] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Places pieces of at most ``max_tokens``: ``(piece, start in it, length, sequence, offset)``.

    Pieces go largest first to the cheapest sequence with room; those without any are cut over the
    sequences with most room. Ties fall to the earlier piece and sequence. Every sequence is filled.
    """
    size = np.array(room_plan(sum(lengths), max_tokens), np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    placed, left = [], []

    def put(piece: int, start: int, length: int, at: int) -> None:
        placed.append((piece, start, length, at, int(size[at] - room[at])))
        room[at] -= length
        cost[at] += length + length * length / max_tokens

    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        open_cost = np.where(room >= lengths[piece], cost, np.inf)
        at = int(open_cost.argmin())
        if open_cost[at] < np.inf:
            put(piece, 0, lengths[piece], at)
        else:
            left.append(piece)
    for piece in left:
        start = 0
        while start < lengths[piece]:
            at = int(room.argmax())
            length = min(int(room[at]), lengths[piece] - start)
            put(piece, start, length, at)
            start += length
    return placed


def pack(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 2048, end_id: int = 1,
         group_tokens: int = 1 << 21, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: document, its place there, CRC-32 of its ids, sequence and offset.

    A document is the ids of its whole text and then ``end_id``; a null or empty text is ``end_id``
    alone. Each id lies in exactly one piece. Repeated rows are packed as often as they occur. Rows
    with a null id keep it. ``group_tokens`` bounds what one group holds in memory. Sequence numbers
    follow the order of ``docs`` from group to group; inside a group they follow the packing.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two, so that every sequence can be full")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", *(part.split()[0] for part in SCHEMA.split(", "))]

    def run(batches):
        encode = token_encoder(tokenizer_dir)
        next_sequence = TaskContext.get().partitionId() << 36
        out, tails, held = [], [], 0

        def piece(doc, ids, start, length, total, sequence, offset):
            out.append((doc, start, length, zlib.crc32(ids[:length]), total, sequence, offset))

        def close():
            nonlocal next_sequence, tails, held
            plan = balance([len(ids) for _, ids, _, _ in tails], max_tokens)
            for tail, skip, length, sequence, offset in plan:
                doc, ids, start, total = tails[tail]
                piece(doc, ids[skip:], start + skip, length, total, next_sequence + sequence, offset)
            next_sequence += max((p[3] for p in plan), default=-1) + 1
            tails, held = [], 0

        def flush():
            columns = list(zip(*out)) or [[]] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [id_type, *[pa.int64()] * 6])], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                whole = len(ids) // max_tokens * max_tokens
                for start in range(0, whole, max_tokens):
                    piece(doc, ids[start:], start, max_tokens, len(ids), next_sequence, 0)
                    next_sequence += 1
                if whole < len(ids):
                    tails.append((doc, ids[whole:].copy(), whole, len(ids)))
                    held += len(ids) - whole
                if held >= group_tokens:
                    close()
            yield flush()
        if tails:
            close()
            yield flush()

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
