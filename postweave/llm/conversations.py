"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Edits, each named by the letter it leaves in the audit, cost:

* ``K`` keep a row: 0;
* ``R`` give a row the role user or assistant: 3;
* ``D`` delete a row: 4; blank and duplicate rows must be deleted;
* ``I`` insert an empty turn of the user or the assistant: 3;
* a truncated row that stays costs 3 more.

What a row allows depends only on its symbol: role initial and fault. The cost of going from any state of
the turn grammar to any other over one row is a min-plus matrix, so a run of equal symbols is a power of
it, made of cached binary powers. Going backwards over the runs gives the least cost from every state; going
forwards then picks the edits, the ASCII-least of equally cheap ones.

Two shuffles by conversation: the first moves symbols and text digests, the second moves the texts, which
stream past their audit. A task holds about 50 bytes for each row of one conversation, and never its texts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from postweave.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAR = 1 << 40
# States: nothing yet, after a system, a user, an assistant turn. A turn made by an edit has one possible role.
NEXT = (2, 2, 3, 2)
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
INITIALS = "sua"
MUST_GO = 8
LONGEST_RUN = 1 << 16


def _moves(symbol: int) -> dict[str, dict[int, tuple[int, int]]]:
    """Edits of a row with this symbol in ASCII order, each with ``state: (next state, cost)``."""
    moves = {"D": {s: (s, DELETE) for s in range(4)}}
    if symbol < MUST_GO:
        more = TRUNCATED if symbol & 4 else 0
        moves["K"] = {s: (t, more) for s, t in KEEP.get(INITIALS[symbol & 3:][:1], {}).items()}
        moves["R"] = {s: (t, RELABEL + more) for s, t in enumerate(NEXT)}
    return moves


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Min-plus product of two matrices."""
    return np.min(left[:, :, None] + right[None], axis=1)


@lru_cache(maxsize=None)
def _inserts() -> np.ndarray:
    """Cheapest inserts that lead from each state to each other one."""
    one = np.full((4, 4), FAR)
    one[range(4), NEXT] = INSERT
    one[range(4), range(4)] = 0
    return _times(_times(one, one), one)


@lru_cache(maxsize=None)
def _power(symbol: int, bit: int) -> np.ndarray:
    """Costs between states over ``2 ** bit`` rows with this symbol."""
    if bit:
        half = _power(symbol, bit - 1)
        return np.minimum(_times(half, half), FAR)
    row = np.full((4, 4), FAR)
    for steps in _moves(symbol).values():
        for s, (t, cost) in steps.items():
            row[s, t] = min(row[s, t], cost)
    return np.minimum(_times(_inserts(), row), FAR)


def _before(symbol: int, count: int, after: np.ndarray) -> np.ndarray:
    """Least cost from each state before a run, given that after it."""
    for bit in range(count.bit_length()):
        if count >> bit & 1:
            after = np.min(_power(symbol, bit) + after, axis=1)
    return after


def _inside(symbol: int, count: int, after: np.ndarray) -> list[list[int]]:
    """Least costs at every place of a run, from its start to its end; each pass doubles the places known."""
    known = after[None]
    bit = 0
    while len(known) <= count:
        known = np.concatenate([known, np.min(_power(symbol, bit)[None] + known[:, None], axis=2)])
        bit += 1
    return known[:count + 1][::-1].tolist()


def _next_edit(moves: dict, state: int, now: list[int], then: list[int]) -> tuple[str, int]:
    """First letter in ASCII order that keeps to the least cost, and the state after it."""
    for letter in "DIKR":
        if letter == "I":
            if now[state] == INSERT + now[NEXT[state]]:
                return letter, NEXT[state]
        elif state in moves.get(letter, ()):
            after, cost = moves[letter][state]
            if now[state] == cost + then[after]:
                return letter, after
    raise AssertionError("no edit has the least cost")


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows with these symbols."""
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    runs = [(int(symbols[start]), min(LONGEST_RUN, end - at))
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(symbols)])
            for at in range(start, end, LONGEST_RUN)]
    costs = np.empty((len(runs) + 1, 4), np.int64)
    costs[-1] = _inserts()[:, [0, 3]].min(axis=1)
    for i in range(len(runs) - 1, -1, -1):
        costs[i] = _before(*runs[i], costs[i + 1])
    state, audit = 0, []
    for (symbol, count), after in zip(runs, costs[1:]):
        moves, places = _moves(symbol), _inside(symbol, count, after)
        for now, then in zip(places, places[1:]):
            letter = "I"
            while letter == "I":
                letter, state = _next_edit(moves, state, now, then)
                audit.append(letter)
    while state not in (0, 3):
        state = NEXT[state]
        audit.append("I")
    return int(costs[0, 0]), "".join(audit)


def _key(conv: Column) -> Column:
    """A conversation's id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), conv.cast("string")), F.lit(""))


def _groups(batches):
    """``(key, batch slice)`` of every run of equal keys in sorted batches; a key may come again."""
    for batch in batches:
        if batch.num_rows:
            keys = pc.run_end_encode(batch.column(0))
            start = 0
            for key, end in zip(keys.values.to_pylist(), keys.run_ends.to_pylist()):
                yield key, batch.slice(start, end - start)
                start = end


AUDITS = "_key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(key: str, parts: list[pa.RecordBatch]) -> dict:
    turns = pa.chunked_array([p.column("turn") for p in parts]).drop_null().to_numpy()
    initial, fault = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("initial", "fault"))
    cost, audit = cheapest_edits(np.where((fault == 1) | (fault == 2), MUST_GO, initial + 4 * (fault == 3)))
    pairs = initial[:-1] * 4 + initial[1:]
    return {
        "_key": key,
        "gaps": int(turns[-1]) - int(turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0,
        **{name: int(np.count_nonzero(fault == n)) for n, name in enumerate(("blank", "duplicate", "truncated"), 1)},
        "illegal": int(np.count_nonzero(~np.isin(pairs, [1, 6, 9]))), "cost": cost, "audit": audit}


def _audits(batches):
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in AUDITS.split(", ")])
    current, parts, done = None, [], []
    for key, part in _groups(batches):
        if parts and key != current:
            done.append(_audit(current, parts))
            parts = []
            if len(done) >= 1000 or len(done[-1]["audit"]) > 1 << 20:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        current = key
        parts.append(part)
    if parts:
        done.append(_audit(current, parts))
        yield pa.RecordBatch.from_pylist(done, schema)


def audits(rows: DataFrame) -> DataFrame:
    """Fault counts, cost and audit of each conversation in prepared ``rows``."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    narrow = rows.select(
        "_key", "turn", "role", "_digest",
        F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1).cast("byte").alias("initial"),
        F.when(trimmed == "", 1).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("fault"))
    same = Window.partitionBy("_key", "role", "_digest").orderBy(F.asc_nulls_first("turn"))
    judged = narrow.repartition("_key").withColumn("nth", F.row_number().over(same)).withColumn(
        "fault", F.when((F.col("fault") != 1) & (F.col("nth") > 1), 2).otherwise(F.col("fault")).cast("byte"))
    return (judged.sortWithinPartitions("_key", F.asc_nulls_first("turn"), "role", "_digest", "nth")
            .select("_key", "turn", "initial", "fault").mapInArrow(_audits, AUDITS))


def _prepared(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return turns.select(
        _key(F.col(conv_col)).alias("_key"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.md5(text.cast("binary")).alias("_digest"), text.alias("text"))


def _edited(batches):
    """``(key, letter, turn, role, text)`` of every edit; a conversation ends with the letter ``""``."""
    current, audit, at, state = None, "", 0, 0

    def inserts():
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield current, "I", None, "assistant" if state == 3 else "user", ""

    for key, part in _groups(batches):
        for turn, role, text, edits in zip(*(part.column(i).to_pylist() for i in range(1, 5))):
            if edits is not None:
                if current is not None:
                    yield from inserts()
                    yield current, "", None, None, None
                current, audit, at, state = key, edits, 0, 0
                continue
            yield from inserts()
            letter, at = audit[at], at + 1
            if letter == "R":
                state = NEXT[state]
                role = "assistant" if state == 3 else "user"
            elif letter == "K":
                state = 1 + INITIALS.index(role[0])
            yield key, letter, turn, role, text
    if current is not None:
        yield from inserts()
        yield current, "", None, None, None


def _digests(batches):
    done, digest, first = [], hashlib.sha256(), True
    for key, letter, _, role, text in _edited(batches):
        if not letter:
            done.append((key, digest.hexdigest()))
            digest, first = hashlib.sha256(), True
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["_key", "repaired_sha256"])
                done = []
        elif letter != "D":
            digest.update(f"{'' if first else '\n'}{role}:{text}".encode())
            first = False
    if done:
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["_key", "repaired_sha256"])


REPAIRED = "_key string, position long, turn long, role string, text string, edit string"


def _repaired(batches):
    schema = pa.schema([("_key", pa.string()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("edit", pa.string())])
    done, size, position = [], 0, 0
    for key, letter, turn, role, text in _edited(batches):
        if not letter:
            position = 0
        elif letter != "D":
            done.append(dict(zip(schema.names, (key, position, turn, role, text, letter))))
            position += 1
            size += len(text)
            if size > 1 << 22 or len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _with_texts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Every conversation's audit, followed by its rows in order."""
    both = rows.select("*", F.lit(None).cast("string").alias("audit")).unionByName(
        found.select("_key", "audit"), allowMissingColumns=True)
    return (both.repartition("_key")
            .sortWithinPartitions("_key", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "_digest")
            .select("_key", "turn", "role", "text", "audit"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``(conv_id, position, turn, role, text, edit)`` of every turn that repaired conversations hold.

    Rows are taken by turn, nulls first, then role and text digest. A null role or text is one space, so such
    a text is blank and such a role must change. Inserted turns have a null ``turn``. Rows with a null id are
    one conversation.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col)
    kept = _with_texts(rows, audits(rows)).mapInArrow(_repaired, REPAIRED)
    return kept.select(_id(turns, conv_col), *kept.columns[1:])


def _id(turns: DataFrame, conv_col: str) -> Column:
    return F.when(F.col("_key") != "", F.substr("_key", F.lit(2))).cast(turns.schema[conv_col].dataType).alias("conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` adjacent rows whose roles may not follow each other.
    Each row counts under its first fault: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated``
    (no closing punctuation). ``repaired_sha256`` is over the lines ``role:text``. With ``conversations``, the ids
    there are reported instead of those in ``turns``; one without rows has zeros and an empty audit.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col)
    found = staged(audits(rows), "audits")
    digests = _with_texts(rows, found).mapInArrow(_digests, "_key string, repaired_sha256 string")
    ids = (turns if conversations is None else conversations).select(_key(F.col(conv_col)).alias("_key")).distinct()
    report = ids.join(found, "_key", "left").join(digests, "_key", "left")
    counts = [c for c in found.columns if c not in ("_key", "audit")]
    return report.select(
        _id(turns, conv_col), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
