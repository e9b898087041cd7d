"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np
from pyspark.sql import functions as F

from postweave.llm.conversations import cheapest_edits, repair_conversations, repair_report

COLUMNS = "conv_id long, turn long, role string, text string"
EMPTY = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def made(state):
    """State and role after a turn that an edit makes."""
    return (3, "assistant") if state == 2 else (2, "user")


def searched(rows):
    """Report of one conversation's ``(turn, role, text)`` rows, by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    keeps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    todo, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(todo)
        if at == len(rows) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        after, role = made(state)
        heapq.heappush(todo, (cost + 3, audit + "I", at, after, (*out, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                heapq.heappush(todo, (cost + 3 + more, audit + "R", at + 1, after, (*out, f"{role}:{text}")))
                if (state, own[:1]) in keeps:
                    heapq.heappush(todo, (cost + more, audit + "K", at + 1, keeps[state, own[:1]], (*out, f"{own}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def ordered(rows):
    filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))


def test_reports_equal_search(spark):
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Hi.", "Why?\n", "cut of", " \t", "", None, f"Text {turn}!", f"long {turn} " * 9_000])))
    turns = spark.createDataFrame(rows, COLUMNS).withColumn("audit", F.lit("clash")).withColumn("cost", F.lit("clash"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {c: searched(ordered([r[1:] for r in rows if r[0] == c])) for c in {r[0] for r in rows}}


def test_conversations_without_rows_are_reported(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], COLUMNS)
    all_ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, all_ids).collect()}
    assert got[2] == got[None] == EMPTY and got[1][5:7] == (3, "KI") and len(got) == 3
    assert repair_report(turns.limit(0)).collect() == []


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello?"), (1, 3, "assistant", " "),
            (2, 5, "tool", "Done.")]
    got = repair_conversations(spark.createDataFrame(rows, COLUMNS)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, 0, "system", "Be kind.", "K"), (1, 1, 1, "user", "Hi.", "K"), (1, 2, 2, "assistant", "Hello?", "R")]


def test_long_runs_cost_the_same_as_steps():
    for symbol in (0, 1, 2, 5, 8):
        for length in (1, 2, 7, 70_000):
            cost, audit = cheapest_edits(np.full(length, symbol))
            assert len(audit.replace("I", "")) == length
            price = {"K": 3 * (symbol == 5), "R": 3 + 3 * (symbol == 5), "D": 4, "I": 3}
            assert cost == sum(price[letter] * audit.count(letter) for letter in "KRDI")
    assert cheapest_edits(np.full(70_000, 1)) == (35_000 * 3, "KR" * 35_000)
