"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from rentscope.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _cheapest(turns):
    """The least (cost, audit) of all edits, by trying them in that order, with the repaired lines."""
    faults, seen = [], set()
    for role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return faults, cost, audit, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        due = DUE[state]
        heapq.heappush(queue, (cost + 3, audit + "I", i, due, (*lines, f"{NAMES[due]}:")))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state, lines))
        if faults[i] in ("", "truncated"):
            extra = 3 if faults[i] else 0
            heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, due, (*lines, f"{NAMES[due]}:{text}")))
            if role[:1] == due or (role[:1] == "s" and not state):
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def _conversations():
    rng = random.Random(4)
    texts = ["Fine.", "Why?", "cut off", "", " \n", "Yes! \t", "Wörter.", "long " * 3000]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv, None if rng.random() < 0.05 else turn, role, rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."))
    return rows


@pytest.mark.parametrize("piece_bits", [1, 12])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    rows = _conversations()
    turns = spark.createDataFrame([(*row, "old", "old") for row in rows], SCHEMA).repartition(5)
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    assert set(got) == {row[0] for row in rows}
    for conv, found in got.items():
        own = sorted((row[1:] for row in rows if row[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        faults, cost, audit, lines = _cheapest([row[1:] for row in own])
        assert (found.cost, found.audit) == (cost, audit)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {row[0] for row in own} - {None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_empty_table_and_nulls(spark):
    edited, report = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edited.count() == report.count() == 0
    rows = [(None, None, None, None, "", ""), (None, None, None, "Hello.", "", ""), (1, 0, "user", None, "", "")]
    edited, report = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r.conv_id: r.audit for r in report.collect()} == {None: "DD", 1: "D"}
    assert edited.count() == 3
