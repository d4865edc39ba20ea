"""Repairs of conversations against all possible edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from opinionflow.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, content string, found string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


@cache
def cheapest(turns: tuple[tuple[str, str], ...], last: str = "", inserted: int = 0) -> tuple[int, str]:
    """Cost and letters of the best edits of (initial, fault) pairs, by trying everything."""
    options = [(0, "")] if not turns and last in ("", "a") else []
    if inserted < 3:
        options.append((2, "I", cheapest(turns, NEXT[last], inserted + 1)))
    if turns:
        (initial, fault), rest = turns[0], turns[1:]
        options.append((3, "D", cheapest(rest, last)))
        if fault in ("", "truncated"):
            more = int(fault == "truncated")
            options.append((2 + more, "R", cheapest(rest, NEXT[last])))
            if initial == NEXT[last] or initial == "s" and last == "":
                options.append((more, "K", cheapest(rest, initial)))
    return min((cost + sum(r[0] for r in rest), letter + "".join(r[1] for r in rest)) for cost, letter, *rest in options) if options else (10**6, "")


@pytest.mark.parametrize("block", [turn_repair.BLOCK, 3])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(1)
    cases = [tuple((rng.choice("suax"), rng.choice(("", "", *turn_repair.FAULTS))) for _ in range(rng.randint(0, 12))) for _ in range(1000)]
    codes = [bytes("suax".index(initial) + 4 * turn_repair.FAULTS.index(fault) for initial, fault in turns) for turns in cases]
    assert turn_repair.audits(codes) == [cheapest(turns) for turns in cases]


def test_reports_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),  # nothing to repair
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three"), (2, 4, "assistant", "Three"),
        (3, None, None, None), (3, 5, "user", " \t\n"),
        (None, 1, "assistant", "No id!"), (4, 7, "", "No role."), (4, 8, "assistant", "Fine.  "),
    ]
    docs = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(5)
    report = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(docs).collect()}
    texts = {1: "system:Be kind.\nuser:Hello?\nassistant:Hi.", 2: "user:One.\nassistant:Two.", 3: "",
             None: "user:\nassistant:No id!", 4: "user:No role.\nassistant:Fine.  "}
    faults = {1: (0, 0, 0, 0, 0), 2: (2, 0, 1, 1, 2), 3: (0, 2, 0, 0, 1), None: (0, 0, 0, 0, 0), 4: (0, 0, 0, 0, 1)}
    marks = {1: [("s", ""), ("u", ""), ("a", "")], 2: [("u", ""), ("u", ""), ("a", "truncated"), ("a", "duplicate")], 3: [("x", "blank"), ("u", "blank")],
             None: [("a", "")], 4: [("x", ""), ("a", "")]}
    for conv_id, found in report.items():
        cost, audit = cheapest(tuple(marks[conv_id]))
        assert found[:-1] == (*faults[conv_id], cost, audit)
    repaired = {}
    for r in sorted(turn_repair.repaired_turns(docs).collect(), key=lambda r: r["place"]):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conv_id, found in report.items():
        assert found[-1] == hashlib.sha256("\n".join(repaired.get(conv_id, [])).encode()).hexdigest()
    assert all("\n".join(repaired.get(k, [])) == texts[k] for k in (1, 3, 4, None))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty).count() == turn_repair.repaired_turns(empty).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(100_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = turn_repair.repair_report(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 100_000)
