"""Repairs the structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in
pairs. Turns are kept, given the other role, deleted or inserted. Costs are found from the last turn
to the first. Every cheapest edit is then a node that points to the edits that may follow it. Nodes
are ranked by the letters of the next 1, 2, 4, ... edits; the ranks select the path whose letters
come first in the alphabet, and the doubled pointers read it.

The letters of a conversation's edits are one string, and its digest is sequential, so one task reads
a whole conversation. It reads the turns in order and holds a few bytes of each, never all texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.llm.storage import BLANKS, stored

REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: What a conversation is at: its start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Whose turn a rerole or an insertion makes.
FOLLOWER = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Codes of turns: the role's initial (s, u, a or another), then the fault.
INITIALS, FAULTS = "sua", ("", "blank", "duplicate", "truncated")
LEGAL = frozenset((("s", "u"), ("u", "a"), ("a", "u")))
END = 16
#: Edits by letter. The first one only leaves the last turn and is not written.
LETTERS = b" DIKR"
ENDS, DELETES, INSERTS, KEEPS, REROLES = range(5)
IMPOSSIBLE = 1 << 20
#: Turns whose edits are ranked together.
BLOCK = 20_000
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Position(NamedTuple):
    """A turn, seen from what follows: the cost from each state on, above ``least``; the state to which each
    cheapest edit leads, by state and letter (-1: not cheapest)."""

    costs: tuple[int, ...]
    least: int
    leads: np.ndarray


@cache
def position(code: int, after: tuple[int, ...]) -> Position:
    """The turn with ``code`` before turns that cost ``after`` from each state on.

    There are few different ones, as costs from different states never differ by much.
    """
    initial, fault = code & 3, FAULTS[code >> 2 & 3]
    options: list[dict[int, tuple[int, int]]] = [{} for _ in FOLLOWER]  # by state: letter, (cost, next state)
    for state, found in enumerate(options):
        follower = FOLLOWER[state]
        if code == END:
            if state in (START, ASSISTANT):
                found[ENDS] = 0, state
            continue
        found[DELETES] = DELETE + after[state], state
        if fault in ("", "truncated"):
            more = UNFINISHED * (fault == "truncated")
            found[REROLES] = REROLE + more + after[follower], follower
            fits = SYSTEM if initial == 0 and state == START else follower if initial + 1 == follower else None
            if fits is not None:
                found[KEEPS] = more + after[fits], fits
    costs = [min((cost for cost, _ in found.values()), default=IMPOSSIBLE) for found in options]
    for _ in FOLLOWER:  # several turns can be inserted in a row
        costs = [min(cost, INSERT + costs[FOLLOWER[state]]) for state, cost in enumerate(costs)]
    leads = np.full((4, len(LETTERS)), -1)
    for state, found in enumerate(options):
        for letter, (cost, target) in (found | {INSERTS: (INSERT + costs[FOLLOWER[state]], FOLLOWER[state])}).items():
            if cost == costs[state]:
                leads[state, letter] = target
    return Position(tuple(c - min(costs) for c in costs), min(costs), leads)


def positions(codes: bytes) -> tuple[int, list[Position]]:
    """The cost of the cheapest repair, and the conversation's turns and its end seen from the end."""
    found, total, after = [], 0, (0, 0, 0, 0)
    for code in chain((END,), reversed(codes)):
        found.append(position(code, after))
        after = found[-1].costs
        total += found[-1].least
    return total + after[START], found[::-1]


def least_paths(blocks: list[list[Position]], states: list[int]) -> list[tuple[bytes, int]]:
    """The first of each block's cheapest paths by alphabet, from its state in ``states`` to its end: the
    letters, and the state that it leads to."""
    rows = np.cumsum([0, *(len(b) + 1 for b in blocks)])
    leads = np.full((rows[-1], 4, len(LETTERS)), -1)
    for at, block in zip(rows, blocks, strict=False):
        leads[at:at + len(block)] = [p.leads for p in block]
    # Nodes are cheapest edits, numbered by turn, state and letter. Node 0 comes after a block's last edit.
    row, state, letter = np.nonzero(leads >= 0)
    number = np.zeros(leads.shape, "i8")
    number[row, state, letter] = np.arange(1, len(row) + 1)
    first = np.where(number > 0, number, len(row) + 1).min(2)  # edits of one turn and state are in the order of their letters
    first[first > len(row)] = 0
    target = np.r_[0, leads[row, state, letter]]
    rank, length = np.r_[0, letter + 1], np.r_[0, np.ones(len(row), "i8")]
    pointers = [np.r_[0, first[row + (letter != INSERTS), target[1:]]]]
    while pointers[-1].any():
        jump = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        length = length + length[jump]
        pointers.append(jump[jump])
    choices = number[rows[:-1], states]
    best = choices[np.arange(len(choices)), np.where(choices > 0, rank[choices], len(rank)).argmin(1)]
    node = np.repeat(best, length[best])
    step = np.arange(len(node)) - np.repeat(np.cumsum(length[best]) - length[best], length[best])
    for k, jump in enumerate(pointers):
        node = np.where(step >> k & 1, jump[node], node)
    letters, ends = np.frombuffer(LETTERS, "u1")[np.r_[0, letter][node]].tobytes(), np.cumsum(length[best])
    return [(letters[a:b], int(target[node[b - 1]])) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def audits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """Cost and letters of the cheapest edits of each conversation; of several the first by alphabet."""
    solved = [positions(codes) for codes in conversations]
    states, letters = [START] * len(solved), [b""] * len(solved)
    for at in range(0, max((len(turns) for _, turns in solved), default=0), BLOCK):
        some = [k for k, (_, turns) in enumerate(solved) if len(turns) > at]
        paths = least_paths([solved[k][1][at:at + BLOCK] for k in some], [states[k] for k in some])
        for k, (path, state) in zip(some, paths, strict=True):
            states[k], letters[k] = state, letters[k] + path
    return [(cost, path.decode().strip()) for (cost, _), path in zip(solved, letters, strict=True)]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id, the first column, and its rows."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)), key=itemgetter(0))


def _typed(batches: Iterator[pa.RecordBatch]) -> tuple[dict[str, pa.DataType], Iterator[pa.RecordBatch]]:
    """The columns' types, and all batches."""
    first = next(batches, None)
    if first is None:
        return {}, batches
    return {field.name: field.type for field in first.schema}, chain((first,), batches)


def _read(conv_id: object, rows: Iterator[tuple]) -> tuple[object, int, bytes]:
    """A conversation's id, number of missing turns, and codes."""
    codes, turns, first, last = bytearray(), 0, None, None
    for _, turn, code in rows:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
    return conv_id, last - first + 1 - turns if turns else 0, bytes(codes)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds, batches = _typed(batches)
    read = (_read(*conversation) for conversation in _conversations(batches))
    while some := list(islice(read, 1000)):
        rows = []
        for (conv_id, gaps, codes), (cost, audit) in zip(some, audits([codes for *_, codes in some]), strict=True):
            initials = [(INITIALS + " ")[code & 3] for code in codes]
            faults = [sum(code >> 2 == k for code in codes) for k in (1, 2, 3)]
            rows.append((conv_id, gaps, *faults, sum(pair not in LEGAL for pair in zip(initials, initials[1:], strict=False)), cost, audit))
        ids, *counts, letters = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kinds["conv_id"]), *(pa.array(c, pa.int64()) for c in counts), pa.array(letters, pa.string())],
                                         names=["conv_id", *COUNTS, "audit"])


def content() -> Column:
    """A digest of role and text; equal ones make a duplicate."""
    return F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))


def plain(turns: DataFrame) -> DataFrame:
    """The columns of turns that count; a missing role or text is one blank."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns count in
    their order, those without a number first; turns with the same number in an order that depends on
    their content alone. Returns ``conv_id``; the numbers of missing turns (``gaps``), of ``blank``,
    ``duplicate`` and ``truncated`` turns (the first fault of each counts) and of ``illegal`` neighbours;
    the ``cost`` of the repair and the letters of its edits in ``audit``: D(elete), I(nsert), K(eep),
    R(erole). Rows without a conversation are one conversation; an empty table gives no rows.
    """
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    code = F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(3)
    last = F.regexp_extract("text", rf"([^{BLANKS}])[{BLANKS}]*\z", 1)
    repeated = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 1).when(F.col("repeated"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    marked = (plain(turns).select("conv_id", "turn", content().alias("content"), code.alias("initial"), last.alias("last"))
              .repartition("conv_id").withColumn("repeated", repeated)
              .sortWithinPartitions("conv_id", "turn", "content", "repeated")
              .select("conv_id", "turn", (F.col("initial") + 4 * fault).cast("int").alias("code")))
    schema = marked.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit("").alias("audit")).schema
    return marked.mapInArrow(_audit_batches, schema)


def _edited(rows: Iterator[tuple], audit: str) -> Iterator[tuple[int | None, str, str, str]]:
    """Number, role, text and edit of each turn of the repaired conversation."""
    state, edits = START, iter(audit)
    for letter in edits:
        if letter == "I":
            state = FOLLOWER[state]
            yield None, ROLES[state], "", letter
            continue
        turn, role, text = next(rows)[-3:]
        if letter == "K":
            state = SYSTEM if role[0] == "s" else FOLLOWER[state]
            yield turn, role, text, letter
        elif letter == "R":
            state = FOLLOWER[state]
            yield turn, ROLES[state], text, letter


def _turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds, batches = _typed(batches)
    turns = ((conv_id, place, *turn) for conv_id, rows in _conversations(batches)
             for place, turn in enumerate(_edited(rows, next(rows)[1]["audit"])))
    while some := list(islice(turns, 500)):
        ids, places, numbers, roles, texts, edits = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kinds["conv_id"]), pa.array(places, pa.int64()), pa.array(numbers, pa.int64()),
                                          pa.array(roles, pa.string()), pa.array(texts, pa.string()), pa.array(edits, pa.string())], names=["conv_id", "place", "turn", "role", "text", "edit"])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digested() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            found, digest = next(rows)[1], hashlib.sha256()
            for place, (_, role, text, _) in enumerate(_edited(rows, found["audit"])):
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield conv_id, found, digest.hexdigest()

    kinds, batches = _typed(batches)
    conversations = digested()
    while some := list(islice(conversations, 1000)):
        ids, found, digests = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kinds["conv_id"]), pa.array(found, kinds["found"]), pa.array(digests)], names=["conv_id", "found", "repaired_sha256"])


def _with_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's row of ``found``, then its turns in order."""
    texts = plain(turns).select("conv_id", F.lit(None).alias("found"), content().alias("content"), "turn", "role", "text")
    heads = found.select("conv_id", F.struct(*COUNTS, "audit").alias("found"))
    return (heads.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("found").isNull(), "turn", "content")
            .select("conv_id", "found", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` from 0, ``turn`` (null where inserted),
    ``role``, ``text`` and ``edit``. See :func:`conversation_audits` for ``turns``."""
    rows = _with_audits(turns, stored(conversation_audits(turns), "conversation-audits"))
    schema = rows.select("conv_id", F.lit(0).cast("long").alias("place"), "turn", "role", "text", F.lit("").alias("edit")).schema
    return rows.mapInArrow(_turn_batches, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`conversation_audits` with a digest of each repaired conversation, written as lines of
    ``role:text``."""
    rows = _with_audits(turns, stored(conversation_audits(turns), "conversation-audits"))
    schema = rows.select("conv_id", "found", F.lit("").alias("repaired_sha256")).schema
    return rows.mapInArrow(_digest_batches, schema).select("conv_id", "found.*", "repaired_sha256")
