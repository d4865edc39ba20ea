"""Best-fit packing of tokenized documents into sequences of a fixed length.

How documents are packed depends only on how many pieces there are of each length, a table of
at most one row per possible length. The plan is made from that table: dominance reduction
(Martello and Toth) permanently fixes sets of up to three pieces that no other choice can beat,
and best fit places the rest, longest first. Each piece then looks up its place by its number
among the pieces of its length, so the pieces themselves are never brought together.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinionflow.llm.storage import landed, stored

SEQUENCE_LENGTH = 1024
END_ID = 2
#: Ranks of the byte-level vocabulary, in the folder of tokenizer files.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for a slower tokenizer that takes any text.
TOKENIZER = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Move(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of those of ``length`` go to as many sequences from
    ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class _Pieces:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.left = {length: n for length, n in counts.items() if n}
        self.placed = dict.fromkeys(self.left, 0)
        self.lengths = sorted(self.left)

    def take(self, length: int, count: int) -> int:
        first = self.placed[length]
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.remove(length)
        return first


def _longest(lengths: list[int], room: int) -> int | None:
    """The longest that fits into ``room``."""
    k = bisect_right(lengths, room)
    return lengths[k - 1] if k else None


def _dominant_set(longest: int, pieces: _Pieces, capacity: int) -> tuple[int, ...] | None:
    """Pieces that some best packing puts together with one of length ``longest``, if up to three
    pieces prove it: no other set that holds this piece can take more from the rest."""
    spare = pieces.left[longest] - 1
    lengths = pieces.lengths if spare else [x for x in pieces.lengths if x != longest]
    room = capacity - longest

    def number(length: int) -> int:
        return pieces.left[length] - (length == longest)

    fitting, used = 0, 0  # how many of the shortest fit beside it
    for length in lengths:
        n = min(number(length), (room - used) // length, 3 - fitting)
        fitting, used = fitting + n, used + n * length
        if n < number(length) or fitting == 3:
            break
    if not fitting:
        return (longest,)
    partner = _longest(lengths, room)
    if fitting == 1 or partner == room:
        return longest, partner
    if fitting > 2:
        return None
    pairs = []
    for a in lengths[:bisect_right(lengths, room)]:
        b = _longest(lengths if number(a) > 1 else [x for x in lengths if x != a], min(room - a, a))
        if b is not None:
            pairs.append((a + b, a, b))
    total, a, b = max(pairs)
    if partner >= total:
        return longest, partner
    if a != partner:
        return None
    # Any other pair beside it must not hold two pieces longer than b.
    above = [x for x in lengths if x > b for _ in range(min(2, number(x) - (x == a)))][:2]
    return (longest, a, b) if len(above) < 2 or sum(above) > room else None


def _fix_dominant_sets(pieces: _Pieces, capacity: int, sequence: int) -> tuple[list[Move], int]:
    moves, again = [], True
    while again:
        again = False
        for longest in sorted(pieces.lengths, reverse=True):
            while pieces.left[longest] and (together := _dominant_set(longest, pieces, capacity)):
                again, offset = True, 0
                # What proves the set keeps holding while pieces of these lengths are left.
                times = min(pieces.left[x] // together.count(x) for x in together)
                for length in together:
                    moves.append(Move(length, pieces.take(length, times), times, sequence, offset))
                    offset += length
                sequence += times
    return moves, sequence


def _fit_best(pieces: _Pieces, capacity: int, sequence: int) -> list[Move]:
    """Longest first, each into the fullest open sequence that has room for it."""
    moves: list[Move] = []
    open_at: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []
    for length in sorted(pieces.lengths, reverse=True):
        while left := pieces.left[length]:
            k = bisect_right(rooms, length - 1)
            if k < len(rooms):
                room = rooms[k]
                first, count = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[k]
            else:
                room, first = capacity, sequence
                count = -(-left // (capacity // length))
                sequence += count
            each = min(room // length, left)
            full = min(count, left // each)
            if full < count:
                open_at.setdefault(room, []).append((first + full, count - full))
            for slot in range(each):
                moves.append(Move(length, pieces.take(length, full), full, first, capacity - room + slot * length))
            if rest := room - each * length:
                open_at.setdefault(rest, []).append((first, full))
            rooms = sorted(open_at)
    return moves


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Move]:
    """Places ``counts[length]`` pieces of each length in sequences of ``capacity``.

    The work and the size of the plan depend on the number of lengths, not of pieces.
    """
    pieces = _Pieces(counts)
    fixed, sequence = _fix_dominant_sets(pieces, capacity, 0)
    return fixed + _fit_best(pieces, capacity, sequence)


@lru_cache(maxsize=2)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def token_ids(text: str | None, folder: str, end_id: int = END_ID) -> np.ndarray:
    """The document's ids, then ``end_id``; a null text is empty."""
    try:
        ids = _encoding(folder).encode(text or "", allowed_special="all", disallowed_special=())
    except ValueError:  # a run of very many blanks is too long for its pattern
        ids = _tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.array([*ids, end_id], dtype="<u4")


def piece_starts(n: int, capacity: int) -> list[int]:
    """Where a document of ``n`` ids is cut; all pieces but the first have ``capacity`` ids."""
    return [0, *range(n % capacity or capacity, n, capacity)]


def _piece_batches(batches: Iterator[pa.RecordBatch], folder: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype="i8")
    for batch in batches:
        rows: list[tuple] = []
        for at, text in enumerate(batch.column("text")):
            ids = token_ids(text.as_py(), folder, end_id)
            starts = piece_starts(len(ids), capacity)
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                rows.append((at, piece, start, stop - start, ids[start:stop].tobytes(), part, seen[stop - start]))
                seen[stop - start] += 1
        if rows:
            at, piece, start, length, ids, parts, number = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(parts, pa.int64()),
                 pa.array(number, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "part", "number"])


def token_pieces(docs: DataFrame, tokenizer_folder: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The documents' pieces with their ``ids`` (little-endian 32-bit). ``number`` counts the pieces
    of one length within each ``part`` of the table."""
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_piece_batches, folder=tokenizer_folder, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary, part bigint, number bigint")
    return stored(pieces, "pack-pieces")


def placed(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, without ``part`` and ``number``.

    The driver gets one row per length, ``capacity`` at most.
    """
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "pack-counts")
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(packing_plan(totals, capacity)), dtype="i8").reshape(-1, 5)
    # One sorted key for (length, number): numbers stay below 2**50, lengths below 2**13.
    starts = (plan[:, 0] << 50) + plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy() << 50) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + number.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select(*[pieces[c] for c in pieces.columns if c not in ("part", "number")],
                    "place.sequence_id", "place.offset"))


def packed(docs: DataFrame, tokenizer_folder: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Packs all documents into as few sequences of up to ``capacity`` ids as it can.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Only documents with more
    than ``capacity`` ids are cut. Returns a row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids``, ``sequence_id`` and ``offset``. Null and empty texts still have their end id,
    repeated rows are packed like any others, and an empty table gives no rows.
    """
    return placed(token_pieces(docs, tokenizer_folder, capacity, end_id), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and all its ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def digested_pieces(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Packs ``docs`` and describes the ids of each piece by their CRC-32."""
    pieces = token_pieces(docs, tokenizer_folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return placed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the packed sequences."""
    return digested_pieces(landed(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
