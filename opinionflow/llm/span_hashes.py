"""Fingerprints from prefix polynomial hashes.

The hash of a text's first ``i`` characters, kept for every ``i``, gives the hash of any span in
one step. That answers whether two spans are equal, finds how far two texts agree from given
places on by binary search, and hashes all spans of one length at once, from which the
fingerprint keeps the smallest hash in each of its slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, stored

#: Both moduli are prime and leave room for products in 64 bits.
MODULI = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
SPAN = 12
SLOTS = 128
#: Multiplier that spreads span hashes over the slots and their values (64-bit golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)

_powers = [np.ones(1, "u8") for _ in MODULI]


def _power(k: int, n: int) -> np.ndarray:
    """``BASE ** i`` for ``i < n`` under modulus ``k``; kept for later texts."""
    known, modulus = _powers[k], np.uint64(MODULI[k])
    while len(known) < n:
        step = np.uint64(pow(BASE, len(known), MODULI[k]))
        known = np.concatenate([known, known * step % modulus])
    _powers[k] = known
    return known[:n]


class PrefixHashes:
    """Hashes of all prefixes of a text, under two moduli."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        self.prefix = [np.concatenate([np.zeros(1, "u8"), np.cumsum(codes * _power(k, len(codes)) % np.uint64(m)) % np.uint64(m)])
                       for k, m in enumerate(MODULI)]

    def spans(self, length: int, k: int = 0) -> np.ndarray:
        """Comparable hashes of all spans of ``length`` characters, under modulus ``k``.

        A span's share of the prefix hash has the power of its place; the powers are evened out by
        the missing power up to the text's end, and that by a factor of the text.
        """
        modulus, prefix = np.uint64(MODULI[k]), self.prefix[k]
        share = (prefix[length:] + modulus - prefix[:len(prefix) - length]) % modulus
        level = share * _power(k, len(share))[::-1] % modulus
        return level * np.uint64(pow(BASE, -(len(share) - 1), MODULI[k])) % modulus

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Is the span from ``start`` equal to that of ``other``? Errs once in about 2**62 cases."""
        for m, mine, theirs in zip(MODULI, self.prefix, other.prefix, strict=True):
            a = int(mine[start + length]) - int(mine[start])
            b = int(theirs[other_start + length]) - int(theirs[other_start])
            if (a * pow(BASE, other_start, m) - b * pow(BASE, start, m)) % m:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from the two places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def characters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), "<u4").astype("u8")


def fingerprint(hashes: PrefixHashes) -> bytes:
    """A byte per slot, 0 where no span fell into it; all zero for an empty text.

    Texts shorter than a span count as one span.
    """
    slots = np.full(SLOTS, np.iinfo("u8").max, "u8")
    if hashes.size:
        mixed = (hashes.spans(min(SPAN, hashes.size)) + np.uint64(1)) * SPREAD
        np.minimum.at(slots, (mixed >> np.uint64(57)).astype("i8"), mixed << np.uint64(7))
    empty = slots == np.iinfo("u8").max
    values = (slots * SPREAD >> np.uint64(32)) % np.uint64(255) + np.uint64(1)
    return np.where(empty, 0, values).astype("u1").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common spans among all spans of both texts, from 0 to 1."""
    a, b = np.frombuffer(one, "u1"), np.frombuffer(other, "u1")
    used = (a | b) != 0
    return float((a == b)[used].mean()) if used.any() else 1.0


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


_RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, same_chars bigint")
_OPEN = f"{_RESULT}, part bigint, role string, text string"


def _described(doc_id: int | None, text: str, hashes: PrefixHashes, own: bytes, following: str, next_print: bytes) -> tuple:
    new = edited(text, following)
    new_hashes = hashes if new == text else PrefixHashes(characters(new))
    new_print = own if new == text else fingerprint(new_hashes)
    return (doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), own.hex(), new_print.hex(),
            likeness(own, new_print), likeness(own, next_print), hashes.common_extension(0, new_hashes, 0))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                    ("same_chars", pa.int64())])
_ARROW_OPEN = pa.schema([*_ARROW, ("part", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _neighbour_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describes each row once the next one is there. The part's first text is passed on for the
    part before, its last row for completion with the first text of the part after."""
    part, before = TaskContext.get().partitionId(), None
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            text = value.as_py() or ""
            hashes = PrefixHashes(characters(text))
            own = fingerprint(hashes)
            if before is None:
                rows.append((None,) * len(_ARROW) + (part, "first", text))
            else:
                rows.append(_described(*before, text, own) + (part, "done", None))
            before = doc_id, text, hashes, own
        yield _batch(rows, _ARROW_OPEN)
    if before:
        yield _batch([(before[0],) + (None,) * (len(_ARROW) - 1) + (part, "last", before[1])], _ARROW_OPEN)


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, following in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following")), strict=True):
            hashes = PrefixHashes(characters(text))
            rows.append(_described(doc_id, text, hashes, fingerprint(hashes), following,
                                   fingerprint(PrefixHashes(characters(following)))))
        yield _batch(rows, _ARROW)


def fingerprints_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of each text after an edit, and how near they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The edit replaces the last
    third of a text by the start of the next document's, in descending order of ``doc_id`` (null
    last, equal ids by text); after the last comes the first. ``same_chars`` is how far the text and
    its edited form agree from the start. Null texts count as empty, a single row follows itself,
    and an empty table gives no rows.

    Texts are shuffled once, by ranges of ``doc_id``, and read in order; only the first and last
    text of each range are joined afterwards.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranges.mapInArrow(_neighbour_batches, _OPEN), "span-fingerprints")
    # One row per range of the table.
    firsts = found.where("role = 'first'").select("part", F.col("text").alias("following"))
    following = Window.orderBy("part")
    numbers = firsts.select("part", F.coalesce(F.lead("part").over(following), F.min("part").over(Window.partitionBy())).alias("next"))
    last = found.where("role = 'last'").select("doc_id", "text", "part").join(numbers, "part")
    pairs = last.join(firsts.withColumnRenamed("part", "next"), "next").select("doc_id", "text", "following")
    names = [f.name for f in _ARROW]
    return found.where("role = 'done'").select(*names).unionByName(pairs.mapInArrow(_pair_batches, _RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they change with an edit."""
    return fingerprints_with_next(landed(spark, tables_dir, "documents"))
