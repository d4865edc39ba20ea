"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``radius`` bits of each other are found by blocks: of ``radius + 2`` blocks
of bits, two such fingerprints agree in at least two. Fingerprints that share a pair of blocks
meet in one bucket and are compared there bit-sliced: 64 of them lie side by side in the lanes
of 64 words, one word for each bit, and carry-save counters add up 64 distances at a time.
Words whose lanes are all beyond the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from opinionflow.llm.components import components
from opinionflow.llm.storage import landed, located, on_files, stored, without_rows

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints of one bucket that a task compares at once; larger buckets are split.
BUCKET_ROWS = 32_768
#: (fingerprint, word) comparisons in memory at once.
COMPARISONS = 1 << 18
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: a bit is 1 if over half of the shingles' hashes have it.

    Texts with fewer words than a shingle count as one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()  # on bytes, both mean ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)], strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([simhash(text.as_py(), shingle_words) for text in batch.column("text")], dtype="u8")
        yield pa.RecordBatch.from_arrays([batch.column("holder"), pa.array(values.view("i8"))],
                                         names=["holder", "fingerprint"])


def place_key() -> Column:
    return F.xxhash64("file", "row_index")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``holder`` (the row: ``no_id``, ``doc_id``, ``place``) and ``fingerprint`` of each row."""
    rows = located(docs).select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"),
                 place_key().alias("place")).alias("holder"), "text")
    schema = StructType([rows.schema["holder"], StructField("fingerprint", LongType())])
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``p`` holds bit ``p`` of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _beyond(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ONES)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``i < j`` of one bucket at most ``radius`` bits apart.

    Buckets lie one after the other in ``values``; ``ends[i]`` is where the one of ``i`` ends.
    """
    planes, rows = bit_planes(values), np.arange(len(values))
    first = (rows + 1) // 64
    spans = np.where(ends > rows + 1, (ends - 1) // 64 - first + 1, 0)
    until = np.cumsum(spans)
    start = 0
    while start < len(values):
        stop = max(start + 1, int(np.searchsorted(until, (until[start - 1] if start else 0) + COMPARISONS)))
        n = spans[start:stop]
        row = np.repeat(rows[start:stop], n)
        word = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = stop
        low = np.clip(row + 1 - word * 64, 0, 63).astype("u8")
        high = np.clip(64 - (ends[row] - word * 64), 0, 63).astype("u8")
        alive = (ONES << low) & (ONES >> high)
        own = values[row]
        counters = [np.zeros(len(row), "u8") for _ in range(radius.bit_length())]
        for p in range(0, 64, 2):
            x, y = (planes[k, word] ^ (np.uint64(0) - (own >> np.uint64(k) & np.uint64(1))) for k in (p, p + 1))
            if counters:
                either = x ^ y
                carry = x & y | counters[0] & either
                counters[0] ^= either
                for c in counters[1:]:
                    over = c & carry
                    c ^= carry
                    carry = over
                alive &= ~carry
            else:
                alive &= ~(x | y)
            if p % 8 == 6:
                if counters:
                    alive &= ~_beyond(counters, radius)
                keep = alive != 0
                if not keep.all():
                    row, word, own, alive = row[keep], word[keep], own[keep], alive[keep]
                    counters = [c[keep] for c in counters]
                if not len(row):
                    break
        if len(row):
            at, lane = np.nonzero(np.unpackbits(alive.view("u1").reshape(-1, 8), axis=1, bitorder="little"))
            yield row[at], word[at] * 64 + lane


def linked_to(values: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first one that it is linked to, directly or through others."""
    label = np.arange(len(values))
    for i, j in close_pairs(values, ends, radius):
        while True:
            a, b = label[i], label[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    return label


def _link_batches(batches: Iterator[pa.RecordBatch], radius: int, bucket_rows: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``bucket``; rows of runs above ``bucket_rows`` come back as
    they are, without ``linked``. Rows of the last run wait for the next batch."""

    def out(buckets: np.ndarray | None, values: np.ndarray, linked: np.ndarray | None) -> pa.RecordBatch:
        empty = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays(
            [empty if buckets is None else pa.array(buckets), pa.array(values.view("i8")),
             empty if linked is None else pa.array(linked.view("i8"))], names=["bucket", "fingerprint", "linked"])

    def links(buckets: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[starts, len(buckets)])
        shared = np.repeat(sizes > 1, sizes)
        values, sizes = values[shared], sizes[sizes > 1]
        label = linked_to(values, np.repeat(np.cumsum(sizes), sizes), radius)
        other = label != np.arange(len(values))
        if other.any():
            yield out(None, values[other], values[label[other]])

    waiting_buckets, waiting = np.empty(0, "i8"), np.empty(0, "u8")
    crowded = None  # the bucket that is being passed on
    for batch in batches:
        buckets = np.concatenate([waiting_buckets, batch.column("bucket").to_numpy()])
        values = np.concatenate([waiting, batch.column("fingerprint").to_numpy().view("u8")])
        if not len(buckets):
            continue
        last = int(np.searchsorted(buckets, buckets[-1]))
        if crowded is not None:
            more = int(np.searchsorted(buckets, crowded, side="right"))
            if more:
                yield out(buckets[:more], values[:more], None)
            buckets, values, last = buckets[more:], values[more:], max(0, last - more)
        if last:
            crowded = None
            yield from links(buckets[:last], values[:last])
        waiting_buckets, waiting = buckets[last:], values[last:]
        if bucket_rows and len(waiting) > bucket_rows:
            crowded = int(waiting_buckets[0])
            yield out(waiting_buckets, waiting, None)
            waiting_buckets, waiting = waiting_buckets[:0], waiting[:0]
    if len(waiting):
        yield from links(waiting_buckets, waiting)


_LINKS = "bucket bigint, fingerprint bigint, linked bigint"


def _links_in(buckets: DataFrame, radius: int, bucket_rows: int | None) -> DataFrame:
    return (buckets.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(_link_batches, radius=radius, bucket_rows=bucket_rows), _LINKS))


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(fingerprint, linked)`` that connect all fingerprints within ``radius`` bits of each
    other; within a bucket as few as connect it, never all pairs.

    A bucket of more than ``bucket_rows`` is dealt into parts, and each two parts meet in a
    bucket of their own, so that no link is lost and no task gets more than it can hold.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(a | b).view("i8")) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    found = stored(_links_in(distinct.select(F.explode(keys).alias("bucket"), "fingerprint"), radius, bucket_rows),
                   "simhash-links")
    crowded = found.where("linked is null")
    if not crowded.isEmpty():
        parts = stored(crowded.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) * 2 / bucket_rows).cast("int").alias("parts")),
                       "simhash-crowded")
        own = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), F.col("parts")).cast("int")
        pairs = (crowded.join(parts, "bucket").withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                         "fingerprint"))
        found = found.unionByName(_links_in(pairs, radius, None))
    return found.where("linked is not null").select("fingerprint", "linked")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """For each row of ``docs`` the row that stands for its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows whose fingerprints
    differ in at most ``radius`` bits are linked; a group is all that links reach. Returns
    ``holder`` (the row), ``fingerprint`` and ``first``, the holder with the smallest ``doc_id`` of
    the group (a null id only where no other row has one; of repeated ids always the same row).

    Null and empty texts have fingerprint 0, and an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("holder").alias("first")), "simhash-distinct")
    links = fingerprint_links(distinct, radius, bucket_rows)
    roots = components(links.select(F.col("fingerprint").alias("a"), F.col("linked").alias("b")))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    labels = stored(grouped.drop("first").join(firsts, "root").select("fingerprint", "first"), "simhash-groups")
    return prints.join(labels, "fingerprint").select("holder", "fingerprint", "first")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near duplicates, with all columns; see :func:`near_copies`."""
    docs = on_files(docs)
    dropped = near_copies(docs, shingle_words, radius).where("holder != first").select("holder.place")
    places = located(docs).select("file", "row_index", place_key().alias("place"))
    dropped = places.join(stored(dropped, "simhash-dropped"), "place").select("file", "row_index")
    return without_rows(docs, stored(dropped, "simhash-places"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are nearly the same?"""
    return near_copies(landed(spark, tables_dir, "documents")).select(
        F.col("holder.doc_id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))
