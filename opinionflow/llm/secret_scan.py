"""Secrets in documents, confirmed by structure.

Assignments, access ids and long hexadecimal strings are found by pattern. Longer base64 and
hexadecimal strings are decoded, too, and reported as keys or signed tokens only if what they
hold parses as such: nested lengths must add up, a token's header must name its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed

#: Kinds found by pattern, in the order in which equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
#: Kinds that decoding confirms: private keys (DER or OpenSSH) and signed web tokens.
DECODED_KINDS = ("key", "token")

ASSIGNMENT = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
#: Where a key in base64 may start: with the first bytes of its format and 40 digits in a row, after any line break.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-P]|b3BlbnNz)[A-Za-z0-9+/]{40}")
#: A digit and what may part it from the one before: blanks and line breaks, also escaped ones.
BASE64_DIGIT = r"(?:\s|\\+[nrt])*+[A-Za-z0-9+/]"
BASE64_RUN = re.compile(f"(?:{BASE64_DIGIT})+")
TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])e[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
OPENSSH = b"openssh-key-v1\0"

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def der_span(data: bytes, at: int = 0) -> tuple[int, int] | None:
    """Where the content of the DER value at ``at`` starts and ends, None if ``data`` doesn't hold it."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start:start + n]), start + n
    return (start, start + size) if start + size <= len(data) else None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """``(tag, content)`` of the DER values that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if not (span := der_span(data, at)):
            return None
        items.append((data[at], data[slice(*span)]))
        at = span[1]
    return items


def _is_der_key(data: bytes) -> bool:
    outer = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    if len(tags) >= 6 and set(tags) == {INTEGER}:  # the numbers of an RSA or DSA key
        return True
    if tags[1:2] == [OCTETS]:  # an elliptic-curve key
        return len(inner[1][1]) >= 16
    if tags[1:3] == [SEQUENCE, OCTETS]:  # any key with the name of its algorithm
        algorithm = der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def _openssh_end(data: bytes) -> int | None:
    """Where an OpenSSH key ends: cipher, derivation, its options, the number of keys, public keys and the private part."""
    if not data.startswith(OPENSSH):
        return None
    at, field, fields = len(OPENSSH), 0, 5
    while field < fields and at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4])
        at += 4
        if field == 3:
            fields += size
        else:
            at += size
        field += 1
    return at if field == fields > 5 and at <= len(data) else None


def is_private_key(data: bytes) -> bool:
    return _is_der_key(data) or _openssh_end(data) == len(data) > 0


def _from_base64(text: str) -> bytes:
    digits = re.sub(r"[\s=]", "", text)
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), altchars=b"-_" if re.search("[-_]", digits) else None)
    except binascii.Error:
        return b""


def _digits(text: str) -> str:
    return re.sub(r"\s|\\+[nrt]", "", text)


def base64_key_end(text: str, start: int) -> int | None:
    """Where the private key ends whose base64 starts at ``start``, None if there is none.

    Keys state their length, so words or keys in the lines after them neither hide them nor belong to them.
    """
    if text.startswith("M", start):
        head = _from_base64(text[start:start + 8])
        long = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + long + int.from_bytes(head[2:2 + long]) if long else 2 + head[1]
        if long > 4 or size > len(text) - start:
            return None
    else:
        digits = _digits(BASE64_RUN.match(text, start)[0])
        if not (size := _openssh_end(_from_base64(digits[:len(digits) - (len(digits) % 4 == 1)]))):
            return None
    key = re.compile(f"((?:{BASE64_DIGIT}){{{-(-size * 4 // 3)}}})={{0,2}}").match(text, start)
    return key.end() if key and is_private_key(_from_base64(_digits(key[1]))[:size]) else None


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while start := BASE64_KEY.search(text, at):
        if end := base64_key_end(text, start.start()):
            yield start.start(), end
        at = end or start.end()


def is_signed_token(text: str) -> bool:
    """Header and claims must be JSON objects, and the header must name an algorithm."""
    try:
        header, claims = (json.loads(_from_base64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start and kind; in code points, end exclusive."""
    text = text or ""
    found: list[tuple[str, int, int]] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    # None of the others holds white space within its first digits.
    longest = max(map(len, text.split()), default=0)
    if longest >= MIN_ACCESS:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if longest >= MIN_HEX:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        found += [("token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
        found += [("key", *span) for span in _base64_keys(text)]
        found += [("key", *m.span()) for m in HEX_KEY.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    order = {kind: k for k, kind in enumerate(PATTERN_KINDS + DECODED_KINDS)}
    return sorted(found, key=lambda span: (span[1], order[span[0]], span[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in secret_spans(text.as_py())]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "spans"])


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no
    spans, repeated rows each have theirs, and an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _span_batches, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind the documents hold, and where."""
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERN_KINDS]
    return secrets(landed(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
