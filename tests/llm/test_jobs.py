"""All columns of the jobs on documents against plain Python, on documents made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash

from opinionflow.llm import exact_dedup, language, mixing, packing, secret_scan, simhash, span_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# What the secret scan finds in any text, by kind.
PATTERNS = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(9)
    words = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    found: dict[int, str | None] = {k: " ".join(rng.choices(words, k=rng.choice((1, 3, 60, 400, 1500)))) for k in range(60)}
    # Secrets made up for the test.
    found[60] = f'é password = "hunter22" API_key: abc TOKEN=x1/y2+z3 AKIA{"Q7" * 9} {"0f" * 13} {"0f" * 5}'
    found |= {61: None, 62: "", 63: (found[3] or "").replace(" ", "\n\t"), 64: found[3], 65: f"{found[4]} x", 66: "a  b\nc"}
    return found


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, ("en", "fr")[k % 2], None if k % 9 == 0 else f"s{k % 4}") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df) -> dict:
    rows = {r["doc_id"]: r for r in df.collect()}
    assert df.count() == len(rows)
    return rows


def test_mixture(spark, tables, texts):
    got = by_id(mixing.mix_documents(spark, tables))
    sizes = {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    for k, row in got.items():
        source = [i for i in texts if (i % 9 == 0, i % 9 and i % 4) == (k % 9 == 0, k % 9 and k % 4)]
        assert (row["size"], row["source_size"]) == (sizes[k], sum(sizes[i] for i in source))
        assert row["taken"] <= 3 * row["size"] and abs(sum(got[i]["taken"] for i in source) - row["target"]) <= 1


def test_packing(spark, tables, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces: dict = {}
    for r in packing.pack_documents(spark, tables).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
    assert set(pieces) == set(texts)
    for k, text in texts.items():
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for number, r in enumerate(sorted(pieces[k], key=lambda r: r["piece"])):
            part = ids[start:start + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, start, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)))
            start += r["length"]
        assert start == len(ids)


def test_secrets(spark, tables, texts):
    got = by_id(secret_scan.document_secrets(spark, tables))
    for k, text in texts.items():
        spans = [(m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(PATTERNS)
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = [sum(order == n for _, order, _ in spans) for n in range(3)]
        digest = hashlib.sha256(",".join(f"{PATTERNS[order][0]}:{start}:{end}" for start, order, end in sorted(spans)).encode()).hexdigest()
        assert ([got[k][f"n_{kind}"] for kind, *_ in PATTERNS], got[k]["base_sha256"]) == (counts, digest)
        assert {f"{PATTERNS[order][0]}:{start}:{end}" for start, order, end in spans} <= set(got[k]["spans"].split(","))
    assert [got[60][f"n_{kind}"] for kind, *_ in PATTERNS] == [2, 1, 1]


def test_fingerprints(spark, tables, texts):
    got, order = by_id(span_hashes.document_fingerprints(spark, tables)), sorted(texts, reverse=True)
    for k, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following = texts[k] or "", texts[after] or ""
        n = len(text) // 3
        assert got[k]["n_chars"] == len(text) and 0 <= got[k]["near_edited"] <= 1
        assert got[k]["edited_sha256"] == hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()
    assert got[3]["fingerprint"] == got[64]["fingerprint"] and got[61]["fingerprint"] == got[62]["fingerprint"]


def test_copies(spark, tables, texts):
    exact, near = by_id(exact_dedup.exact_copies(spark, tables)), by_id(simhash.near_copy_groups(spark, tables))
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in texts.items()}
    prints = {}
    for k, text in texts.items():
        group = [i for i in plain if plain[i] == plain[k]]
        digest = hashlib.sha256(plain[k].encode()).hexdigest()
        assert tuple(exact[k][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == (min(group), len(group), k == min(group), digest)
        words = WORD.findall((text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        prints[k] = sum(1 << b for b in range(64) if words and sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert near[k]["fingerprint"] == f"{prints[k]:016x}"
    for k in texts:
        reached, new = {k}, {k}
        while new:
            new = {i for i in texts for j in new if (prints[i] ^ prints[j]).bit_count() <= 4} - reached
            reached |= new
        assert near[k]["component_id"] == min(reached)


def test_languages(spark, tables, texts):
    got = by_id(language.document_languages(spark, tables))
    for k, row in got.items():
        assert row["held_out"] == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        assert row["lang_pred"] == "und" if not texts[k] else row["lang_pred"] in ("en", "fr")
