"""Every operation on documents, on rows made up for the test, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash

from opinionflow.llm import exact_dedup, language, licenses, mixing, packing, pseudonyms, secret_scan, simhash, span_hashes
from opinionflow.llm.license_texts import LICENSE_TEXTS, MIT

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, file string, digest string"
VOWELS, ENDS = "aeiou", ("en th st ing er", "eux tion que oir le", "ung keit sch ich der")


def sentence(rng: random.Random, kind: int, words: int) -> str:
    return " ".join("".join(rng.choice(ENDS[kind].split()) + rng.choice(VOWELS) for _ in range(rng.randint(1, 3)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts in three invented languages, with copies, repeated rows and ids, nulls, and column names
    that the operations use themselves."""
    rng = random.Random(5)
    texts = [sentence(rng, k % 3, rng.choice((3, 40, 90, 300))) for k in range(90)]
    rows = [(k, t, ("en", "fr", "de")[k % 3], f"s{k % 5}") for k, t in enumerate(texts)]
    rows += [(200 + k, texts[7].replace(" ", "  \n", 1), "fr", None) for k in range(6)]  # copies
    rows += [(300 + k, texts[3] + f" {k}" * (k > 0), "en", "s0") for k in range(5)]
    rows += [(400, None, "en", "s1"), (401, "", None, "s1"), (None, "lost id", "en", "s2"), (None, None, None, None)]
    rows += [(402, sentence(rng, 0, 30_000), "en", "s3"), (1, texts[1], "fr", "s1"), (2, "other text, same id", "de", "s2")]
    return [(*row, "x", "y", "z") for row in rows]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mixture_meets_each_source_target(docs, rows, empty):
    got = mixing.mixture(docs).collect()
    assert len(got) == len(rows)
    sources = {}
    for row in got:
        sources.setdefault(row["source"], []).append(row)
    total = sum(r["size"] for r in got)
    assert total == sum(len(re.findall(r"[^ \t-\r]+", row[1] or "")) for row in rows)
    names = sorted(filter(None, sources)) + [None]
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    caps = {name: 3.0 * sum(r["size"] for r in sources[name]) for name in names}
    low, high = 0.0, float(total)
    for _ in range(200):  # the common level, by bisection
        level = (low + high) / 2
        low, high = (level, high) if sum(min(caps[n], weights[n] * level) for n in names) < total else (low, level)
    for name, members in sources.items():
        assert members[0]["target"] == pytest.approx(min(caps[name], weights[name] * level), abs=1e-3)
        assert abs(sum(r["taken"] for r in members) - members[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in members)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(r["text"].split()) for r in mixed.select("text").collect())
    assert words == sum(r["taken"] for r in got)
    assert mixing.mixture(empty).count() == mixing.mixed_documents(empty).count() == 0


def best(items: list[int], capacity: int, bins: tuple[int, ...] = ()) -> int:
    """Fewest bins, by trying everything."""
    if not items:
        return len(bins)
    options = {tuple(sorted((*bins[:k], b + items[0], *bins[k + 1:]))) for k, b in enumerate(bins) if b + items[0] <= capacity}
    return min(best(items[1:], capacity, option) for option in options | {tuple(sorted((*bins, items[0])))})


def test_fixed_sets_keep_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.choice((10, 20))
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 7))]
        pieces = packing._Pieces({x: items.count(x) for x in set(items)})
        _, fixed = packing._fix_dominant_sets(pieces, capacity, 0)
        rest = [x for x in pieces.lengths for _ in range(pieces.left[x])]
        assert fixed + best(rest, capacity) == best(items, capacity)


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.packed(docs, folder).cache()
    wanted = sorted(b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
                    for row in rows)
    got, texts = pieces.collect(), {}
    for p in got:
        texts.setdefault(p["doc_id"], []).append(p)
    single = {row[0] for row in rows if sum(r[0] == row[0] for r in rows) == 1}
    whole = [b"".join(p["ids"] for p in sorted(texts[i], key=lambda p: p["piece"])) for i in single]
    assert set(whole) <= set(wanted) and sum(len(p["ids"]) for p in got) == sum(map(len, wanted))
    assert all(p["length"] == 1024 for p in got if p["piece"])
    ends = {}
    for p in sorted(got, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= sum(ends.values()) / 1024 + 2
    assert sorted(len(s["ids"]) // 4 for s in packing.sequences(pieces).collect()) == sorted(ends.values())
    assert packing.packed(empty, folder).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Personal data made up for the test.
    texts = ["Call +1 (212) 555-0187 or 212-555-0187. Card 4111 1111 1111 1111, not 4111111111111112.",
             "Born 1987-02-28 (28.02.1987, not 31.02.1987), from 10.20.30.40 but not 10.20.30.400.",
             "4111111111111111 a.b@mail.example.com A.B@mail.example.com 123-45-6789", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r["text"] for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]
    phone, card, plain = re.search(r"\+1 \((\d{3}) ?\) (\d{3}-\d{4}) or (?=\1-\2)", got[0]), got[0], got[2]
    assert phone and phone[1] + phone[2] != "212555-0187"
    number = re.search(r"Card ((?:\d{4} ?){4}), not 4111111111111112", card)[1].replace(" ", "")
    assert plain.startswith(number) and number != "4111111111111111"
    digits = [int(d) for d in number[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    date = re.search(r"(\d{4})-(\d\d)-(\d\d) \((\d\d)\.(\d\d)\.(\d{4}), not 31\.02\.1987\)", got[1])
    assert date.groups()[:3] == date.groups()[:2:-1] and date[0][:10] != "1987-02-28"
    assert "10.20.30.40 " not in got[1] and "10.20.30.400" in got[1]
    first, second, social = plain.split()[1:]
    assert first == second and first.endswith("@example.org") and social != "123-45-6789"
    assert got[3:] == texts[3:]


def test_month_first_dates_and_letters_of_all_scripts(spark):
    # Personal data made up for the test.
    days = [f"{month:02}/{day}/{year}" for year in (1969, 1999) for month in range(1, 13) for day in range(13, 29)]
    dates = [*days, *(f"{month:02}/{day:02}/1999" for month in range(1, 13) for day in range(1, 13)), "1999-12-31", "12/31/1999", "13/31/1999"]
    mails = ["müller@example.com", "höller@example.com", "иван@пример.рф"]
    docs = spark.createDataFrame([(" ".join(dates),), (" ".join(mails),)], "text string").coalesce(1)
    moved, addresses = (r["text"].split() for r in pseudonyms.pseudonymised(docs, "key").collect())
    assert len(set(moved)) == len(dates) and moved[-1] == dates[-1]
    assert not [old for old, new in zip(dates[:-1], moved, strict=False) if old == new]
    assert all(int(new[3:5]) > 12 for new in moved[:len(days)])
    year, month, day = moved[-3].split("-")
    assert moved[-2] == f"{month}/{day}/{year}"
    assert len(set(addresses)) == 3 and all(re.fullmatch("[a-p]{16}@example.org", a) for a in addresses)


def test_the_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    moved = spark.range(7 * 11).select(pseudonyms.permuted(F.col("id"), F.lit(7), F.lit(11), "key", "test").alias("x"))
    assert sorted(r["x"] for r in moved.collect()) == list(range(77))


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2)) + content


def test_secrets_are_confirmed_by_structure():
    import base64
    # Keys and tokens made up for the test: numbers without meaning in the right structure.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * 40) for k in range(1, 9)))
    coded = base64.b64encode(key).decode()
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg": "HS256"}', b'{"sub": 1}', b"signature"))
    text = f'é {coded}\n{coded[:-8]}\nPASSWORD = "abcdef" token=abc {token} {"ab" * 14} AKIA{"A1" * 8} {key.hex()}'
    found = [(kind, text[start:end]) for kind, start, end in secret_scan.secret_spans(text)]
    assert ("key", coded) in found
    assert ("token", token) in found and ("assign", 'PASSWORD = "abcdef') in found
    assert ("hex", "ab" * 14) in found and ("access", "AKIA" + "A1" * 8) in found and ("key", key.hex()) in found
    assert not [x for x in found if x == ("assign", "token=abc")]
    assert secret_scan.secret_spans(None) == secret_scan.secret_spans("") == []
    assert not secret_scan.is_private_key(key[:-1]) and not secret_scan.is_signed_token("eyJh.eyJh.x")


def test_keys_end_where_their_length_says():
    import base64
    # A key made up for the test, without padding, so that only its length tells it from the words after it.
    for size in (40, 41, 42):
        key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * size) for k in range(1, 9)))
        coded = base64.b64encode(key).decode()
        lines = "\n".join(coded[k:k + 64] for k in range(0, len(coded), 64))
        for text in (f"KEY={coded}\nAnd more", f"KEY={coded}\nA", f"é\n{lines}\nThe end", lines):
            keys = [text[start:end] for kind, start, end in secret_scan.secret_spans(text) if kind == "key"]
            assert keys in ([coded], [lines]), text
        assert not [s for s in secret_scan.secret_spans(coded[:-8]) if s[0] == "key"]


def test_keys_of_several_lines_however_joined():
    import base64
    # Keys made up for the test: numbers without meaning in the right structure.

    def field(content: bytes) -> bytes:
        return len(content).to_bytes(4) + content

    plain = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * 42) for k in range(1, 9)))
    openssh = secret_scan.OPENSSH + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 137)
    for key in (plain, openssh):
        coded = base64.b64encode(key).decode()
        for gap in ("\n", "\r\n", "\n    ", "  \n", "\\n", "\\r\\n", " "):
            lines = gap.join(coded[k:k + 64] for k in range(0, len(coded), 64))
            for text in (f"-----BEGIN PRIVATE KEY-----{gap}{lines}{gap}-----END PRIVATE KEY-----", f"{lines}{gap}{lines}",
                         f"{'Q' * 44}{gap}{lines}{gap}And more"):
                keys = [text[start:end] for kind, start, end in secret_scan.secret_spans(text) if kind == "key"]
                assert keys == [lines] * text.count(lines), (gap, text)


def test_secrets_of_all_rows(docs, rows, empty):
    assert secret_scan.secrets(docs).count() == len(rows)
    assert secret_scan.secrets(empty).count() == 0


def test_licences_in_any_spelling(spark, empty):
    known = spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")
    texts = ["Copyright (c) 2020 Someone\n\n" + MIT.upper().replace(",", " ;"), "Some prose.\n  released under the MIT licence\nMore.",
             "released under the MIT licence of love", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["all_text"]) for r in licenses.licenses(docs, known).collect()}
    assert got == {0: (["MIT"], True), 1: (["MIT"], False), 2: ([], False), 3: ([], False), 4: ([], False)}
    assert licenses.licenses(empty, known).count() == 0


def test_whole_licences_and_headers_however_broken(spark):
    known = spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    texts = {name.removesuffix(".txt"): open(os.path.join(folder, name), encoding="utf-8").read() for name in os.listdir(folder)}
    two = re.sub(r"(?s)3\. Neither.*?\n\n", "\n", texts["BSD-3-Clause"])
    owned = texts["BSD-3-Clause"].replace("the copyright holder nor", "Someone Inc. nor")
    cases = [(name, text) for name, text in [*texts.items(), ("BSD-2-Clause", two), ("BSD-3-Clause", owned)]]
    cases += [(name, " ".join(text.split())) for name, text in cases]
    headers = [("Apache-2.0", '# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n'
                              "# you may not use this file except in compliance with the License.\n\nimport os"),
               ("GPL-3.0", "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
                           "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, "
                           "or\n * (at your option) any later version.\n *\n */\nint x;")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases + headers)], "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["all_text"]) for r in licenses.licenses(docs, known).collect()}
    assert got == {k: ([name], k < len(cases)) for k, (name, _) in enumerate(cases + headers)}


def test_only_the_copyright_statement_is_left_out(spark):
    known = spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")
    flat = " ".join(MIT.split())
    cases = [("Copyright 2020 Someone. Released under the MIT License.", ["MIT"], True),
             ("Copyright (c) 2019-2020 Some, Inc. All rights reserved. Released under the MIT License.", ["MIT"], True),
             ("Copyright (c) 2020 Someone " + flat, ["MIT"], True),
             ("MIT License Copyright (c) 2020 Someone " + flat, ["MIT"], True),
             ("Copyright 2020 Someone. See the file AUTHORS.\n\n" + MIT, ["MIT"], False),
             ("Copyright 2020 Someone. Not released under the MIT License.", [], False),
             ("Copyright 2020 Someone. Some prose.\nReleased under the MIT License.", ["MIT"], False)]
    docs = spark.createDataFrame([(k, case[0]) for k, case in enumerate(cases)], "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["all_text"]) for r in licenses.licenses(docs, known).collect()}
    assert got == {k: case[1:] for k, case in enumerate(cases)}


def test_fingerprints_follow_the_next_document(docs, rows, empty):
    got = span_hashes.fingerprints_with_next(docs).collect()
    assert len(got) == len(rows)
    order = sorted(((r[0], r[1] or "") for r in rows if r[0] is not None and r[0] > 2), reverse=True)
    digests = {r["doc_id"]: r for r in got}
    for (doc_id, text), (_, following) in zip(order, order[1:], strict=False):
        n = len(text) // 3
        row = digests[doc_id]
        assert row["edited_sha256"] == hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()
        assert row["n_chars"] == len(text) and 0 <= row["near_next"] <= 1
        if len(text) > 600:
            assert row["near_edited"] > 0.3 and (row["near_next"] < 0.3 or following[:20] == text[:20])
    assert span_hashes.fingerprints_with_next(empty).count() == 0


def test_prefix_hashes_find_common_extensions():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(1, 40))) for _ in range(2))
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        common = len(os.path.commonprefix([a[i:], b[j:]]))
        one, other = (span_hashes.PrefixHashes(span_hashes.characters(t)) for t in (a, b))
        assert one.common_extension(i, other, j) == common
        n = min(5, len(a))
        spans = one.spans(n)
        assert [spans[0] == s for s in spans] == [a[:n] == a[k:k + n] for k in range(len(a) - n + 1)]


def test_exact_copies_even_if_digests_clash(docs, rows, empty):
    from pyspark.sql import functions as F
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    wanted = sorted((str(i), str(min(x for x in ids if x is not None)) if any(x is not None for x in ids) else "None", len(ids))
                    for ids in texts.values() for i in ids)
    for digest in (exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)):
        got = exact_dedup.copies(docs, digest).collect()
        assert sorted((str(r["holder"]["doc_id"]), str(r["first"]["doc_id"]), r["copies"]) for r in got) == wanted
        assert sum(r["holder"] == r["first"] for r in got) == len(texts)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert exact_dedup.copies(empty).count() == exact_dedup.without_copies(empty).count() == 0


def plain_simhash(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + size]).encode(), 42) for k in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0


@pytest.mark.parametrize(("radius", "bucket_rows"), [(4, 32_768), (9, 3)])
def test_near_copies_equal_all_pairs(docs, rows, radius, bucket_rows):
    prints = [plain_simhash(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min((row[0] is None, row[0] or 0) for row, h in zip(rows, group, strict=True) if h == g) for g in group}
    wanted = sorted((str(row[0]), p, str(None if first[g][0] else first[g][1])) for row, p, g in zip(rows, prints, group, strict=True))
    got = simhash.near_copies(docs, radius=radius, bucket_rows=bucket_rows).collect()
    assert sorted((str(r["holder"]["doc_id"]), r["fingerprint"] % 2**64, str(r["first"]["doc_id"])) for r in got) == wanted


def test_one_of_each_near_group_stays(docs, empty):
    groups = {r["first"] for r in simhash.near_copies(docs).collect()}
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert simhash.near_copies(empty).count() == 0


def test_bit_sliced_distances():
    import numpy as np
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**64, 300, dtype="u8")
    values[100:200] = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype="u8"))
    ends = np.repeat([10, 250, 300], [10, 240, 50])
    for radius in (0, 1, 4, 30):
        got = {(int(i), int(j)) for a, b in simhash.close_pairs(values, ends, radius) for i, j in zip(a, b, strict=True)}
        assert got == {(i, j) for i in range(300) for j in range(i + 1, ends[i])
                       if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_languages_of_held_out_documents(docs, rows, empty):
    got = {r["doc_id"]: r for r in language.languages(docs).collect()}
    held = [row for row in rows if row[0] is not None and row[0] > 2 and zlib.crc32(str(row[0]).encode()) % 4 == 2]
    assert all(got[row[0]]["held_out"] for row in held)
    clear = [row for row in held if len(row[1] or "") > 100]
    assert len(clear) > 10 and all(got[row[0]]["lang_pred"] == row[2] for row in clear)
    assert got[400]["lang_pred"] == got[401]["lang_pred"] == "und" and not got[400]["accepted"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.languages(empty).count() == language.with_clear_language(empty).count() == 0
    assert language.with_clear_language(docs).columns == docs.columns


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "é \t" + "\t" * 700_000 + " x", "x" * 500_000])
def test_ids_of_very_long_runs(text):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.token_ids(text, folder).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def plain_permutation(value: int, high: int, low: int, key: str, kind: str) -> int:
    a, b, a_size, b_size = *divmod(value, low), high, low
    for turn in range(1, 11):
        noise = int(hashlib.sha256(f"{key}:{kind}:{turn}:{a_size}:{b}".encode()).hexdigest()[:15], 16)
        a, b, a_size, b_size = b, (a + noise) % a_size, b_size, a_size
    return a * b_size + b


def replaced(spark, values: list[str]) -> list[str]:
    docs = spark.createDataFrame([(k, f"<{v}>") for k, v in enumerate(values)], "doc_id int, text string")
    return [r["text"][1:-1] for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]


def test_pseudonyms_of_numbers_follow_the_plain_permutation(spark):
    # Social security and phone numbers made up for the test.
    rng = random.Random(6)
    social = [f"{rng.choice((1, 400, 665, 899)):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}" for _ in range(300)]
    valid = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    for old, new in zip(social, replaced(spark, social), strict=True):
        digits = old.replace("-", "")
        while True:
            digits = f"{plain_permutation(int(digits), 10**4, 10**5, 'key', 'social'):09}"
            wanted = f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"
            if valid.fullmatch(wanted):
                break
        assert new == wanted, old
    singapore, paris, york, plain = replaced(spark, ["+65 6123 4567", "+33 1 23 45 67 89", "+1 212-555-0187", "212-555-0187"])
    assert singapore.replace(" ", "") == f"+65{plain_permutation(61234567, 10**4, 10**4, 'key', 'phone'):08}"
    assert paris.startswith("+33 ") and paris != "+33 1 23 45 67 89" and york == f"+1 {plain}"


def test_pseudonyms_of_accounts_addresses_and_early_dates(spark):
    # Account numbers from public examples; addresses and dates made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606", "DE88 3704 0044 0532 0130 00"]
    moved = replaced(spark, [*accounts, accounts[0].replace(" ", "")])
    for old, new in zip(accounts[:3], moved, strict=False):
        turned = new.replace(" ", "")[4:] + new[:4]
        assert int("".join(str(int(c, 36)) for c in turned)) % 97 == 1 and new != old
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert moved[3] == accounts[3] and moved[4] == moved[0].replace(" ", "")
    import ipaddress
    addresses = ["2001:db8::8a2e:370:7334", "2001:0db8:0:0:0:8a2e:0370:7334", "fe80::1", "2001:db8::8a2e:370:7335"]
    new = replaced(spark, [*addresses, "std::vector", "12:30:45", "1:2:3:4:5:6:7::8:9"])
    assert new[0] == new[1] and len(set(new[:4])) == 3 and not set(new[:4]) & set(addresses)
    assert all(ipaddress.IPv6Address(a) for a in new[:4]) and new[4:6] == ["std::vector", "12:30:45"]
    dates = ["1799-12-31", "0850-02-03", "2158-12-30", "9999-12-31", "9000-01-01"]
    new = replaced(spark, dates)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d", d) for d in new) and not set(new) & set(dates)


def test_pseudonyms_of_odd_tables(spark, empty):
    assert pseudonyms.pseudonymised(empty).count() == 0
    row = (1, "123-45-6789", "x")  # a number made up for the test
    rows = pseudonyms.pseudonymised(spark.createDataFrame([row, row], "doc_id int, text string, n_replaced string")).collect()
    assert rows[0] == rows[1] and rows[0]["n_replaced"] == 1


def test_one_id_on_half_the_rows_gives_one_excerpt(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 5)
    rows = [(7, f"wort {k}", "de") for k in range(300)] + [(100 + k, f"word {k}", "de") for k in range(300)]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id int, text string, lang string").repartition(6))
    assert len(re.findall("wor[dt]", samples["de"].decode())) == 5
