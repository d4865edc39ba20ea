"""Licence scan by digests of canonical texts.

Whole texts, and each of their lines and paragraphs (notices stand in one of their own), are brought
to a canonical form and their digests joined with those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.license_texts import LICENSE_TEXTS
from opinionflow.llm.storage import landed, located, stored, text_or_empty

#: Spellings that mean the same, as (pattern, replacement) on lower-cased text. They only have to
#: bring both sides to one form, so it doesn't matter that they also respell other words.
SPELLINGS = [
    ("licenc", "licens"),
    (r"is(e|ed|es|ing|ation)\b", "iz$1"),
    (r"(av|ab|ol)our", "$1or"),
    ("https?://", ""),
    # The BSD licences name the holder in this clause.
    (r"neither\s+the\s+names?\s+of\s[^.;]{1,120}?(?:\.[^.;]{0,40}?)?\snor\s+the\s+names?\s+of\s+(?:its\s+)?contributors",
     "neither the name of the holder nor the names of contributors"),
]
#: Where a copyright statement starts: at the start of a line, or anywhere if a year follows.
#: "Copyright" and "(c)" also occur within the terms of licences, wherever their lines are broken.
SIGN = (r"(?:^[^\p{L}\p{N}\n]*(?:copyright\b(?![ \t]*(?:$|[,;\"]|(?:notice|holder|owner|licens|law|statement|interest|disclaim|doctrine"
        r"|permission|treat|protection|(?:and|or|in|on|is|to|for|of|as|the software)\b)))|©|\(c\)(?![ \t]*(?:you|under)\b))"
        r"|(?:\bcopyright\b|©|\(c\))(?:[ \t:]|\(c\)|©|by\b)*(?:\d{4}|[<\[{](?:year|yyyy))\b)")
#: How licences and notices start. They may follow the holder without a full stop.
OPENING = (r"(?<!\bnot )\b(?:permission (?:is|to)\b|redistribution and use|(?:licensed|released|distributed) (?:under|to)\b"
           r"|everyone\b|51 franklin|59 temple|675 mass|spdx-licens|this (?:program|library|software|work|project|source|file|code|is free)\b"
           r"|(?:the )?(?:mit|isc|bsd|zlib|apache|boost|mozilla|gnu)\b[^.\n]{0,40} licens)")
#: Full stops after these and after initials don't end the holder's name.
SHORTENED = r"(?<![ \t,.(](?:inc|ltd|co|corp|llc|jr|sr|al|dr|st|\p{L}))"
COPYRIGHT = rf"(?m){SIGN}[^\n]*?(?:{SHORTENED}[.;](?=[ \t])(?:[ \t]*(?:all|some) rights reserved\b\.?)?|(?={OPENING})|$)"
COPYRIGHT_LINE = rf"(?m){SIGN}.*$"


def canonical(text: Column, left_out: str = COPYRIGHT) -> Column:
    """A text in lower case, with one spelling, without punctuation and what ``left_out`` matches."""
    text = F.lower(text)
    for pattern, replacement in SPELLINGS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(F.regexp_replace(text, left_out, ""), r"[^\p{L}\p{N}\n]+", " ")


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _parts(text: Column, between: str) -> Column:
    return F.filter(F.transform(F.split(text, between), _joined), lambda part: part != "")


def license_digests(known: DataFrame) -> DataFrame:
    """``digest`` of each known text (``license_id``, ``text``) and the licences that have it."""
    digest = F.sha2(_joined(canonical(F.col("text"))), 256)
    return known.groupBy(digest.alias("digest")).agg(F.array_sort(F.collect_set("license_id")).alias("ids"))


def licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences whose text or notice each row of ``docs`` has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per row:
    ``doc_id``, ``licenses`` (sorted identifiers, empty if none) and ``all_text``, true if the whole
    text is a licence. Null and empty texts have none, and an empty table gives no rows.
    """
    digests = stored(license_digests(known.where("text != ''")), "license-digests")
    rows = located(docs)
    text = text_or_empty()
    # A licence is also found if more than the copyright statement stands in that line.
    rest = F.when(F.lower(text).rlike(f"(?m){SIGN}"), _joined(canonical(text, COPYRIGHT_LINE)))
    plain = rows.select("file", "row_index", canonical(text).alias("plain"), F.coalesce(rest, F.lit("")).alias("rest"))
    texts = F.array_distinct(F.concat(F.array(_joined(F.col("plain"))), _parts(F.col("plain"), "\n"),
                                      _parts(F.col("plain"), r"\n\s*\n"), F.array("rest")))
    found = (plain.select("file", "row_index", F.posexplode(texts).alias("at", "line"))
             .withColumn("digest", F.sha2("line", 256))
             .join(digests, "digest")
             .groupBy("file", "row_index")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("licenses"),
                  F.min("at").alias("at")))
    return rows.select("doc_id", "file", "row_index").join(stored(found, "license-rows"), ["file", "row_index"], "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.col("at") == 0, F.lit(False)).alias("all_text"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry which known licence?"""
    texts = [F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in LICENSE_TEXTS]
    known = spark.range(1).select(F.inline(F.array(*texts)))
    return licenses(landed(spark, tables_dir, "documents"), known)
