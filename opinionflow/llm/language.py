"""Language identification by compression.

For each language a dictionary of raw text is gathered from labelled documents. A text is
compressed with each of them; the one that makes it smallest names its language. Where the
second-best comes close, the text is better rejected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, stored

UNDETERMINED = "und"
#: Bounds of the training sample: documents of each language, characters of each document, bytes
#: of each dictionary.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 400, 1000, 110_000
LEVEL = 5
#: Bytes compressed at a time: each part is held against the dictionary, not against the text
#: before it.
PART_BYTES = 1024
#: Ends every dictionary and every part. A part always compresses a little, then, and shows
#: differences that a few words alone would not.
ENDING = b" 0123456789-=[];,.<>?!@#$%^&*()_+{}|:9876543210~`"
#: Texts are rejected if the second-best language makes them less than this share larger.
MIN_SCORE = 0.005
SIGNS = (string.punctuation + string.digits).encode()


def plain(text: str) -> bytes:
    """Lower case, without ASCII digits and punctuation."""
    return b" ".join(text.lower().encode().translate(None, SIGNS).split())


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from a sample of ``labelled`` (``doc_id``, ``text``,
    ``lang``) that depends on the ids alone. The driver gets ``SAMPLE_CHARACTERS`` characters of at
    most ``SAMPLE_DOCUMENTS`` documents of each language: of rows with one id, one excerpt counts."""
    key = F.xxhash64("doc_id")
    chosen = labelled.where("lang is not null").select("lang", key.alias("key"), "doc_id").distinct()
    # Half of all hashes begin with a 0, a quarter with two, and so on. Only those with so many that about
    # as few documents as needed are left get ranked, so that no task ranks a whole language.
    zeros = 64 - F.length(F.bin("key"))
    left = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("zeros")))
    counts = chosen.groupBy("lang", zeros.alias("zeros")).agg(F.count(F.lit(1)).alias("n")).withColumn("left", left)
    least = counts.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("left") >= SAMPLE_DOCUMENTS, F.col("zeros"))), F.lit(0)).alias("least"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc(zeros), "key", "doc_id"))
    chosen = (chosen.join(least, "lang").where(zeros >= F.col("least")).drop("least")
              .withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS).drop("place"))
    excerpts = (labelled.where("text != ''").join(stored(chosen.drop("key"), "language-sample"), ["lang", "doc_id"])
                .groupBy("lang", key.alias("key"), "doc_id").agg(F.min(F.substring("text", 1, SAMPLE_CHARACTERS)).alias("text"))
                .select("lang", "key", "text"))
    samples: dict[str, list[bytes]] = {}
    for row in sorted(excerpts.collect()):
        samples.setdefault(row["lang"], []).append(plain(row["text"]))
    return {lang: b" ".join(texts)[:DICTIONARY_BYTES - len(ENDING)] + ENDING for lang, texts in samples.items()}


class Classifier:
    def __init__(self, samples: dict[str, bytes]) -> None:
        self.compressors = {}
        for lang, sample in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and by what share the second-best makes the text larger (1 if there is no
        other language). Texts without a letter are undetermined, with score 0."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        content = plain(text)
        parts = [content[at:at + PART_BYTES] + ENDING for at in range(0, max(1, len(content)), PART_BYTES)]
        sizes = sorted((sum(len(c.compress(part)) for part in parts), lang) for lang, c in self.compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def _classified_batches(batches: Iterator[pa.RecordBatch], samples: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    classifier = Classifier(samples)
    for batch in batches:
        found = [classifier.classify(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array([lang for lang, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64())], names=["doc", "lang_pred", "score"])


def classified(docs: DataFrame, samples: dict[str, bytes], *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and ``score`` of its ``text``."""
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), "text")
    schema = rows.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(partial(_classified_batches, samples=samples), schema).select("doc.*", "lang_pred", "score")


def held_out() -> Column:
    """Documents from which nothing is learned: a fixed quarter by id, and those without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """The language of each row of ``docs``, learned from the rows that are not held out.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns ``doc_id``,
    ``held_out``, ``lang_pred``, ``score`` (0 to 1) and ``accepted``, false where the margin is
    narrow. Null texts and texts without a letter are ``und``, as are all if no row has a language;
    of equally likely languages the first by alphabet counts. Repeated rows are judged like any
    others; an empty table gives no rows.
    """
    samples = language_samples(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return classified(docs, samples, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", (F.col("score") >= MIN_SCORE).alias("accepted"))


def with_clear_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all columns."""
    samples = language_samples(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    judged = classified(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text"), samples, "row")
    return judged.where(F.col("score") >= MIN_SCORE).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, as its text shows it."""
    return languages(landed(spark, tables_dir, "documents"))
