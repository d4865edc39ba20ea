"""Training-corpus files: one JSON array of ``{id, text, positive}`` per file.

Corpus files may hold raw control characters inside strings (they were built
by string concatenation), so every reader enables
``allowUnquotedControlChars``. A body that is not one complete JSON array
(a run that wrote only ``[``, or a file cut short) parses to null and is
routed to rejects instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionflow.schemas import CORPUS_ELEMENT
from opinionflow.session import new_version, newest_version

JSON_OPTIONS = {"allowUnquotedControlChars": "true"}
# Size of a written corpus file, and of the array assembled for it in one task.
FILE_BYTES = 128 << 20
# What an element takes besides its text.
ELEMENT_BYTES = 50


def parse_bodies(files: DataFrame) -> DataFrame:
    """``path, elements`` where ``elements`` is null for unreadable bodies.

    A body must be exactly one array. It is parsed as the first of two, the second of which is
    empty; text after the body's array, or a body that is no array, would show there.
    """
    both = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(",[]]")),
                       T.ArrayType(T.ArrayType(CORPUS_ELEMENT)), JSON_OPTIONS)
    elements = F.transform(F.array(both), lambda parsed: F.when(
        (F.size(parsed) == 2) & (F.size(F.get(parsed, F.lit(1))) == 0), F.get(parsed, F.lit(0))))
    return files.select("path", F.get(elements, F.lit(0)).alias("elements"))


def corpus_elements(files: DataFrame) -> DataFrame:
    """One row per element of every readable body: ``path, id, text, positive``.

    Elements repeated within or across files all stay.
    """
    return (parse_bodies(files).where(F.col("elements").isNotNull())
            .select("path", F.inline("elements")))


def corpus_rejects(files: DataFrame) -> DataFrame:
    """Paths whose body is not one complete JSON array."""
    return (parse_bodies(files).where(F.col("elements").isNull())
            .select("path", F.lit("not a complete JSON array").alias("reason")))


def training_rows(files: DataFrame) -> DataFrame:
    """Corpus rows usable for training: text and label both present."""
    return corpus_elements(files).where(F.col("text").isNotNull() & F.col("positive").isNotNull())


def write_corpus(rows: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> str:
    """Replace the corpus at ``path`` with JSON array files of ``{id, text, positive}``.

    Each write is a new version folder ``version=<time>-<id>`` under
    ``path``; the newest version is the corpus (``read_corpus``), so the
    previous one is replaced without deleting anything. The rows of each input
    partition are cut into shards of about ``file_bytes`` by a running sum of
    their sizes, so no global order is needed; each shard becomes one file
    holding one JSON array. Returns the version folder.
    """
    shard = F.monotonically_increasing_id()
    elements = rows.select(
        F.struct(F.col("id").cast("string").alias("id"), F.col("text"),
                 F.col("positive").cast("int").alias("positive")).alias("e"),
        F.shiftright(shard, 33).alias("_part"), shard.alias("_at"))
    written = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    size = F.coalesce(F.octet_length("e.text"), F.lit(0)) + ELEMENT_BYTES
    elements = elements.withColumn("_slot", F.floor(F.coalesce(F.sum(size).over(written), F.lit(0)) / F.lit(file_bytes)))
    # Each element becomes JSON by itself: that of a whole shard at once takes several times the shard's size in memory.
    elements = elements.select("_part", "_slot", F.to_json("e", {"ignoreNullFields": "false"}).alias("e"))
    arrays = (elements.groupBy("_part", "_slot")
              .agg(F.concat(F.lit("["), F.concat_ws(",", F.collect_list("e")), F.lit("]")).alias("value"))
              .select("value"))
    version = new_version(path)
    (arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1)
     .option("compression", "none").text(version))
    return version


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the current corpus (newest version under ``path``), one row per
    array element."""
    return (spark.read.schema(CORPUS_ELEMENT).options(**JSON_OPTIONS)
            .option("multiLine", "true").json(newest_version(spark, path)))
