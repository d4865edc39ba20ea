"""Exact deduplication with state on disk.

Digests of the documents run as a stream into keyed state that never expires. For each digest
the state (RocksDB, saved with the stream's checkpoint) retains the smallest document id, the
place where that document is stored, and the number of copies. Texts whose digests agree are
then compared in full; texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import BLANKS, landed, located, on_files, stored, text_or_empty, without_rows
from opinionflow.session import join_path, run_dir
from opinionflow.streaming.common import STATE_SETTINGS, settings

#: Lets Spark drop rows of a large table that can't join before it shuffles them, at any size.
FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
}


def normalised_text() -> Column:
    """The text with each run of blanks as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(), f"[{BLANKS}]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_holders(arrivals: DataFrame, folder: str) -> DataFrame:
    """Streams ``arrivals`` (``digest``, ``holder``) into the state below ``folder``; returns its
    rows: ``digest``, ``first`` (the smallest holder) and ``copies``."""
    spark = arrivals.sparkSession
    landing, state = join_path(folder, "arrivals"), join_path(folder, "state")
    arrivals.write.parquet(landing)
    holders = (spark.readStream.schema(arrivals.schema).parquet(landing)
               .groupBy("digest").agg(F.min("holder").alias("first"), F.count(F.lit(1)).alias("copies")))
    with settings(spark, STATE_SETTINGS):
        (holders.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    return spark.read.format("statestore").load(state).select(
        F.col("key.digest").alias("digest"), F.col("value.min").alias("first"), F.col("value.count").alias("copies"))


def copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs`` the row that stays of those with the same text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are the same when
    equal after replacing each run of blanks by one space. The row with the smallest ``doc_id``
    stays; of repeated ids the row stored first, and a null id only where no other row has one.

    Returns ``digest``, ``holder`` (the row: ``no_id``, ``doc_id``, ``file``, ``row_index``),
    ``first`` (the row that stays) and ``copies`` (rows with this text). Null texts count as
    empty, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    if docs.isEmpty():
        return spark.createDataFrame([], _RESULT)
    rows = located(docs)
    holder = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"), "file", "row_index")
    folder = run_dir(spark, "exact-dedup")
    arrivals = rows.select(digest(normalised_text()).alias("digest"), holder.alias("holder"))
    first = stored(first_holders(arrivals, folder), "exact-dedup-first")
    arrivals = spark.read.schema(arrivals.schema).parquet(join_path(folder, "arrivals"))
    found = stored(arrivals.join(first, "digest").select("digest", "holder", "first", "copies"), "exact-dedup-found")

    # Full comparison of texts whose digests agree. Only these are shuffled, and minima and maxima
    # are combined before, so a text with very many copies is sent once per task.
    place = F.xxhash64("file", "row_index").alias("place")
    repeated = found.where("copies > 1").select("digest", "holder.file", "holder.row_index").select("digest", place)
    texts = rows.select(place, "text").join(repeated, "place").select("digest", normalised_text().alias("text"))
    with settings(spark, FILTER_SETTINGS):
        clashes = stored(texts.groupBy("digest").agg((F.min("text") != F.max("text")).alias("clash"))
                         .where("clash").select("digest"), "exact-dedup-clashes")
    if clashes.isEmpty():
        return found
    apart = rows.select(digest(normalised_text()).alias("digest"), holder.alias("holder"),
                        normalised_text().alias("text")).join(clashes, "digest")
    groups = apart.groupBy("digest", "text").agg(F.min("holder").alias("first"), F.count(F.lit(1)).alias("copies"))
    return found.join(clashes, "digest", "left_anti").unionByName(
        apart.join(groups, ["digest", "text"]).select("digest", "holder", "first", "copies"))


_HOLDER = "struct<no_id:boolean,doc_id:bigint,file:string,row_index:bigint>"
_RESULT = f"digest string, holder {_HOLDER}, first {_HOLDER}, copies bigint"


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all columns; see :func:`copies`."""
    docs = on_files(docs)
    dropped = copies(docs).where("holder != first").select("holder.file", "holder.row_index")
    return without_rows(docs, stored(dropped, "exact-dedup-dropped"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays?"""
    return copies(landed(spark, tables_dir, "documents")).select(
        F.col("holder.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("holder") == F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"))
