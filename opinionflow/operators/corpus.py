"""Corpus inspection: per-file balance, a preview and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionflow.functions.text import token_buckets, tokenize
from opinionflow.sources.corpus import corpus_elements, parse_bodies, training_rows

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def label_balance(files: DataFrame) -> DataFrame:
    """Per corpus file: readable flag and counts of rows, labels, null texts."""
    e = F.coalesce(F.col("elements"), F.array())
    return parse_bodies(files).select(
        "path",
        F.col("elements").isNotNull().alias("readable"),
        F.size(e).cast("long").alias("n_rows"),
        F.size(F.filter(e, lambda x: x["positive"] == 1)).cast("long").alias("n_positive"),
        F.size(F.filter(e, lambda x: x["positive"] == 0)).cast("long").alias("n_negative"),
        F.size(F.filter(e, lambda x: x["text"].isNull())).cast("long").alias("n_null_text"))


def preview(rows: DataFrame, n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> DataFrame:
    """The first ``n`` rows by numeric id, then path, then text; text shortened.

    Ordering plus limit runs as a distributed top-k: each task keeps its own
    best ``n`` and only those reach the final merge.
    """
    short = F.when(F.length("text") <= width, F.col("text")).otherwise(
        F.concat(F.substring("text", 1, width - 3), F.lit("...")))
    ordered = rows.orderBy(F.col("id").try_cast("decimal(38,0)").asc_nulls_last(),
                           F.col("path").asc_nulls_last(), F.col("text").asc_nulls_last(),
                           F.col("positive").asc_nulls_last())
    return ordered.limit(n).select("path", "id", "positive", short.alias("text_preview"))


def corpus_tokens(files: DataFrame, labelled: bool = True) -> DataFrame:
    """Classifier tokens of corpus rows, exploded: ``positive, token``.

    ``labelled`` keeps training rows only (text and label present); otherwise
    every readable row with text counts.
    """
    rows = training_rows(files) if labelled else \
        corpus_elements(files).where(F.col("text").isNotNull())
    toks = tokenize(rows, "text")
    return toks.select("positive", F.explode("tokens").alias("token"))


def token_frequency_by_class(files: DataFrame) -> DataFrame:
    """Occurrences of each token in positive and in negative training rows."""
    return (corpus_tokens(files).groupBy("token")
            .agg(F.count(F.when(F.col("positive") == 1, 1)).alias("n_pos"),
                 F.count(F.when(F.col("positive") == 0, 1)).alias("n_neg")))


def distinct_token_buckets(files: DataFrame) -> DataFrame:
    """Each distinct corpus token with its hash bucket."""
    distinct = corpus_tokens(files, labelled=False).select("token").distinct()
    return token_buckets(distinct, "token")


def hash_bucket_collisions(files: DataFrame) -> DataFrame:
    """Buckets shared by two or more distinct corpus tokens."""
    return (distinct_token_buckets(files).groupBy("bucket")
            .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
            .where(F.size("tokens") >= 2)
            .select(F.col("bucket").cast("int").alias("bucket"), "tokens"))
