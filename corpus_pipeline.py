"""From landed documents to packed training sequences.

Each stage works on all rows that the one before it kept. All but the last return the columns
of ``documents``; the last returns where each piece of each document goes in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.exact_dedup import without_copies
from opinionflow.llm.language import with_clear_language
from opinionflow.llm.mixing import mixed_documents
from opinionflow.llm.packing import digested_pieces
from opinionflow.llm.simhash import without_near_copies
from opinionflow.llm.storage import landed, stored


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return with_clear_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their weights: a row for each time that the mix takes a document."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents and their places in sequences of one length."""
    return digested_pieces(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", clear_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the landed documents."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
