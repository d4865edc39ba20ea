"""Readers for raw landings: review API responses and feed text files.

The landed tables are Parquet; these readers cover the same inputs landed
as the services return them, so the jobs can start from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionflow.schemas import REVIEW

# One response of the review endpoint: the next cursor and the page's reviews.
REVIEW_RESPONSE = T.StructType([
    T.StructField("cursor", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])


def read_review_responses(spark: SparkSession, path: str) -> DataFrame:
    """Review responses landed as JSON files under ``app_id=<id>/page_no=<n>/``.

    Returns the ``review_pages`` layout; ``fetched_at`` is the file's
    modification time. The game and page come from the folder names.
    """
    schema = T.StructType(REVIEW_RESPONSE.fields + [T.StructField("app_id", T.LongType()),
                                                    T.StructField("page_no", T.LongType())])
    df = spark.read.schema(schema).option("multiLine", "true").json(path)
    return df.select("app_id", "page_no", "cursor",
                     F.col("_metadata.file_modification_time").alias("fetched_at"), "reviews")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines landed as text files, one feed line per text line.

    ``received_at`` is the file's modification time; ``line_no`` is unique
    and increases with the position inside each file (gaps are possible).
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"))
