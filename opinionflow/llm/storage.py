"""Landed document tables and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.session import apply_session_defaults, join_path, run_dir

#: Characters that separate words: the ASCII blank, tab, line and page breaks.
BLANKS = r"\x20\x09-\x0D"


def landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` as it is."""
    apply_session_defaults(spark)
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder, and read back.

    This cuts the lineage, so a lost executor repeats nothing before it, and gives Spark the
    table's real size, so that it broadcasts a join side only when that is small.
    """
    apply_session_defaults(df.sparkSession)
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def on_files(docs: DataFrame) -> DataFrame:
    """``docs``, written to the shared folder first if its rows were not read from Parquet files."""
    apply_session_defaults(docs.sparkSession)
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs, "content")
    return docs


def place() -> list[Column]:
    """``file`` and ``row_index``, where each row of a table from :func:`on_files` is stored."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index")]


def located(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row, and its :func:`place`."""
    return on_files(docs.select("doc_id", "text")).select("doc_id", "text", *place())


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, which must be on files, without the rows at ``dropped`` (``file``, ``row_index``)."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *place())
    return rows.join(dropped, ["file", "row_index"], "left_anti").select("doc.*")
