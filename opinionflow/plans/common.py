"""Shared pieces of the batch jobs: inputs, output folders and the saved model."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.operators import model as M
from opinionflow.session import apply_session_defaults, join_path, new_version, newest_version, run_dir, shared_dir
from opinionflow.sources.corpus import training_rows
from opinionflow.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table; also pins the session settings every job relies on
    (UTC clock for zone-less post times), whoever created the session."""
    apply_session_defaults(spark)
    return read_table(spark, tables_dir, name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and read it back.

    Jobs with several outputs derive them all from this table, so the
    source is read and the expensive work done once; the table also cuts
    the lineage, so a lost executor recomputes nothing upstream of it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialized_in(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """:func:`materialize` for tables that are named within ``folder``."""
    return lambda df, name: materialize(df, join_path(folder, name))


def output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """The job's output folder: the one given, else a new one for this run."""
    return out_dir if out_dir else run_dir(spark, label)


def model_folder(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Where the versions of a model of ``tables_dir`` are kept, for every application."""
    settings = f"{M.MAX_ITER}:{M.REG_PARAM}:{M.NUM_BUCKETS}"
    digest = hashlib.sha1(f"{tables_dir.rstrip('/')}|{settings}".encode("utf-8")).hexdigest()[:16]
    return join_path(shared_dir(spark), "models", f"{kind}-{digest}")


#: What the save of a model leaves in its folder last.
SAVED = "seen/_SUCCESS"


def save_version(model: PipelineModel, folder: str, seen: int | None = None) -> PipelineModel:
    """Save ``model`` as the newest version below ``folder``, with the state of the files that it has seen."""
    version = new_version(folder)
    M.save(model, version)
    spark = SparkSession.active()
    spark.createDataFrame([(seen,)], "state bigint").coalesce(1).write.parquet(join_path(version, "seen"))
    return model


def files_state(rows: DataFrame) -> int:
    """A number that changes with the files of a landed table: their names, sizes and times."""
    files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64(*files.columns)), F.lit(0))).first()[0]


def train_sentiment_model(spark: SparkSession, tables_dir: str, folder: str | None = None) -> PipelineModel:
    """Fit the classifier on the corpus files as they are now and save it as the newest version."""
    files = table(spark, tables_dir, "corpus_files")
    seen = files_state(files)
    return save_version(M.fit(training_rows(files)), folder or model_folder(spark, tables_dir, "corpus"), seen)


def sentiment_model(spark: SparkSession, tables_dir: str, folder: str | None = None) -> PipelineModel:
    """The classifier of the current corpus for scoring: the newest saved one, trained again if the corpus
    files have changed since. From a ``folder`` of the caller's choice, the newest one as it is."""
    newest = newest_version(spark, folder or model_folder(spark, tables_dir, "corpus"), SAVED)
    if newest and (folder or spark.read.parquet(join_path(newest, "seen")).first()[0] == files_state(table(spark, tables_dir, "corpus_files"))):
        return M.load(newest)
    return train_sentiment_model(spark, tables_dir, folder)
