"""A document store that keeps each write, in small folders and in compacted files.

Layout below the store's folder:

``writes/run_id=<r>/batch_id=<b>/``  one finished write and its documents, as a stream leaves it
``documents/version=<v>/``           documents of many writes in few large files
``finished/version=<v>/``            the writes whose documents that version holds, empty ones too

A version counts once its list of finished writes is complete, and that is written last. Until then
the small folders are read, and from then on they are ignored for the writes on the list. So a
compaction that stops midway changes nothing, and one that runs again loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.schemas import STORE_WRITES
from opinionflow.session import join_path, new_version, newest_version, path_exists, remove_folder

WRITE = ["run_id", "batch_id", "written_at"]
#: Rows of a compacted file: about 128 MB of short posts.
FILE_ROWS = 1_000_000


class WriteLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.small = spark, join_path(path, "writes")
        self.documents_path, self.finished_path = join_path(path, "documents"), join_path(path, "finished")
        self.added = False

    def add(self, writes: DataFrame) -> None:
        """Store each of ``writes`` (``run_id, batch_id, written_at, docs``) in a folder of its own."""
        self.added = self.added or not path_exists(self.spark, self.small)
        writes.write.mode("append").partitionBy("run_id", "batch_id").parquet(self.small)

    def _listed(self) -> DataFrame | None:
        """The writes in the newest complete version."""
        version = newest_version(self.spark, self.finished_path)
        return self.spark.read.parquet(version) if version else None

    def _loose(self) -> DataFrame:
        """Writes that are only in small folders."""
        if not path_exists(self.spark, self.small):
            return self.spark.createDataFrame([], STORE_WRITES)
        writes = self.spark.read.schema(STORE_WRITES).parquet(self.small).select(*STORE_WRITES.fieldNames())
        listed = self._listed()
        return writes if listed is None else writes.join(listed, ["run_id", "batch_id"], "left_anti")

    def finished(self) -> DataFrame:
        """All finished writes: ``run_id, batch_id, written_at``."""
        listed, loose = self._listed(), self._loose().select(*WRITE)
        return loose if listed is None else listed.unionByName(loose)

    def documents(self) -> DataFrame:
        """All documents with their write: ``run_id, batch_id, written_at, id, tweet, prediction, timestamp``."""
        loose = self._loose().select(*WRITE, F.inline("docs"))
        version = newest_version(self.spark, self.finished_path)
        if not version:
            return loose
        name = version.rpartition("/")[2]
        return self.spark.read.schema(loose.schema).parquet(join_path(self.documents_path, name)).unionByName(loose)

    def compact(self) -> None:
        """Rewrite all documents into few large files.

        Rows are sorted by write, so that reading one write skips most of the files; adaptive
        execution sizes the files by the data. The small folders are dropped at the end if this
        object made them; others stay, unread. No stream may write to the store meanwhile.
        """
        name = new_version("").rpartition("/")[2]
        (self.documents().repartitionByRange("run_id", "batch_id", F.xxhash64("id")).sortWithinPartitions("run_id", "batch_id")
         .write.option("maxRecordsPerFile", FILE_ROWS).parquet(join_path(self.documents_path, name)))
        self.finished().repartitionByRange("run_id", "batch_id").write.parquet(join_path(self.finished_path, name))
        if self.added:
            remove_folder(self.spark, self.small)
            self.added = False
