"""Running streaming queries and writing per-micro-batch outputs."""

from __future__ import annotations

import threading
from contextlib import contextmanager
from typing import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opinionflow.session import join_path, path_exists

STOP_MESSAGE = "stream stopped on purpose"


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One memory limit for all state partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    # Else each state partition reserves several megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: For streams of small micro-batches, which take longer to plan and to note than to run.
SMALL_BATCH_SETTINGS = {
    # Compiling code for a hundred records takes far longer than reading them without.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.adaptive.enabled": "false",
    # The default one starts several processes for each file that it renames on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written, without rows if that is nothing so far."""
    nothing = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*nothing.columns) if path_exists(spark, path) else nothing


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a query before that batch commits."""

    def __init__(self, reason: str):
        super().__init__(f"{STOP_MESSAGE}: {reason}")


def batch_folder(base: str, batch_id: int) -> str:
    return join_path(base, f"batch_id={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Replace the output folder of one micro-batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


Handler = Callable[[DataFrame, int], None]


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      processing_time: str | None = None,
                      max_batches: int | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch until the input is drained.

    Without ``processing_time`` the query drains the input in capped
    micro-batches and stops (``availableNow``); with it, a timed trigger runs
    until all input is processed. ``max_batches`` makes the query fail at the
    micro-batch after that many have committed, as a crash would; running
    the job again resumes from the checkpoint.
    """
    writer = stream.writeStream.foreachBatch(_limited(max_batches)(handler)).option("checkpointLocation", checkpoint)
    with settings(stream.sparkSession, STATE_SETTINGS):
        return _run(writer, processing_time)


def _limited(max_batches: int | None) -> Callable[[Handler], Handler]:
    """Handlers that together take ``max_batches`` micro-batches and stop their streams at the next one."""
    begun, lock = {"n": 0}, threading.Lock()

    def limited(handler: Handler) -> Handler:
        def guarded(df: DataFrame, batch_id: int) -> None:
            with lock:
                if max_batches is not None and begun["n"] >= max_batches:
                    raise StopRequested(f"{max_batches} micro-batches are done")
                begun["n"] += 1
            handler(df, batch_id)
        return guarded

    return limited


def run_side_by_side(streams: list[DataFrame], handlers: list[Handler], checkpoint: str, max_batches: int | None = None) -> None:
    """Run each of ``streams`` with its handler on every micro-batch, all at the same time, until their input is drained.

    A small micro-batch costs little but waiting, for its plan, its few tasks and its progress on disk;
    streams that run at the same time share that wait. Each has its own progress below ``checkpoint``.
    """
    limited = _limited(max_batches)
    queries = []
    try:
        # A stream keeps the settings it started with; what its handler does in the session itself has the session's.
        with settings(streams[0].sparkSession, STATE_SETTINGS | SMALL_BATCH_SETTINGS):
            for k, (stream, handler) in enumerate(zip(streams, handlers, strict=True)):
                writer = stream.writeStream.foreachBatch(limited(handler)).option("checkpointLocation", join_path(checkpoint, f"lane={k}"))
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            _finish(query)
    finally:
        for query in queries:
            query.stop()


def run_file_sink(stream: DataFrame, path: str, checkpoint: str,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet with Spark's exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(stream.sparkSession, STATE_SETTINGS):
        return _run(writer, None)


def _run(writer, processing_time: str | None) -> StreamingQuery | None:
    if processing_time:
        return _finish(writer.trigger(processingTime=processing_time).start(), timed=True)
    return _finish(writer.trigger(availableNow=True).start())


def _finish(query: StreamingQuery, timed: bool = False) -> StreamingQuery | None:
    """Wait until a query's input is drained; none if it was stopped on purpose."""
    try:
        if timed:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    except StreamingQueryException as err:
        if STOP_MESSAGE in str(err):
            return None
        raise
    return query
