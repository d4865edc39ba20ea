"""Compaction keeps every document and every write; a stopped one changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from opinionflow.schemas import STORE_WRITES
from opinionflow.session import join_path
from opinionflow.sources.write_log import WriteLog
from tests.compare import spark_rows

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# Made-up documents: an id stored twice by one write and again by another run, nulls and blanks.
WRITES = [(1, 0, AT, [("a", " x\t", 1.0, None), ("a", "é", 0.0, "soon")]), (1, 1, AT, []),
          (2, 0, AT, [("a", None, None, "2026-03-01T00:00:00"), (None, "", 1.0, "")])]


def test_compaction_keeps_documents_and_writes(spark, scratch):
    store = WriteLog(spark, scratch)
    store.add(spark.createDataFrame(WRITES, STORE_WRITES))
    before, writes = spark_rows(store.documents()), spark_rows(store.finished())
    assert sum(before.values()) == 4 and sum(writes.values()) == 3
    # What a compaction leaves that was stopped before its list of writes was complete.
    store.documents().write.parquet(join_path(scratch, "documents", "version=9"))
    os.makedirs(join_path(scratch, "finished", "version=9", "_temporary"))
    assert spark_rows(store.documents()) == before
    for _ in range(2):
        store.compact()
        assert spark_rows(store.documents()) == before
        assert spark_rows(store.finished()) == writes
    assert not os.path.exists(join_path(scratch, "writes"))
    assert store.documents().where("run_id = 1 and batch_id = 0").count() == 2


def test_later_writes_join_the_compacted_ones(spark, scratch):
    writes = spark.createDataFrame(WRITES, STORE_WRITES)
    WriteLog(spark, scratch).add(writes.where("run_id = 1"))
    store = WriteLog(spark, scratch)
    store.compact()
    assert os.path.exists(join_path(scratch, "writes", "run_id=1"))  # not made by this store object
    store.add(writes.where("run_id = 2"))
    assert store.documents().count() == 4 and store.finished().count() == 3
    store.compact()
    assert store.documents().count() == 4 and store.finished().count() == 3
