"""Intermediate tables in the folder that driver and executors share.

Writing a step as Parquet and reading it back cuts its lineage: a lost
executor costs a re-read of files, never a recomputation of earlier steps.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.plans.refresh import shared_root

BROADCAST_ROWS = 500_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000  # rows sent to a Python worker at a time; both sides hold them in memory
_made: dict[str, SparkSession] = {}


@contextlib.contextmanager
def at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers no more than ``rows`` rows at a time meanwhile."""
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(usual), rows) if int(usual) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and
    return the written table.  The folder goes when the process ends, or
    earlier with :func:`discard`."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/mostrador-llm/{uuid.uuid4().hex}"
    _made[path] = spark
    with at_most(spark, TEXTS_AT_ONCE):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_path = path
    return table


def small(table: DataFrame) -> DataFrame:
    """The table, to be sent to all executors if its size allows; for tables
    with a few numbers per row."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def discard(*tables: DataFrame) -> None:
    """Remove tables written by :func:`stage` that nothing reads any more."""
    for table in tables:
        _remove(getattr(table, "staged_path", None))


def _remove(path: str | None) -> None:
    spark = _made.pop(path, None)
    if spark is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_made):
        try:
            _remove(path)
        except Exception:  # the session may be gone already; its shared folder has its own clean-up
            _made.pop(path, None)
