"""Spark session settings the job relies on, and the shared work folder of a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Where that is unset, a folder in the warehouse, which all executors share as well, is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or "%s/_checkpoints" % spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the shared checkpoint folder from then on."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    return "%s/runs/%s-%s" % (checkpoint_root(spark), name, uuid.uuid4().hex[:12])


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and kept as a Parquet table of this run.

    Later joins know the table's size, so Spark broadcasts it only if it is small.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def limit_batches(spark: SparkSession, size: str = "2m") -> str:
    """From now on, rows go to Python workers in batches of `size` bytes; returns the limit so far.

    An executor holds several copies of each task's batch outside its heap. At Spark's own limit of 64 MB, whole
    texts take hundreds of MB there.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    return before


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the batches for what is computed meanwhile."""
    before = limit_batches(spark)
    try:
        yield
    finally:
        limit_batches(spark, before)
