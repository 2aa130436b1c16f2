"""Reading the job's tables: one Parquet dataset per table under a tables directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.config import OUTPUT_COLUMNS

# Reference SQL (DuckDB) of the default history queries.
KNOWN_IDS_SQL = "SELECT DISTINCT record_id FROM stored_listings"
SCAN_TABLE_SQL = (
    "SELECT record_id, make_orig, date_scraped FROM stored_listings WHERE date_scraped >= '2026-12-01'"
)

LISTINGS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in OUTPUT_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return "%s/%s.parquet" % (tables_dir.rstrip("/"), name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the tables directory."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a table out over the cluster where its splits would leave most cores idle.

    Page tables hold few, heavy rows: a small file can be a single split whose pages would all be
    parsed by one task. A table with a split for every fourth core or more stays where it is, as
    moving its pages would cost more than the idle cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 4 <= cores else df


def scan_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read chosen columns (all by default) of a stored table, keeping rows meeting ``where``.

    ``where`` is a Spark SQL predicate; it and the projection reach the Parquet scan, so only
    the needed columns and row groups are read.
    """
    df = spark.read.parquet(path)
    if where:
        df = df.where(F.expr(where))
    if columns:
        df = df.select(*columns)
    return df


def _is_missing_path(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond == "PATH_NOT_FOUND"


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history table at ``path``, or None when it does not exist. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def known_ids(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stored record ids; empty when the history table does not exist.

    A null id yields one null row when present. Only a missing table counts as empty; any other
    read error is raised, so a broken history never makes every advert look new.
    """
    history = read_history(spark, path)
    if history is None:
        return spark.createDataFrame([], "record_id string")
    return history.select("record_id").distinct()
