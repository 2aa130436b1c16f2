"""Streaming views that stay current while their input arrives: fetch outcomes and hourly stock.

Fetch outcomes are a streaming aggregation whose updated rows are appended, tagged with the batch id,
to an output folder; the current view is the latest row per key. Hourly stock appends the distinct
adverts of each micro-batch and counts them when read. A batch replayed after a restart appends the
same rows again, which changes neither view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listingflow.config import DEFAULT, SiteConfig


def _append_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(out_dir)
    return write


def _latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    updates = spark.read.schema(schema + ", _batch long").parquet(out_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


def start_fetch_outcomes(
    attempts: DataFrame, out_dir: str, checkpoint_dir: str, cfg: SiteConfig = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping per-URL outcomes of a streaming fetch log (url, attempt, status).

    State is one small row per URL; a late lower attempt replaces an earlier decision because the
    aggregate is a minimum over all rows seen.
    """
    considered = F.col("attempt") <= cfg.max_attempts
    first = F.min(F.when(considered & F.col("status").isNotNull(), F.struct("attempt", "status")))
    agg = attempts.groupBy("url").agg(first.alias("_d")).select(
        "url", F.col("_d.attempt").alias("attempt"), F.col("_d.status").alias("status")
    )
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _append_updates(out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_fetch_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(url, outcome, status, attempt) as of the last completed micro-batch."""
    latest = _latest(spark, out_dir, ["url"], "url string, attempt int, status int")
    return latest.select(
        "url",
        F.when(F.col("attempt").isNull(), F.lit("exhausted"))
        .when(F.col("status") == 200, F.lit("ok")).otherwise(F.lit("http_error")).alias("outcome"),
        F.when(F.col("attempt").isNotNull(), F.col("status")).alias("status"),
        "attempt",
    )


def start_hourly_stock(
    stock: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Start noting which adverts went online per make and hour of a streaming stock.

    Each micro-batch appends its distinct (make, window_start, id) rows. No state is kept, so a row
    counts in its own hour however late it arrives.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("listed_at", "1 hour")["start"].alias("window_start")
        batch.select("make", hour, "id").distinct().write.mode("append").parquet(out_dir)

    writer = stock.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_hourly_stock(spark: SparkSession, out_dir: str) -> DataFrame:
    """(make, window_start, adverts) as of the last completed micro-batch; an advert counts once an hour."""
    seen = spark.read.schema("make string, window_start timestamp, id string").parquet(out_dir)
    return seen.groupBy("make", "window_start").agg(F.count_distinct("id").alias("adverts"))
