"""Streaming ingest: build and append records as detail pages arrive.

The day's new cards are computed once from the static list pages and history and written to the
run folder. Each micro-batch of detail pages is joined to those cards, turned into records, checked
against the ids in the history as it stands (including those of earlier batches) and appended. An index of
these ids spares the batch from reading them all. A replayed batch finds its own ids already stored, so an advert is never appended twice.

What became of each card is appended to an outcomes folder. Rejects are read from there, so a
replayed batch doesn't reject a card twice, and a card whose page never came is rejected as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listingflow.config import DEFAULT, SiteConfig
from listingflow.operators import pages as P
from listingflow.operators import records as R
from listingflow.plans import listings as L
from listingflow.sources.id_index import IdIndex
from listingflow.sources.sinks import append_table


def prepare_new_cards(list_pages: DataFrame, history: DataFrame, cards_dir: str, cfg: SiteConfig = DEFAULT) -> None:
    """Write the day's new cards: those on kept pages whose advert is not yet stored."""
    R.skip_seen(P.kept_cards(list_pages, cfg), history).write.parquet(cards_dir)


def start_listing_ingest(
    spark: SparkSession, detail_stream: DataFrame, cards_dir: str, target: str, outcomes_dir: str,
    checkpoint_dir: str, index_dir: str, cfg: SiteConfig = DEFAULT, available_now: bool = True,
) -> StreamingQuery:
    """Start appending records to ``target`` as detail pages (url, html) arrive.

    ``index_dir`` holds the index of the history's ids (see ``IdIndex``), which is built if it is missing.
    """
    index = IdIndex(spark, target, index_dir)
    cards = spark.read.parquet(cards_dir).where(F.col("ad_url").isNotNull())

    def per_batch(pages: DataFrame, batch_id: int) -> None:
        arrived = pages.select("url", "html").checkpoint(eager=True)
        mine = cards.join(arrived.select(F.col("url").alias("_u")), cards["ad_url"] == F.col("_u"), "left_semi")
        attached = R.attach_details(mine, arrived).checkpoint(eager=True)
        history = index.likely(attached.select(F.col("_j_record_id").alias("record_id")))
        batch = L.batch_rows(L.records_from_attached(attached, history, cfg)).checkpoint(eager=True)
        append_table(batch, target)
        attached.select("page_id", "pos", "reason").write.mode("append").parquet(outcomes_dir)

    writer = detail_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rejects(spark: SparkSession, cards_dir: str, outcomes_dir: str) -> DataFrame:
    """(page_id, pos, link, reason) of the new cards that have yielded no record so far.

    A card without a link is a bad_card; one whose page hasn't arrived counts as fetch_failed.
    """
    cards = spark.read.parquet(cards_dir).select("page_id", "pos", F.col("ad_url").alias("link"))
    outcomes = spark.read.schema("page_id long, pos int, reason string").parquet(outcomes_dir)
    per_card = outcomes.groupBy("page_id", "pos").agg(
        F.bool_or(F.col("reason").isNull()).alias("_used"), F.max("reason").alias("reason")
    )
    waiting = F.when(F.col("link").isNull(), F.lit("bad_card")).otherwise(F.lit("fetch_failed"))
    return cards.join(per_card, ["page_id", "pos"], "left").where(~F.coalesce("_used", F.lit(False))).select(
        "page_id", "pos", "link", F.coalesce("reason", waiting).alias("reason")
    )
