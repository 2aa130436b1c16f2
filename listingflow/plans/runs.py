"""Runs that write: the daily run, loading a day's records, and run metrics.

A run writes only into the paths it is given: the history table it changes and a run folder for its
stages (plan, overflow, rejects, metrics and others). It never deletes anything, so a stopped run is simply
run again with the same paths.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig
from listingflow.operators import fetches as FE
from listingflow.operators import history as H
from listingflow.operators import pages as P
from listingflow.operators.records import rejected_listings
from listingflow.operators import searches as S
from listingflow.operators import taxonomy as T
from listingflow.plans import listings as L
from listingflow.session import run_folder, written
from listingflow.sources.tables import read_table, spread
from listingflow.sources.versions import DatedHistory, finished


@dataclass
class DailyRun:
    """What a daily run appended and where its side outputs are."""

    appended: DataFrame
    rows_written: int
    out_dir: str


def _metric(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value"))


def metrics_table(
    taxonomy: DataFrame, limits: DataFrame, list_pages: DataFrame, cards: DataFrame,
    fetch_log: DataFrame, records: DataFrame, cfg: SiteConfig = DEFAULT,
) -> DataFrame:
    """(metric, value) totals of a run, each from one small aggregation."""
    resolved = FE.resolve_fetches(fetch_log, cfg).select(FE.page_kind(F.col("url")).alias("kind"), "outcome")
    resolved_years = T.resolve_year_limits(taxonomy, cfg)
    parts = [
        limits.agg(_metric("makes", F.count_distinct("make")), _metric("models", F.count(F.lit(1)))),
        cards.agg(_metric("cards_seen", F.count(F.lit(1)))),
        list_pages.where((F.col("page") == 1) & F.col("html").isNotNull()).agg(
            _metric("searches_with_first_page", F.count_distinct("search_url"))
        ),
        resolved.agg(
            _metric("exhausted_list_fetches", F.count_if((F.col("kind") == "list") & (F.col("outcome") == "exhausted"))),
            _metric("exhausted_detail_fetches", F.count_if((F.col("kind") == "detail") & (F.col("outcome") == "exhausted"))),
        ),
        records.agg(_metric("records_before_dedup", F.count(F.lit(1)))),
        T.invalid_settings(taxonomy, cfg).agg(_metric("invalid_settings", F.count(F.lit(1)))),
        T.dropped_row_numbers(resolved_years, cfg).agg(_metric("dropped_row_numbers", F.count(F.lit(1)))),
    ]
    rows = None
    for part in parts:
        exploded = part.select(F.explode(F.array(*part.columns)).alias("m")).select("m.metric", "m.value")
        rows = exploded if rows is None else rows.unionByName(exploded)
    return rows


def run_metrics(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Run totals over a tables directory, with its stored listings as the history."""
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    list_pages = spread(read_table(spark, tables_dir, "list_pages"))
    detail_pages = spread(read_table(spark, tables_dir, "detail_pages"))
    history = read_table(spark, tables_dir, "stored_listings")
    limits = T.limits_from_taxonomy(taxonomy, cfg)
    cards = P.kept_cards(list_pages, cfg)
    records = L.build_listings(list_pages, detail_pages, history, cfg).records
    return metrics_table(taxonomy, limits, list_pages, cards, read_table(spark, tables_dir, "fetch_log"), records, cfg)


def load_day(
    spark: SparkSession, list_pages: DataFrame, detail_pages: DataFrame, target: str, cfg: SiteConfig = DEFAULT
) -> L.LoadResult:
    """Build the day's records against the history at ``target`` and append them there.

    Re-running after a stop reads the partly written history, so every id is appended once.
    """
    history = spark.read.parquet(target)
    records = L.build_listings(list_pages, detail_pages, history, cfg).records
    return L.load_batch(records, target)


def daily_run(
    spark: SparkSession, tables_dir: str, target: str, out_dir: str, cfg: SiteConfig = DEFAULT,
    sample_only: bool = False,
) -> DailyRun:
    """The whole day: plan searches, build records from the fetched pages, append new ones to
    ``target``, and write plan, overflow, rejects and metrics under ``out_dir``.

    Each stage is written once, so records and rejects come from one parse of the pages. A run that was
    stopped is repeated with the same ``out_dir``: it goes on after the last finished stage and ends with
    the same tables. ``sample_only`` tries the run out on the one model that ``sample_plan`` picks: only
    its searches are planned and only their pages are read.
    """
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    inventory = read_table(spark, tables_dir, "inventory")
    list_pages = spread(read_table(spark, tables_dir, "list_pages"))
    detail_pages = spread(read_table(spark, tables_dir, "detail_pages"))
    fetch_log = read_table(spark, tables_dir, "fetch_log")

    def stage(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return finished(spark, out_dir, name, rows)

    def chosen_limits() -> DataFrame:
        limits = T.limits_from_taxonomy(taxonomy, cfg)
        return limits.join(S.sample_plan(limits, inventory, cfg), ["make", "model"], "left_semi") if sample_only else limits

    limits = stage("limits", chosen_limits)
    leaves = stage("searches", lambda: S.split_searches(S.filter_inventory(inventory, limits), cfg))
    planned = stage("plan", lambda: S.plan_urls(leaves, limits, cfg))
    stage("overflow", lambda: S.overflow_report(leaves, cfg))
    if sample_only:
        list_pages = list_pages.join(planned, list_pages["search_url"] == planned["url"], "left_semi")

    # Written before anything is appended, which changes the history that the cards were checked against.
    history = spark.read.parquet(target)
    attached = stage("attached", lambda: L.attached_new_cards(list_pages, detail_pages, history, cfg))
    records = stage("records", lambda: L.records_from_attached(attached, history, cfg))
    stage("rejects", lambda: rejected_listings(attached))
    stage("metrics", lambda: metrics_table(taxonomy, limits, list_pages, P.kept_cards(list_pages, cfg), fetch_log, records, cfg))
    batch = stage("batch", lambda: L.batch_rows(records))
    stage("loaded", lambda: spark.createDataFrame([(L.append_missing(batch, target),)], "rows_written long"))
    return DailyRun(batch, batch.count(), out_dir)


def redo_day(history: DatedHistory, list_pages: DataFrame, detail_pages: DataFrame, cfg: SiteConfig = DEFAULT) -> tuple[int, int]:
    """Load the run date again from its kept pages, in place of what the history holds of that day.

    An advert that no other day holds is new again. Returns the rows removed and written. Doing it twice,
    or again after a stop, gives the same history; other days' files aren't touched.
    """
    day = cfg.run_date.isoformat()
    records = L.build_listings(list_pages, detail_pages, history.read(without=day), cfg).records
    return history.replace_day(day, L.batch_rows(records))


def typed_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed history and the values it can't read under ``out_dir``; return the typed rows.

    ``out_dir`` is a new folder, by default one under the checkpoint folder.
    """
    out_dir = out_dir or run_folder(spark, "typed_history")
    history = read_table(spark, tables_dir, "stored_listings")
    H.typed_history(history).write.parquet(out_dir + "/typed")
    H.unreadable_values(history).write.parquet(out_dir + "/unreadable")
    return spark.read.parquet(out_dir + "/typed")


def refresh_history(history: DatedHistory, list_pages: DataFrame, cfg: SiteConfig = DEFAULT) -> int:
    """Replace the history by one with the prices and mileages that today's cards show; returns its rows.

    The new version's report ``price_changes`` lists each changed price. A stopped run leaves the old
    version in place, and refreshing twice equals refreshing once.
    """
    cards = P.card_summaries(list_pages, cfg, keep=("fetched_at",))
    latest = written(H.latest_card_values(cards), "latest_cards")
    stored = history.read()
    return history.replace(H.refresh_history(stored, latest), price_changes=H.price_changes(stored, latest))
