"""The day's listing work: new cards to 60-column records, rejects, and loading the history.

``build_listings`` first writes the day's new cards, a small table, to the run's folder: list pages
are parsed once. The rest is lazy: detail pages of those cards' links are parsed where they are, and
their facts are joined to the cards and checked against the stored ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig
from listingflow.functions.values import is_usable, is_zero_number, spread_nulls
from listingflow.operators import pages as P
from listingflow.operators import records as R
from listingflow.sources.kept_pages import KeptPages
from listingflow.sources.sinks import append_table, as_listing_strings

ARRIVAL = ("search_ord", "page", "pos", "page_id")


@dataclass
class BuildResult:
    """Records for adverts not yet stored (with arrival columns) and rejected cards."""

    records: DataFrame
    rejects: DataFrame


@dataclass
class LoadResult:
    """Rows appended to the history and the counts a run reports."""

    appended: DataFrame
    rows_written: int
    removed: int = 0


def attached_new_cards(
    list_pages: DataFrame, detail_pages: DataFrame | KeptPages, history: DataFrame, cfg: SiteConfig = DEFAULT,
    truncate: bool = True,
) -> DataFrame:
    """New cards of the day joined to their detail pages (see ``records.attach_details``).

    With ``truncate`` a search's pages stop at its first failed or card-less page.
    """
    if truncate:
        cards = P.kept_cards(list_pages, cfg)
    else:
        cards = P.card_summaries(list_pages, cfg, keep=("search_url", "search_ord", "page"))
    return R.attach_details(R.skip_seen(cards, history), detail_pages)


def records_from_attached(attached: DataFrame, history: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Stamped 60-column records of the attached cards with status 'ok' whose id is not stored.

    Arrival columns (search_ord, page, pos, page_id) follow the 60 columns.
    """
    ok = attached.where(F.col("reason").isNull())
    # The stored-id check runs on the JSON id before the 60 columns are built, so the join sits
    # below the wide projection rather than above it.
    ids = history.select(F.col("record_id").alias("_known_id")).where(F.col("_known_id").isNotNull())
    fresh = ok.join(ids, spread_nulls(ok["_j_record_id"], "page_id", "pos") == ids["_known_id"], "left_anti")
    return R.conform_schema(R.stamp_records(R.coalesce_sources(fresh), cfg), keep=ARRIVAL)


def build_listings(
    list_pages: DataFrame, detail_pages: DataFrame | KeptPages, history: DataFrame, cfg: SiteConfig = DEFAULT
) -> BuildResult:
    """Pages of one day to records of adverts not yet stored, plus rejects with reasons."""
    attached = attached_new_cards(list_pages, detail_pages, history, cfg)
    return BuildResult(records_from_attached(attached, history, cfg), R.rejected_listings(attached))


def batch_rows(records: DataFrame) -> DataFrame:
    """The first record per record_id in arrival order (null ids together keep one), cleaned."""
    first = R.dedupe_first(records, keys=("record_id",), order=ARRIVAL)
    return R.normalize_strings(as_listing_strings(first))


def load_batch(records: DataFrame, target: str) -> LoadResult:
    """De-duplicate a day's records by record_id, clean them and append them to ``target``.

    The batch is checkpointed before the append: it is computed from the history, so without it
    a later action would see its own rows as stored and report nothing.
    """
    batch = batch_rows(records).checkpoint(eager=True)
    written = append_table(batch, target)
    return LoadResult(batch, written)


def append_missing(batch: DataFrame, target: str) -> int:
    """Append the rows of ``batch`` that a stopped append of the same batch left out; returns the rows written.

    Rows are told apart by record_id, ad_url and date_scraped, which no two rows of a day's batch share.
    """
    keys = ("record_id", "ad_url", "date_scraped")
    stored = batch.sparkSession.read.parquet(target).select(*[F.col(c).alias(f"_{c}") for c in keys])
    days = [r[0] for r in batch.select("date_scraped").distinct().limit(2).collect()]
    if len(days) == 1:
        stored = stored.where(F.col("_date_scraped").eqNullSafe(days[0]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return append_table(batch.join(stored, same, "left_anti").checkpoint(eager=True), target)


def load_new(records: DataFrame, history: DataFrame, target: str) -> LoadResult:
    """Drop records whose id is stored, clean the rest and append them, repeats included."""
    cleaned = R.normalize_strings(as_listing_strings(records))
    cleaned = cleaned.checkpoint(eager=True)
    removed = Observation("drop_existing")
    fresh = R.drop_existing(cleaned, history, removed).checkpoint(eager=True)
    written = append_table(fresh, target)
    return LoadResult(fresh, written, int(removed.get.get("removed", 0)))


def new_adverts_today(
    list_pages: DataFrame, detail_pages: DataFrame | KeptPages, history: DataFrame, cfg: SiteConfig = DEFAULT
) -> DataFrame:
    """Adverts on today's list pages that are not stored yet, from card and JSON only.

    One row per JSON listing id, from the first card by search order, page and position. No
    page truncation and no section fallback.
    """
    cards = P.card_summaries(list_pages, cfg, keep=("search_ord", "page")).where(F.col("guid").isNotNull())
    attached = R.attach_details(R.skip_seen(cards, history), detail_pages)
    ok = attached.where(F.col("reason").isNull())

    def json_first(json_col: str, card_col: str, numeric: bool) -> Column:
        j = F.col(json_col)
        usable = is_usable(j, from_json=True)
        if numeric:
            usable = usable & ~is_zero_number(j)
        return F.when(usable, j).otherwise(F.nullif(F.col(card_col), F.lit("")))

    rows = ok.select(
        F.col("_j_record_id").alias("record_id"),
        "ad_url", "ad_title",
        json_first("_j_make_orig", "make_orig", False).alias("make_orig"),
        json_first("_j_price", "price", True).alias("price"),
        json_first("_j_kw", "kw", True).alias("kw"),
        json_first("_j_hp", "hp", True).alias("hp"),
        "search_ord", "page", "pos", "page_id",
    )
    first = R.dedupe_first(rows, keys=("record_id",), order=ARRIVAL)
    return first.select("record_id", "ad_url", "ad_title", "make_orig", "price", "kw", "hp")
