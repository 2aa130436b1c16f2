"""Jobs over a tables directory: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table: taxonomy, inventory, list_pages,
detail_pages, fetch_log and stored_listings. These jobs only read; the ones that write take a
target path (see ``listingflow.plans.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig
from listingflow.operators import details as D
from listingflow.operators import elements as E
from listingflow.operators import fetches as FE
from listingflow.operators import pages as P
from listingflow.operators import quality as Q
from listingflow.operators import records as R
from listingflow.operators import searches as S
from listingflow.operators import taxonomy as T
from listingflow.plans import listings as L
from listingflow.session import run_folder
from listingflow.sources.id_index import IdIndex
from listingflow.sources.kept_pages import keep_pages
from listingflow.sources.tables import known_ids as read_known_ids
from listingflow.sources.tables import read_table, scan_table as read_scan, spread, table_path


def _pages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, name))


def _limits(spark: SparkSession, tables_dir: str, cfg: SiteConfig) -> DataFrame:
    return T.limits_from_taxonomy(read_table(spark, tables_dir, "taxonomy"), cfg)


def _filtered(spark: SparkSession, tables_dir: str, cfg: SiteConfig) -> DataFrame:
    return S.filter_inventory(read_table(spark, tables_dir, "inventory"), _limits(spark, tables_dir, cfg))


def _leaves(spark: SparkSession, tables_dir: str, cfg: SiteConfig) -> DataFrame:
    return S.split_searches(_filtered(spark, tables_dir, cfg), cfg)


# Detail pages -------------------------------------------------------------------------------

def section_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.section_pairs(_pages(spark, tables_dir, "detail_pages"))


def merge_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.merge_sections(_pages(spark, tables_dir, "detail_pages"))


def rename_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rename_labels(_pages(spark, tables_dir, "detail_pages"))


def embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.embedded_json(_pages(spark, tables_dir, "detail_pages"))


def flatten_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten_listing(_pages(spark, tables_dir, "detail_pages"))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.strip_html(_pages(spark, tables_dir, "detail_pages"))


def page_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of the list pages and of all other pages."""
    found = [
        _pages(spark, tables_dir, name).select(F.lit(name).alias("source"), "page_id", "html")
        for name in ("list_pages", "pages")
    ]
    return E.page_elements(found[0].unionByName(found[1]))


# List pages ---------------------------------------------------------------------------------

def result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.result_counts(_pages(spark, tables_dir, "list_pages"))


def last_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.last_pages(_pages(spark, tables_dir, "list_pages"))


def explode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.card_guids(_pages(spark, tables_dir, "list_pages"))


def detail_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.detail_links(_pages(spark, tables_dir, "list_pages"))


def parse_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_power(_pages(spark, tables_dir, "list_pages"))


def card_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.card_summaries(_pages(spark, tables_dir, "list_pages")).drop("guid")


def expand_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.expand_pages(_pages(spark, tables_dir, "list_pages"))


def truncate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.truncate_pages(_pages(spark, tables_dir, "list_pages"))


def incomplete_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.incomplete_searches(_pages(spark, tables_dir, "list_pages"))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.union_batches(_pages(spark, tables_dir, "list_pages"))


# Cards against the history ------------------------------------------------------------------

def skip_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.card_guids(_pages(spark, tables_dir, "list_pages"))
    return R.skip_seen(cards, read_table(spark, tables_dir, "stored_listings"))


def _attached_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.card_summaries(_pages(spark, tables_dir, "list_pages"))
    history = read_table(spark, tables_dir, "stored_listings")
    return R.attach_details(R.skip_seen(cards, history), _pages(spark, tables_dir, "detail_pages"))


def skip_seen_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cards that ``skip_seen`` keeps, found through an index of the stored ids that is built first."""
    cards = P.card_guids(_pages(spark, tables_dir, "list_pages"))
    index = IdIndex(spark, table_path(tables_dir, "stored_listings"), run_folder(spark, "id_index"))
    return R.skip_seen(cards, index.likely(cards.select(F.col("guid").alias("record_id"))))


def listings_from_kept_pages(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The records of ``build_listings``, from detail pages that are first kept by url."""
    kept = keep_pages(read_table(spark, tables_dir, "detail_pages"), run_folder(spark, "kept_pages"))
    history = read_table(spark, tables_dir, "stored_listings")
    return L.build_listings(_pages(spark, tables_dir, "list_pages"), kept, history, cfg).records.drop(*L.ARRIVAL)


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    attached = _attached_all_cards(spark, tables_dir)
    return attached.select("page_id", "pos", "guid", F.col("ad_url").alias("link"), "status")


def rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rejected_listings(_attached_all_cards(spark, tables_dir))


def rejected_listings_of_run(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    history = read_table(spark, tables_dir, "stored_listings")
    pages = _pages(spark, tables_dir, "list_pages"), _pages(spark, tables_dir, "detail_pages")
    return L.build_listings(*pages, history, cfg).rejects


def coalesce_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    attached = _attached_all_cards(spark, tables_dir).where(F.col("status") == "ok")
    merged = R.coalesce_sources(attached)
    return merged.select(
        "page_id", "pos", "record_id", "price", "mileage", "kw", "hp", "condition", "seller_isDealer"
    )


def build_listings(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    history = read_table(spark, tables_dir, "stored_listings")
    res = L.build_listings(
        _pages(spark, tables_dir, "list_pages"), _pages(spark, tables_dir, "detail_pages"), history, cfg
    )
    return res.records.drop(*L.ARRIVAL)


def new_adverts_today(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return L.new_adverts_today(
        _pages(spark, tables_dir, "list_pages"), _pages(spark, tables_dir, "detail_pages"),
        read_table(spark, tables_dir, "stored_listings"), cfg,
    )


def card_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.card_price_conflicts(P.card_summaries(_pages(spark, tables_dir, "list_pages")))


def stored_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.card_summaries(_pages(spark, tables_dir, "list_pages"))
    return Q.stored_price_changes(cards, read_table(spark, tables_dir, "stored_listings"))


def unmatched_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.card_summaries(_pages(spark, tables_dir, "list_pages"))
    return Q.unmatched_cards(cards, read_table(spark, tables_dir, "taxonomy"))


# History ------------------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scan(
        spark, table_path(tables_dir, "stored_listings"),
        columns=("record_id", "make_orig", "date_scraped"), where="date_scraped >= '2026-12-01'",
    )


def known_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_known_ids(spark, table_path(tables_dir, "stored_listings"))


def empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.empty_columns(read_table(spark, tables_dir, "stored_listings"))


def history_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.history_fill_rates(read_table(spark, tables_dir, "stored_listings"))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.daily_load_volume(read_table(spark, tables_dir, "stored_listings"))


def stored_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.stored_duplicate_ids(read_table(spark, tables_dir, "stored_listings"))


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.normalize_strings(read_table(spark, tables_dir, "stored_listings"))


def dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedupe_first(read_table(spark, tables_dir, "stored_listings"))


def stamp_records(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return R.stamp_records(read_table(spark, tables_dir, "stored_listings"), cfg)


# Fetch log ----------------------------------------------------------------------------------

def resolve_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.resolve_fetches(read_table(spark, tables_dir, "fetch_log"))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.fetch_failure_summary(read_table(spark, tables_dir, "fetch_log"))


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.refetch_queue(read_table(spark, tables_dir, "fetch_log"))


# Taxonomy and search planning ---------------------------------------------------------------

def resolve_year_limits(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return T.resolve_year_limits(read_table(spark, tables_dir, "taxonomy"), cfg)


def slice_taxonomy(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return T.slice_taxonomy(T.resolve_year_limits(read_table(spark, tables_dir, "taxonomy"), cfg), cfg)


def model_limits(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return _limits(spark, tables_dir, cfg)


def search_urls(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.search_urls(_limits(spark, tables_dir, cfg), cfg)


def filter_inventory(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return _filtered(spark, tables_dir, cfg)


def facet_counts(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.facet_counts(_filtered(spark, tables_dir, cfg))


def expand_facets(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.expand_facets(_limits(spark, tables_dir, cfg))


def split_searches(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return _leaves(spark, tables_dir, cfg)


def overflow_report(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.overflow_report(_leaves(spark, tables_dir, cfg), cfg)


def overflow_urls(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.overflow_urls(S.overflow_report(_leaves(spark, tables_dir, cfg), cfg), cfg)


def plan_searches(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.plan_urls(_leaves(spark, tables_dir, cfg), _limits(spark, tables_dir, cfg), cfg)


def sample_plan(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.sample_plan(_limits(spark, tables_dir, cfg), read_table(spark, tables_dir, "inventory"), cfg)


def newest_per_search(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    filtered = _filtered(spark, tables_dir, cfg)
    return S.newest_per_search(S.split_searches(filtered, cfg), filtered, cfg)


def missed_stock(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    inventory, taxonomy = read_table(spark, tables_dir, "inventory"), read_table(spark, tables_dir, "taxonomy")
    return S.missed_stock(inventory, taxonomy, _limits(spark, tables_dir, cfg), _leaves(spark, tables_dir, cfg), cfg)


def comparable_prices(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return S.comparable_prices(_filtered(spark, tables_dir, cfg))


def crawl_gaps(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return Q.crawl_gaps(plan_searches(spark, tables_dir, cfg), _pages(spark, tables_dir, "list_pages"), cfg)


def crawl_costs(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Costs of the day's searches, with the records that a load of the day would append."""
    list_pages, history = _pages(spark, tables_dir, "list_pages"), read_table(spark, tables_dir, "stored_listings")
    loaded = L.batch_rows(L.build_listings(list_pages, _pages(spark, tables_dir, "detail_pages"), history, cfg).records)
    return Q.crawl_costs(list_pages, read_table(spark, tables_dir, "fetch_log"), loaded, cfg)


# Stock --------------------------------------------------------------------------------------

def stock_coverage(spark: SparkSession, tables_dir: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    return Q.stock_coverage(_filtered(spark, tables_dir, cfg), read_table(spark, tables_dir, "stored_listings"))


def approx_distinct_ids_per_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_distinct_ids_per_make(read_table(spark, tables_dir, "inventory"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_price_quantiles(read_table(spark, tables_dir, "inventory"))
