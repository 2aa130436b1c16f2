"""Search result pages: page headers, pagination, result cards and their summary fields.

Every operator here is a narrow projection over ``list_pages`` except the per-search windows of
``truncate_pages`` and ``kept_cards``, which shuffle small per-card rows by ``search_url`` (a search
has at most a few dozen pages, so no window partition grows with the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig
from listingflow.functions import html as H

ARTICLE = H.element("article")
H1_TITLE = H.element("h1", H.open_tag_with_attr("h1", "data-testid", "list-header-title"))
H2 = H.element("h2")
POWER_SPAN = H.element("span", H.open_tag_with_attr("span", "data-testid", "VehicleDetails-speedometer"))
TITLE_LINK = H.open_tag_with_class("a", "ListItem_title__ndA4s")
PAGINATION_ITEM = H.element("li", H.open_tag_with_class("li", "pagination-item"))
BUTTON = H.element("button")
# kW and hp as printed on a card, e.g. "85 kW (116 hp)"; \d and \s follow Unicode rules.
POWER = r"(?U)(\d+)\s*kW\s*\((\d+)\s*hp\)"
# Reference SQL (DuckDB): simpler patterns over the same pages (double-quoted attributes).
_CLEAN_PAGES_SQL = (
    "SELECT page_id, search_url, search_ord, page, html, "
    "regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS h FROM list_pages"
)
EXPLODE_CARDS_SQL = """
WITH p AS (%s),
tags AS (SELECT page_id, regexp_extract_all(h, '<article\\b[^>]*>') AS t FROM p WHERE html IS NOT NULL),
c AS (SELECT page_id, unnest(t) AS tag, unnest(generate_series(0, len(t) - 1)) AS pos FROM tags)
SELECT page_id, pos::INTEGER AS pos,
  CASE WHEN regexp_matches(tag, '\\sdata-guid\\s*=') THEN regexp_extract(tag, 'data-guid\\s*=\\s*"([^"]*)"', 1) END AS guid
FROM c
""" % _CLEAN_PAGES_SQL
RESULT_COUNTS_SQL = """
WITH p AS (%s),
t AS (SELECT page_id,
  regexp_replace(regexp_extract(h, '(?s)<h1[^>]*data-testid="list-header-title"[^>]*>(.*?)</h1>', 1), '<[^>]*>', '', 'g') AS txt
  FROM p)
SELECT page_id, coalesce(TRY_CAST(replace(split_part(txt, ' ', 1), ',', '') AS INTEGER), -1) AS n FROM t
""" % _CLEAN_PAGES_SQL
TRUNCATE_PAGES_SQL = """
WITH p AS (%s),
b AS (SELECT search_url, search_ord, page, html IS NULL OR NOT regexp_matches(h, '<article\\b') AS bad FROM p),
f AS (SELECT search_url, min(page) FILTER (WHERE bad) AS first_bad FROM b GROUP BY search_url)
SELECT b.search_url, min(b.search_ord) AS search_ord, b.page
FROM b JOIN f USING (search_url) WHERE f.first_bad IS NULL OR b.page < f.first_bad
GROUP BY b.search_url, b.page
""" % _CLEAN_PAGES_SQL
EXPAND_PAGES_SQL = """
WITH p AS (%s),
first AS (
  SELECT search_url,
    max(coalesce(list_max(list_transform(regexp_extract_all(h,
      '<li[^>]*class="[^"]*pagination-item[^"]*"[^>]*>\\s*<button[^>]*>([0-9]+)</button>', 1), lambda x: TRY_CAST(x AS INTEGER))), 1)) AS last_page
  FROM p WHERE page = 1 AND html IS NOT NULL GROUP BY search_url
),
s AS (SELECT DISTINCT search_url FROM list_pages),
n AS (SELECT s.search_url, coalesce(first.last_page, 20) AS last FROM s LEFT JOIN first USING (search_url))
SELECT search_url, g::INTEGER AS page, search_url || '&page=' || g AS url FROM n, generate_series(1, last) AS t(g)
""" % _CLEAN_PAGES_SQL
SUMMARY_FIELDS = ("ad_title", "make_orig", "model_orig", "price", "mileage", "kw", "hp", "ad_url")


def card_htmls(html: Column) -> Column:
    """Array of the page's card elements in document order, outside comments and scripts."""
    return H.all_matches(H.drop_ignorable(html), ARTICLE, 0)


def has_card(html: Column) -> Column:
    """True when a non-null page holds at least one card."""
    return F.coalesce(H.drop_ignorable(html).rlike(ARTICLE), F.lit(False))


def card_guid(card: Column) -> Column:
    start = F.regexp_extract(card, "^" + H.open_tag("article"), 0)
    return H.attr_value(start, "data-guid")


def detail_link(card: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Base URL plus the href of the card's first title link; null without link or href."""
    href = H.attr_value(H.first_match(card, TITLE_LINK, 0), "href")
    return F.concat(F.lit(cfg.base_url), href)


def power_text(card: Column) -> Column:
    return H.text_of(H.first_match(card, POWER_SPAN, 1))


def with_card_fields(cards: DataFrame, cfg: SiteConfig = DEFAULT, card_col: str = "card") -> DataFrame:
    """Replace the raw ``card`` HTML by its guid and summary fields.

    Columns added: guid, ad_title, make_orig, model_orig, price, mileage, kw, hp, ad_url. The
    card's start tag, title, power text and link tag are cut out in a first projection so each
    pattern runs once per card.
    """
    card = F.col(card_col)
    step = cards.withColumns({
        "_start": F.regexp_extract(card, "^" + H.open_tag("article"), 0),
        "_title": H.first_match(card, H2, 1),
        "_power": power_text(card),
        "_href": H.attr_value(H.first_match(card, TITLE_LINK, 0), "href"),
    }).drop(card_col)
    start = F.col("_start")
    return step.withColumns({
        "guid": H.attr_value(start, "data-guid"),
        "ad_title": H.strip_ws(H.text_of(F.col("_title"))),
        "make_orig": H.attr_value(start, "data-make"),
        "model_orig": H.attr_value(start, "data-model"),
        "price": H.attr_value(start, "data-price"),
        "mileage": H.attr_value(start, "data-mileage"),
        "kw": F.nullif(F.regexp_extract(F.col("_power"), POWER, 1), F.lit("")),
        "hp": F.nullif(F.regexp_extract(F.col("_power"), POWER, 2), F.lit("")),
        "ad_url": F.concat(F.lit(cfg.base_url), F.col("_href")),
    }).drop("_start", "_title", "_power", "_href")


def explode_cards(list_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card of every page: ``page_id``, 0-based ``pos``, raw ``card`` HTML.

    A page stored twice yields its cards under each ``page_id``; a null page yields none.
    """
    return list_pages.select(
        "page_id", *keep, F.posexplode(card_htmls(F.col("html"))).alias("pos", "card")
    )


def card_guids(list_pages: DataFrame) -> DataFrame:
    """(page_id, pos, guid) of every card."""
    return explode_cards(list_pages).select("page_id", "pos", card_guid(F.col("card")).alias("guid"))


def card_summaries(list_pages: DataFrame, cfg: SiteConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title, make, model, price, mileage, kW, hp and link of every card."""
    return with_card_fields(explode_cards(list_pages, keep), cfg).select(
        "page_id", *keep, "pos", "guid", *SUMMARY_FIELDS
    )


def detail_links(list_pages: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(page_id, pos, link) of every card."""
    return explode_cards(list_pages).select("page_id", "pos", detail_link(F.col("card"), cfg).alias("link"))


def parse_power(list_pages: DataFrame) -> DataFrame:
    """(page_id, pos, kw, hp) from each card's power text; both null without a full match."""
    power = explode_cards(list_pages).select("page_id", "pos", power_text(F.col("card")).alias("_power"))
    return power.select(
        "page_id", "pos",
        F.nullif(F.regexp_extract(F.col("_power"), POWER, 1), F.lit("")).alias("kw"),
        F.nullif(F.regexp_extract(F.col("_power"), POWER, 2), F.lit("")).alias("hp"),
    )


def header_count(html: Column) -> Column:
    """Announced hit count of a list page header: first word, commas removed; -1 on any failure."""
    text = H.text_of(H.first_match(H.drop_ignorable(html), H1_TITLE, 1))
    word = F.replace(F.substring_index(text, " ", 1), F.lit(","), F.lit(""))
    word = H.strip_ws(word)
    n = F.when(word.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$"), (F.replace(word, F.lit("_"), F.lit(""))).try_cast("int"))
    return F.coalesce(n, F.lit(-1))


def result_counts(list_pages: DataFrame) -> DataFrame:
    """(page_id, n): the announced hit count of every page, -1 when it cannot be read."""
    return list_pages.select("page_id", header_count(F.col("html")).alias("n"))


def last_page(html: Column) -> Column:
    """Largest all-digit button text inside pagination items; 1 when there is none."""
    items = H.all_matches(H.drop_ignorable(html), PAGINATION_ITEM, 1)
    texts = F.flatten(F.transform(items, lambda li: H.all_matches(li, BUTTON, 1)))
    numbers = F.transform(
        F.filter(F.transform(texts, lambda t: H.text_of(t)), lambda t: t.rlike(r"^[0-9]+$")),
        lambda t: (t).try_cast("int"),
    )
    return F.coalesce(F.array_max(numbers), F.lit(1))


def last_pages(list_pages: DataFrame) -> DataFrame:
    """(page_id, last_page) of every fetched page."""
    return list_pages.where(F.col("html").isNotNull()).select("page_id", last_page(F.col("html")).alias("last_page"))


def _first_page_facts(list_pages: DataFrame) -> DataFrame:
    """Per search_url: announced count and last page read from a fetched page-1 copy.

    The header fields are projected before the aggregation: entity decoding is a JVM reflection
    call that Spark treats as non-deterministic and so keeps out of aggregate expressions.
    """
    searches = list_pages.select("search_url").distinct()
    first = list_pages.where((F.col("page") == 1) & F.col("html").isNotNull()).select(
        "search_url",
        header_count(F.col("html")).alias("announced"),
        last_page(F.col("html")).alias("last_page"),
    )
    facts = first.groupBy("search_url").agg(F.max("announced").alias("announced"), F.max("last_page").alias("last_page"))
    return searches.join(facts, "search_url", "left")


def expand_pages(list_pages: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Every page URL of each search: 1..last page, or the fallback count when page 1 failed."""
    facts = _first_page_facts(list_pages)
    return facts.select(
        "search_url",
        F.explode(F.sequence(F.lit(1), F.coalesce("last_page", F.lit(cfg.page_fallback)))).alias("page"),
    ).select("search_url", "page", F.concat("search_url", F.lit("&page="), F.col("page").cast("string")).alias("url"))


def truncate_pages(list_pages: DataFrame) -> DataFrame:
    """Per search, the pages before the first failed or card-less page, one row per page."""
    pages = list_pages.select(
        "search_url", "search_ord", "page",
        (F.col("html").isNull() | ~has_card(F.col("html"))).alias("bad"),
    )
    per_search = Window.partitionBy("search_url")
    first_bad = F.min(F.when(F.col("bad"), F.col("page"))).over(per_search)
    kept = pages.withColumn("_b", first_bad).where(F.col("_b").isNull() | (F.col("page") < F.col("_b")))
    return kept.groupBy("search_url", "page").agg(F.min("search_ord").alias("search_ord")).select(
        "search_url", "search_ord", "page"
    )


def incomplete_searches(list_pages: DataFrame) -> DataFrame:
    """Per search: announced hits, announced last page, pages kept and whether they all are."""
    kept = truncate_pages(list_pages).groupBy("search_url").agg(F.count("*").cast("int").alias("kept_pages"))
    facts = _first_page_facts(list_pages)
    out = facts.join(kept, "search_url", "left").select(
        "search_url", "announced", "last_page",
        F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
    )
    return out.withColumn(
        "complete", F.coalesce(F.col("kept_pages") == F.col("last_page"), F.lit(False))
    )


def kept_cards(list_pages: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Cards of the pages ``truncate_pages`` keeps; a page fetched twice gives its cards twice.

    Columns: page_id, search_url, search_ord, page, pos, guid and the card summary fields.
    Card fields are extracted before the per-search window, so only small rows are shuffled.
    """
    cards = list_pages.select(
        "page_id", "search_url", "search_ord", "page",
        F.posexplode_outer(card_htmls(F.col("html"))).alias("pos", "card"),
    )
    fields = with_card_fields(cards, cfg)
    per_search = Window.partitionBy("search_url")
    marked = fields.withColumn("_b", F.min(F.when(F.col("pos").isNull(), F.col("page"))).over(per_search))
    return marked.where(
        F.col("pos").isNotNull()
        & (F.col("_b").isNull() | (F.col("page") < F.col("_b")))
    ).drop("_b")


def union_batches(list_pages: DataFrame) -> DataFrame:
    """All cards of all searches, repeated rows kept: search_url, page, pos, guid."""
    return explode_cards(list_pages, ("search_url", "page")).select(
        "search_url", "page", "pos", card_guid(F.col("card")).alias("guid")
    )
