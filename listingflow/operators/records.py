"""From new cards and their detail pages to clean 60-column listing records.

Order of work keeps the expensive parts small: cards are checked against the stored ids first,
detail pages are semi-joined to the remaining cards' links and parsed where they are, and only the
extracted fields travel to the join with the cards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, NUMERIC_JSON_COLUMNS, OUTPUT_COLUMNS, SiteConfig
from listingflow.functions import html as H
from listingflow.functions.values import is_usable, is_zero_number, null_placeholders, spread_nulls
from listingflow.operators import details as D
from listingflow.session import written
from listingflow.sources.kept_pages import KeptPages

CARD_COLUMNS = ("ad_title", "make_orig", "model_orig", "price", "mileage", "kw", "hp", "ad_url")
STAMP_COLUMNS = ("date_scraped", "source", "mileage_unit", "currency")


def skip_seen(cards: DataFrame, known: DataFrame) -> DataFrame:
    """Cards whose guid is null or equals no non-null stored id.

    ``known`` holds ``record_id``; nulls in it never match, so a null id in the history cannot
    hide a card. The join runs before any detail page is touched.
    """
    ids = known.select(F.col("record_id").alias("_known_id")).where(F.col("_known_id").isNotNull())
    return cards.join(ids, spread_nulls(cards["guid"], "page_id", "pos") == ids["_known_id"], "left_anti")


def drop_existing(batch: DataFrame, known: DataFrame, report: Observation | None = None) -> DataFrame:
    """Records whose record_id is null or equals no non-null stored id; repeated rows all stay.

    ``report`` receives the number of rows ``removed`` once the result has been computed.
    """
    ids = known.select(F.col("record_id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    marked = batch.join(ids, spread_nulls(batch["record_id"], *batch.columns) == ids["_known_id"], "left")
    if report is not None:
        marked = marked.observe(report, F.count("_known_id").alias("removed"))
    return marked.where(F.col("_known_id").isNull()).drop("_known_id")


def page_status(link: Column) -> Column:
    """Whether a card has a usable page: bad_card, fetch_failed or ok."""
    return (
        F.when(link.isNull(), F.lit("bad_card"))
        .when(F.col("url").isNull() | ~F.col("_fetched"), F.lit("fetch_failed"))
        .otherwise(F.lit("ok"))
    )


def reject_reason() -> Column:
    """Why a card yields no record, first match; null if it yields one."""
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("_has_json"), F.lit("no_json"))
        .when(~F.col("_ok") | F.col("_null_object"), F.lit("bad_json"))
    )


def detail_facts(detail_pages: DataFrame) -> DataFrame:
    """Per detail page: url, ``_fetched``, ``_has_json``, ``_ok``, ``_null_object``, one
    ``_j_<column>`` per JSON-fed output column (raw text, the description as plain text) and
    ``_fields`` (section values keyed by output column)."""
    fetched = D.with_section_entries(detail_pages.select("url", "html").withColumns({
        "_fetched": F.col("html").isNotNull(),
        "_json": D.embedded_json_text(F.col("html")),
    }))
    fielded = D.field_entries(D.merge_entries(fetched.drop("html")))
    fielded = fielded.withColumn("_fields", F.map_from_entries("_fields"))
    parsed = D.with_parsed_listing(fielded)
    extra = {
        "_has_json": F.col("_json").isNotNull(),
        "_ok": F.coalesce(F.col("_ok"), F.lit(False)),
        "_null_object": F.coalesce(F.col("_null_object"), F.lit(False)),
    }
    for name, expr in D.listing_columns().items():
        extra["_j_" + name] = H.spaced_text_of(expr) if name == "description" else expr
    return parsed.withColumns(extra).drop("_json", "_ld", "_v", "_prices", "_loc", "_seller", "_images")


def attach_details(cards: DataFrame, detail_pages: DataFrame | KeptPages, link_col: str = "ad_url") -> DataFrame:
    """Cards left-joined to the facts of their detail page (see ``detail_facts``) plus ``status``
    (bad_card, fetch_failed or ok) and ``reason``, why the card yields no record: also no_json or bad_json.

    The page is the ``detail_pages`` row whose url equals the card's link exactly. The cards are used
    twice, so they are computed once and written to the run's folder. Pages are first
    semi-joined to the distinct links of the given cards, so pages of adverts already dropped are
    never parsed; the parsing then runs where the pages are, and only the small extracted facts
    are joined back to the cards. Where the links are too many to broadcast, a table of pages is moved
    for the semi-join; ``KeptPages`` are not.
    """
    cards = written(cards, "cards")
    links = cards.where(F.col(link_col).isNotNull()).select(F.col(link_col).alias("_link")).distinct()
    if isinstance(detail_pages, KeptPages):
        pages = detail_pages.linked(links)
    else:
        pages = detail_pages.join(links, detail_pages["url"] == links["_link"], "left_semi")
    facts = detail_facts(pages)
    joined = cards.join(facts, spread_nulls(cards[link_col], "page_id", "pos") == facts["url"], "left")
    return joined.withColumn("status", page_status(F.col(link_col))).withColumn("reason", reject_reason())


def rejected_listings(attached: DataFrame, link_col: str = "ad_url") -> DataFrame:
    """(page_id, pos, link, reason) of every attached card that yields no record."""
    return attached.where(F.col("reason").isNotNull()).select(
        "page_id", "pos", F.col(link_col).alias("link"), "reason"
    )


def _usable(v: Column, from_json: bool = False, numeric: bool = False) -> Column:
    ok = is_usable(v, from_json)
    if numeric:
        ok = ok & ~is_zero_number(v)
    return F.when(ok, v)


def coalesce_sources(attached: DataFrame, columns: Sequence[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Per output column, the first usable value of JSON, then card, then sections.

    Unusable are null, '', 'None', 'null', and in the JSON also false, an empty object or list and zero in
    a numeric field (quoted or not). Values are never reformatted. Other columns pass through.
    """
    json_cols = {c[3:] for c in attached.columns if c.startswith("_j_")}
    card_cols = set(CARD_COLUMNS) & set(attached.columns)
    exprs = {}
    for c in columns:
        candidates = []
        if c in json_cols:
            raw = F.col("_j_" + c)
            val = _usable(raw, True, c in NUMERIC_JSON_COLUMNS)
            if c == "seller_isDealer":
                val = F.when(val == "true", F.lit("True")).otherwise(val)
            candidates.append(val)
        if c in card_cols:
            candidates.append(_usable(F.col(c)))
        candidates.append(_usable(F.try_element_at(F.col("_fields"), F.lit(c))))
        exprs[c] = F.coalesce(*candidates)
    return attached.withColumns(exprs)


def stamp_records(df: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Set the run stamps on every record, replacing extracted values."""
    return df.withColumns({
        "date_scraped": F.lit(cfg.run_date.isoformat()),
        "source": F.lit(cfg.source),
        "mileage_unit": F.lit(cfg.mileage_unit),
        "currency": F.lit(cfg.currency),
    })


def conform_schema(df: DataFrame, columns: Sequence[str] = OUTPUT_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly ``columns`` in order: missing ones as null strings, extras dropped (``keep`` aside)."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns], *keep
    )


def normalize_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column cast to string; whole values 'None' and 'nan' become null."""
    return df.select(
        *[null_placeholders(F.col(c).cast("string")).alias(c) for c in df.columns if c not in keep], *keep
    )


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str] = ("record_id",),
    order: Sequence[str] = ("date_scraped", "ad_url"),
) -> DataFrame:
    """The first whole row per key in ``order`` (ascending, nulls last); null keys form one group.

    Runs as a grouped ``min_by`` rather than a window, so map-side partial aggregation shrinks
    a hot key before the shuffle instead of sending all its rows to one task.
    """
    cols = [c for c in df.columns]
    rank = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), rank).alias("_first"))
    return first.select(*[F.col("_first")[c].alias(c) for c in cols])
