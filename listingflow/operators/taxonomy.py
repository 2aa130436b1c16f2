"""Taxonomy of makes and models: scrape settings to year limits, row range, one limit per pair.

The taxonomy is a spreadsheet-sized table (about 12,700 rows, not growing with the stock), so
its results are small; they are still computed as DataFrames and never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig
from listingflow.functions.values import ascii_int

# Reference SQL (DuckDB) for run date 2026-12-14 and rows 1..12666.
_RESOLVED_SQL = """
SELECT _row, make, model,
  CASE WHEN scrape_setting = 'All' THEN 2026 ELSE TRY_CAST(trim(scrape_setting, ' ') AS INTEGER) END AS year_to
FROM taxonomy
WHERE scrape_setting = 'All'
   OR (regexp_full_match(trim(scrape_setting, ' '), '[0-9]+') AND TRY_CAST(trim(scrape_setting, ' ') AS INTEGER) IS NOT NULL)
"""
RESOLVE_YEAR_LIMITS_SQL = _RESOLVED_SQL
SLICE_TAXONOMY_SQL = """
WITH resolved AS (%s),
numbered AS (
  SELECT CASE WHEN regexp_full_match(trim(_row, ' '), '[0-9]+') THEN TRY_CAST(trim(_row, ' ') AS INTEGER) END AS row_no,
         make, model, year_to
  FROM resolved
)
SELECT row_no, make, model, year_to FROM numbered WHERE row_no BETWEEN 1 AND 12666 ORDER BY row_no
""" % _RESOLVED_SQL
MODEL_LIMITS_SQL = """
WITH sliced AS (%s)
SELECT lower(make) AS make, lower(model) AS model, arg_max(year_to, row_no) AS year_to, min(row_no) AS model_ord
FROM sliced WHERE make IS NOT NULL AND model IS NOT NULL
GROUP BY 1, 2 ORDER BY make, model_ord
""" % SLICE_TAXONOMY_SQL


def _setting_year(setting: Column, cfg: SiteConfig) -> Column:
    return F.when(setting == "All", F.lit(cfg.run_date.year)).otherwise(ascii_int(setting))


def resolve_year_limits(taxonomy: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(_row, make, model, year_to) for rows whose setting is 'All' or a year; 'No' drops a row.

    'All' means the run date's year. A year is text of ASCII digits after trimming spaces.
    Matching is case-sensitive; any other setting, null included, is invalid and dropped.
    """
    year = _setting_year(F.col("scrape_setting"), cfg)
    return taxonomy.where(year.isNotNull()).select("_row", "make", "model", year.alias("year_to"))


def invalid_settings(taxonomy: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Taxonomy rows whose setting is neither 'No', 'All' nor a year (reported in run metrics)."""
    year = _setting_year(F.col("scrape_setting"), cfg)
    skipped = F.coalesce(F.col("scrape_setting") == "No", F.lit(False))
    return taxonomy.where(year.isNull() & ~skipped)


def slice_taxonomy(resolved: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(row_no, make, model, year_to) for rows numbered lo..hi inclusive, ordered by row_no.

    The row number is ``_row`` after trimming spaces when it is only ASCII digits; other
    values drop the row.
    """
    row_no = ascii_int(F.col("_row"))
    return (
        resolved.select(row_no.alias("row_no"), "make", "model", "year_to")
        .where(F.col("row_no").between(cfg.row_lo, cfg.row_hi))
        .orderBy("row_no")
    )


def dropped_row_numbers(resolved: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Resolved rows that ``slice_taxonomy`` drops: unreadable or out-of-range row numbers."""
    row_no = ascii_int(F.col("_row"))
    return resolved.where(~F.coalesce(row_no.between(cfg.row_lo, cfg.row_hi), F.lit(False)))


def model_limits(sliced: DataFrame) -> DataFrame:
    """(make, model, year_to, model_ord): one row per lower-cased make/model pair.

    The pair's row with the highest row number gives the year limit, its lowest row number the
    position. Rows without make or model are dropped. Ordered by make, then position.
    """
    pairs = sliced.where(F.col("make").isNotNull() & F.col("model").isNotNull()).select(
        F.lower("make").alias("make"), F.lower("model").alias("model"), "year_to", "row_no"
    )
    return (
        pairs.groupBy("make", "model")
        .agg(F.max_by("year_to", "row_no").alias("year_to"), F.min("row_no").alias("model_ord"))
        .orderBy("make", "model_ord")
    )


def limits_from_taxonomy(taxonomy: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """``model_limits`` of the sliced, resolved taxonomy."""
    return model_limits(slice_taxonomy(resolve_year_limits(taxonomy, cfg), cfg))
