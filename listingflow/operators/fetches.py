"""The fetch attempt log: one outcome per URL, crawl health and the refetch queue.

Every operator is one aggregation grouped by url with fixed-width buffers, so map-side partial
aggregation collapses retries before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.config import DEFAULT, SiteConfig

# Reference SQL (DuckDB) for the default settings: the lowest answered attempt within three decides.
RESOLVE_FETCHES_SQL = """
WITH first AS (
  SELECT url, min({'attempt': attempt, 'status': status}) FILTER (WHERE attempt <= 3 AND status IS NOT NULL) AS d
  FROM fetch_log GROUP BY url
)
SELECT url,
  CASE WHEN d IS NULL THEN 'exhausted' WHEN d.status = 200 THEN 'ok' ELSE 'http_error' END AS outcome,
  d.status AS status, d.attempt AS attempt
FROM first
"""

REFETCH_QUEUE_SQL = """
WITH first AS (
  SELECT url, min({'attempt': attempt, 'status': status}) FILTER (WHERE attempt <= 3 AND status IS NOT NULL) AS d,
         max(fetched_at) FILTER (WHERE attempt <= 3) AS last_try
  FROM fetch_log GROUP BY url
)
SELECT url, CASE WHEN d IS NULL THEN 'exhausted' ELSE 'http_error' END AS outcome, d.status AS status, last_try
FROM first WHERE d IS NULL OR (d.status <> 200 AND d.status >= 500)
"""

FETCH_FAILURE_SUMMARY_SQL = """
WITH first AS (
  SELECT url, min({'attempt': attempt, 'status': status}) FILTER (WHERE attempt <= 3 AND status IS NOT NULL) AS d,
         count(DISTINCT attempt) FILTER (WHERE attempt <= 3) AS tries
  FROM fetch_log GROUP BY url
)
SELECT CASE WHEN contains(url, '/lst/') THEN 'list' WHEN contains(url, '/offers/') THEN 'detail' ELSE 'other' END AS kind,
  CASE WHEN d IS NULL THEN 'exhausted' WHEN d.status = 200 THEN 'ok' ELSE 'http_error' END AS outcome,
  count(*) AS urls, sum(tries) AS attempts
FROM first GROUP BY ALL
"""


def _decision_aggs(cfg: SiteConfig) -> list[Column]:
    considered = F.col("attempt") <= cfg.max_attempts
    answered = considered & F.col("status").isNotNull()
    first = F.min(F.when(answered, F.struct("attempt", "status")))
    return [first["attempt"].alias("attempt"), first["status"].alias("status")]


def _outcome(status: Column, attempt: Column) -> Column:
    return (
        F.when(attempt.isNull(), F.lit("exhausted"))
        .when(status == 200, F.lit("ok"))
        .otherwise(F.lit("http_error"))
    )


def resolve_fetches(fetch_log: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(url, outcome, status, attempt): the first answer within ``max_attempts`` decides.

    200 is 'ok', any other status 'http_error' (an answer is never retried), no answer at all
    'exhausted' with null status and attempt. Later attempts and repeated rows change nothing.
    """
    per_url = fetch_log.groupBy("url").agg(*_decision_aggs(cfg))
    return per_url.select(
        "url", _outcome(F.col("status"), F.col("attempt")).alias("outcome"),
        F.when(F.col("attempt").isNotNull(), F.col("status")).alias("status"), "attempt",
    )


def page_kind(url: Column) -> Column:
    """'list' for search pages, 'detail' for advert pages, else 'other'."""
    return (
        F.when(url.contains("/lst/"), F.lit("list"))
        .when(url.contains("/offers/"), F.lit("detail"))
        .otherwise(F.lit("other"))
    )


def fetch_failure_summary(fetch_log: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(kind, outcome, urls, attempts): URLs and distinct considered attempts per outcome."""
    attempts = (
        fetch_log.where(F.col("attempt") <= cfg.max_attempts)
        .select("url", "attempt").distinct()
        .groupBy("url").agg(F.count(F.lit(1)).alias("_attempts"))
    )
    resolved = resolve_fetches(fetch_log, cfg)
    joined = resolved.join(attempts, "url", "left")
    return joined.groupBy(page_kind(F.col("url")).alias("kind"), "outcome").agg(
        F.count(F.lit(1)).alias("urls"), F.coalesce(F.sum("_attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )


def refetch_queue(fetch_log: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(url, outcome, status, last_try) of exhausted URLs and server errors (status >= 500)."""
    considered = F.col("attempt") <= cfg.max_attempts
    per_url = fetch_log.groupBy("url").agg(
        *_decision_aggs(cfg), F.max(F.when(considered, F.col("fetched_at"))).alias("last_try")
    )
    out = per_url.select(
        "url", _outcome(F.col("status"), F.col("attempt")).alias("outcome"),
        F.when(F.col("attempt").isNotNull(), F.col("status")).alias("status"), "last_try",
    )
    return out.where((F.col("outcome") == "exhausted") | ((F.col("outcome") == "http_error") & (F.col("status") >= 500)))
