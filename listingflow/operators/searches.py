"""Search planning over the marketplace's stock: predicate, facet counts, splitting and top-k.

The site answers a search with a hit count and at most ``cap`` adverts, so a make/model search
is split by registration year, then body type, then gearbox until each search fits. Here the
stock is a table, so the site's counts become one aggregation and the split a few
sums over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.config import (
    BODY_TYPES, COUNTRIES, DEFAULT, FIRST_YEAR, GEARS, KIND, MIN_PRICE, STATES, SiteConfig,
)
from listingflow.functions.values import slug

from listingflow.operators.taxonomy import MODEL_LIMITS_SQL
from listingflow.session import written

NODE_KEYS = ("make", "model", "level", "year", "body_type", "gear")
CELL_KEYS = ("make", "model", "year", "body_type", "gear")

# Reference SQL (DuckDB) for the default settings: cap 400, guard 100,000.
FILTER_INVENTORY_SQL = """
WITH limits AS (%s)
SELECT i.* FROM inventory i
WHERE i.price >= 20000 AND i.country IN ('D','A','B','E','F','I','L','NL') AND i.kind = 'C'
  AND i.state IN ('N','U') AND i.damaged = false
  AND EXISTS (SELECT 1 FROM limits l WHERE l.make = lower(i.make) AND l.model = lower(i.model) AND i.reg_year <= l.year_to)
""" % MODEL_LIMITS_SQL
FACET_COUNTS_SQL = """
WITH f AS (%s),
a AS (SELECT DISTINCT id, lower(make) AS make, lower(model) AS model, reg_year AS year, body AS body_type, gear FROM f)
SELECT make, model, 0 AS level, NULL::INTEGER AS year, NULL::VARCHAR AS body_type, NULL::VARCHAR AS gear, count(DISTINCT id) AS n
FROM a GROUP BY make, model
UNION ALL
SELECT make, model, 1, year, NULL, NULL, count(DISTINCT id) FROM a WHERE year IS NOT NULL GROUP BY make, model, year
UNION ALL
SELECT make, model, 2, year, body_type, NULL, count(DISTINCT id) FROM a
WHERE year IS NOT NULL AND body_type IS NOT NULL GROUP BY make, model, year, body_type
UNION ALL
SELECT make, model, 3, year, body_type, gear, count(DISTINCT id) FROM a
WHERE year IS NOT NULL AND body_type IS NOT NULL AND gear IS NOT NULL GROUP BY make, model, year, body_type, gear
""" % FILTER_INVENTORY_SQL
SPLIT_SEARCHES_SQL = """
WITH limits AS (%s), counts AS (%s),
l0 AS (
  SELECT l.make, l.model, l.year_to, coalesce(c.n, 0) AS n FROM limits l
  LEFT JOIN counts c ON c.level = 0 AND c.make = l.make AND c.model = l.model
),
v0 AS (SELECT * FROM l0 WHERE n <> 0 AND n <= 100000),
l1 AS (
  SELECT c.* FROM counts c JOIN v0 ON c.make = v0.make AND c.model = v0.model
  WHERE v0.n > 400 AND c.level = 1 AND c.year BETWEEN 1940 AND v0.year_to AND c.n <> 0
),
l2 AS (
  SELECT c.* FROM counts c JOIN l1 ON c.make = l1.make AND c.model = l1.model AND c.year = l1.year
  WHERE l1.n > 400 AND c.level = 2
    AND c.body_type IN ('compact','convertible','coupe','suv/off-road/pick-up','station-wagon','sedans','van','transporter','other')
    AND c.n <> 0
),
l3 AS (
  SELECT c.* FROM counts c JOIN l2 ON c.make = l2.make AND c.model = l2.model AND c.year = l2.year AND c.body_type = l2.body_type
  WHERE l2.n > 400 AND c.level = 3 AND c.gear IN ('A','M','S') AND c.n <> 0
)
SELECT make, model, 0 AS level, NULL::INTEGER AS year, NULL::VARCHAR AS body_type, NULL::VARCHAR AS gear, n FROM v0 WHERE n <= 400
UNION ALL SELECT make, model, level, year, body_type, gear, n FROM l1 WHERE n <= 400
UNION ALL SELECT make, model, level, year, body_type, gear, n FROM l2 WHERE n <= 400
UNION ALL SELECT make, model, level, year, body_type, gear, n FROM l3
""" % (MODEL_LIMITS_SQL, FACET_COUNTS_SQL)
SEARCH_URLS_SQL = """
WITH limits AS (%s)
SELECT make, model,
  'https://www.autoplatz.example/lst/' || replace(replace(make, ' ', '-'), '/', '%%2F') || '/'
  || replace(replace(model, ' ', '-'), '/', '%%2F')
  || '?atype=C&cy=D%%2CA%%2CB%%2CE%%2CF%%2CI%%2CL%%2CNL&damaged_listing=exclude&desc=1&fregto=' || year_to
  || '&powertype=kw&pricefrom=20000&sort=age&ustate=N%%2CU' AS url
FROM limits
""" % MODEL_LIMITS_SQL
COMPARABLE_PRICES_SQL = """
WITH a AS (SELECT DISTINCT id, price, lower(make) AS make, lower(model) AS model, reg_year FROM (%s))
SELECT a.id, a.price, count(*) AS comparables, quantile_disc(b.price, 0.5) AS median_price,
  a.price / quantile_disc(b.price, 0.5) AS price_ratio
FROM a JOIN a b ON a.make = b.make AND a.model = b.model AND abs(a.reg_year - b.reg_year) <= 1
GROUP BY a.id, a.price
""" % FILTER_INVENTORY_SQL
# Two-phase top-k: each leaf is first ranked within this many hash buckets of its adverts.
TOPK_BUCKETS = 32


def search_url(
    make: Column, model: Column, level: Column, year: Column, body: Column, gear: Column,
    year_to: Column | None = None, cfg: SiteConfig = DEFAULT, slugged: bool = False,
) -> Column:
    """Search URL of a node. Level 0 filters ``fregto=year_to``; deeper levels one year; level 2
    adds the body path, level 3 the gearbox. Names are slugged unless ``slugged`` says they are."""
    mk, md, bd = (make, model, body) if slugged else (slug(make), slug(model), slug(body))
    body_part = F.when(level >= 2, F.concat(F.lit("/bt_"), bd)).otherwise(F.lit(""))
    year_part = F.when(
        level == 0, F.concat(F.lit("&fregto="), (year_to if year_to is not None else year).cast("string"))
    ).otherwise(F.concat(F.lit("&fregfrom="), year.cast("string"), F.lit("&fregto="), year.cast("string")))
    gear_part = F.when(level == 3, F.concat(F.lit("&gear="), gear)).otherwise(F.lit(""))
    return F.concat(
        F.lit(cfg.base_url + "/lst/"), mk, F.lit("/"), md, body_part, F.lit("?" + cfg.search_query()),
        year_part, F.lit(cfg.search_tail()), gear_part,
    )


def search_urls(limits: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """(make, model, url): the level-0 search of every model limit."""
    url = search_url(
        F.col("make"), F.col("model"), F.lit(0), F.lit(None), F.lit(None), F.lit(None),
        year_to=F.col("year_to"), cfg=cfg,
    )
    return limits.select("make", "model", url.alias("url"))


def on_market(inventory: DataFrame) -> DataFrame:
    """Stock rows that meet the site's fixed filters: price, country, cars only, new or used, undamaged."""
    return inventory.where(
        (F.col("price") >= MIN_PRICE)
        & F.col("country").isin(*COUNTRIES)
        & (F.col("kind") == KIND)
        & F.col("state").isin(*STATES)
        & (F.col("damaged") == F.lit(False))
    )


def filter_inventory(inventory: DataFrame, limits: DataFrame) -> DataFrame:
    """Stock rows a planned search can return: listed pair, year limit, price, country, cars
    only, new or used, undamaged. A null in any tested column fails; repeated rows all stay.

    The limits come from the taxonomy, whose file size lets Spark broadcast them, so the stock is
    filtered without a shuffle even when one make holds a large share of it.
    """
    lim = limits.select(F.col("make").alias("_lm"), F.col("model").alias("_lmo"), F.col("year_to").alias("_yt"))
    stock = on_market(inventory).where(F.col("reg_year").isNotNull())
    cond = (
        (F.lower(stock["make"]) == lim["_lm"]) & (F.lower(stock["model"]) == lim["_lmo"])
        & (stock["reg_year"] <= lim["_yt"])
    )
    return stock.join(lim, cond, "left_semi")


def stock_cells(filtered: DataFrame) -> DataFrame:
    """Distinct adverts ``n`` per make, model, year, body type and gear, null facets included.

    This is the only pass over the stock that planning needs: an advert is in one cell (copies are
    identical), so the counts of every coarser search are sums of these few rows.
    """
    return filtered.groupBy(
        F.lower("make").alias("make"), F.lower("model").alias("model"), F.col("reg_year").alias("year"),
        F.col("body").alias("body_type"), "gear",
    ).agg(F.count_distinct("id").alias("n"))


def facet_counts(filtered: DataFrame) -> DataFrame:
    """Distinct adverts per (make, model), then per year, body and gear, as the site counts them.

    Makes and models are lower-cased. A null facet is not counted at its level or deeper;
    only non-zero counts appear.
    """
    sets = [
        ["make", "model"], ["make", "model", "year"], ["make", "model", "year", "body_type"],
        ["make", "model", "year", "body_type", "gear"],
    ]
    cols = ["make", "model", "year", "body_type", "gear"]
    agg = stock_cells(filtered).groupingSets(sets, *cols).agg(F.sum("n").alias("n"), F.grouping_id(*cols).alias("_gid"))
    level = (
        F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    )
    out = agg.withColumn("level", level.cast("int"))
    facets_ok = (
        ((F.col("level") < 1) | F.col("year").isNotNull())
        & ((F.col("level") < 2) | F.col("body_type").isNotNull())
        & ((F.col("level") < 3) | F.col("gear").isNotNull())
    )
    return out.where(facets_ok).select(*NODE_KEYS, F.col("n").cast("bigint"))


def expand_facets(limits: DataFrame) -> DataFrame:
    """Every level 1-3 child search of every model: years FIRST_YEAR..year_to, then the nine
    body types, then the three gears."""
    years = limits.where(F.col("year_to") >= FIRST_YEAR).select(
        "make", "model", F.explode(F.sequence(F.lit(FIRST_YEAR), F.col("year_to"))).alias("year")
    )
    bodies = years.select("make", "model", "year", F.explode(F.array(*[F.lit(b) for b in BODY_TYPES])).alias("body_type"))
    gears = bodies.select("make", "model", "year", "body_type", F.explode(F.array(*[F.lit(g) for g in GEARS])).alias("gear"))
    null_s = F.lit(None).cast("string")
    return (
        years.select("make", "model", F.lit(1).alias("level"), "year", null_s.alias("body_type"), null_s.alias("gear"))
        .unionByName(bodies.select("make", "model", F.lit(2).alias("level"), "year", "body_type", null_s.alias("gear")))
        .unionByName(gears.select("make", "model", F.lit(3).alias("level"), "year", "body_type", "gear"))
    )


def split_searches(filtered: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Leaf searches: the coarsest non-empty searches within ``cap`` hits, with their hits ``n``.

    ``filtered`` is the stock that ``filter_inventory`` keeps. A model with more than ``guard`` hits
    is skipped; up to ``cap`` it is a leaf, more split it by year. Years and body types split the
    same way by body type and gear; a gear is always a leaf. Adverts whose facet the site doesn't
    list are lost only where that level splits.

    The hits of a cell's coarser searches are window sums that share one partitioning by model.
    """
    cells = stock_cells(filtered)
    for level in range(3):
        cells = cells.withColumn("_n%d" % level, F.sum("n").over(Window.partitionBy(*CELL_KEYS[:2 + level])))
    unlisted = F.lit(None).cast("int")
    level = (
        F.when(F.col("_n0") > cfg.guard, unlisted)
        .when(F.col("_n0") <= cfg.cap, 0)
        .when(F.col("year") < FIRST_YEAR, unlisted)
        .when(F.col("_n1") <= cfg.cap, 1)
        .when(~F.coalesce(F.col("body_type").isin(*BODY_TYPES), F.lit(False)), unlisted)
        .when(F.col("_n2") <= cfg.cap, 2)
        .when(F.col("gear").isin(*GEARS), 3)
    )
    at = F.col("level")
    return cells.withColumn("level", level).where(at.isNotNull()).select(
        "make", "model", "level",
        F.when(at >= 1, F.col("year")).alias("year"),
        F.when(at >= 2, F.col("body_type")).alias("body_type"),
        F.when(at == 3, F.col("gear")).alias("gear"),
        F.when(at == 0, F.col("_n0")).when(at == 1, F.col("_n1")).when(at == 2, F.col("_n2"))
        .otherwise(F.col("n")).alias("n"),
    ).distinct()


def overflow_report(leaves: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Gear-level leaves still over the cap, names slugged for a later rescan."""
    return leaves.where((F.col("level") == 3) & (F.col("n") > cfg.cap)).select(
        slug(F.col("make")).alias("make"), slug(F.col("model")).alias("model"), "year",
        slug(F.col("body_type")).alias("body_type"), "gear",
    )


def overflow_urls(overflow: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Gear-level search URLs rebuilt from an overflow report (names already slugged)."""
    url = search_url(
        F.col("make"), F.col("model"), F.lit(3), F.col("year"), F.col("body_type"), F.col("gear"),
        cfg=cfg, slugged=True,
    )
    return overflow.select("make", "model", "year", "body_type", "gear", url.alias("url"))


def plan_urls(leaves: DataFrame, limits: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Leaves with the URL of their level (level 0 uses the model's year limit)."""
    lim = limits.select("make", "model", "year_to")
    url = search_url(
        F.col("make"), F.col("model"), F.col("level"), F.col("year"), F.col("body_type"), F.col("gear"),
        year_to=F.col("year_to"), cfg=cfg,
    )
    return leaves.join(lim, ["make", "model"], "left").select(*NODE_KEYS, "n", url.alias("url"))


def sample_plan(limits: DataFrame, inventory: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Test mode: the first make (binary order) and its first model by position with at least one
    and at most ``guard`` hits. One row, or none. Only that make's stock is counted."""
    first_make = limits.join(limits.agg(F.min("make").alias("make")), "make", "left_semi")
    hits = filter_inventory(inventory, first_make).groupBy(
        F.lower("make").alias("make"), F.lower("model").alias("model")
    ).agg(F.count_distinct("id").alias("n"))
    return (
        first_make.join(hits.where(F.col("n") <= cfg.guard), ["make", "model"])
        .orderBy("model_ord")
        .limit(1)
        .select("make", "model", "year_to", "n")
    )


def found_by_searches(leaves: DataFrame, filtered: DataFrame) -> DataFrame:
    """Every advert that a leaf search returns, beside the leaf's node key.

    Each advert carries its node key at every level and meets at most one leaf (leaves are disjoint).
    """
    adverts = filtered.select(
        "id", F.lower("make").alias("make"), F.lower("model").alias("model"), "reg_year", "body", "gear",
        "listed_at",
    ).distinct()
    null_i, null_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    keys = F.array(
        F.struct(F.lit(0).alias("level"), null_i.alias("year"), null_s.alias("body_type"), null_s.alias("gear")),
        F.struct(F.lit(1).alias("level"), F.col("reg_year").alias("year"), null_s.alias("body_type"), null_s.alias("gear")),
        F.struct(F.lit(2).alias("level"), F.col("reg_year").alias("year"), F.col("body").alias("body_type"), null_s.alias("gear")),
        F.struct(F.lit(3).alias("level"), F.col("reg_year").alias("year"), F.col("body").alias("body_type"), F.col("gear").alias("gear")),
    )
    nodes = adverts.select("id", "make", "model", "listed_at", F.explode(keys).alias("k")).select(
        "id", "make", "model", "listed_at", "k.level", "k.year", "k.body_type", "k.gear"
    )
    # Written first, so that its file size tells Spark whether it may be broadcast.
    lv = written(leaves, "searches").select(*[F.col(c).alias("_l_" + c) for c in NODE_KEYS])
    cond = None
    for c in NODE_KEYS:
        term = nodes[c].eqNullSafe(lv["_l_" + c])
        cond = term if cond is None else cond & term
    return nodes.join(lv, cond, "inner").select(*NODE_KEYS, "id", "listed_at")


def newest_per_search(leaves: DataFrame, filtered: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The ``cap`` newest adverts of every leaf, by listed_at descending then id ascending."""
    return newest_found(found_by_searches(leaves, filtered), cfg)


def newest_found(matched: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The ``cap`` newest of the adverts that each search finds.

    Ranking is two-phase so that a huge leaf never lands in one task: adverts are first ranked within hash
    buckets of their leaf, the top ``cap`` of each bucket kept, then those candidates are ranked per leaf. The
    result is exact.
    """
    order = [F.col("listed_at").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(TOPK_BUCKETS))
    w1 = Window.partitionBy(*NODE_KEYS, bucket).orderBy(*order)
    cand = matched.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= cfg.cap)
    w2 = Window.partitionBy(*NODE_KEYS).orderBy(*order)
    ranked = cand.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= cfg.cap)
    return ranked.select(*NODE_KEYS, "id", F.col("rank").cast("int"))


def missed_stock(
    inventory: DataFrame, taxonomy: DataFrame, limits: DataFrame, leaves: DataFrame, cfg: SiteConfig = DEFAULT
) -> DataFrame:
    """(id, make, model, price, reason): market adverts that the search plan can't reach, each once.

    The reason is the first that holds: skipped (the taxonomy says 'No' to the model), unlisted (no search for the
    model), year (unknown or above the limit), no_search (lost in a split, or the model is too large to split)
    or over_cap (not among the newest that its search shows).
    """
    adverts = on_market(inventory).select("id", "make", "model", "price", "reg_year").distinct()
    pairs = limits.select("make", "model", "year_to", F.lit(False).alias("_no")).unionByName(
        taxonomy.where(F.col("scrape_setting") == "No").select(
            F.lower("make").alias("make"), F.lower("model").alias("model"),
            F.lit(None).cast("int").alias("year_to"), F.lit(True).alias("_no"),
        )
    ).groupBy(F.col("make").alias("_make"), F.col("model").alias("_model")).agg(
        F.max("year_to").alias("_year_to"), F.bool_or("_no").alias("_no")
    )
    found = written(found_by_searches(leaves, filter_inventory(inventory, limits)), "found")
    shown = found.select("id", F.lit(False).alias("_shown")).unionByName(
        newest_found(found, cfg).select("id", F.lit(True).alias("_shown"))
    ).groupBy("id").agg(F.bool_or("_shown").alias("_shown"))
    same_model = (F.lower("make") == F.col("_make")) & (F.lower("model") == F.col("_model"))
    reason = (
        F.when(F.col("_year_to").isNull() & F.col("_no"), "skipped")
        .when(F.col("_year_to").isNull(), "unlisted")
        .when(F.col("reg_year").isNull() | (F.col("reg_year") > F.col("_year_to")), "year")
        .when(F.col("_shown").isNull(), "no_search")
        .otherwise("over_cap")
    )
    return adverts.join(pairs, same_model, "left").join(shown, "id", "left").where(
        ~F.coalesce("_shown", F.lit(False))
    ).select("id", "make", "model", F.col("price").cast("bigint").alias("price"), reason.alias("reason"))


def comparable_prices(filtered: DataFrame) -> DataFrame:
    """(id, price, comparables, median_price, price_ratio): each advert's price against its market.

    Comparables share the lower-cased make and model and were registered at most a year apart; the
    advert itself is one. The median is the smallest price that at least half of them don't exceed.

    Adverts are never paired: the number of adverts at each price is added to its own year and both
    neighbours, and a running sum over those prices finds the median of each model and year.
    """
    adverts = filtered.select(
        "id", F.col("price").cast("bigint").alias("price"), F.lower("make").alias("make"),
        F.lower("model").alias("model"), F.col("reg_year").alias("year"),
    ).distinct()
    market = ["make", "model", "year"]
    at_price = adverts.groupBy(*market, "price").agg(F.count(F.lit(1)).alias("n"))
    near = at_price.withColumn("year", F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1)))
    near = near.groupBy(*market, "price").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*market).orderBy("price")
    medians = (
        near.withColumn("_upto", F.sum("n").over(running))
        .withColumn("_all", F.sum("n").over(Window.partitionBy(*market)))
        .where(F.col("_upto") * 2 >= F.col("_all"))
        .groupBy(*market).agg(F.min("price").alias("median_price"), F.max("_all").alias("comparables"))
    )
    return adverts.join(medians, market).select(
        "id", "price", "comparables", "median_price", (F.col("price") / F.col("median_price")).alias("price_ratio")
    )
