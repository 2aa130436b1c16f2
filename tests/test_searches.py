"""Search planning on a small made-up stock, with a low cap so that every level splits."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from listingflow.config import DEFAULT
from listingflow.operators import searches as S

STOCK = (
    "id string, make string, model string, reg_year int, body string, gear string, price long, country string, "
    "kind string, state string, damaged boolean, listed_at timestamp"
)


def _stock(spark, cars):
    return spark.createDataFrame(
        [(i, mk, md, year, body, gear, price, "D", "C", "U", False, None) for i, mk, md, year, body, gear, price in cars],
        STOCK,
    )


CARS = [
    ("1", "A", "x", 2001, "sedans", "M", 20000), ("1", "A", "x", 2001, "sedans", "M", 20000),
    ("2", "a", "X", 2001, "sedans", "M", 30000), ("3", "A", "x", 2001, "sedans", "M", 40000),
    ("4", "A", "x", 2001, "sedans", None, 40000), ("5", "A", "x", 2001, "van", "A", 50000),
    ("6", "A", "x", 2001, None, "A", 50000), ("7", "A", "x", 2002, None, None, 60000),
    ("8", "B", "y", 1990, "van", "M", 25000),
]


def test_searches_split_down_to_the_cap_and_report_overflow(spark):
    cfg = replace(DEFAULT, cap=2)
    leaves = S.split_searches(_stock(spark, CARS), cfg)
    assert sorted(map(tuple, leaves.collect()), key=repr) == sorted([
        ("a", "x", 1, 2002, None, None, 1), ("a", "x", 2, 2001, "van", None, 1),
        ("a", "x", 3, 2001, "sedans", "M", 3), ("b", "y", 0, None, None, None, 1),
    ], key=repr)
    overflow = S.overflow_report(leaves, cfg)
    assert [tuple(r) for r in overflow.collect()] == [("a", "x", 2001, "sedans", "M")]
    [url] = [r.url for r in S.overflow_urls(overflow, cfg).collect()]
    assert "/lst/a/x/bt_sedans?" in url and "fregfrom=2001&fregto=2001" in url and url.endswith("&gear=M")
    guarded = S.split_searches(_stock(spark, CARS), replace(cfg, guard=6))
    assert [r.make for r in guarded.collect()] == ["b"]


def test_sample_is_the_first_model_with_hits_of_the_first_make(spark):
    limits = spark.createDataFrame(
        [("a", "empty", 2026, 1), ("a", "x", 2026, 2), ("b", "y", 2026, 3)],
        "make string, model string, year_to int, model_ord int",
    )
    assert [tuple(r) for r in S.sample_plan(limits, _stock(spark, CARS)).collect()] == [("a", "x", 2026, 7)]
    assert S.sample_plan(limits, _stock(spark, CARS), replace(DEFAULT, guard=6)).count() == 0


def test_newest_adverts_of_each_search(spark):
    days = {"1": 3, "2": 5, "3": 5, "4": 1, "8": 2}
    stock = _stock(spark, CARS).drop("listed_at").where(F.col("id").isin(*days))
    listed = F.create_map(*[F.lit(x) for i, d in days.items() for x in (i, dt.datetime(2026, 6, d))])
    stock = stock.withColumn("listed_at", listed[F.col("id")])
    leaves = spark.createDataFrame(
        [("a", "x", 0, None, None, None, 4), ("b", "y", 0, None, None, None, 1)],
        "make string, model string, level int, year int, body_type string, gear string, n long",
    )
    got = S.newest_per_search(leaves, stock, replace(DEFAULT, cap=3)).collect()
    assert sorted(r.id for r in got) == ["1", "2", "3", "8"]


def test_facets_split_by_year_then_body_then_gear(spark):
    limits = spark.createDataFrame([("a", "x", 1941, 1)], "make string, model string, year_to int, model_ord int")
    children = S.expand_facets(limits).collect()
    years = {r.year for r in children}
    assert max(y for y in years if y) == 1941
    assert len({tuple(r) for r in children}) == len(children)
    assert len([r for r in children if r.level == 3]) == 3 * len([r for r in children if r.level == 2])
