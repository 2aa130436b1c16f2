"""Pages kept by url and the index of stored ids: same results as the plain tables, with less read or moved."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from listingflow.operators import pages as P
from listingflow.operators import records as R
from listingflow.plans import listings as L
from listingflow.sources.id_index import IdIndex
from listingflow.sources.tables import read_table


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _append(spark, path, *ids):
    spark.createDataFrame([(i, "x") for i in ids], "record_id string, price string").coalesce(1).write.mode("append").parquet(path)


def test_index_reads_only_buckets_that_may_match(spark, scratch):
    history = f"{scratch}/history of ids"
    _append(spark, history, None, *[f"id-{i}" for i in range(2000)], "id-1")
    index = IdIndex(spark, history, f"{scratch}/index", ids_per_bucket=100)
    found = index.likely(spark.createDataFrame([("id-5",), ("id-5",), (None,)], "record_id string"))
    ids = {r.record_id for r in found.collect()}
    assert "id-5" in ids and len(ids) < 300 and None not in ids
    buckets = re.search(r"PartitionFilters: \[([^\n]*)", _plan(found))
    assert buckets and "_bucket" in buckets[1]
    unknown = spark.createDataFrame([(f"new-{i}",) for i in range(1000)], "record_id string")
    one_by_one = [index.likely(unknown.where(F.col("record_id") == f"new-{i}")).count() for i in range(5)]
    assert one_by_one.count(0) >= 3
    every = spark.createDataFrame([(f"id-{i}",) for i in range(2000)], "record_id string")
    assert index.likely(every).distinct().count() == 2000  # the filter never misses a stored id


def test_index_follows_the_history(spark, scratch):
    history = f"{scratch}/history"
    _append(spark, history, "a", "b")
    index = IdIndex(spark, history, f"{scratch}/index", new_files=1)
    wanted = spark.createDataFrame([("a",), ("c",), ("d",)], "record_id string")

    def stored():
        return sorted(wanted.join(index.likely(wanted).distinct(), "record_id", "left_semi").toPandas()["record_id"])

    assert stored() == ["a"]
    first = index._current()
    _append(spark, history, "c")
    assert stored() == ["a", "c"] and index._current() == first
    _append(spark, history, "d")
    assert stored() == ["a", "c", "d"] and index._current() != first
    rebuilt = index._current()
    moved = IdIndex(spark, f"{scratch}/other", index.root)
    _append(spark, moved.history, "d")  # another table in its place: none of the covered files is left
    assert {r.record_id for r in moved.likely(wanted).collect()} == {"d"} and index._current() != rebuilt


def test_cards_checked_by_index_equal_those_checked_by_table(spark, tables, scratch):
    cards = P.card_guids(read_table(spark, tables, "list_pages"))
    index = IdIndex(spark, f"{tables}/stored_listings.parquet", f"{scratch}/index", ids_per_bucket=200)
    near = index.likely(cards.select(F.col("guid").alias("record_id")))
    assert _rows(R.skip_seen(cards, near)) == _rows(R.skip_seen(cards, read_table(spark, tables, "stored_listings")))
