"""Streaming views: batching, late rows and restarts give the same answer as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from listingflow.operators import fetches as FE
from listingflow.plans import listings as L
from listingflow.sources.tables import read_table
from listingflow.streaming import ingest, outcomes

LOG_SCHEMA = "url string, attempt int, status int, fetched_at timestamp, elapsed_ms int"
STOCK_SCHEMA = "id string, make string, listed_at timestamp"


def _drop_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_fetch_outcomes_survive_restart_and_late_rows(spark, scratch):
    t = dt.datetime(2026, 12, 13, 23, 0)
    first = [("u1", 2, 500, t, 5), ("u2", 1, None, t, None), ("u3", 1, 200, t, 3)]
    second = [("u1", 2, 500, t, 5), ("u2", 2, 404, t, 9)]
    late = [("u1", 1, 200, t, 4), ("u2", 4, 200, t, 1)]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _drop_file(spark, first, LOG_SCHEMA, landing, "a")
    _drop_file(spark, second, LOG_SCHEMA, landing, "b")
    outcomes.start_fetch_outcomes(_stream(spark, landing, LOG_SCHEMA), out, ckpt).awaitTermination()
    _drop_file(spark, late, LOG_SCHEMA, landing, "c")
    outcomes.start_fetch_outcomes(_stream(spark, landing, LOG_SCHEMA), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in outcomes.current_fetch_outcomes(spark, out).collect())
    batch = spark.createDataFrame(first + second + late, LOG_SCHEMA)
    want = sorted(tuple(r) for r in FE.resolve_fetches(batch).collect())
    assert got == want
    assert ("u1", "ok", 200, 1) in got


def test_hourly_stock_counts_late_rows_in_their_hour(spark, scratch):
    h = dt.datetime(2026, 6, 1, 10, 15)
    early = [("a", "M", h), ("b", "M", h + dt.timedelta(minutes=10)), ("a", "M", h)]
    later = [("c", "M", h + dt.timedelta(days=20)), ("d", "N", h + dt.timedelta(days=20, hours=1))]
    late = [
        ("e", "M", h + dt.timedelta(minutes=30)), ("b", "M", h + dt.timedelta(minutes=10)),
        ("f", "M", h - dt.timedelta(days=800)),
    ]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _drop_file(spark, early, STOCK_SCHEMA, landing, "a")
    _drop_file(spark, later, STOCK_SCHEMA, landing, "b")
    outcomes.start_hourly_stock(_stream(spark, landing, STOCK_SCHEMA), out, ckpt).awaitTermination()
    _drop_file(spark, late, STOCK_SCHEMA, landing, "c")
    outcomes.start_hourly_stock(_stream(spark, landing, STOCK_SCHEMA), out, ckpt).awaitTermination()
    got = sorted((r.make, r.window_start, r.adverts) for r in outcomes.current_hourly_stock(spark, out).collect())
    assert got == [
        ("M", dt.datetime(2024, 3, 23, 10, 0), 1),
        ("M", dt.datetime(2026, 6, 1, 10, 0), 3),
        ("M", dt.datetime(2026, 6, 21, 10, 0), 1),
        ("N", dt.datetime(2026, 6, 21, 11, 0), 1),
    ]


def test_ingest_in_batches_with_a_replay_equals_the_daily_load(spark, tables, scratch):
    target, cards, seen, landing = (os.path.join(scratch, x) for x in ("history", "cards", "outcomes", "landing"))
    stored = read_table(spark, tables, "stored_listings")
    stored.write.parquet(target)
    lists, details = read_table(spark, tables, "list_pages"), read_table(spark, tables, "detail_pages")
    built = L.build_listings(lists, details, stored)
    ingest.prepare_new_cards(lists, stored, cards)
    details.repartition(2).write.parquet(landing)

    def run(checkpoint):
        stream = spark.readStream.schema(details.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        checkpoint, ids = os.path.join(scratch, checkpoint), os.path.join(scratch, "ids")
        ingest.start_listing_ingest(spark, stream, cards, target, seen, checkpoint, ids).awaitTermination()

    run("first")
    run("replay")  # a new checkpoint delivers every page again
    shown = ["record_id", "date_scraped", "source"]
    appended = spark.read.parquet(target).select(*shown).exceptAll(stored.select(*shown))
    assert sorted(appended.collect()) == sorted(L.batch_rows(built.records).select(*shown).collect())
    rejects = ingest.current_rejects(spark, cards, seen)
    assert sorted(map(repr, rejects.collect())) == sorted(map(repr, built.rejects.collect()))
