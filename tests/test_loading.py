"""Loading, history checks, CSV staging and reruns, on small made-up batches and on sf0.01."""

from __future__ import annotations

import os

import pytest

from listingflow.config import OUTPUT_COLUMNS
from listingflow.operators import fetches as FE
from listingflow.operators import records as R
from listingflow.operators import taxonomy as TX
from listingflow.plans import listings as L
from listingflow.sources.tables import known_ids


def _records(spark, rows):
    cols = ("record_id", "ad_url", "price", "search_ord", "page", "pos", "page_id")
    return spark.createDataFrame(rows, "record_id string, ad_url string, price string, search_ord long, page int, pos int, page_id long").select(*cols)


def test_dedupe_keeps_first_arrival_and_one_null(spark):
    recs = _records(spark, [
        ("a", "u2", "1", 1, 1, 0, 10), ("a", "u1", "2", 0, 3, 5, 11), ("b", "u3", "None", 0, 1, 0, 12),
        (None, "u4", "nan", 2, 1, 0, 13), (None, "u5", "x", 1, 1, 0, 14),
    ])
    out = {r.record_id: r for r in L.batch_rows(recs).collect()}
    assert set(out) == {"a", "b", None}
    assert out["a"].ad_url == "u1"
    assert out["b"].price is None
    assert out[None].ad_url == "u5"
    assert L.batch_rows(recs).columns == list(OUTPUT_COLUMNS)


def test_normalize_is_idempotent_and_exact(spark):
    df = spark.createDataFrame([("None",), ("nan",), ("NaN",), (" None",), ("",), ("null",)], "v string")
    once = R.normalize_strings(df)
    assert [r.v for r in once.collect()] == [None, None, "NaN", " None", "", "null"]
    assert once.collect() == R.normalize_strings(once).collect()


def test_skip_seen_ignores_null_history_ids(spark):
    cards = spark.createDataFrame([(1, 0, "a"), (1, 1, None), (1, 2, "b")], "page_id long, pos int, guid string")
    history = spark.createDataFrame([("a",), (None,)], "record_id string")
    kept = sorted((r.pos, r.guid) for r in R.skip_seen(cards, history).collect())
    assert kept == [(1, None), (2, "b")]


def test_known_ids_missing_table_is_empty_other_errors_raise(spark, scratch):
    assert known_ids(spark, os.path.join(scratch, "absent")).count() == 0
    bad = os.path.join(scratch, "not_parquet")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("this is not parquet")
    with pytest.raises(Exception):
        known_ids(spark, bad).count()


def test_fetch_outcome_rules(spark):
    rows = [
        ("u1", 1, None), ("u1", 2, 200),
        ("u2", 1, 404), ("u2", 2, 200),
        ("u3", 1, None), ("u3", 2, None), ("u3", 3, None), ("u3", 4, 200),
        ("u4", 2, 503), ("u4", 1, None), ("u4", 2, 503),
    ]
    log = spark.createDataFrame(rows, "url string, attempt int, status int")
    got = {r.url: (r.outcome, r.status, r.attempt) for r in FE.resolve_fetches(log).collect()}
    assert got == {
        "u1": ("ok", 200, 2), "u2": ("http_error", 404, 1), "u3": ("exhausted", None, None),
        "u4": ("http_error", 503, 2),
    }


def test_taxonomy_settings_and_row_range(spark):
    rows = [
        ("0", "A", "x", "All"), ("1", "A", "x", "1975"), ("2", "A", "X", "No"), ("3", "a", "x", "all"),
        ("4", "B", "y", None), ("12666", "B", "y", " 2004"), ("12667", "C", "z", "All"), (" 7", "C", "z", "2011.0"),
        ("8", None, "z", "All"),
    ]
    tax = spark.createDataFrame(rows, "_row string, make string, model string, scrape_setting string")
    resolved = {r._row: r.year_to for r in TX.resolve_year_limits(tax).collect()}
    assert resolved == {"0": 2026, "1": 1975, "12666": 2004, "12667": 2026, "8": 2026}
    limits = {(r.make, r.model): (r.year_to, r.model_ord) for r in TX.limits_from_taxonomy(tax).collect()}
    assert limits == {("a", "x"): (1975, 1), ("b", "y"): (2004, 12666)}
    assert TX.invalid_settings(tax).count() == 3


def test_load_new_keeps_repeats_and_counts_removed_rows(spark, scratch):
    target = os.path.join(scratch, "history")
    history = spark.createDataFrame([("a",), ("a",), (None,)], "record_id string")
    batch = _records(spark, [
        ("a", "u1", "1", 0, 1, 0, 1), ("b", "u2", "nan", 0, 1, 1, 1), ("b", "u2", "nan", 0, 1, 1, 1),
        (None, "u3", "3", 0, 1, 2, 1),
    ])
    loaded = L.load_new(batch, history, target)
    assert (loaded.rows_written, loaded.removed) == (3, 1)
    rows = sorted(((r.record_id or "", r.price) for r in spark.read.parquet(target).collect()), key=repr)
    assert rows == [("", "3"), ("b", None), ("b", None)]
    assert L.load_new(batch.limit(0), history, target).removed == 0
