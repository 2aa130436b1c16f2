"""The daily run, in full and on its sample, over the smallest tables."""

from __future__ import annotations

import os

import pytest

from listingflow.plans import listings as L
from listingflow.plans import runs
from listingflow.sources.tables import read_table


def _run(spark, data_root, folder, **options):
    tables = os.path.join(data_root, "sf0.001")
    target = folder + "/history"
    read_table(spark, tables, "stored_listings").write.parquet(target)
    before = spark.read.parquet(target).count()
    run = runs.daily_run(spark, tables, target, folder + "/out", **options)
    assert spark.read.parquet(target).count() == before + run.rows_written
    return run, {r.metric: r.value for r in spark.read.parquet(run.out_dir + "/metrics").collect()}


def test_run_appends_each_new_advert_once_and_its_sample_only_one_model(spark, data_root, scratch):
    full, totals = _run(spark, data_root, scratch + "/full")
    ids = [r.record_id for r in full.appended.select("record_id").collect()]
    assert len(ids) == len(set(ids)) == full.rows_written > 0
    assert totals["records_before_dedup"] >= full.rows_written and totals["cards_seen"] >= totals["records_before_dedup"]
    assert totals["models"] >= totals["makes"] > 1

    sample, few = _run(spark, data_root, scratch + "/sample", sample_only=True)
    assert (few["makes"], few["models"]) == (1, 1)
    assert few["cards_seen"] < totals["cards_seen"]
    assert {r.record_id for r in sample.appended.collect()} <= set(ids)


def test_a_stopped_run_goes_on_with_the_same_folders(spark, data_root, scratch, monkeypatch):
    whole, totals = _run(spark, data_root, scratch + "/whole")
    tables, target = os.path.join(data_root, "sf0.001"), scratch + "/history"
    read_table(spark, tables, "stored_listings").write.parquet(target)
    before = spark.read.parquet(target).count()

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    def half_appended(batch, path):
        L.append_table(batch.limit(3), path)
        stopped()

    for part, broken in ((runs.S, "overflow_report"), (runs, "rejected_listings"), (runs.L, "append_missing")):
        with monkeypatch.context() as patch:
            patch.setattr(part, broken, half_appended if broken == "append_missing" else stopped)
            with pytest.raises(RuntimeError):
                runs.daily_run(spark, tables, target, scratch + "/out")
    for _ in range(2):
        run = runs.daily_run(spark, tables, target, scratch + "/out")
        assert sorted(run.appended.collect(), key=repr) == sorted(whole.appended.collect(), key=repr)
        assert spark.read.parquet(target).count() == before + whole.rows_written
    assert {r.metric: r.value for r in spark.read.parquet(run.out_dir + "/metrics").collect()} == totals
