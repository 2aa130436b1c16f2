"""Near copies against comparing all pairs, and what stays of them, on texts made up for the test."""

from __future__ import annotations

import pytest

from listingflow.llm import near_copies, ngram_join
from tests.llm.test_ngram_join import ODD, all_links, crowd, versions

SCHEMA = "doc_id bigint, text string, root string, of_id int"  # two columns named like those of steps in between


def test_groups_match_all_pairs(spark):
    rows = [*enumerate(crowd()), *ODD]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == all_links(rows, 5, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("percent", [near_copies.MIN_PERCENT, 85])
def test_versions_that_overlap_too_little_are_not_paired(spark, monkeypatch, percent):
    pairs, possible = [], ngram_join._possible
    monkeypatch.setattr(ngram_join, "_possible", lambda found, *rest: pairs.append(found.count()) or possible(found, *rest))
    got = near_copies.near_copies(spark.createDataFrame(versions(), "doc_id bigint, text string"), percent=percent).collect()
    assert all(r.kept for r in got) and pairs[-1] <= 40


def test_the_forest_alone_finds_nearly_all_copies(spark):
    texts = [" ".join(f"text{i}w{k}" for k in range(100)) for i in range(300)]
    rows = [(i + 300 * copy, t + " end" * copy) for i, t in enumerate(texts) for copy in (0, 1)]
    found = {}

    def pairs(nodes):
        found["pairs"] = near_copies.forest_pairs(nodes).selectExpr("least(a, b)", "greatest(a, b)").distinct().count()
        return near_copies.forest_pairs(nodes)

    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    near_copies.similar_sets(table, 5, 80, near_copies.signatures, pairs)
    assert 290 <= found["pairs"] <= 305


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    base, near, other = " ".join(words), " ".join([*words[:-1], "end"]), "quite another text of its own here"
    rows = [
        (2, base), (2, other), (3, near), (None, near + " x"), (None, base), (5, None), (5, None), (6, " "),
        (None, "no id in this whole group"), (None, "No id in this whole group"), (8, "twice the same row of text"), (8, "twice the same row of text"),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    left = near_copies.drop_near_copies(table)
    assert left.columns == table.columns
    got = sorted(((r.doc_id, (r.text or "-").lower()) for r in left.collect()), key=str)
    assert got == sorted([(2, base), (2, other), (5, "-"), (5, "-"), (6, " "), (None, rows[8][1]), (8, rows[10][1])], key=str)
    assert near_copies.drop_near_copies(table.limit(0)).count() == 0
