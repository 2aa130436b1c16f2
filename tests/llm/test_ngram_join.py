"""Linked n-gram sets against comparing all pairs, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from listingflow.llm import ngram_join


def ngrams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def all_links(rows, size, percent):
    """(doc_id, set size, smallest doc_id of the group) of each row, from all pairs."""
    sets = [ngrams(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if group[a] != group[b] and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), of in zip(rows, group) if of == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def crowd():
    random, base, texts = np.random.default_rng(7), [f"w{i}" for i in range(120)], []
    for i in range(250):
        words = list(base)
        for at in random.integers(0, 120, 1 + i % 4):
            words[at] = f"own{i}"
        texts.append(" ".join(words))
    return texts


def versions():
    """40 versions of one text, each with 15 of its 500 words replaced by a word of its own."""
    random, rows = np.random.default_rng(3), []
    for i in range(40):
        words = [f"w{k}" for k in range(500)]
        for at in random.choice(500, 15, replace=False):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    return rows


LONG = " ".join(f"word{i} Stands{i % 7}" for i in range(20_000))
ODD = [
    (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE\t"), (905, "one two three"), (None, "one two  three"), (907, LONG),
    (908, LONG.replace("word777 ", "other ")), (908, "a b c d e f"), (None, "alone and without an id"), (910, "É " * 50), (911, "é " * 50),
]


@pytest.mark.parametrize("hot", [10_000, 40])
def test_links_match_all_pairs(spark, monkeypatch, hot):
    monkeypatch.setattr(ngram_join, "HOT_ROWS", hot)
    rows = [*enumerate(crowd()), *ODD, *[(i, "the same text again and again") for i in range(1000, 1100)]]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, node int, term string").repartition(4)
    got = ngram_join.similar_sets(table, size=4, percent=85)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == all_links(rows, 4, 85)
    assert ngram_join.similar_sets(table.limit(0), size=4, percent=85).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_sets_that_overlap_enough_have_a_part_in_common(percent):
    random = np.random.default_rng(percent)
    for size in np.exp(random.uniform(0, 7, 300)).astype(int):
        terms = random.integers(0, 1 << 63, 3 * size + 1, dtype=np.uint64)
        without, more = random.integers(0, size + 1), random.integers(0, size + 1)
        while 100 * (size - without) < percent * (size + more):  # as different as they may be
            without, more = without * 9 // 10, more * 9 // 10
        if without + more:
            sets = np.r_[terms[:size], terms[without: size + more]]
            parts, of = ngram_join.set_parts(sets, np.array([0, size, len(sets)]), percent)
            assert np.intersect1d(parts[of == 0], parts[of == 1]).size


def test_unrelated_texts_of_common_ngrams_are_not_paired():
    """Of 60 sets out of 4,000 n-grams, any two share some 22 n-grams of 300, but hardly ever a whole part."""
    random = np.random.default_rng(5)
    sets = [random.permutation(4000)[:300] for _ in range(60)]
    terms = ngram_join.mix(np.concatenate(sets).astype(np.uint64))
    parts, of = ngram_join.set_parts(terms, np.arange(61) * 300, 85)
    rows = np.unique(np.c_[parts, of.astype(np.uint64)], axis=0)
    assert len(rows) - len(np.unique(parts)) <= 10


@pytest.mark.parametrize("percent", [60, 85])
def test_pairs_between_groups_miss_no_link(spark, monkeypatch, percent):
    """Without any first pairs, every set is a group of its own and all links are left to find."""
    monkeypatch.setattr(ngram_join, "_first_pairs", lambda parts: parts.selectExpr("node AS a", "node AS b").limit(0))
    rows = [*enumerate(crowd()), *ODD, *ODD[:9]]
    got = ngram_join.similar_sets(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), size=4, percent=percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == all_links(rows, 4, percent)


def test_versions_that_overlap_too_little_are_not_paired(spark, monkeypatch):
    """Any two of 40 versions share many parts, but their rarest n-grams are their own."""
    pairs, possible = [], ngram_join._possible
    monkeypatch.setattr(ngram_join, "_possible", lambda found, *rest: pairs.append(found.count()) or possible(found, *rest))
    got = ngram_join.similar_sets(spark.createDataFrame(versions(), "doc_id bigint, text string"), size=4, percent=85).collect()
    assert all(r.component_id == r.doc_id for r in got) and pairs[-1] <= 40


def test_sets_outside_a_large_group_do_not_meet_all_of_it(spark, monkeypatch):
    """Versions of a text are linked if one of their two own words stands at the same place, which a third of all pairs do."""
    random, rows = np.random.default_rng(11), []
    for i in range(600):
        words = [f"w{k}" for k in range(200)]
        for at in random.choice(12, 2, replace=False):
            words[10 + 15 * at] = f"own{i}"
        rows.append((i, " ".join(words)))
    pairs, possible = [], ngram_join._possible
    monkeypatch.setattr(ngram_join, "_possible", lambda found, *rest: pairs.append(found.distinct().count()) or possible(found, *rest))
    monkeypatch.setattr(ngram_join, "_first_pairs", lambda parts: parts.selectExpr("node AS a", "node AS b").limit(0))
    got = ngram_join.similar_sets(spark.createDataFrame(rows, "doc_id bigint, text string"), size=4, percent=85).collect()
    assert {r.component_id for r in got} == {0} and sum(pairs) <= 60_000


def test_only_texts_in_question_are_moved(spark):
    texts = spark.range(20_000).selectExpr("id AS doc_id", "cast(id AS string) AS text", "xxhash64(cast(id AS string)) AS text_key")
    asked = texts.where("doc_id % 100 = 0")
    left = {r.doc_id for r in ngram_join._needed(texts, asked.select("text_key")).select("doc_id").collect()}
    assert left >= set(range(0, 20_000, 100)) and len(left) <= 210


def test_texts_reach_python_in_small_batches(spark):
    texts, key, sizes = spark.range(0, 8000, 1, 1).selectExpr("repeat('word ', 400) AS text"), "spark.sql.execution.arrow.maxBytesPerBatch", []

    def pairs(nodes):
        sizes.extend(r.n for r in texts.mapInArrow(lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n bigint").collect())
        return nodes.selectExpr("node AS a", "node AS b")

    before = spark.conf.get(key)
    ngram_join.similar_sets(texts.selectExpr("1 AS doc_id", "text").limit(10), size=4, percent=85, more_pairs=pairs)
    assert sum(sizes) >= 16_000_000 and max(sizes) <= 3_000_000 and spark.conf.get(key) == before
