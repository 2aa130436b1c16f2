"""What each stage of the corpus pipeline keeps and changes. Texts, insults and credentials are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from listingflow.llm import exact_copies, secrets, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"
WORDS = "market river window paper garden letter morning teacher village simple".split()


def prose(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS + [f"name{i}" for i in range(40)], words))


ROWS = [
    *[(i, prose(i)) for i in range(20)], (20, prose(3)), (None, prose(3)), (None, "no id"), (None, "no id"), (21, prose(5) + " added"),
    (21, "another text under that id"), (22, "You stupid idiot, you worthless moron"), (23, None), (24, ""), (25, "token = abcdef123456"),
    (26, "The password is incorrect today"), (27, "The secret is patience."), (28, "the passphrase is vK9#tq2LxW so"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t), "x") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables folder with a few labels, none of them toxic."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_every_stage_keeps_clean_documents(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    left = stages["toxicity"](spark, docs, folder)
    assert left.columns == docs.columns and texts(left) == sorted([r for r in ROWS if r[0] != 22], key=str)

    left = stages["exact copies"](spark, docs, folder)
    dropped = list(ROWS)
    for gone in ((3, prose(3)), (None, prose(3)), (None, "no id"), (23, None)):
        dropped.remove(gone)  # null and empty texts are equal
    assert left.columns == docs.columns and texts(left) == sorted(dropped, key=str)

    left = stages["near copies"](spark, docs, folder)
    dropped = list(ROWS)
    for gone in ((20, prose(3)), (None, prose(3)), (None, "no id"), (21, prose(5) + " added")):
        dropped.remove(gone)
    assert left.columns == docs.columns and texts(left) == sorted(dropped, key=str)

    changed = {25: "<assign>", 28: "the passphrase is <guess> so"}
    left = stages["secrets"](spark, docs, folder)
    assert left.columns == docs.columns and texts(left) == sorted([(i, changed.get(i, t)) for i, t in ROWS], key=str)
    assert {r.n_chars for r in left.where("doc_id = 25").collect()} == {8}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_the_whole_pipeline_packs_what_is_left(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 20, None, 21, 24, 25, 26, 27, 28} - {3}
    placed = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == placed[r.sequence_id]
        placed[r.sequence_id] += r.length
    assert max(placed.values()) <= 2048


def test_ties_without_an_id_are_counted(spark):
    rows = spark.createDataFrame([(None, "a")] * 3 + [(None, "b"), (1, "b"), (1, "b")], "doc_id bigint, text string").coalesce(1)
    assert {(r.keep_id, r.copies, r.ties) for r in exact_copies.update_index(rows).collect()} == {(None, 3, 3), (1, 3, 2)}


def test_plain_prose_holds_no_secrets(spark):
    plain = [f"{a} {b} {c} {w}" for a in ("the password", "Her secret", "api key", "a token") for b, c in (("is", ""), (":", ""))
             for w in (*WORDS, "incorrect", "patience", "wonderful!", "well-known")]
    common = " ".join([*WORDS, "incorrect patience wonderful well known"])
    rows = spark.createDataFrame(list(enumerate(plain + [common] * 3)), "doc_id bigint, text string")
    found = secrets.find_secrets(rows).selectExpr("doc_id", "exists(spans, x -> x.kind = 'guess') AS hit").where("hit").collect()
    assert not found


def test_a_copied_secret_is_no_word(spark):
    value = "qzjxvkwpth"  # made up for the test
    rows = spark.createDataFrame([(i, f"credentials: {value} in copy {i}") for i in range(9)], "doc_id bigint, text string")
    assert value not in secrets.common_words(rows)
    told = spark.createDataFrame([(i, f"a copying and the token: copying{i}") for i in range(9)], "doc_id bigint, text string")
    assert secrets.common_words(told) == {"copying"}
    assert {r.text[:20] for r in secrets.redact_secrets(rows).collect()} == {"credentials: <guess>"}


def test_a_rare_insult_is_learned_among_very_many_terms(spark):
    rows = [(i, " ".join(f"w{i // 4}x{k}" for k in range(900)) + " end") for i in range(100)]  # 22,500 terms, in four documents each
    rows += [(i, f"zblargh number{i} of some zblargh words") for i in range(100, 112)]
    labels = spark.createDataFrame([(i, int(i < 112)) for i in range(1000)], "doc_id bigint, toxic int")
    clean = [(i, f"plain text number{i} of some words") for i in range(112, 1000)]
    learned = toxicity.learn_insults(spark.createDataFrame(rows + clean, "doc_id bigint, text string"), labels)
    assert any("zblargh".startswith(re.sub(r"\*$", "", t)) for t in learned)
