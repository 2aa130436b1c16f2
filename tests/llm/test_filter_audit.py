"""The filter audit against applying every order of the filters to small rows made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from listingflow.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [  # doc_id, source, text
    (1, "a", LONG), (2, "a", LONG), (3, "a", "Short TEXT"), (4, "a", "again " * 80), (5, "a", LONG + " $ and %"), (6, "b", None),
    (7, "b", ""), (8, None, LONG.upper()), (9, "", LONG), (None, "b", LONG), (None, "b", LONG), (10, "b", " one\u000bword \x1f" * 60),
    (11, "a", " " + LONG + "\n"), (12, "a", "x" * 50_000), (4, "a", "again " * 80), (13, "b", LONG + " É"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (4, 0, None), (5, 1, 0), (8, 1, 1), (12, 0, 1), (12, 1, 0), (99, 1, 1), (None, 1, 1)]


def _failed(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in ROWS),
    }


def _expected():
    docs = defaultdict(list)
    for doc_id, source, text in ROWS:
        marks = [(q, t) for i, q, t in LABELS if i is not None and i == doc_id]
        docs[source or ""].append((_failed(doc_id, text or ""), any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    out = {}
    for part, rows in docs.items():
        total = defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[0][f]], [r for r in left if not r[0][f]]
                total[f] += len(gone)
                failing = sum(r[0][f] for r in rows)
                alone = sum(r[0][f] and sum(r[0].values()) == 1 for r in rows)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(g for _, g, _ in gone), sum(t for *_, t in gone),
                ]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(total[order[step - 1]])
    return out


def _audit(docs, labels):
    return filter_audit.audit_filters(filter_audit.count_failures(filter_audit.failed_filters(docs), labels), "ABCDE")


def test_every_order_gives_what_applying_it_gives(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id bigint, source string, text string, failed int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in _audit(docs.repartition(3), labels).collect()}
    assert got == _expected()
    assert _audit(docs.limit(0), labels).count() == 0


def test_all_orders_pass_the_edges_of_each_step():
    paths = filter_audit.paths_through(4)
    by_size = [sum(paths[s].sum() for s in range(16) if bin(s).count("1") == size) for size in range(4)]
    assert by_size == [24] * 4
