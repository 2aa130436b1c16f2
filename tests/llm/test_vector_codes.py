"""Vector codes against fitting and searching by brute force, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from listingflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string"


def _brute_force(rows):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    whole = np.floor(np.array([v for _, v, _ in kept], np.float32).astype(float) * 1024).astype(np.int64)
    parts, books = np.split(whole, 4, axis=1), []

    def nearest(part, book):
        far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for part in parts:
        book = part[:256].copy()
        for _ in range(4):
            codes, _ = nearest(part, book)
            for e in np.unique(codes):
                book[e] = part[codes == e].sum(axis=0) // (codes == e).sum()
        books.append(book)
    found = [nearest(p, b) for p, b in zip(parts, books)]
    errors = sum(far for _, far in found)
    by_label = {}
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(
        (i, bytes(int(c[k]) for c, _ in found).hex(), int(errors[k]), by_label[label], digest)
        for k, (i, _, label) in enumerate(kept)
    )


@pytest.mark.parametrize("count, length", [(900, 16), (40, 8), (700, 4)])
def test_codes_match_brute_force(spark, count, length):
    random = np.random.default_rng(count)
    values = random.normal(0, 0.2, (count, length)).astype(np.float32)
    values[count // 2:: 3] = values[0]  # many copies of one vector
    if length == 4:
        values = np.round(values, 1)  # many ties
    rows = [(3 * i % count * 2 if count % 3 else i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(values)]
    odd = [(-5, None, 1), (-4, [], 1), (-3, [None] * length, 1), (-2, [float("nan")] * length, 2), (-1, [float("inf")] * length, None)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(4)
    got = sorted((r.vec_id, r.code.hex(), r.error, r.label_error, r.codebooks_sha256) for r in vector_codes.compress_vectors(table).collect())
    assert got == _brute_force(rows)


def test_large_components_and_empty_tables(spark):
    far = [(1, [1e30] * 4, 0, "", ""), (2, [-1e30] * 4, 0, "", ""), (3, [0.5] * 4, 0, "", ""), (4, [0.5] * 8, 0, "", "")]
    table = spark.createDataFrame(far, SCHEMA)
    assert {(r.vec_id, r.error) for r in vector_codes.compress_vectors(table).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0


def test_search_skips_far_entries():
    spread = np.array([[0, 0], [1, 0], [1000, 0], [1001, 0]])
    codes, far = vector_codes.Codebook(spread).nearest(np.array([[1, 1], [1000, 1], [2000, 0]]))
    assert codes.tolist() == [1, 2, 3] and far.tolist() == [1, 1, 999**2]
