"""Compress vectors to a few bytes: one code for each part, from codebooks fitted to all vectors.

Codebooks are fitted in whole numbers, so a result doesn't depend on how Spark splits the table. The
nearest entry is found by Orchard's search: every entry has a list of all entries by their distance from
it. The search walks the list of the nearest entry so far, goes over to the list of a nearer one as soon
as it meets it, and ends where the list is more than twice as far away as the vector is. What lies
behind that can't be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.session import written

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
LARGEST = 1 << 24  # components beyond this, in units of 1 / SCALE, count as this much: distances fit 64 bits
WIDTH = 16  # entries of a list that are looked at in one step
SLICE_ROWS = 4_000
SALTS = 64


class Codebook:
    """Entries (whole numbers) of one part, with their lists of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.stack([((entries - x) ** 2).sum(axis=1) for x in entries])
        np.fill_diagonal(apart, -1)  # each list starts with its own entry, also where others are equal
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1).clip(0)
        # Sums below 2^53 are exact as floating-point numbers, which numpy multiplies much faster.
        self.exact = len(entries[0]) * (2 * int(np.abs(entries).max(initial=0)) + 1) ** 2 < 2**50

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, the first of equally near ones, and its squared distance."""
        fast = self.exact and len(vectors[0]) * (2 * int(np.abs(vectors).max(initial=0)) + 1) ** 2 < 2**50 if len(vectors) else True
        kind = np.float64 if fast else np.int64
        book, x = self.entries.astype(kind), vectors.astype(kind)
        lengths = (book**2).sum(axis=1)
        here = np.zeros(len(x), np.int64)
        best = lengths[0] - 2 * (x @ book[0])  # squared distances, less the vector's own squared length
        own = (x**2).sum(axis=1)
        at = np.zeros(len(x), np.int64)
        seen = np.zeros((len(x), len(book)), bool)
        seen[:, 0] = True
        rows = np.arange(len(x))
        while len(rows):
            places = at[rows, None] + np.arange(WIDTH)
            inside = places < len(book)
            places = np.minimum(places, len(book) - 1)
            met = self.near[here[rows, None], places]
            inside &= self.apart[here[rows, None], places] <= 4 * (best + own)[rows, None]
            look = inside & ~seen[rows[:, None], met]
            some = look.any(axis=1)
            who, what = rows[some], met[some]
            far = np.where(look[some], lengths[what] - 2 * np.einsum("rwd,rd->rw", book[what], x[who]), np.iinfo(np.int64).max // 2)
            seen[who[:, None], what] |= look[some]
            least = far.min(axis=1, initial=np.iinfo(np.int64).max // 2)
            first = np.where(far == least[:, None], what, len(book)).min(axis=1, initial=len(book))
            better = (least < best[who]) | (least == best[who]) & (first < here[who])
            at[rows] += WIDTH
            moved = who[better]
            here[moved], best[moved], at[moved] = first[better], least[better], 0
            goes_on = inside[:, -1] & (at[rows] < len(book))
            goes_on[np.flatnonzero(some)[better]] = True
            rows = rows[goes_on]
        return here, (best + own).astype(np.int64)


def _whole(column: pa.Array, length: int) -> np.ndarray:
    """The vectors in units of 1 / SCALE, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.floor(values * SCALE).clip(-LARGEST, LARGEST).astype(np.int64)


def _edges(length: int) -> list[int]:
    return [k * length // PARTS for k in range(PARTS + 1)]


def _coded(column: pa.Array, books: list[Codebook]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its number, the vectors' parts, their codes and squared distances."""
    edges = _edges(sum(b.entries.shape[1] for b in books))
    vectors = _whole(column, edges[-1])
    for part, (book, a, b) in enumerate(zip(books, edges, edges[1:])):
        yield part, vectors[:, a:b], *book.nearest(vectors[:, a:b])


def _sums(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors' parts at each entry, added up over the task."""
    counts = [np.zeros(len(b.entries), np.int64) for b in books]
    sums = [np.zeros(b.entries.shape, np.int64) for b in books]
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            for part, vectors, codes, _ in _coded(batch.column("embedding").slice(start, SLICE_ROWS), books):
                order = np.argsort(codes, kind="stable")
                used, first = np.unique(codes[order], return_index=True)
                counts[part] += np.bincount(codes, minlength=len(counts[part]))
                sums[part][used] += np.add.reduceat(vectors[order], first)
    yield from _sum_rows({(p, e): (n[e], s[e]) for p, (n, s) in enumerate(zip(counts, sums)) for e in np.flatnonzero(n)})


def _sum_rows(found: dict) -> Iterator[pa.RecordBatch]:
    if found:
        parts, entries = zip(*found)
        yield pa.record_batch({
            "part": pa.array(parts, pa.int32()), "entry": pa.array(entries, pa.int32()),
            "n": pa.array([int(n) for n, _ in found.values()], pa.int64()),
            "sums": pa.array([s for _, s in found.values()], pa.list_(pa.int64())),
        })


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict = {}
    for batch in batches:
        for part, entry, n, sums in zip(*[batch.column(c).to_pylist() for c in ("part", "entry", "n")], batch.column("sums")):
            before = total.get((part, entry), (0, 0))
            total[part, entry] = (before[0] + n, before[1] + sums.values.to_numpy())
    yield from _sum_rows(total)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding is neither null nor empty and holds finite numbers only."""
    return vectors.where(
        "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )


def fit_codebooks(vectors: DataFrame) -> list[Codebook]:
    """Codebooks of all parts, fitted to all usable vectors; none if there are none.

    They start as the parts of the vectors with the smallest vec_ids. In each round every vector's part
    goes to its nearest entry, and the entry becomes the mean of its parts, rounded down. An entry
    without any stays. A task sends one row for each entry that it used, however many vectors it read.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).toArrow()
    if not first.num_rows:
        return []
    length = len(first.column("embedding")[0])
    start = first.filter(pc.equal(pc.list_value_length(first.column("embedding")), length))
    values = _whole(start.column("embedding").combine_chunks(), length)
    edges = _edges(length)
    books = [Codebook(values[:, a:b]) for a, b in zip(edges, edges[1:])]
    schema = "part int, entry int, n bigint, sums array<bigint>"
    same = vectors.where(F.size("embedding") == length).select("embedding")
    for _ in range(ROUNDS):
        entries = [b.entries.copy() for b in books]
        sums = same.mapInArrow(lambda batches, books=books: _sums(batches, books), schema)
        for row in sums.repartition(PARTS, "part").mapInArrow(_added, schema).collect():  # one row for each entry
            entries[row.part][row.entry] = np.array(row.sums) // row.n
        books = [Codebook(e) for e in entries]
    return books


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.reshape(-1).tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """vec_id, label, code (a byte for each part) and error (squared distance, summed over parts)."""
    kind = vectors.schema["label"].dataType
    schema = f"vec_id bigint, label {kind.simpleString()}, code binary, error bigint"
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    length = sum(b.entries.shape[1] for b in books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                found = [(codes, far) for _, _, codes, far in _coded(rows.column("embedding"), books)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch({
                    "vec_id": rows.column("vec_id"), "label": rows.column("label"),
                    "code": pa.array([x.tobytes() for x in codes], pa.binary()), "error": sum(far for _, far in found),
                })

    same = vectors.where(F.size("embedding") == length)
    return same.select(F.col("vec_id").cast("bigint"), "label", "embedding").mapInArrow(coded, schema)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    `vectors` has vec_id, embedding and label; other columns are ignored. Vectors that are null or empty
    or hold null or non-finite components are left out, and so are those of another length than the
    vector with the smallest vec_id. Repeated rows count each time. label_error is the error of all
    vectors with the same label, nulls together. A table of fewer than 256 vectors has fewer entries.
    """
    usable = usable_vectors(vectors)
    books = fit_codebooks(usable)
    coded = encode_vectors(usable, books).transform(lambda rows: written(rows, "codes"))
    # A label may hold many of the rows, so they are dealt over several join keys.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).select("*", salts.alias("part"))
    rows = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    joined = rows.join(by_label, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
