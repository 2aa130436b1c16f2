"""Find exact copies with an index of text digests.

Digests are dealt over tasks by their value. Each task keeps a cuckoo filter whose slots point at the
stored digests: a short fingerprint rules out most new texts at once, and a hit is checked against the
whole digest in its slot. Digests can be added and removed; a full filter doubles and is filled again
from the stored digests. The index is a table (digest, keep_id, copies, ties) that a later run updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.textbytes import mix
from listingflow.session import saved

SLOTS = 4
MAX_LOAD = 0.9
MAX_ROUNDS = 100
INDEX_SCHEMA = "digest binary, keep_id bigint, copies bigint, ties bigint"
STORED, REMOVED, ADDED = range(3)


class CuckooIndex:
    """Digests (rows of four 64-bit words) with a cuckoo filter in front; each has a fixed row number."""

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, SLOTS), np.uint16)  # 0: empty
        self.rows = np.zeros((buckets, SLOTS), np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (digests[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (digests[:, 1] & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and slot of each stored digest, -1 where it isn't stored."""
        bucket, slot = np.full(len(digests), -1), np.full(len(digests), -1)
        marks, *both = self._places(digests)
        for buckets in both:
            for k in range(SLOTS):
                hit = np.flatnonzero(self.marks[buckets, k] == marks)
                hit = hit[(self.digests[self.rows[buckets[hit], k]] == digests[hit]).all(axis=1)]
                bucket[hit], slot[hit] = buckets[hit], k
        return bucket, slot

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Row number of each digest, -1 where it isn't stored."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        bucket, slot = self._slots(digests)
        return np.where(bucket >= 0, self.rows[bucket, slot], -1)

    def add(self, digests: np.ndarray) -> np.ndarray:
        """Store distinct digests that aren't stored yet; returns their row numbers."""
        rows = np.arange(len(self.digests), len(self.digests) + len(digests))
        self.digests = np.concatenate([self.digests, digests])
        self.live = np.concatenate([self.live, np.ones(len(digests), bool)])
        if self.live.sum() > MAX_LOAD * self.marks.size or not self._place(rows):
            self._resize()
        return rows

    def remove(self, digests: np.ndarray) -> None:
        """Forget distinct digests; those that aren't stored are left out."""
        if len(self.digests):
            bucket, slot = self._slots(digests)
            bucket, slot = bucket[bucket >= 0], slot[bucket >= 0]
            self.live[self.rows[bucket, slot]] = False
            self.marks[bucket, slot] = 0

    def _resize(self) -> None:
        buckets = len(self.marks)
        while True:
            buckets *= 2
            self._clear(buckets)
            live = np.flatnonzero(self.live)
            if len(live) <= MAX_LOAD * self.marks.size and self._place(live):
                return

    def _place(self, rows: np.ndarray) -> bool:
        """Put rows into free slots; where both buckets are full, the new row drives an old one out."""
        marks, bucket, other = self._places(self.digests[rows])
        for turn in range(MAX_ROUNDS):
            if not len(rows):
                return True
            full = self.marks[bucket].all(axis=1)
            bucket = np.where(full & ~self.marks[other].all(axis=1), other, bucket)
            _, chosen = np.unique(bucket, return_index=True)  # one row a bucket in each round
            at, free = bucket[chosen], self.marks[bucket[chosen]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out_marks, out_rows = self.marks[at, slot], self.rows[at, slot]
            self.marks[at, slot], self.rows[at, slot] = marks[chosen], rows[chosen]
            out = out_marks > 0
            wait = np.ones(len(rows), bool)
            wait[chosen] = False
            rows = np.concatenate([rows[wait], out_rows[out]])
            marks = np.concatenate([marks[wait], out_marks[out]])
            away = self._other(at[out], out_marks[out])
            bucket = np.concatenate([bucket[wait], away])
            other = self._other(bucket, marks)
        return False


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and digest (SHA-256 of the UTF-8 text; a null text counts as empty)."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a digest and batch, so that a text with many copies sends few rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        best = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("digest", "count")])
        joined = pa.table(batch).join(best, "digest")
        ties = joined.filter(pa.compute.equal(joined["doc_id"], joined["doc_id_max"])).group_by("digest").aggregate([("digest", "count")])
        out = best.join(ties.rename_columns(["digest", "ties"]), "digest").select(["digest", "doc_id_max", "digest_count", "ties"])
        # Rows without a doc_id are tied where no row of their text has one.
        out = out.set_column(3, "ties", pa.compute.coalesce(out["ties"], out["digest_count"]))
        yield from out.rename_columns(["digest", "keep_id", "copies", "ties"]).to_batches()


def _updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index rows of one task after all its changes."""
    index = CuckooIndex()
    keep = copies = ties = np.zeros(0, np.int64)
    for batch in batches:
        change = batch.column("change").to_numpy()
        for kind in np.unique(change):
            part = batch.filter(pa.array(change == kind))
            digests = _words(part.column("digest"))
            if kind == REMOVED:
                index.remove(np.unique(digests, axis=0))
                continue
            found = index.find(digests)
            new, at = np.unique(digests[found < 0], axis=0, return_inverse=True)
            if len(new):
                found[found < 0] = index.add(new)[at.reshape(-1)]
                grow = np.zeros(len(new), np.int64)
                keep, copies, ties = np.append(keep, grow + np.iinfo(np.int64).min), np.append(copies, grow), np.append(ties, grow)
            ids = part.column("keep_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            before = keep[found]
            np.maximum.at(keep, found, ids)
            ties[found[keep[found] > before]] = 0
            np.add.at(copies, found, part.column("copies").to_numpy())
            last = ids == keep[found]
            np.add.at(ties, found[last], part.column("ties").to_numpy()[last])
    live = np.flatnonzero(index.live)
    for rows in np.array_split(live, len(live) // 100_000 + 1):
        none = keep[rows] == np.iinfo(np.int64).min
        yield pa.record_batch({
            "digest": pa.array([x.tobytes() for x in index.digests[rows]], pa.binary()),
            "keep_id": pa.array(keep[rows], mask=none), "copies": copies[rows], "ties": ties[rows],
        })


def update_index(added: DataFrame, index: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after removing the texts of `removed` and then adding those of `added`.

    `added` and `removed` have doc_id and text, the index is an earlier result. keep_id is the largest
    doc_id of a text, null if none has one; ties counts the rows that share it.
    """
    changes = text_digests(added).mapInArrow(_combined, INDEX_SCHEMA).withColumn("change", F.lit(ADDED))
    if index is not None:
        changes = changes.unionByName(index.withColumn("change", F.lit(STORED)))
    if removed is not None:
        gone = text_digests(removed).selectExpr("digest", "doc_id AS keep_id", "0L AS copies", "0L AS ties")
        changes = changes.unionByName(gone.withColumn("change", F.lit(REMOVED)))
    return changes.repartition("digest").sortWithinPartitions("change").mapInArrow(_updated, INDEX_SCHEMA)


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id, digest, keep_id, group_size, kept and ties of every document.

    Of equal texts, the row with the largest doc_id stays. Null and empty texts equal one another. If
    rows of one text share the largest doc_id, all of them are marked as kept and `ties` counts them.
    """
    index = update_index(docs).withColumnRenamed("copies", "group_size")
    return text_digests(docs).join(index, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies; every column stays. Of wholly tied rows, any one stays."""
    index = update_index(docs).transform(saved)
    name = "digest"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))

    def kept(chosen: DataFrame) -> DataFrame:
        same = (rows[name] == chosen["digest"]) & rows["doc_id"].eqNullSafe(chosen["keep_id"])
        return rows.join(chosen, same, "left_semi")

    single = kept(index.where("ties = 1"))
    tied = index.where("ties > 1")
    if not tied.isEmpty():
        single = single.unionByName(kept(tied).dropDuplicates(["doc_id", name]))
    return single.drop(name)
