"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

Each term's hash votes on every bit with the term's weight, so documents with much text in common
get fingerprints that differ in few bits. For the search, the bits are cut into blocks. Two
fingerprints within the radius agree on all but `radius` blocks at worst, so one table for each
choice of agreeing blocks, keyed by them, finds every such pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.textbytes import (
    SLICE_BYTES, lower_ascii, mix, separator_table, shingle_hashes, slices, span_hashes, text_buffer, word_spans,
)

WORDS = 2  # 64-bit words in a fingerprint
BITS = 64 * WORDS
HEX_DIGITS = BITS // 4

_SEPARATORS = separator_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: For each byte value, +1 or -1 for each of its bits, highest first.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes for each text; a text without words gets zeros.

    Terms are pairs of neighbouring words, which tell texts of one language apart; a text of one word
    has that word. A term that repeats counts by the logarithm of its count.
    """
    data, offsets = text_buffer(column)
    data, n = lower_ascii(data), len(offsets) - 1
    starts, ends, texts = word_spans(data, offsets, _SEPARATORS)
    terms, of = shingle_hashes(span_hashes(data, starts, ends), texts, 2)
    _, first, counts = np.unique(terms + mix(of.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    terms, base, weights = terms[first], of[first] * 256, 1 + np.log2(counts)
    votes = np.zeros((n, BITS))
    for word in range(WORDS):
        bits = (mix(terms + np.uint64(word)) if word else terms).astype(">u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            sums = np.bincount(base + bits[:, k], weights, n * 256).reshape(n, 256)
            votes[:, (8 * word + k) * 8: (8 * word + k + 1) * 8] = sums @ _SIGNS
    return np.packbits(votes > 1e-9, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of two documents' term weights, from 0 to 1, by the share of differing bits."""
    apart = np.bitwise_count(a ^ b).sum(axis=1) / BITS
    return np.clip(np.cos(np.pi * apart), 0, 1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, as hex, of every document; null and empty texts get zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                marks = [x.tobytes().hex() for x in fingerprints(part.column("text"))]
                yield pa.record_batch([part.column("doc_id"), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def _apart(a: str, b: str) -> Column:
    """Differing bits of two hex columns."""
    pieces = [
        F.bit_count(F.conv(F.substring(a, k, 8), 16, 10).cast("bigint").bitwiseXOR(
            F.conv(F.substring(b, k, 8), 16, 10).cast("bigint")))
        for k in range(1, HEX_DIGITS + 1, 8)
    ]
    return sum(pieces[1:], pieces[0])


def near_fingerprints(stored: DataFrame, queries: DataFrame, radius: int = 12, spare: int = 1) -> DataFrame:
    """query_id, doc_id and distance of every stored fingerprint within `radius` bits of a query's.

    Both tables have doc_id and fingerprint. The bits are cut into radius + spare blocks, of which
    `spare` agree at least. Equal fingerprints are matched once, so copies don't multiply the work.
    """
    blocks = radius + spare
    edges = [round(i * HEX_DIGITS / blocks) for i in range(blocks + 1)]
    if min(b - a for a, b in zip(edges, edges[1:])) < 1:
        raise ValueError("radius too large for this fingerprint")
    parts = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[
        F.concat_ws(":", F.lit(n), *[parts[i] for i in chosen])
        for n, chosen in enumerate(combinations(range(blocks), spare))
    ])
    tables = [t.select("fingerprint").distinct().withColumn("block", F.explode(keys)) for t in (stored, queries)]
    pairs = tables[0].withColumnRenamed("fingerprint", "near").join(tables[1], "block").drop("block")
    pairs = pairs.withColumn("distance", _apart("near", "fingerprint")).where(F.col("distance") <= radius).distinct()
    return (
        pairs.join(queries.select(F.col("doc_id").alias("query_id"), "fingerprint"), "fingerprint")
        .drop("fingerprint").join(stored.select("doc_id", F.col("fingerprint").alias("near")), "near")
        .select("query_id", "doc_id", "distance")
    )


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents by falling doc_id into sorted partitions that also hold the row after their last.

    Adds `part` and `extra`; extra rows are such copies. Rows without a doc_id come last and rows
    with one doc_id by their text's hash. The text is shuffled once.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", "text")
    edges = docs.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    edges = np.unique(np.array(edges or [], np.int64))

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, place.to_numpy(), "left"))

    docs = docs.withColumn("part", part_of("place"))
    firsts = docs.groupBy("part").agg(F.max("place").alias("first")).orderBy("part").collect()
    heads = docs.sparkSession.createDataFrame(
        [(row["part"], row["first"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)],
        "part int, first bigint, before int",
    )
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("extra"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("extra"))
    return (
        docs.join(F.broadcast(heads), "part")  # one row for each part
        .withColumn("to", F.explode(F.when(F.col("place") == F.col("first"), F.array(own, copy)).otherwise(F.array(own))))
        .select("doc_id", "text", "place", "to.part", "to.extra").repartition(parts, "part")
        .sortWithinPartitions("part", "extra", F.desc("place"), F.xxhash64("text")).drop("place")
    )


def compare_edited(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """How far fingerprints of documents move when a third of the text is replaced.

    The last third of each text gives way to as much of the start of the next document by falling
    doc_id (the first follows the last). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited and to the next text.
    A null text is empty. Only doc_id and text are read.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Results of all rows but the last, which only serves as the next of the one before it."""
        edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:])]
        marks, new = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        columns = [
            pa.array(ids[:-1], pa.int64()), pa.array([len(x) for x in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array([x.tobytes().hex() for x in marks[:-1]], pa.string()),
            pa.array([x.tobytes().hex() for x in new], pa.string()),
            pa.array(likeness(marks[:-1], new)), pa.array(likeness(marks[:-1], marks[1:])),
        ]
        return pa.record_batch(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, part, over = [], [], 0, None, False
        for batch in batches:
            for doc_id, text, of, extra in zip(*[c.to_pylist() for c in batch.columns]):
                if of != part:
                    part, over, ids, texts, size = of, False, [], [], 0
                if over:
                    continue  # further copies of the row after the last
                ids.append(doc_id)
                texts.append(text or "")
                size += 4 * len(texts[-1])
                over = extra
                if len(ids) > 1 and (over or size > 2 * SLICE_BYTES):
                    yield compared(ids, texts)
                    ids, texts, size = ids[-1:], texts[-1:], 4 * len(texts[-1])

    return in_order(docs, parts).select("doc_id", "text", "part", "extra").mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
