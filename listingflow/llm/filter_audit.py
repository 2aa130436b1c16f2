"""Show how quality filters interact: what each one removes in every order they could be applied in.

A document needs to be judged once only: the set of filters that it fails says in which orders each
filter removes it. Spark counts documents by part and failed set. The sets of filters already applied
form a lattice with one edge for each filter that can come next. An edge's removals hold for all orders
that pass through it, so both the steps of single orders and the Shapley value are read from the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.values import spread_nulls
from listingflow.llm.textbytes import distinct_in_text, separator_table, slices, span_hashes, text_buffer, word_spans

_SEPARATORS = separator_table()
_CAPITAL = separator_table(range(ord("A"), ord("Z") + 1))
_SYMBOL = separator_table(b"#$%&*|")
PARTS_AT_ONCE = 100
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def paths_through(filters: int) -> np.ndarray:
    """How many orders pass through each edge: entry [s, f] adds filter f to the applied set s (a bit mask).

    Orders that reach a set are counted forward from the empty one, orders that leave it backward from
    the full one. Where f is in s already, there is no edge and the count is 0.
    """
    sets = 1 << filters
    reach, leave = [1] + [0] * (sets - 1), [0] * (sets - 1) + [1]
    for s in range(1, sets):
        reach[s] = sum(reach[s ^ 1 << f] for f in range(filters) if s >> f & 1)
    for s in reversed(range(sets - 1)):
        leave[s] = sum(leave[s | 1 << f] for f in range(filters) if not s >> f & 1)
    return np.array([[0 if s >> f & 1 else reach[s] * leave[s | 1 << f] for f in range(filters)] for s in range(sets)])


def failed_text_filters(column: pa.Array) -> np.ndarray:
    """A bit mask for each text: under 50 words (1), under 65 % distinct words (2), over 5 % capitals (4), symbols (8).

    Capitals are A-Z, symbols any of #$%&*|; words are separated by ASCII white space. A null text is empty.
    """
    data, offsets = text_buffer(column)
    starts, ends, texts = word_spans(data, offsets, _SEPARATORS)
    words = np.bincount(texts, minlength=len(column))
    distinct = np.bincount(texts[distinct_in_text(span_hashes(data, starts, ends), texts)], minlength=len(column))

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(found)][offsets])

    few, repetitive = words < 50, 100 * distinct < 65 * words
    shouting = 100 * count(_CAPITAL[data]) > 5 * count(data & 0xC0 != 0x80)  # of code points, not bytes
    return few + 2 * repetitive + 4 * shouting + 8 * (count(_SYMBOL[data]) > 0)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            failed = pa.array(failed_text_filters(rows.column("text")), pa.int32())
            yield pa.record_batch([*(rows.column(c) for c in ("doc_id", "part", "digest")), failed], ["doc_id", "part", "digest", "failed"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source, '' for null) and failed, a bit mask of the filters A to E that the text fails.

    A to D are those of `failed_text_filters`. E fails where a smaller doc_id has the same text; a row
    without a doc_id never fails it and makes no other row fail. Null texts equal empty ones.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    judged = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("part"), digest.alias("digest"), "text").mapInArrow(
        _judged, "doc_id bigint, part string, digest string, failed int"
    )
    firsts = docs.select("doc_id", digest.alias("of")).groupBy("of").agg(F.min("doc_id").alias("first"))
    # Joined by text and id, as many rows may share a text.
    found = judged.join(firsts, (F.col("digest") == F.col("of")) & (F.col("doc_id") == F.col("first")), "left")
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return found.select("doc_id", "part", (F.col("failed") + F.when(repeated, 16).otherwise(0)).alias("failed"))


def count_failures(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed and the documents that fail exactly these filters: n, and how many of them are good or toxic.

    A document is good or toxic if any label of its doc_id says so.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("string").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    key = spread_nulls(F.col("doc_id").cast("string"), "part", "failed")
    return failures.join(marks, key == F.col("labelled"), "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


def _reports(batches: Iterator[pa.RecordBatch], letters: str) -> Iterator[pa.RecordBatch]:
    sets, orders = 1 << len(letters), list(permutations(range(len(letters))))
    used = np.array(orders).reshape(-1)  # the filter of every step
    before = np.array([sum(1 << f for f in order[:k]) for order in orders for k in range(len(order))])
    after = before | 1 << used
    survives = (np.arange(sets)[:, None] & np.arange(sets) == 0).astype(np.int64)  # failed set, applied set
    paths = paths_through(len(letters))
    names = pa.array(["".join(letters[f] for f in order) for order in orders]).take(pa.array(np.arange(len(used)) // len(letters)))
    steps = np.arange(len(used), dtype=np.int32) % len(letters) + 1
    for batch in batches:
        for start in range(0, batch.num_rows, PARTS_AT_ONCE):
            rows = batch.slice(start, PARTS_AT_ONCE)
            counts = np.zeros((3, rows.num_rows, sets), np.int64)
            of = pc.list_parent_indices(rows.column("counts")).to_numpy()
            found = rows.column("counts").flatten()
            for k, name in enumerate(("n", "good", "toxic")):
                counts[k, of, found.field("failed").to_numpy()] = found.field(name).to_numpy()
            kept = counts @ survives
            removed = kept[:, :, before] - kept[:, :, after]
            edges = kept[0, :, :, None] - kept[0][:, np.arange(sets)[:, None] | 1 << np.arange(len(letters))]
            fails = edges[:, 0]  # alone, a filter removes all that fail it
            columns = [
                kept[0][:, after], removed[0], fails[:, used] - removed[0], counts[0][:, 1 << used],
                removed[1], removed[2], (edges * paths).sum(axis=1)[:, used],
            ]
            parts = rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), len(used))))
            yield pa.record_batch(
                [parts, pa.concat_arrays([names] * rows.num_rows), pa.array(np.tile(steps, rows.num_rows)), *[pa.array(c.reshape(-1)) for c in columns]],
                ["part", "filter_order", "step", *COUNTS],
            )


def audit_filters(counts: DataFrame, letters: str) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts by failed set.

    `letters` names the filters from the lowest bit of `failed` up. kept and removed count the documents
    after and in this step; redundant ones fail its filter but went before, unique_fails fail no other.
    good_lost and toxic_lost are the good and toxic ones among the removed. shapley is what the filter
    removes, summed over all orders. There are n! orders of n filters, so this is for a handful.
    """
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return by_part.mapInArrow(lambda batches: _reports(batches, letters), schema)
