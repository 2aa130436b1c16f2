"""Find near copies with an LSH forest: documents whose sets of five-word shingles overlap by a given share.

Each set gets several signatures, rows of bytes that agree the more often, the more two sets overlap. A
tree of the forest is the sets in the order of one signature. Neighbours with the longest common start are
candidates, so the depth at which sets are compared follows from how crowded their region is. Candidates
are checked on their full sets. The few links that no tree shows are found by joining the groups on equal
parts of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.ngram_join import similar_sets
from listingflow.llm.textbytes import mix
from listingflow.session import written

SHINGLE_WORDS = 5
MIN_PERCENT = 80  # overlap of near copies, unless a caller asks for another
TREES, DEPTH = 8, 8  # signatures of a set, and bytes of each
MIN_DEPTH = 3  # bytes that candidates have in common; unrelated sets seldom do

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(terms: np.ndarray, at: np.ndarray) -> pa.Array:
    """TREES numbers for each set, each made of a byte of DEPTH smallest hashes; empty sets have none."""
    full = np.flatnonzero(np.diff(at))
    keys = np.zeros((len(full), TREES), np.uint64)
    for k, factor in enumerate(_FACTORS if len(full) else ()):
        least = np.minimum.reduceat(terms * factor, at[full])
        keys[:, k // DEPTH] = keys[:, k // DEPTH] << np.uint64(8) | mix(least) >> np.uint64(56)
    ends = np.r_[0, np.cumsum(np.where(np.diff(at) > 0, TREES, 0))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets next to each other in a tree, from rows in the trees' order."""
    last = [np.zeros(0, np.int64) for _ in range(3)]
    for batch in batches:
        tree, key, node = (np.r_[x, batch.column(c).to_numpy()] for x, c in zip(last, ("tree", "mark", "node")))
        last = [tree[-1:], key[-1:], node[-1:]]
        apart = (key[1:] ^ key[:-1]).view(np.uint64)
        common = sum((apart >> np.uint64(64 - 8 * depth) == 0).astype(np.int64) for depth in range(1, DEPTH + 1))
        common[tree[1:] != tree[:-1]] = 0
        longest = np.maximum(np.r_[0, common], np.r_[common, 0])  # of each row with either neighbour
        near = common >= np.maximum(MIN_DEPTH, np.minimum(longest[1:], longest[:-1]))
        yield pa.record_batch({"a": node[:-1][near], "b": node[1:][near]})


def forest_pairs(nodes: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of all trees. Sorting splits a crowded region over tasks as well."""
    rows = nodes.select("node", F.posexplode("marks").alias("tree", "mark"))
    order = ["tree", "mark", "node"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a bigint, b bigint")


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    return similar_sets(docs, SHINGLE_WORDS, percent, signatures, forest_pairs)


def near_copies(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two texts are linked if they share at least `percent` of all shingles that either has.
    component_id is the smallest doc_id that links reach from the document, itself included; kept
    marks the document that has it. Words are separated by ASCII white space and A-Z count as a-z. A
    text of fewer than five words is one shingle; a null text or one without words is linked with
    nothing. Rows with one doc_id but different texts are linked by their own texts.

    Every link counts, so the groups are exact.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _groups(docs, percent).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The documents without near copies, with all their columns.

    Of each group the row with the smallest doc_id stays; rows without a doc_id go first. Rows are told
    apart by doc_id and text, so other texts with the same doc_id stay. Of wholly tied rows, any one
    stays. Documents without words, null texts included, all stay, and an empty table stays empty.
    """
    rows = _groups(docs, percent).where("root IS NOT NULL").groupBy("root", "doc_id", "text_key").count()
    best = rows.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best"), F.sum("count").alias("copies")
    ).where("copies > 1")
    judged = rows.join(best, "root").selectExpr(
        "doc_id AS of_id", "text_key AS of_text", "doc_id <=> best.doc_id AND text_key = best.text_key AS stays", "count"
    ).where("NOT stays OR count > 1").transform(lambda x: written(x, "copies"))
    key = F.xxhash64(docs["text"])

    def matching(found: DataFrame, how: str) -> DataFrame:
        return docs.join(found, docs["doc_id"].eqNullSafe(found["of_id"]) & (key == found["of_text"]), how)

    single, tied = matching(judged, "left_anti"), judged.where("stays")
    return single if tied.isEmpty() else single.unionByName(matching(tied, "left_semi").dropDuplicates(["doc_id", "text"]))
