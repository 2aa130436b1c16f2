"""Link documents whose sets of word n-grams overlap by a given share or more, without missing a link.

Each set is dealt into parts by the hashes of its n-grams, into more parts than two linked sets can differ in
n-grams. So at least one part is the same in both, and only sets with an equal part are paired. A part holds
several n-grams, which unrelated texts seldom share all, however many texts there are. Of the pairs found, the
ones whose sizes or parities rule out the overlap go before any whole set is read. The rest is checked once each.

Only groups are wanted, so a pair within a known group is never made: each set is first compared with two
others for each part, and then only pairs between the groups found so far are left. Those must share one of
their rarest n-grams too, which versions of a text that overlap too little hardly ever do. A set that is still
outside a large group is compared with a few of its sets first, and with all of them only if none is like it.
Documents with equal sets are one node throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.components import connected_components
from listingflow.llm.textbytes import (
    distinct_in_text, lower_ascii, mix, separator_table, shingle_hashes, slices, span_hashes, text_buffer, word_spans,
)
from listingflow.session import saved, small_batches, written

#: Sets are dealt into equally many parts if their sizes lie between two of these.
SIZES = np.array(list(accumulate(range(100), lambda size, _: size * 7 // 5 + 1, initial=1)))
#: Ways to deal a set into parts, tried until enough parts hold several n-grams.
DEALS = mix(np.arange(1, 5, dtype=np.uint64))
#: Words of 64 parity bits for each set: the sizes of 512 parts of the set, modulo 2.
PARITY = [f"parity{k}" for k in range(8)]
SLICE_BYTES = 250_000
HOT_ROWS = 10_000  # sets compared with one set that one task takes at most
NEAREST = 12  # sets after each one, in the order of each rare n-gram, that are tried before all others
FILTER_BITS = 1 << 25  # of the filter that tells which texts are needed

_SEPARATORS = separator_table()


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of all texts, text by text, and the texts' offsets in them.

    A-Z count as a-z and words are separated by ASCII white space. A text of fewer words than `size` is
    one n-gram; a null text or one without words has none.
    """
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, texts = word_spans(data, offsets, _SEPARATORS)
    terms, of = shingle_hashes(span_hashes(data, starts, ends), texts, size)
    chosen = distinct_in_text(terms, of)
    return terms[chosen], np.searchsorted(of[chosen], np.arange(len(offsets)))


def _nodes(terms: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for an empty one."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(terms ^ np.uint64(0x5851F42D4C957F2D)))]
    return np.where(np.diff(at) > 0, mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)), 0).astype(np.int64)


def _parities(terms: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    full = np.flatnonzero(np.diff(at))
    bits, words = np.uint64(1) << (terms & np.uint64(63)), terms >> np.uint64(6) & np.uint64(len(PARITY) - 1)
    out = {name: np.zeros(len(at) - 1, np.uint64) for name in PARITY}
    for k, name in enumerate(PARITY if len(full) else ()):
        out[name][full] = np.bitwise_xor.reduceat(np.where(words == k, bits, np.uint64(0)), at[full])
    return {name: x.view(np.int64) for name, x in out.items()}


Marks = Callable[[np.ndarray, np.ndarray], pa.Array]


def _marked(batches: Iterator[pa.RecordBatch], size: int, marks: Marks | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            terms, at = ngram_sets(part.column("text"), size)
            yield pa.record_batch([
                part.column("doc_id"), part.column("text_key"), pa.array(np.diff(at)), pa.array(_nodes(terms, at)),
                *[pa.array(x) for x in _parities(terms, at).values()],
                marks(terms, at) if marks else pa.nulls(part.num_rows, pa.list_(pa.int64())),
            ], ["doc_id", "text_key", "n", "node", *PARITY, "marks"])


def set_parts(terms: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of each set, and the sets' numbers; sets that overlap by `percent` have one in common.

    Sets of n and m n-grams that overlap enough differ in (100 - percent) / (100 + percent) * (n + m) of them
    at most, and each of these changes one part. So a set with more parts than that keeps one, whatever the
    other set is. Parts of very few n-grams don't count, as unrelated sets share them. A set that has too few
    parts left is dealt anew as well, in the end into single n-grams. The other set has the same parts if it
    is dealt as often, and if it is not, it has parts enough itself.
    """
    n = np.diff(at)
    most = 100 * n // percent  # size of the largest set that overlaps enough
    least = max(1, int((100 + percent) / (2.4 * max(1, 100 - percent)) + 1) // 2)  # half of what a part holds
    hashes, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in count():  # a set is also dealt like the larger sets that it may overlap with
        kind = np.searchsorted(SIZES, n) + step
        reached = (n > 0) & ((step == 0) | (most > SIZES[kind - 1]))
        if not reached.any():
            return np.concatenate(hashes), np.concatenate(sets)
        differ = (100 - percent) * (n + np.minimum(most, SIZES[kind])) // (100 + percent)
        left = np.flatnonzero(reached & (differ > 0))
        for deal in DEALS:
            if not len(left):
                break
            chosen, of = _members(terms, at, left)
            parts = 1 + 2 * (100 - percent) * SIZES[kind[left]] // (100 + percent) * 6 // 5
            ends = np.cumsum(parts)
            dealt = mix(chosen ^ deal)
            place = (ends - parts)[of] + ((dealt >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            full = np.bincount(place, minlength=ends[-1]) >= least
            low, high = (  # sums of 32-bit numbers, which are exact
                np.bincount(place, (x & np.uint64(0xFFFFFFFF)).astype(np.float64), ends[-1])[full].astype(np.uint64) for x in (dealt, chosen)
            )
            owner = np.repeat(np.arange(len(left)), parts)[full]
            hashes.append(mix(low ^ mix(high + deal + kind[left][owner].astype(np.uint64))))
            sets.append(left[owner])
            left = left[np.bincount(owner, minlength=len(left)) <= differ[left]]
        chosen, of = _members(terms, at, left)
        hashes.append(mix(chosen + kind[left][of].astype(np.uint64)))
        sets.append(left[of])


def _members(terms: np.ndarray, at: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the given sets, and for each the place of its set among them."""
    sizes = at[sets + 1] - at[sets]
    of = np.repeat(np.arange(len(sets)), sizes)
    return terms[np.arange(len(of)) + (at[sets] - np.cumsum(sizes) + sizes)[of]], of


def _parts(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The parts of all sets, as rows of part and node."""
    done = np.zeros(0, np.int64)  # sets that this task has sent already
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            terms, at = ngram_sets(part.column("text"), size)
            nodes = _nodes(terms, at)
            parts, sets = set_parts(terms, at, percent)
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            first &= ~np.isin(nodes, done)
            done = np.r_[done, nodes[first]]
            yield pa.record_batch({"part": parts.view(np.int64)[first[sets]], "node": nodes[sets[first[sets]]]})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row whose part stands in several sets, once, from rows sorted by part and node."""
    part, node, held = np.zeros(0, np.int64), np.zeros(0, np.int64), False  # the last row, and whether its part is shared

    for batch in batches:
        part, node = np.r_[part, batch.column("part").to_numpy()], np.r_[node, batch.column("node").to_numpy()]
        if len(part):
            same = part[1:] == part[:-1]
            once = np.r_[True, ~(same & (node[1:] == node[:-1]))]
            part, node = part[once], node[once]
            same = part[1:] == part[:-1]
            shared = np.r_[held, same] | np.r_[same, False]
            yield pa.record_batch({"part": part[:-1][shared[:-1]], "node": node[:-1][shared[:-1]]})
            part, node, held = part[-1:], node[-1:], bool(shared[-1])
    if held:
        yield pa.record_batch({"part": part, "node": node})


def _first_pairs(parts: DataFrame) -> DataFrame:
    """Each set with two others for each of its parts: the most typical one and the next more typical one.

    A set is the more typical, the more of its parts stand in other sets. Of many versions of a text it is
    about the least edited, which is like most of the others.
    """
    typical = parts.groupBy("node").count()
    order = Window.partitionBy("part").orderBy(F.desc("count"), "node")
    others = F.array(F.first("node").over(order), F.lag("node").over(order))
    return parts.join(typical, "node").select(F.col("node").alias("a"), others.alias("others")).select("a", F.explode("others").alias("b"))


def _may_overlap(percent: int) -> str:
    """Whether the parts of a and b, sets of n_a and n_b n-grams, differ in no more places than the sets may."""
    apart = " + ".join(f"bit_count({name}_a ^ {name}_b)" for name in PARITY)
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) AND {100 + percent} * ({apart}) <= {100 - percent} * (n_a + n_b)"


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), each once, whose sizes and parities allow for the overlap."""
    pairs = pairs.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    for x in "ab":
        pairs = pairs.join(nodes.selectExpr(f"node AS {x}", f"n AS n_{x}", *[f"{c} AS {c}_{x}" for c in PARITY]), x)
    return pairs.where(_may_overlap(percent)).select("a", "b")


def _ngrams(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each node's text, as rows of node and ngram."""
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            terms, at = ngram_sets(part.column("text"), size)
            yield pa.record_batch({"node": np.repeat(part.column("node").to_numpy(), np.diff(at)), "ngram": terms.view(np.int64)})


def _rare_ngrams(asked: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The rarest n-grams of the asked nodes (node, root, n): those that may be the first in common with another set.

    Two sets that have no n-gram in common among the rarest ones of either can only share the rest. `reach` is
    the size of the largest set that may overlap by `percent` all the same. Repeated rows of a text change no rank.
    """
    ngrams = _with_texts(asked.select("node"), texts, nodes).mapInArrow(lambda batches: _ngrams(batches, size), "node bigint, ngram bigint")
    counted = ngrams.withColumn("holders", F.count("*").over(Window.partitionBy("ngram")))
    ranked = counted.withColumn("rank", F.dense_rank().over(Window.partitionBy("node").orderBy("holders", "ngram")))
    reach = f"({100 + percent} * (n - rank + 1) - {percent} * n) div {percent} AS reach"
    return ranked.where("holders > 1").join(asked, "node").selectExpr("ngram", "root", "node", "n", reach).where(f"100 * reach >= {percent} * n")


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows with the root of each node's group; a node without links is its own."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _rare_between_groups(
    parts: DataFrame, texts: DataFrame, nodes: DataFrame, roots: DataFrame, size: int, percent: int
) -> DataFrame:
    """The rarest n-grams of all nodes that share a part with another group.

    Versions of one text share many parts even if they overlap too little, and the more versions there are, the
    more pairs they would make. But each has n-grams of its own then, which are its rarest.
    """
    rows = _rooted(parts, roots)
    mixed = rows.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("part")
    asked = rows.join(mixed, "part", "left_semi").select("node", "root").distinct().join(nodes.select("node", "n"), "node")
    return _rare_ngrams(asked.transform(lambda x: written(x, "mixed")), texts, nodes, size, percent)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node with those of the next ones that are in other groups and may overlap, from rows sorted by n-gram."""
    columns = ("ngram", "root", "node", "n", "reach")
    last = [np.zeros(0, np.int64) for _ in columns]
    for batch in batches:
        rows = [np.r_[x, batch.column(c).to_numpy()] for x, c in zip(last, columns)]
        last = [x[-NEAREST:] for x in rows]
        ngram, root, node, n, reach = rows
        for k in range(1, NEAREST + 1):
            fits = (reach[k:] >= n[:-k]) & (reach[:-k] >= n[k:])
            met = np.flatnonzero((ngram[k:] == ngram[:-k]) & (root[k:] != root[:-k]) & fits)
            yield pa.record_batch({"a": node[met], "b": node[met + k]})


def _few_between_groups(rare: DataFrame) -> DataFrame:
    """A few pairs (a, b) of nodes in different groups for each rare n-gram of a node.

    A set that belongs to a large group is like many of its sets, but maybe not like the most typical ones. Each
    n-gram has its nodes in another order, so a node meets ever different ones. Nodes that could only be like
    smaller ones are left to the other pairs. Sorting splits a very frequent
    n-gram over tasks as well.
    """
    order = ["ngram", "place", "node"]
    rows = rare.where("reach >= n").selectExpr("ngram", "xxhash64(ngram, node) AS place", "root", "node", "n", "reach")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_nearest, "a bigint, b bigint")


def _pairs_between_groups(rare: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different groups that may overlap by `percent`; none that do are missing.

    Only nodes that share one of their rarest n-grams are paired. Groups are paired before their sets are, so
    the sets of one group never meet.
    """
    groups = rare.groupBy("ngram", "root").agg(F.min("n").alias("n"), F.max("reach").alias("reach"))
    fits = "reach_a >= n_b AND reach_b >= n_a"

    def named(rows: DataFrame, x: str) -> DataFrame:
        return rows.select("ngram", *[F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "ngram"])

    pairs = named(groups, "a").join(named(groups, "b"), "ngram").where(f"root_a < root_b AND {fits}")
    for x in "ab":  # each group gives way to its sets
        pairs = pairs.drop(f"n_{x}", f"reach_{x}").join(named(rare, x), ["ngram", f"root_{x}"]).where(fits)
    return _possible(pairs.selectExpr("node_a AS a", "node_b AS b"), nodes, percent)


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets overlap enough; each set a stands before those that it is compared with."""
    x = np.zeros(0, np.uint64)
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            terms, at = ngram_sets(part.column("text"), size)
            hits = []
            for k, other in enumerate(part.column("other").to_pylist()):
                y = terms[at[k]: at[k + 1]]
                if not other:
                    x = y.copy()
                    continue
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    hits.append(k)
            yield pa.record_batch([part.column("a"), pa.array(_nodes(terms, at))], ["a", "b"]).take(pa.array(hits, pa.int64()))


def _needed(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose text_key is among the keys, and a few more.

    A filter of fixed size tells them apart where they are read, so that the others are never moved.
    """
    def place(key: str) -> str:
        return f"pmod({key}, {FILTER_BITS}) + 1"

    bits = keys.selectExpr(f"{place('text_key')} AS place").groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")
    )
    found = texts.withColumn("place", F.expr(place("text_key"))).join(F.broadcast(bits), F.expr("bitmap_bucket_number(place) = bucket"))
    byte = "cast(conv(hex(substring(bits, cast(bitmap_bit_position(place) div 8 AS int) + 1, 1)), 16, 10) AS int)"
    return found.where(f"getbit({byte}, cast(bitmap_bit_position(place) % 8 AS int)) = 1").select(*texts.columns)


def _with_texts(rows: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows, each with the text of its node. Only these texts are moved, of one document for each set."""
    asked = rows.join(nodes.select("node", "first"), "node").select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"), *rows.columns
    ).transform(lambda x: written(x, "asked"))
    texts = _needed(texts, asked.select(F.col("first_key").alias("text_key")))
    same = texts["doc_id"].eqNullSafe(asked["first_id"]) & (texts["text_key"] == asked["first_key"])
    return texts.join(asked, same).select(*rows.columns, "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough.

    The texts are moved straight to where they are compared. A set that is compared with very many others is
    sent to several tasks.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / HOT_ROWS).cast("int").alias("shares"))
    others = pairs.join(shares, "a").selectExpr("b AS node", "a", "cast(pmod(xxhash64(b), shares) AS int) AS share", "true AS other")
    firsts = shares.selectExpr("a AS node", "a", "explode(sequence(0, shares - 1)) AS share", "false AS other")
    sent = _with_texts(others.union(firsts), texts, nodes).select("a", "share", "other", "text").repartition("a", "share")
    compared = sent.sortWithinPartitions("a", "share", "other").mapInArrow(lambda batches: _compared(batches, size, percent), "a bigint, b bigint")
    return compared.distinct()  # wholly repeated rows give a pair more than once


def similar_sets(docs: DataFrame, size: int, percent: int, marks: Marks | None = None, more_pairs=None) -> DataFrame:
    """doc_id, text_key (xxhash64 of the text), n_shingles, root and component_id of every document.

    Two documents are linked if they share at least `percent` of all word n-grams (of `size` words) that
    either has. component_id is the smallest doc_id that links reach, itself included. A null text or one
    without words is linked with nothing and has its own doc_id. Rows that share a doc_id are linked by
    their own texts. root names the group, null for a document without words; a group without any doc_id
    has a root but no component_id.

    `more_pairs(nodes)` gives further pairs (a, b) to compare at first. They only save work: all links
    between the groups that they lead to are looked for afterwards. `marks` computes a column for it from
    the sets of many texts (n-grams and offsets), a list for each text.
    """
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"))
        schema = "doc_id bigint, text_key bigint, n bigint, node bigint, " + ", ".join(f"{c} bigint" for c in PARITY)
        rows = texts.mapInArrow(lambda batches: _marked(batches, size, marks), f"{schema}, marks array<bigint>").transform(lambda x: written(x, "marked"))
        nodes = rows.where("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("first"),
            *[F.min(c).alias(c) for c in ("n", *PARITY, "marks")],
        ).transform(lambda x: written(x, "nodes"))
        parts = (
            texts.select("text").mapInArrow(lambda batches: _parts(batches, size, percent), "part bigint, node bigint")
            .repartition("part").sortWithinPartitions("part", "node").mapInArrow(_shared, "part bigint, node bigint")
            .transform(lambda x: written(x, "parts"))
        )
        first = _first_pairs(parts)
        if more_pairs:
            first = first.union(more_pairs(nodes))
        tried = _possible(first, nodes, percent).transform(saved)
        links = _confirmed(tried, texts, nodes, size, percent).transform(saved)
        roots = connected_components(links).transform(saved)
        rare = _rare_between_groups(parts, texts, nodes, roots, size, percent).transform(lambda x: written(x, "rare"))
        few = _possible(_few_between_groups(rare), nodes, percent).join(tried, ["a", "b"], "left_anti").transform(saved)
        if not few.isEmpty():
            tried, links = tried.union(few), links.union(_confirmed(few, texts, nodes, size, percent)).transform(saved)
            roots = connected_components(links).transform(saved)
            rare = _rooted(rare.drop("root"), roots)
        rest = _pairs_between_groups(rare, nodes, percent).join(tried, ["a", "b"], "left_anti").transform(saved)
        if not rest.isEmpty():
            roots = connected_components(links.union(_confirmed(rest, texts, nodes, size, percent))).transform(saved)

        rooted = nodes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
        groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        of_node = rooted.join(groups, "root").select("node", "root", "component_id").transform(lambda x: written(x, "groups"))
        component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        return rows.join(of_node, "node", "left").select("doc_id", "text_key", F.col("n").alias("n_shingles"), "root", component.alias("component_id"))
