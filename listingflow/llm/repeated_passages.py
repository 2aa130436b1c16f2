"""Remove passages that stand elsewhere too: every byte covered by a string of LENGTH bytes that repeats.

Sorting the suffixes of a whole corpus moves many times its size. Here each LENGTH-byte window names its
anchor, the GRAM-byte string with the smallest hash inside it, so equal windows have equal anchors at the
same distance. Windows of one text that share an anchor are one row. Rows whose anchor stands nowhere
else are done. Where all places of an anchor have the same surroundings, all its windows repeat. Only
the rest, at the edges of shared passages, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.textbytes import slices, span_hashes, text_buffer

LENGTH, GRAM = 200, 100
RESOLVED_BYTES = 4_000_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of `width` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Windows by anchor: text number, first and last window start (within the text), anchor and surroundings hashes."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "anchor", "around")}
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    ordered = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)  # of equal hashes, the first counts
    place = (_sliding_least(ordered, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + LENGTH <= offsets[text + 1]
    new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside)
    around = span_hashes(data, first, ends + LENGTH) + (place[first] - first).astype(np.uint64)
    begin = offsets[text[first]]
    return {
        "text": text[first], "first": first - begin, "last": ends - begin,
        "anchor": grams[place[first]].astype(np.int64), "around": around.astype(np.int64),
    }


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = anchors(*text_buffer(part.column("text")))
            row = part.column("row").to_numpy()[found.pop("text")]
            yield pa.record_batch({"row": row} | found)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that has to be looked at closely."""
    for batch in batches:
        for part in slices(batch):
            rows = []
            for row, text, found in zip(*[part.column(c).to_pylist() for c in ("row", "text", "found")]):
                raw = text.encode()
                rows += [(row, x["first"], x["anchor"], raw[x["first"]: x["last"] + LENGTH]) for x in found if x["anchor"] is not None]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "first", "anchor", "bytes"])


def _repeated(rows: pa.Table) -> pa.RecordBatch:
    """Runs of window starts whose windows occur at least twice among the given surroundings."""
    texts = rows.column("bytes").to_pylist()
    windows = np.array([len(x) - LENGTH + 1 for x in texts])
    last = np.cumsum(windows)
    passes, hits = int(last[-1] // RESOLVED_BYTES) + 1, []
    for turn in range(passes):  # a share of all window hashes at a time, so that an anchor may have any number of places
        hashes, places = [], []
        for a in range(0, len(texts), 10_000):
            n = windows[a: a + 10_000]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = step + np.repeat(np.cumsum(n + LENGTH - 1) - n - LENGTH + 1, n)
            marks = span_hashes(np.frombuffer(b"".join(texts[a: a + 10_000]), np.uint8), start, start + LENGTH)
            chosen = np.flatnonzero(marks % np.uint64(passes) == turn)
            hashes.append(marks[chosen])
            places.append(chosen + (last[a] - windows[a]))
        _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        hits.append(np.concatenate(places)[counts[which] > 1])
    hit = np.sort(np.concatenate(hits))
    of = np.searchsorted(last, hit, "right")
    step = hit - (last - windows)[of]
    joined = np.r_[False, (np.diff(hit) == 1) & (np.diff(of) == 0)][: len(hit)]
    opens, closes = np.flatnonzero(~joined), np.flatnonzero(np.r_[~joined[1:], True][: len(hit)])
    row, first = rows.column("row").to_numpy(), rows.column("first").to_numpy()
    return pa.record_batch({
        "row": row[of[opens]], "first": first[of[opens]] + step[opens], "last": first[of[closes]] + step[closes],
    })


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of each anchor; rows come sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.nbytes for x in held) > RESOLVED_BYTES:
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield _repeated(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield _repeated(pa.Table.from_batches(held))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated windows cover."""
    for batch in batches:
        for part in slices(batch):
            kept, spans = [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                raw, cut, merged = text.encode(), 0, []
                for run in sorted(runs or (), key=lambda x: x["first"]):
                    a, b = run["first"], run["last"] + LENGTH
                    if merged and a <= merged[-1]["end"]:
                        merged[-1]["end"] = max(b, merged[-1]["end"])
                    else:
                        merged.append({"start": a, "end": b})
                left = []
                for span in merged:
                    left.append(raw[cut: span["start"]])
                    cut = span["end"]
                kept.append(b"".join([*left, raw[cut:]]))
                spans.append(merged)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "kept", "removed"]
            )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the bytes that are left) and removed (start and end of each cut) of every document.

    A byte goes if a string of 200 bytes over it also starts anywhere else, in the same text or
    another; overlaps count, and strings are judged on the input. A null text is empty, shorter texts
    stay whole, and repeated rows are copies of one another. The documents are dealt over tasks once
    and each later step reads them from there. `docs` should read a stored table: its rows are numbered.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).repartition(parts, "row")
    found = dealt.mapInArrow(
        _anchor_rows, "row bigint, first bigint, last bigint, anchor bigint, around bigint"
    )
    same, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    shared = found.withColumns({
        "places": F.count("*").over(same), "alike": F.min("around").over(same) == F.max("around").over(same),
    }).where("places > 1").withColumns({
        "copies": F.count("*").over(equal), "one": F.min(F.struct("row", "first")).over(equal) == F.struct("row", "first"),
    })
    # Equal surroundings repeat as a whole; one of each kind is compared with the other kinds.
    place = F.struct("first", "last", (F.col("copies") > 1).alias("whole"), F.when(~F.col("alike") & F.col("one"), F.col("anchor")).alias("anchor"))
    # One list a document. Both joins below read it, and all columns of the documents, so that Spark moves each once.
    listed = shared.groupBy("row").agg(F.collect_list(place).alias("found"))

    edges = dealt.join(listed, "row").mapInArrow(
        _surroundings, "row bigint, first bigint, anchor bigint, bytes binary"
    ).repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(_resolved, "row bigint, first bigint, last bigint")
    close = edges.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("close"))
    whole = F.transform(F.filter("found", lambda x: x["whole"]), lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last")))
    nothing = F.array().cast("array<struct<first: bigint, last: bigint>>")
    both = F.concat(F.coalesce(whole, nothing), F.coalesce("close", nothing)).alias("runs")
    return dealt.join(listed, "row", "left").join(close, "row", "left").select("doc_id", "text", both).mapInArrow(
        _without, "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
    )
