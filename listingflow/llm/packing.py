"""Pack tokenised documents into training sequences of fixed length.

Documents are cut only where they are longer than a sequence. The pieces are then placed largest
first, each into the open sequence with the least room that still holds it. A segment tree over the
remaining room finds that sequence. Groups of pieces are packed side by side; a group is large
enough for its last, partly filled sequence not to matter.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.byte_bpe import ByteBpe
from listingflow.llm.textbytes import slices
from listingflow.session import saved

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class RoomTree:
    """A segment tree over amounts of room; each leaf counts the open sequences with that much left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += change
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least `need` that an open sequence has."""
        at = need + self.size
        if self.counts[at]:
            return need
        while at > 1 and (at & 1 or not self.counts[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.size:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        return at - self.size


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; pieces are taken by falling length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, open_with, made = RoomTree(capacity), defaultdict(list), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = tree.tightest(need)
        if room is None:
            chosen, room, made = made, capacity, made + 1
        else:
            chosen = open_with[room].pop()
            tree.add(room, -1)
        sequence[i], offset[i] = chosen, capacity - room
        if room > need:
            open_with[room - need].append(chosen)
            tree.add(room - need, 1)
    return sequence, offset


def document_pieces(docs: DataFrame, vocabulary: str | None, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens, each document closed by `end_id`; only its first piece may be short."""
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                encoded = bpe.value.encode(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `start` is the piece's place in its document's ids, `offset` its place in the sequence, without
    gaps from 0. A null or empty text is packed as its end token alone. Repeated rows are packed as
    often as they occur; an empty table gives no rows. Only doc_id and text are read.
    """
    pieces = document_pieces(docs, vocabulary, end_id, capacity).transform(saved)
    groups = max(1, round(pieces.count() / group_pieces))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns="part").assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    return grouped.groupBy("part").applyInPandas(pack, PIECES_SCHEMA + ", sequence_id bigint, offset bigint")
