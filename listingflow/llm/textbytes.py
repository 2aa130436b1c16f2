"""Vectorised reading of text columns: UTF-8 buffers, bounded slices, word and shingle hashes.

Everything here works on one Arrow batch at a time inside a Spark task, so its memory depends on
the slice size and on the longest single text, never on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3  # odd, and 3 modulo 4
_U64 = (1 << 64) - 1


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 offsets of a string column; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text each; no row is cut."""
    _, offsets = text_buffer(batch.column(column))
    start, n = 0, batch.num_rows
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, min(end, n) - start)
        start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    held = _POWERS.get(name)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1 << 16), np.uint64(base & _U64))
        steps[0] = 1
        _POWERS[name] = held = np.multiply.accumulate(steps)
    return held[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers("up", _MULTIPLIER, n), out=total[1:])
    back = _powers("down", pow(_MULTIPLIER, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; `separators` marks the 256 byte values between words.

    Words never run from one text into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edges = inside[1:] != inside[:-1]
    starts = np.flatnonzero(edges[:-1] & inside[1:-1])
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # texts that touch without a separator
    ends = np.flatnonzero(edges[1:] & inside[1:-1]) + 1
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def separator_table(values=WHITE_SPACE) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def shingle_hashes(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of `size` words and their text numbers; a shorter text gives its whole run."""
    if not len(words):
        return words, texts
    factor = np.uint64(_MULTIPLIER)
    out = words.copy()
    length = np.ones(len(words), np.uint64)
    for k in range(1, size):
        same = np.zeros(len(words), bool)
        same[:-k] = texts[k:] == texts[:-k]
        shifted = np.zeros(len(words), np.uint64)
        shifted[:-k] = words[k:]
        out = np.where(same, out * factor + shifted, out)
        length += same
    first = np.r_[True, texts[1:] != texts[:-1]]
    keep = (length == size) | first
    return mix(out + length)[keep], texts[keep]


def distinct_in_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places of each text's distinct hashes, in ascending order; of equal ones, any place."""
    keys = mix(hashes ^ texts.astype(np.uint64) * np.uint64(_MULTIPLIER))
    order = np.argsort(keys)
    keys = keys[order]
    return np.sort(order[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]])
