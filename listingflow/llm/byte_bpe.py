"""Byte-level BPE for whole Arrow batches: encode and decode without a call per word.

A batch's texts are split into words by comparing character classes of neighbouring characters.
Each distinct word is merged once: the symbols of all words lie in one flat array, and every round
merges, in every word at once, the pair with the lowest rank. Ranks come from a binary search over
the sorted pair keys of the vocabulary.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listingflow.llm.textbytes import slices, span_hashes, text_buffer

VOCABULARY_FILE = "byte_bpe_50k.json"
SPACE, LETTER, NUMBER, OTHER = range(4)
NO_MERGE = np.int32(2**31 - 1)
#: Word endings that are words of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: as given, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def character_classes() -> np.ndarray:
    """Space, letter, number or other, for every code point."""
    white = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[list(white)] = SPACE
    return table


@dataclass
class Encoded:
    """Token ids of several texts in one array; text k has ids[offsets[k]:offsets[k + 1]]."""

    ids: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.offsets[:-1], self.offsets[1:]):
            yield self.ids[a:b]


class KnownWords:
    """Ids of words merged earlier in this process, by word hash; starts afresh when it is full."""

    LIMIT = 1_000_000

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.begin = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def ids_of(self, bpe, hashes, data, starts, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin, how many there are, and the array that holds them."""
        if len(self.hashes) > self.LIMIT:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        held = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        held[inside] = self.hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~held)
        if len(new):
            ids, offsets = bpe.merge(data, starts[new], ends[new])
            self.begin = np.insert(self.begin, at[new], offsets[:-1] + len(self.ids))
            self.length = np.insert(self.length, at[new], np.diff(offsets))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return self.begin[at], self.length[at], self.ids


_KNOWN_WORDS: dict[int, KnownWords] = {}


class ByteBpe:
    """A byte-level BPE vocabulary as sorted arrays; small enough to send to every task."""

    def __init__(self, path: str | None = None, special_in_text: bool = True):
        """`special_in_text`: a special token's string in a text becomes its id, not plain text."""
        with open(vocabulary_path(path), encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        pieces = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            pieces[i] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, i in special.items():
            pieces[i] = token.encode()
        self.special = special if special_in_text else {}
        self.byte_ids = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int32)
        self.merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)  # by rank
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_offsets = np.r_[0, np.cumsum([len(p) for p in pieces])].astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given byte spans (words), one after another, and the words' offsets in them."""
        sizes = ends - starts
        symbols = self.byte_ids[data[_ranges(starts, sizes)]]
        words = np.repeat(np.arange(len(starts)), sizes)
        last = np.r_[words[1:] != words[:-1], True] if len(words) else np.zeros(0, bool)
        ranks = np.full(len(symbols), NO_MERGE)
        inner = np.flatnonzero(~last)
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            firsts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            lengths = np.diff(np.r_[firsts, len(words)])
            lowest = np.minimum.reduceat(ranks, firsts)
            open_words = lowest != NO_MERGE
            if not open_words.all():
                open_symbols = np.repeat(open_words, lengths)
                done_words.append(words[~open_symbols])
                done_symbols.append(symbols[~open_symbols])
                words, symbols, ranks = words[open_symbols], symbols[open_symbols], ranks[open_symbols]
                lowest, lengths = lowest[open_words], lengths[open_words]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            touching = np.r_[False, at[1:] == at[:-1] + 1]
            if touching.any():  # a run of one repeated symbol merges two by two from its start
                run_start = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged_ids[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = (np.cumsum(keep) - 1)[at]
            words, symbols, ranks = words[keep], symbols[keep], ranks[keep]
            changed = np.concatenate([new, new[new > 0] - 1])
            has_next = changed < len(words) - 1
            has_next[has_next] = words[changed[has_next]] == words[changed[has_next] + 1]
            ranks[changed[~has_next]] = NO_MERGE
            changed = changed[has_next]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        all_words = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        ids = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int32)
        order = np.argsort(all_words, kind="stable")
        return ids[order], np.r_[0, np.cumsum(np.bincount(all_words, minlength=len(starts)))]

    def _known(self) -> KnownWords:
        return _KNOWN_WORDS.setdefault(hash(self.merged_ids.tobytes()), KnownWords())

    def encode(self, column: pa.Array) -> Encoded:
        """Ids of every text of a string column; a null text has none."""
        data, offsets = text_buffer(column)
        if not len(data):
            return Encoded(np.zeros(0, np.int32), np.zeros(len(offsets), np.int64))
        starts, special_ids = self._words(data, offsets)
        ends = np.r_[starts[1:], len(data)]
        hashes, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        begin, length, ids = self._known().ids_of(self, hashes, data, starts[first], ends[first])
        sizes = length[word]
        if special_ids is not None:
            sizes = np.where(special_ids >= 0, 1, sizes)
        total = np.r_[0, np.cumsum(sizes)]
        out = ids[np.minimum(_ranges(begin[word], sizes), max(len(ids) - 1, 0))]
        if special_ids is not None:
            out[total[:-1][special_ids >= 0]] = special_ids[special_ids >= 0]
        return Encoded(out, total[np.searchsorted(starts, offsets)])

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Byte offsets at which words start; for special tokens in the texts, each word's id or -1."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        n = len(points)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(n + 1, bool)  # the first character of a text or of a part of it
        first[np.searchsorted(byte_at, offsets)] = True
        found = []
        for token, i in self.special.items():
            token_bytes, at = token.encode(), raw.find(token.encode())
            while at >= 0:
                a, b = np.searchsorted(byte_at, (at, at + len(token_bytes)))
                whole = not first[a + 1: b].any()
                if whole:
                    found.append((a, b, i))
                at = raw.find(token_bytes, at + (len(token_bytes) if whole else 1))
        for a, b, _ in found:
            first[[a, b]] = True
        kind = character_classes()[points]
        edge = np.r_[True, kind[1:] != kind[:-1]] | first[:-1]
        space = kind == SPACE
        blank_before = np.r_[False, points[:-1] == 32] & ~first[:-1]
        start = edge & (space | ~blank_before)
        start[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]  # the last space before a word
        self._contractions(points, kind, edge & ~blank_before, first, start)
        for a, b, _ in found:
            start[a + 1: b] = False
        starts = byte_at[start]
        if not found:
            return starts, None
        ids = np.full(len(starts), -1, np.int64)
        for a, _, i in found:
            ids[np.searchsorted(starts, byte_at[a])] = i
        return starts, ids

    @staticmethod
    def _contractions(points, kind, fresh, first, start) -> None:
        """Let 's, 't, 're and the like be words of their own; corrects `start` in place."""
        n = len(points)
        at = np.flatnonzero((points == 39) & fresh)
        at = at[at + 1 < n]
        at = at[(kind[at + 1] == LETTER) & ~first[at + 1]]
        for ending in CONTRACTIONS:
            k = len(ending)
            fits = at[at + k < n]
            for j, letter in enumerate(ending, 1):
                fits = fits[(points[fits + j] == ord(letter)) & ~first[fits + j]]
            start[fits + 1] = False
            after = fits[fits + k + 1 < n] + k + 1
            start[after[kind[after] == LETTER]] = True

    def decode_bytes(self, encoded: Encoded) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts and the texts' offsets in them."""
        begin = self.piece_offsets[encoded.ids]
        sizes = self.piece_offsets[encoded.ids + 1] - begin
        at = np.r_[0, np.cumsum(sizes)]
        return self.piece_bytes[_ranges(begin, sizes)], at[encoded.offsets]

    def decode(self, ids) -> str:
        """The text of one list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = np.asarray(ids, np.int64)
        data, _ = self.decode_bytes(Encoded(ids, np.array([0, len(ids)])))
        return data.tobytes().decode("utf-8", "replace")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, special_in_text: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids and text of every document.

    `ids` holds the token ids as little-endian unsigned 32-bit integers and `text` is their decoded
    form. A null or empty text has no ids and decodes to an empty text. Only doc_id and text are
    read, so further columns, whatever their names, don't matter; repeated rows give repeated results.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary, special_in_text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                encoded = bpe.value.encode(part.column("text"))
                data, at = bpe.value.decode_bytes(encoded)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_tokens": np.diff(encoded.offsets),
                    "ids": [x.astype("<u4").tobytes() for x in encoded],
                    "text": [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])],
                })

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary, text string")
