"""Find and redact secrets: fixed token shapes, and values near credential words that are hard to guess.

How hard a value is to guess is the cost of its cheapest reading as common words, dates, repeats,
keyboard walks and characters tried by brute force. `password: password123` is cheap and stays;
`passphrase is vK9#tq2LxW` is not. Common words are those that the corpus itself uses often, apart from
what stands after credential words, so that a secret in many copies doesn't pass as a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.textbytes import distinct_in_text, lower_ascii, slices, span_hashes, text_buffer, word_spans
from listingflow.session import written

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Words after which a credential may stand; wider than what ASSIGN takes.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|credentials?|bearer)["']?"""
    r"""(?:\x20*(?:[:=]|=>)\x20*|(?P<told>\x20+is\x20+))["']?(?P<value>[^\s"'<>,;]{6,})""",
    re.I | re.A,
)
#: After "is", plain words go on with the sentence.
PLAIN = re.compile(r"[^\W\d_](?:[^\W\d_]|['’-](?=\w))*[.!?:)]*")
LETTERS = re.compile(r"[A-Za-z\x80-\U0010FFFF]+")
CONTEXT_WORDS = (b"pass", b"pwd", b"secret", b"token", b"api", b"credential", b"bearer")
KINDS = ("assign", "access", "hex", "guess")

#: Guesses, as a power of ten, from which a value counts as a real secret.
MIN_COST = 9.0
#: A common word stands in one of so many documents, and in three at least.
DOCUMENTS_A_WORD, MIN_DOCUMENTS = 100_000, 3
PASSWORDS = (
    "password", "passwort", "secret", "admin", "root", "user", "login", "welcome", "letmein", "master", "dragon",
    "monkey", "shadow", "sunshine", "princess", "football", "baseball", "superman", "batman", "trustno", "hello",
    "freedom", "whatever", "starwars", "summer", "winter", "spring", "autumn", "love", "test", "example", "sample",
    "changeme", "default", "guest", "demo", "null", "none", "true", "false", "your", "token", "key", "here", "value",
    "string", "required", "missing", "invalid", "expired", "placeholder", "the", "and", "for", "not", "with",
)
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")

_PASSWORD_COST = {w: math.log10(2 * (i + 1)) for i, w in enumerate(PASSWORDS)}
_WORD_COST = 4.0  # that of ten thousand words
_LONGEST_WORD = 24
_NEIGHBOURS = {row[i: i + 2] for line in KEYBOARD_ROWS for row in (line, line[::-1]) for i in range(len(line) - 1)}


def _character_cost(c: str) -> float:
    return math.log10(4 if c in "-_." else 10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33)


def guess_cost(value: str, words: frozenset[str] = frozenset()) -> float:
    """Power of ten of the guesses that the cheapest segmentation of `value` needs; `words` are common ones."""
    low, n = value.lower(), len(value)
    cost = [0.0] + [math.inf] * n
    repeat = walk = 0  # how far back equal characters, and neighbouring keys, reach from here
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if value[start].isdigit() and (found := DATE.match(value, start)):
            dates.setdefault(found.end(), []).append(start)
    for end in range(1, n + 1):
        at = end - 1
        repeat = repeat + 1 if at and low[at] == low[at - 1] else 0
        walk = walk + 1 if at and low[at - 1: end] in _NEIGHBOURS else 0
        best = cost[at] + _character_cost(value[at]) + (0.3 if value[at].isupper() and at else 0)
        for start in range(max(0, end - _LONGEST_WORD), end - 2):
            word = _PASSWORD_COST.get(low[start:end], _WORD_COST if low[start:end] in words else None)
            if word is not None:
                best = min(best, cost[start] + word + (0 if value[start:end].islower() else 0.5))
        for start in dates.get(end, ()):
            best = min(best, cost[start] + math.log10(365 * 120 if end - start > 4 else 120))
        if repeat >= 2:
            best = min(best, cost[at - repeat] + _character_cost(value[at]) + math.log10(repeat + 1))
        if walk >= 2:
            best = min(best, cost[at - walk] + 1.7 + math.log10(walk + 1))
        cost[end] = best
    return cost[n]


def _is_secret(m: re.Match, words: frozenset[str]) -> bool:
    value = m["value"]
    if m["told"] and PLAIN.fullmatch(value) and value[1:] == value[1:].lower():
        return False
    return guess_cost(value, words) >= MIN_COST


def secret_spans(text: str, words: frozenset[str] = frozenset()) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, in code points, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    found += [(*m.span("value"), 3) for m in CONTEXT.finditer(text) if _is_secret(m, words)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


_HEX_BYTES = np.isin(np.arange(256), [*b"0123456789abcdef"])


def _may_hold_secrets(part: pa.RecordBatch, column: str) -> np.ndarray:
    """Texts that the patterns need to look at: each has a credential word, a key prefix or a long hex run."""
    data, offsets = text_buffer(part.column(column))
    low = data.tobytes().lower()
    hits = np.zeros(len(offsets) - 1, bool)
    at = []
    for word in (*CONTEXT_WORDS, b"akia"):
        i = low.find(word)
        while i >= 0:
            at.append(i)
            i = low.find(word, i + 1)
    hits[np.searchsorted(offsets, np.array(at, np.int64), "right") - 1] = True
    starts, ends, texts = word_spans(data, offsets, ~_HEX_BYTES)
    hits[texts[ends - starts >= 24]] = True
    return hits


_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each lower-case word of three bytes or more, leaving out values after credential words."""
    documents, spelled = Counter(), {}
    for batch in batches:
        for part in slices(batch, limit=250_000):
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(_may_hold_secrets(part, "text")):
                texts[i] = texts[i] and CONTEXT.sub(" ", texts[i])
            data, offsets = text_buffer(pa.array(texts, pa.string()))
            data = lower_ascii(data)
            starts, ends, of = word_spans(data, offsets, ~_LETTERS)
            long = (ends - starts >= 3) & (ends - starts <= _LONGEST_WORD)
            starts, ends, of = starts[long], ends[long], of[long]
            hashes = span_hashes(data, starts, ends)
            once = distinct_in_text(hashes, of)
            found, first, n = np.unique(hashes[once], return_index=True, return_counts=True)
            for word, at, count in zip(found.tolist(), once[first].tolist(), n.tolist()):
                documents[word] += count
                if word not in spelled:
                    spelled[word] = data[starts[at]: ends[at]].tobytes()
    yield pa.record_batch({
        "word": pa.array([spelled[w] for w in documents], pa.binary()), "n": pa.array(documents.values(), pa.int64()),
    })


def _value_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of letters in values after credential words."""
    found = set()
    for batch in batches:
        for part in slices(batch):
            for i in np.flatnonzero(_may_hold_secrets(part, "text")):
                for m in CONTEXT.finditer(part.column("text")[int(i)].as_py() or ""):
                    found.update(lower_ascii(np.frombuffer(w.encode(), np.uint8)).tobytes() for w in LETTERS.findall(m["value"]))
    yield pa.record_batch({"word": pa.array(found, pa.binary())})


def common_words(docs: DataFrame) -> frozenset[str]:
    """Words of values after credential words that ordinary text uses too: in one of 100,000 documents, and in three at least.

    So their number depends on the language, not on the size of the corpus.
    """
    asked = docs.select("text").mapInArrow(_value_words, "word binary").distinct().transform(lambda rows: written(rows, "words"))
    least = max(MIN_DOCUMENTS, docs.count() // DOCUMENTS_A_WORD)
    counts = docs.select("text").mapInArrow(_count_words, "word binary, n bigint").join(asked, "word", "left_semi")
    often = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return frozenset(bytes(r.word).decode(errors="replace") for r in often.select("word").collect())


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end), of every document.

    Offsets are code points and the end is exclusive. Kinds: assign (a value assigned to a credential
    name), access (an access key id), hex (a long hex run), guess (a value near a credential word
    that is hard to guess). A null or empty text has no spans, repeated rows have the same ones, and long
    texts are searched whole. Only doc_id and text are read.
    """
    words = common_words(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch):
                spans = [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(_may_hold_secrets(part, "text")):
                    text = part.column("text")[int(i)].as_py() or ""
                    spans[i] = [{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text, words)]
                yield pa.record_batch([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def redacted(text: str, words: frozenset[str] = frozenset()) -> str:
    """The text with each secret replaced by its kind in angle brackets; overlapping ones as one."""
    out, done = [], 0
    for start, end, kind in secret_spans(text, words):
        if end <= done:
            continue
        out += [text[done:start], f"<{kind}>"] if start >= done else []
        done = end
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets replaced in `text`, and `n_chars`, where there is one, recounted.

    Every row and every other column stays as it is; a null text stays null.
    """
    words = common_words(docs)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hits = np.flatnonzero(_may_hold_secrets(part, "text"))
                texts = part.column("text").to_pylist()
                for i in hits:
                    texts[i] = texts[i] and redacted(texts[i], words)
                new = {"text": pa.array(texts, pa.string())}
                if "n_chars" in part.schema.names:
                    counts = part.column("n_chars").to_pylist()
                    for i in hits:
                        counts[i] = None if texts[i] is None else len(texts[i])
                    new["n_chars"] = pa.array(counts, part.schema.field("n_chars").type)
                yield pa.record_batch([new.get(n, c) for n, c in zip(part.schema.names, part.columns)], part.schema.names)

    return docs.mapInArrow(redact, docs.schema)


SPAN_TEXT = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def secret_report(found: DataFrame) -> DataFrame:
    """Counts of the fixed shapes, a digest of their spans, and all spans as text."""
    base = "filter(spans, x -> x.kind <> 'guess')"
    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, x -> x.kind = '{k}')) as bigint) AS n_{k}" for k in KINDS[:3]],
        f"sha2({SPAN_TEXT.format(base)}, 256) AS base_sha256",
        f"{SPAN_TEXT.format('spans')} AS spans",
    )
