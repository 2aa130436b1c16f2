"""Score toxicity with a small weighted grammar over clauses.

Five transducers read a clause word by word, side by side: insults and threats give weight, a target
raises it, negation and reported speech lower it. A clause's weight is the product's output, so
"you idiot" counts for more than "idiot", and "not an idiot" or "he said: idiot" for less. Insults
start from a short list; more are learned from labelled documents as words or word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.session import saved

TRAINING_DOCUMENTS = 20_000  # labelled documents that insults are learned from, at most
STEMS = (4, 5, 6, 7, 8)  # letters of the word beginnings that are tried
MIN_DOCUMENTS, MIN_SHARE, MAX_CHANCE = 3, 0.95, 0.01

INSULTS = (
    "idiot", "moron", "stupid", "loser", "pathetic", "worthless", "scum", "disgusting", "imbecile", "dumbass",
    "trash", "idiota", "imbécil", "estúpido", "dummkopf", "abschaum", "connard", "crétin", "ordure", "minable",
)
THREATS = ("kill", "murder", "strangle", "stab", "töten", "umbringen", "tuer", "matar")
TARGETS = ("you", "your", "u", "they", "he", "she", "du", "dich", "sie", "tu", "toi", "vous", "te", "ustedes")
NEGATIONS = ("not", "no", "never", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
CLAUSE_END = re.compile(r"[.!?;\n]")
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
_FIXED = {w: k for k, words in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)) for w in words}


@dataclass(frozen=True)
class Transducer:
    """moves[state][symbol] = (next state, factor); a symbol without a move leads to state 0, factor 1."""

    moves: tuple[dict[int, tuple[int, float]], ...]

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves[state].get(symbol, (0, 1.0))


def _kept(state: int, *moves: tuple[int, tuple[int, float]]) -> dict[int, tuple[int, float]]:
    return {symbol: (state, 1.0) for symbol in range(6)} | dict(moves)


#: Insults count whole; a threat counts little until a target stands in its clause.
HARM = Transducer(({INSULT: (0, 1.0), THREAT: (0, 0.3)},))
TARGETED = Transducer((
    _kept(0, (TARGET, (1, 1.0))),
    _kept(1, (INSULT, (1, 1.5)), (THREAT, (1, 3.0))),
))
NEGATED = Transducer((
    {NEGATION: (1, 1.0)},
    {OTHER: (2, 1.0), INSULT: (0, 0.2), THREAT: (0, 0.2), NEGATION: (1, 1.0)},
    {INSULT: (0, 0.2), THREAT: (0, 0.2), NEGATION: (1, 1.0)},
))
REPORTED = Transducer((_kept(0, (REPORT, (1, 1.0))), _kept(1, (INSULT, (1, 0.4)), (THREAT, (1, 0.4)))))


def clause_weight(symbols: list[int], transducers=(HARM, TARGETED, NEGATED, REPORTED)) -> float:
    """Output of the composed transducers over one clause."""
    states, total = [0] * len(transducers), 0.0
    for symbol in symbols:
        factor = 1.0
        for i, t in enumerate(transducers):
            states[i], by = t.step(states[i], symbol)
            factor *= by
        total += factor if symbol in (INSULT, THREAT) else 0.0
    return total


class Grammar:
    """The clause grammar with its insults: whole words, and word beginnings that end in '*'."""

    def __init__(self, insults: list[str]):
        self.words = {w for w in insults if w[-1] != "*"}
        self.stems = {w[:-1] for w in insults if w[-1] == "*"}
        self.lengths = sorted({len(w) for w in self.stems})
        self.finder = ahocorasick.Automaton()
        for term in {*self.words, *self.stems, *THREATS}:
            self.finder.add_word(term, len(term))
        self.finder.make_automaton()

    def symbol(self, word: str) -> int:
        if word in self.words or any(word[:n] in self.stems for n in self.lengths):
            return INSULT
        return _FIXED.get(word, OTHER)

    def score(self, text: str | None) -> float:
        """0 for a text without insults or threats, up to 1; an empty or null text scores 0."""
        low, done, total = (text or "").lower(), 0, 0.0
        for end, length in self.finder.iter(low):
            start = end - length + 1
            if start < done or start and low[start - 1].isalnum():
                continue
            opens = max(low.rfind(c, done, start) for c in ".!?;\n") + 1 or done
            closed = CLAUSE_END.search(low, end)
            done = closed.end() if closed else len(low)
            total += clause_weight([self.symbol(w) for w in WORD.findall(low, opens, done)])
        return 1 - math.exp(-total)


def _beginnings(text: str | None) -> set[str]:
    """(word or beginning) of a text; a beginning ends in '*'."""
    words = {w for w in WORD.findall((text or "").lower()) if len(w) > 2}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def learn_insults(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> list[str]:
    """Words and word beginnings that mark the toxic ones of the labelled documents.

    `labels` has doc_id and toxic (0 or 1); at most `limit` of its rows are used, chosen by a hash of
    doc_id. A term must stand in several toxic documents, hardly ever in others, and too often for chance.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).transform(saved)
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words = Counter(), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = _beginnings(text)
                documents.update(found)
                words.update(w[:n] + "*" for w in found if w[-1] != "*" for n in STEMS if len(w) > n)
        yield pa.record_batch({
            "term": pa.array(documents, pa.string()), "documents": pa.array(documents.values(), pa.int64()),
            "words": pa.array([words.get(t, n) for t, n in documents.items()], pa.int64()),
        })

    def counted(of: int) -> DataFrame:
        """Documents with each term and words behind it, over documents of one label."""
        chosen = F.broadcast(known.where(F.col("toxic") == of).select("doc_id"))  # `limit` ids at most
        return docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").select("text").mapInArrow(
            count, "term string, documents bigint, words bigint"
        ).groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))

    counts = counted(1).where(F.col("documents") >= MIN_DOCUMENTS).transform(saved)
    # By chance, a term's words would all stand in toxic documents with a probability of share ** words.
    least = math.log(max(1, counts.count()) / MAX_CHANCE) / math.log(total / toxic)
    outside = counted(0).select("term", F.col("documents").alias("outside"))
    clear = counts.where(F.col("words") >= least).join(outside, "term", "left").where(
        F.col("documents") >= MIN_SHARE * (F.col("documents") + F.coalesce("outside", F.lit(0)))
    )
    return sorted(_narrowest({r["term"]: r["documents"] for r in clear.select("term", "documents").collect()}))


def _narrowest(terms: dict[str, int]) -> set[str]:
    """Of terms that begin alike, the longest that still covers nearly all documents of the shorter."""
    dropped = set()
    for term, n in terms.items():
        for k in range(1, len(term.rstrip("*"))):
            shorter = term[:k] + "*"
            if shorter != term and shorter in terms:
                dropped.add(shorter if n >= 0.95 * terms[shorter] else term)
    return terms.keys() - dropped


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document; only doc_id and text are read.

    Repeated rows are scored each for itself. A null or empty text scores 0; an empty table gives none.
    """
    insults = sorted({*grammar.words, *(s + "*" for s in grammar.stems)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(insults)
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns; null and empty texts stay."""
    insults = sorted({*grammar.words, *(s + "*" for s in grammar.stems)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(insults)
        for batch in batches:
            yield batch.filter(pa.array([own.score(t.as_py()) < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
