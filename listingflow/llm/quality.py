"""Tell well-written documents from junk by a regularised quadratic discriminant.

Each text becomes a dozen shares and averages, transformed so that their spread is close to normal.
Each class has its own mean and covariance; the covariance is drawn towards the pooled one and towards
its diagonal. A score is the difference of the two log densities, by the classes' Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.textbytes import separator_table, shingle_hashes, slices, span_hashes, text_buffer, word_spans

TRAINING_DOCUMENTS = 20_000  # labelled documents that the discriminant is fitted on, at most
TO_POOLED, TO_DIAGONAL = 0.1, 0.05

_SEPARATORS = separator_table()
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = ~_LETTER & ~_DIGIT & ~_SEPARATORS & (_BYTES > 32)
_PROSE_MARK = np.isin(_BYTES, [*b".,'"])
_CLASSES = (_UPPER, _DIGIT, _MARK & ~_PROSE_MARK, _PROSE_MARK, _BYTES == 10)
FEATURES = len(_CLASSES) + 7


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Arcsine of the square root of a share, which evens out its spread; smoothed for short texts."""
    return np.arcsin(np.sqrt(np.clip((part + 0.25) / (whole + 0.5), 0, 1)))


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of FEATURES numbers for each text; a null text counts as empty."""
    data, offsets = text_buffer(column)
    n, size = len(offsets) - 1, np.diff(offsets).astype(float)

    def counts(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

    starts, ends, texts = word_spans(data, offsets, _SEPARATORS)
    words = np.bincount(texts, minlength=n).astype(float)
    hashes = span_hashes(data, starts, ends)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])][: len(texts)]
    runs, of = shingle_hashes(hashes, texts, 3)
    distinct = np.unique(np.stack([of.astype(np.uint64), runs], axis=1), axis=0)[:, 0] if len(of) else of
    marked = _MARK[data[np.maximum(ends, 1) - 1]] & ~_PROSE_MARK[data[np.maximum(ends, 1) - 1]] if len(ends) else again
    alone = (ends - starts == 1) & ~_LETTER[data[starts]] if len(ends) else again
    columns = [_share(counts(flags[data]), size) for flags in _CLASSES]
    columns += [
        np.log1p(words),
        np.log1p(np.bincount(texts, ends - starts, n) / np.maximum(words, 1)),
        _share(np.bincount(texts, again, n), words),
        _share(np.bincount(texts, marked, n), words),
        _share(np.bincount(texts, alone, n), words),
        _share(np.bincount(distinct.astype(np.int64), minlength=n), np.bincount(of, minlength=n)),
        _share(np.bincount(texts, ends - starts <= 3, n), words),
    ]
    return np.stack(columns, axis=1)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log terms of the two classes, junk first."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_terms: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Fit on rows of statistics with labels 0 and 1; without both, every text scores the same."""
        groups = [features[labels == k] for k in (0, 1)]
        width = features.shape[1]
        if min(map(len, groups)) < 2:
            prior = np.log([(len(g) + 1) / (len(features) + 2) for g in groups])
            return cls(np.zeros((2, width)), np.zeros((2, width, width)), prior)
        own = [np.cov(g.T) for g in groups]
        pooled = sum(len(g) * c for g, c in zip(groups, own)) / len(features)
        factors, terms = [], []
        for g, c in zip(groups, own):
            to_pooled = max(TO_POOLED, width / (width + len(g)))  # few rows lean on the pooled covariance
            c = (1 - to_pooled) * c + to_pooled * pooled
            c = (1 - TO_DIAGONAL) * c + TO_DIAGONAL * np.diag(np.diag(c)) + 1e-6 * np.eye(width)
            factor = np.linalg.cholesky(c)
            factors.append(np.linalg.inv(factor))
            terms.append(np.log(len(g) / len(features)) - np.log(np.diag(factor)).sum())
        return cls(np.stack([g.mean(axis=0) for g in groups]), np.stack(factors), np.array(terms))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        logs = [t - 0.5 * (((features - m) @ f.T) ** 2).sum(axis=1)
                for m, f, t in zip(self.means, self.inverse_factors, self.log_terms)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on labelled documents: `labels` has doc_id and quality (0 or 1).

    At most `limit` labels are used, chosen by a hash of doc_id.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"quality": part.column("quality"), "features": list(text_statistics(part.column("text")))})

    kind = labels.schema["quality"].dataType.simpleString()
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality").mapInArrow(
        run, f"quality {kind}, features array<double>"
    ).toPandas()  # `limit` rows of FEATURES numbers, or more only where a doc_id repeats
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, FEATURES))
    return QualityModel.fit(features, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document; only doc_id and text are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.score(text_statistics(part.column("text")))
                yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
