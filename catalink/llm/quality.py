"""Text quality learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: known bad documents are not needed. The risk of a classifier
is estimated from positives and unlabelled text with the share of positives in the latter
(the class prior); the estimated risk on negatives is kept from falling below zero, where it
would only reward overfitting. The classifier adds up weights of binned style measures, so its scores are easy to explain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.llm.calibration import logistic_line
from catalink.llm.samples import labelled_texts, remainder, thinned
from catalink.llm.words import slices, split_words, text_bytes

#: Documents of each kind that a fit uses at most, about.
SAMPLE = 20_000
#: Shares of unlabelled text below the edges of a measure's bins; bad text is rare and lies
#: at the ends.
EDGES = (0.005, 0.01, 0.02, 0.04, 0.07, 0.12, 0.25, 0.5, 0.75, 0.88, 0.93, 0.96, 0.98, 0.99, 0.995)
BINS = len(EDGES) + 1

#: Kinds of bytes: upper case, lower case, digits, symbols, marks, exclamation marks, line
#: breaks, all but white space, and parts of characters outside ASCII.
_KINDS = np.zeros((256, 9))
_KINDS[65:91, 0] = 1
_KINDS[97:123, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~"), 3] = 1
_KINDS[list(b".,;:!?"), 4] = 1
_KINDS[33, 5] = 1
_KINDS[10, 6] = 1
_KINDS[:, 7] = 1
_KINDS[[9, 10, 11, 12, 13, 32], 7] = 0
_KINDS[128:, 8] = 1


def _byte_kinds(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each kind each text has: one row a kind."""
    texts = len(offsets) - 1
    cells = np.repeat(np.arange(texts) * 256, np.diff(offsets)) + raw
    return (np.bincount(cells, minlength=texts * 256).reshape(texts, 256) @ _KINDS).T


def style(column: pa.Array) -> np.ndarray:
    """One row of style measures for each text; null and empty texts have zeros."""
    raw, offsets = text_bytes(column)
    words = split_words(column)
    size = np.maximum(np.diff(offsets), 1)
    upper, lower, digits, symbols, marks, exclaims, lines, solid, foreign = _byte_kinds(raw, offsets)
    count = np.maximum(words.counts, 1)
    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    order = np.lexsort((words.hashes, owner := words.owners))
    h, o = words.hashes[order], owner[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    distinct = np.bincount(o[new], minlength=len(size))
    return np.column_stack(
        [
            np.log1p(words.counts),
            solid / count,
            upper / np.maximum(upper + lower, 1),
            digits / size,
            symbols / size,
            marks / count,
            exclaims / count,
            np.bincount(owner[same], minlength=len(size)) / count,
            distinct / count**0.85,
            lines / count,
            foreign / size,
        ]
    )


@dataclass
class Model:
    knots: np.ndarray  # by measure: inner bin edges
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def columns(self, measures: np.ndarray) -> np.ndarray:
        """The weight index of each measure's bin."""
        bins = [np.searchsorted(k, m, "left") for k, m in zip(self.knots, measures.T)]
        return np.column_stack(bins) + np.arange(len(bins)) * BINS

    def margin(self, measures: np.ndarray) -> np.ndarray:
        return self.weights[self.columns(measures)].sum(1) + self.bias

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.margin(measures) + self.shift)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> Model:
    """Minimise the non-negative risk by gradient steps with momentum and decay."""
    model = Model(np.quantile(unlabelled, EDGES, axis=0).T, np.zeros(positive.shape[1] * BINS), 0.0)
    p, u = model.columns(positive), model.columns(unlabelled)
    m, v = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)

    def gradient(columns: np.ndarray, slope: np.ndarray) -> np.ndarray:
        by_weight = np.bincount(columns.ravel(), np.repeat(slope, columns.shape[1]), len(model.weights))
        return np.append(by_weight, slope.sum()) / len(columns)

    for step in range(1, steps + 1):
        at_p = 1 / (1 + np.exp(-(model.weights[p].sum(1) + model.bias)))
        at_u = 1 / (1 + np.exp(-(model.weights[u].sum(1) + model.bias)))
        negative_risk = -np.log(1 - at_u + 1e-9).mean() + prior * np.log(1 - at_p + 1e-9).mean()
        on_negatives = gradient(u, at_u) - prior * gradient(p, at_p)
        g = prior * gradient(p, at_p - 1) + on_negatives if negative_risk >= 0 else -on_negatives
        g[:-1] += 1e-4 * model.weights
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        model.weights -= move[:-1]
        model.bias -= move[-1]
    return model


def _measured(rows: DataFrame) -> np.ndarray:
    """Style measures of a bounded sample of texts."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"m": pa.array(list(style(part.column("text"))), pa.list_(pa.float64()))})

    found = rows.select("text").mapInArrow(measure, "m array<double>").toArrow().column("m").to_pylist()
    return np.array(found)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from the labelled good documents and from the texts of `docs`, of which `labels`
    also tells the share of good ones. Without a good document, there is no model."""
    known = labels.where("quality is not null")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    positive = _measured(labelled_texts(docs, known.where("quality = 1"), "quality", sample)) if prior else []
    if not len(positive):
        return None
    model = fit(positive, _measured(thinned(docs.select("doc_id", "text"), sample)), min(prior, 0.99))
    negative = _measured(labelled_texts(docs, known.where("quality = 0"), "quality", sample))
    if len(negative):
        # The risk ranks texts; where bad ones are known too, they place the even score.
        good, bad = model.margin(positive), model.margin(negative)
        weight = (1 - prior) / prior * len(good) / len(bad)
        model.slope, model.shift = logistic_line(np.append(good, bad), np.repeat([1.0, 0.0], [len(good), len(bad)]))
        model.shift -= float(np.log(weight))
    return model


def score_quality(docs: DataFrame, model: Model | None, score: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1, the likelihood of good quality. Null and empty
    texts are scored as texts without words; without a model every score is 1. All columns
    are kept, but for one named as the score."""

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = model.score(style(part.column("text"))) if model else np.ones(part.num_rows)
                yield part.append_column(score, pa.array(found, pa.float64()))

    kept = docs.drop(score)
    return kept.mapInArrow(rate, T.StructType([*kept.schema, T.StructField(score, T.DoubleType())]))


def held_out_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning only from those outside the fold 1 of 3: doc_id,
    held_out, score and predicted (1 from a score of 0.5)."""
    fold = remainder(3)
    model = fit_quality(docs.where(fold != 1), labels.where(fold != 1))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
