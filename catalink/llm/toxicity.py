"""Toxic passages as maximum-scoring segments of token log-odds.

Each word has log-odds of toxic against clean text, with a Dirichlet prior from the words'
overall frequencies, so that rare words need evidence. Read as a mixture (a toxic passage is
ordinary text with some toxic words), these give each token a score that is negative on
ordinary text. One linear scan then finds all disjoint maximum-scoring segments; the theory
of extreme values tells how high a segment of chance would score in a text of that length.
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
from catalink.llm.samples import labelled_texts, remainder
from catalink.llm.words import Words, slices, split_words

#: Labelled documents that a fit uses at most, about.
SAMPLE = 20_000
#: Share of toxic words that a toxic passage is taken to have.
DENSITY = 0.2
#: Weight of the prior, in words, and the least standard score of a toxic word.
PRIOR_WORDS = 5_000.0
LEAST_Z = 3.0
#: Words also count by their first bytes, which inflected and misspelt forms share.
STEMS = (4, 5, 6)
#: More evidence than this says no more.
MOST_EVIDENCE = 50.0


@dataclass
class Segment:
    start: int  # first word
    end: int  # after the last word
    score: float


def segments(places: np.ndarray, scores: np.ndarray, rest: float) -> list[Segment]:
    """All maximum-scoring segments of a text whose words at `places` have positive `scores`
    and whose other words have the negative score `rest`; linear in the number of places.

    Each candidate keeps the running sum before and after it; a new one absorbs earlier ones
    for as long as that raises its sum.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    total, at = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist()):
        total += rest * (place - at)
        start, left, right = place, total, total + score
        total, at = right, place + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            start, left = found[k][0], found[k][2]
            del found[k:]
        found.append((start, at, left, right))
    return [Segment(a, b, right - left) for a, b, left, right in found]


@dataclass
class Model:
    words: np.ndarray  # hashes of toxic words, ascending
    scores: np.ndarray
    rest: float
    decay: float = 1.0  # of the number of chance segments by score
    rate: float = 1e-4  # of chance segments by word
    slope: float = 1.0
    bias: float = 0.0

    def word_scores(self, words: Words) -> np.ndarray:
        """The highest score of each word and its stems; 0 for words that are not toxic."""
        out = np.zeros(len(words.hashes))
        # Most words are ruled out by a few bits of their hash, without a search.
        possible = np.zeros(1 << 20, dtype=bool)
        possible[self.words >> np.uint64(44)] = True
        for hashes in [words.hashes, *words.stems] if len(self.words) else []:
            place = np.flatnonzero(possible[hashes >> np.uint64(44)])
            found = hashes[place]
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            out[place] = np.maximum(out[place], np.where(self.words[at] == found, self.scores[at], 0))
        return out

    def best_segments(self, places: np.ndarray, scores: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The score of the best segment that ends at each toxic word; `texts` names its text."""
        after = np.cumsum(scores) + self.rest * (places - np.arange(len(places)))
        # Each text lies below all earlier ones, so that no segment begins in another text.
        after -= texts * (np.ptp(after) + 1.0) if len(after) else 0.0
        return after - np.minimum.accumulate(after - scores)

    def evidence(self, words: Words) -> tuple[np.ndarray, list[list[Segment]]]:
        """For each text the summed evidence of its significant segments, and these."""
        total, out = np.zeros(len(words.bounds) - 1), [[] for _ in range(len(words.bounds) - 1)]
        scores = self.word_scores(words)
        hits = np.flatnonzero(scores)
        cuts = np.searchsorted(hits, words.bounds)
        chance = np.maximum(np.log(self.rate * words.counts + 1e-12), -8.0)
        texts = np.repeat(np.arange(len(total)), np.diff(cuts))
        best = self.best_segments(hits, scores[hits], texts)
        # Only texts whose best segment is significant are searched for all of them.
        for i in np.unique(texts[self.decay * best > chance[texts] - 1e-3]):
            own = hits[cuts[i] : cuts[i + 1]]
            for s in segments(own - words.bounds[i], scores[own], self.rest):
                if (bits := self.decay * s.score - chance[i]) > 0:
                    total[i] += bits
                    out[i].append(s)
        return total, out

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence.clip(max=MOST_EVIDENCE) + self.bias)))


def toxic_words(counts: np.ndarray, hashes: np.ndarray) -> Model:
    """Score words by counts in clean (column 0) and toxic (column 1) documents."""
    if not counts.sum():
        return Model(hashes[:0], np.zeros(0), float(np.log(1 - DENSITY)))
    size = counts.sum(0)
    prior = PRIOR_WORDS * counts.sum(1, keepdims=True) / counts.sum()
    odds = np.log((counts + prior) / (size + PRIOR_WORDS - counts - prior))
    lift = odds[:, 1] - odds[:, 0]
    z = lift / np.sqrt((1 / (counts + prior)).sum(1))
    known = (z >= LEAST_Z) & (lift > 0)
    scores = np.log1p(DENSITY * (np.exp(lift[known]) - 1))
    order = np.argsort(hashes[known])
    return Model(hashes[known][order], scores[order], float(np.log(1 - DENSITY)))


def _calibrate(model: Model, texts: DataFrame) -> None:
    """Fit the rate of chance segments on clean texts, then the probability by evidence."""

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), STEMS)
                yield pa.record_batch({"n": [len(words.hashes)], "hits": [np.count_nonzero(model.word_scores(words))]})

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                evidence = model.evidence(split_words(part.column("text"), STEMS))[0]
                yield pa.record_batch({"label": part.column("label").cast(pa.int32()), "evidence": evidence})

    clean = texts.where("label = 0").mapInArrow(hits, "n long, hits long").agg(F.sum("hits"), F.sum("n")).first()
    if clean[1]:
        model.rate = (clean[0] + 0.5) / clean[1]
    rows = texts.mapInArrow(measure, "label int, evidence double").toPandas()
    x, y = rows["evidence"].to_numpy().clip(max=MOST_EVIDENCE), (rows["label"] > 0).to_numpy(float)
    model.slope, model.bias = logistic_line(x, y)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn toxic words and their calibration from about `sample` labelled documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 23):
                words = split_words(part.column("text"), STEMS)
                toxic = (part.column("label").to_numpy() > 0)[words.owners]
                for hashes in (words.hashes, *words.stems):
                    found, at = np.unique(hashes, return_inverse=True)
                    n = np.bincount(at, toxic, len(found)).astype(np.int64)
                    clean = np.bincount(at, minlength=len(found)) - n
                    yield pa.record_batch({"word": found.view(np.int64), "toxic": n, "clean": clean})

    texts = labelled_texts(docs, labels, "toxic", sample)
    words = texts.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("clean"), F.sum("toxic"))
    # Only words seen in toxic texts can be toxic; the others matter by their sum.
    rest = words.where("`sum(toxic)` = 0").agg(F.sum("sum(clean)")).first()[0] or 0
    rows = words.where("`sum(toxic)` > 0").toPandas().to_numpy(np.int64).reshape(-1, 3)
    counts, hashes = rows[:, 1:].astype(float), rows[:, 0].copy().view(np.uint64)
    if rest:
        counts, hashes = np.vstack([counts, [[rest, 0]]]), np.append(hashes, np.uint64(0))
    model = toxic_words(counts, hashes)
    _calibrate(model, texts)
    return model


def score_toxicity(docs: DataFrame, model: Model, score: str = "score", passages: str = "passages") -> DataFrame:
    """The documents with a score from 0 to 1, the likelihood of toxicity, and passages: first
    and last word and score of each toxic passage. Null and empty texts have no passages.
    All columns are kept, but for those named as the results."""

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "score": pa.float64()}))
        for batch in batches:
            for part in slices(batch):
                evidence, found = model.evidence(split_words(part.column("text"), STEMS))
                spans = [[{"first": s.start, "last": s.end - 1, "score": s.score} for s in x] for x in found]
                part = part.append_column(score, pa.array(model.probability(evidence)))
                yield part.append_column(passages, pa.array(spans, kind))

    kept = docs.drop(score, passages)
    spans = T.ArrayType(T.StructType().add("first", "long").add("last", "long").add("score", "double"))
    schema = T.StructType([*kept.schema, T.StructField(score, T.DoubleType()), T.StructField(passages, spans)])
    return kept.mapInArrow(rate, schema)


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning only from those outside the fold 0 of 5: doc_id,
    held_out, score, predicted (1 from a score of 0.5) and passages."""
    fold = remainder(5)
    model = fit_toxicity(docs.where(fold != 0), labels.where(fold != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", predicted, "passages")
