"""A hidden Markov language model over a whole corpus's vocabulary.

Hidden states emit symbols: each of the most frequent words is one, and all other words share
a symbol by their ending. Within a shared symbol, words are as likely as in the training
text, so every word of any text has a probability, known or not. Baum-Welch counts are summed
over the partitions of the training text; the forward recursion then gives the exact
likelihood of a text, scaled at each token so that long texts do not underflow.

Word counts cover the whole training text. Words frequent enough to be bounded in number
travel to the tasks; a text's other words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.samples import remainder
from catalink.llm.words import slices, split_words
from catalink.sinks.scratch import saved

STATES = 8
ROUNDS = 8
#: Words with a symbol of their own, and symbols shared by the endings of all others.
OWN = 2_000
SHARED = 1_000
ENDING = 3
#: No more words than this can each make up more than its inverse of the training text.
COMMON = 1 << 20
#: Training reads texts in runs of this many tokens.
RUN = 128
#: Tokens that a task scores at a time, and trains on at a time: few enough for the
#: processor's cache.
BLOCK = 1 << 18
TRAINING_BLOCK = 1 << 15

_END = np.uint64(1)  # the end of a text, counted as a word
_PAD = OWN + SHARED


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, shared symbols, and each text's begin."""
    words = split_words(column, ending=ENDING)
    at = words.bounds[1:]
    shared = (words.stems[0] % np.uint64(SHARED)).astype(np.int64) + OWN
    return np.insert(words.hashes, at, _END), np.insert(shared, at, OWN), words.bounds + np.arange(len(words.bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, symbol, n): how often each word occurs in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 23):
                hashes, shared, _ = _tokens(part.column("text"))
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": found.view(np.int64), "symbol": shared[first], "n": n})

    rows = docs.select("text").mapInArrow(count, "word long, symbol long, n long")
    return saved(rows.groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    tokens: int
    distinct: int
    words: np.ndarray  # hashes of common words, ascending
    counts: np.ndarray
    symbols: np.ndarray  # of common words
    totals: np.ndarray  # by symbol: counts, one more for each word, and one for an unknown word

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        own = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(OWN).collect()]
        rows = counts.where(F.col("n") > tokens / COMMON).toPandas()
        rows = rows.assign(key=rows["word"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
        place = {word: i for i, word in enumerate(own)}
        symbols = np.array([place.get(w, s) for w, s in zip(rows["word"], rows["symbol"])], dtype=np.int64)
        totals = np.ones(_PAD)
        for symbol, n, words in counts.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect():
            totals[symbol] += n + words
        for word, symbol, n in counts.orderBy(F.desc("n"), "word").limit(OWN).collect():
            totals[symbol] -= n + 1
            totals[place[word]] = n + 1
        return cls(tokens, distinct, rows["key"].to_numpy(), rows["n"].to_numpy(np.int64), symbols, totals)


def _coded(docs: DataFrame, vocabulary: Vocabulary, held_out: Column) -> DataFrame:
    """Each text as symbols, with what its common words add to its scores and with its other
    words, whose counts are still to be found."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = vocabulary, TaskContext.get().partitionId() << 40
        most = max(0, len(v.words) - 1)
        for batch in batches:
            for part in slices(batch, limit=1 << 21):
                hashes, symbols, bounds = _tokens(part.column("text"))
                at = np.minimum(np.searchsorted(v.words, hashes), most)
                common = v.words[at] == hashes if len(v.words) else np.zeros(len(hashes), bool)
                symbols[common] = v.symbols[at[common]]
                logs = np.zeros(len(hashes))
                logs[common] = np.log10(v.counts[at[common]] + 1.0)
                within = np.where(symbols < OWN, 0, logs - np.log10(v.totals[symbols]))
                rare = np.flatnonzero(~common)
                total = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.record_batch(
                    {
                        "row": row + np.arange(part.num_rows),
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "n_tokens": np.diff(bounds),
                        "n_common": total(common.astype(np.int64)),
                        "common": total(logs),
                        "within": total(within),
                        "symbols": pa.LargeListArray.from_arrays(bounds, symbols.astype(np.int16)).cast(pa.list_(pa.int16())),
                        "rare": pa.LargeListArray.from_arrays(np.searchsorted(rare, bounds), hashes[rare].view(np.int64)).cast(pa.list_(pa.int64())),
                    }
                )
                row += part.num_rows

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common double, within double"
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return saved(rows.mapInArrow(code, schema + ", symbols array<short>, rare array<long>"))


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray  # state to state
    emits: np.ndarray  # by symbol and state; the last row, of no symbol, is 1


def _first_model(vocabulary: Vocabulary) -> Model:
    """States that tend to stay, and that differ by chance in what they emit."""
    rng = np.random.default_rng(0)
    share = vocabulary.totals / vocabulary.totals.sum()
    emits = share[:, None] * rng.gamma(4.0, 0.25, (_PAD, STATES))
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(moves, 0.9)
    return Model(np.full(STATES, 1 / STATES), moves, np.vstack([emits / emits.sum(0), np.ones(STATES)]))


def _runs(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts cut into columns of RUN symbols, padded at their ends."""
    sizes = np.diff(bounds)
    columns = -(-sizes // RUN)
    begins = np.cumsum(columns) - columns
    place = np.arange(len(symbols)) - np.repeat(bounds[:-1], sizes)
    out = np.full((RUN, int(columns.sum())), _PAD, dtype=np.int64)
    out[place % RUN, np.repeat(begins, sizes) + place // RUN] = symbols
    return out


def expected_counts(model: Model, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected emissions by symbol and state, and moves by state and state (Baum-Welch)."""
    # Single precision serves here: each place is scaled to 1, and sums are kept in double.
    start, moves, by_symbol = (x.astype(np.float32) for x in (model.start, model.moves, model.emits))
    emits = by_symbol[runs]
    ahead, scale = np.empty_like(emits), np.empty(runs.shape + (1,), dtype=np.float32)
    ahead[0] = start * emits[0]
    for t in range(len(runs)):
        if t:
            ahead[t] = (ahead[t - 1] @ moves) * emits[t]
        scale[t] = ahead[t].sum(1, keepdims=True)
        ahead[t] /= scale[t]
    back = np.ones_like(emits)
    coming = emits / scale
    for t in range(len(runs) - 2, -1, -1):
        coming[t + 1] *= back[t + 1]
        back[t] = coming[t + 1] @ moves.T
    real = runs != _PAD
    held = ahead * back
    emitted = np.column_stack([np.bincount(runs[real], held[..., k][real], _PAD) for k in range(STATES)])
    moved = model.moves * (ahead[:-1][real[1:]].T @ coming[1:][real[1:]])
    return emitted, moved


def _blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, symbols and bounds of runs of texts of about `size` tokens."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    symbols = column.values.to_numpy()
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, symbols[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


def train(coded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Raise the likelihood of the training texts round by round."""
    model = _first_model(vocabulary)
    share = vocabulary.totals / vocabulary.totals.sum()
    texts = coded.where("not held_out").select("symbols")
    for _ in range(rounds):

        def expect(batches: Iterable[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((_PAD + STATES, STATES))
            for batch in batches:
                for _, symbols, bounds in _blocks(batch.column("symbols"), TRAINING_BLOCK):
                    emitted, moved = expected_counts(model, _runs(symbols, bounds))
                    total[:_PAD] += emitted
                    total[_PAD:] += moved
            cells = np.flatnonzero(total.ravel() > 1e-6)
            yield pa.record_batch({"cell": cells, "n": total.ravel()[cells]})

        cells = texts.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((_PAD + STATES) * STATES)
        counts[cells["cell"].to_numpy(np.int64)] = cells["n"]
        counts = counts.reshape(-1, STATES)
        emits, moves = counts[:_PAD] + share[:, None], counts[_PAD:] + 0.1
        start = emits.sum(0)
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), np.vstack([emits / emits.sum(0), np.ones(STATES)]))
    return model


def log_likelihoods(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each text's symbols: the forward recursion over all texts at
    once, longest first, so that finished ones fall away at the end."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    sizes, begins = np.diff(bounds)[order], bounds[:-1][order]
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    alive = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    for t, n in enumerate(alive.tolist()):
        state = state[:n] @ model.moves if t else state[:n]
        state = state * model.emits[symbols[begins[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    probability by word counts alone) and score (by the model).

    The model learns from all documents that are not held out; a null there counts as not. Null
    and empty texts are an end alone. Repeated rows each count and are scored. Other columns
    are ignored. Without training text, every word is as unlikely as any other.
    """
    counts = count_words(docs.where(~F.coalesce(held_out, F.lit(False))))
    vocabulary = Vocabulary.of(counts)
    coded = _coded(docs, vocabulary, held_out)
    model = train(coded, vocabulary)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log_likelihoods(model, s, b) for _, s, b in _blocks(batch.column("symbols"))]
            yield batch.drop_columns(["symbols"]).append_column("likelihood", pa.array(np.concatenate(found or [np.zeros(0)])))

    columns = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common double, within double"
    scored = coded.select("row", "doc_id", "held_out", "n_tokens", "n_common", "common", "within", "symbols").mapInArrow(
        score, columns + ", likelihood double"
    )
    rare = coded.select("row", F.explode("rare").alias("word"))
    seen = counts.where(F.col("n") <= vocabulary.tokens / COMMON).select("word", "n")
    added = rare.join(seen, "word").groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare"))
    rest = F.coalesce("rare", F.lit(0.0))
    unit = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("common") + rest - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("likelihood") + F.col("within") + rest).alias("score"),
    )


def held_out_likelihoods(docs: DataFrame) -> DataFrame:
    """Score every document by a model of those outside the fold 2 of 7."""
    return score_texts(docs, remainder(7) == 2)
