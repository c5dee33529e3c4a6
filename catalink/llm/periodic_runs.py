"""Runs of repeated words: stretches in which a phrase follows itself at least four times.

A run has one phrase that sorts before all its own rotations, either in the usual order of
words or in the reverse one. That phrase reaches from its first word to the next place whose
suffix sorts lower. So each place gives two candidate phrases, and each candidate is extended in both directions: forwards
by a suffix tree of the text, backwards by one of the reversed text.

In a run, each three words occur three times at least. Only stretches made of such words are
searched, and most texts have none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.suffix_tree import SuffixTree
from catalink.llm.words import slices

#: Least repeats of the phrase in a run, and least words of a run.
REPEATS = 4
LEAST = 6


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _suspects(symbols: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that can hold runs: made of triples that occur at least three times in them."""
    waiting, out = [(0, len(symbols))], []
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST:
            continue
        part = symbols[start:end]
        pairs = np.unique(part[:-1] * (int(part.max()) + 1) + part[1:], return_inverse=True)[1]
        triples = pairs[:-1] * (int(part.max()) + 1) + part[2:]
        _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
        often = np.flatnonzero(times[which] >= REPEATS - 1)
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[often + 1] = inside[often + 2] = inside[often + 3] = 1
        edges = (np.flatnonzero(np.diff(inside)) + start).reshape(-1, 2).tolist()
        if edges == [[start, end]]:
            out.append((start, end))
        else:
            waiting += edges
    return out


def _next_lower(rank: list[int]) -> np.ndarray:
    """For each place, the next one with a lower rank, or the end."""
    out, waiting = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out, dtype=np.int64)


def _runs_of(symbols: np.ndarray) -> set[Run]:
    """All runs of a sequence of at least LEAST numbers."""
    known = np.unique(symbols, return_inverse=True)[1]
    ahead = SuffixTree(known.tolist())
    back = SuffixTree(known[::-1].tolist())
    # The same order of suffixes with the words' order reversed: they then differ the other way
    # round, unless one begins with the other.
    turned = SuffixTree((known.max() - known).tolist()).rank
    n, found = len(known), set()
    begin = np.arange(n)
    for rank in (ahead.rank, turned):
        after = _next_lower(rank.tolist())
        period = after - begin
        forwards = ahead.common(begin, after)
        backwards = back.common(n - begin, n - after)
        length = period + forwards + backwards
        for i in np.flatnonzero(length >= np.maximum(LEAST, REPEATS * period)):
            found.add(Run(int(begin[i] - backwards[i]), int(length[i]), int(period[i])))
    return found


def word_runs(words: list[bytes]) -> list[Run]:
    """Every run of a text's words, by start, then period."""
    if len(words) < LEAST:
        return []
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    found = {Run(r.start + start, *r[1:]) for start, end in _suspects(symbols) for r in _runs_of(symbols[start:end])}
    return sorted(found, key=lambda r: (r.start, r.period))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without the repeats: of each run, only the first phrase stays."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_runs, the most repeated run (start, length, period and
    exponent_milli, its repeats in thousandths), runs_sha256 of the list of runs and
    collapsed_sha256 of the text without the repeats, its words joined by one blank.

    Words are separated by blanks and the control characters tab to carriage return; case
    matters. Null, empty and blank texts have no words and no runs. Repeated rows are searched
    each. Other columns are ignored; no document gives no rows.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, limit=1 << 22):
                out = []
                for text in rows.column("text").cast(pa.large_binary()):
                    words = (text.as_py() or b"").split()
                    runs = word_runs(words)
                    top = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
                    about = (*top, 1000 * top.length // top.period) if top else (None,) * 4
                    listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
                    rest = b" ".join(collapsed(words, runs))
                    out.append((len(runs), *about, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(rest).hexdigest()))
                columns = list(zip(*out)) or [()] * 7
                arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.string()) for c in columns[5:]]
                names = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *arrays], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search,
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string",
    )
