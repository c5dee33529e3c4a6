"""Training documents that hold passages of benchmark items, also edited ones.

Each item is known by its rare word n-grams, rare in the corpus itself. Documents with some
of them at matching distances are aligned with the item word by word (Smith-Waterman), which
scores copies with changed, missing or added words. Items come to the documents, so that no
text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.llm.words import Words, shingles, slices, split_words, text_bytes

#: Words in a seed. Of this many neighbouring n-grams of an item, the rarest is a seed, and so
#: is any that no more than FEW documents hold, or one in COMMON.
SEED = 3
NEIGHBOURS = 3
FEW = 100
COMMON = 1_000
#: Least seeds in a row of places before a document is aligned with an item.
LEAST_SEEDS = 2
#: Least alignment score: a match adds 1, an edit takes 1. Unrelated texts share phrases that
#: score up to 7, however long the item; one too short to score more needs half its words.
LEAST_MATCH = 8
LEAST_SCORE = 0.5
#: Items that tasks hold at a time; larger benchmarks are worked off in several rounds.
ITEMS = 20_000
#: Words of an item that are aligned as one; a longer item counts by its parts.
ITEM_WORDS = 256
#: Characters of scripts written without blanks. Each counts as a word, and two as much as one
#: word of other scripts.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def _words(texts: pa.Array) -> Words:
    """Words of texts, those without blanks cut into characters."""
    raw = text_bytes(texts)[0]
    # These scripts take three bytes or more a character, none of which begins like a dash or quote.
    if ((raw >= 0xE0) & (raw != 0xE2)).any():
        texts = pc.replace_substring_regex(texts, f"({UNSPACED})", r" \1 ")
    return split_words(texts)


def _grams(words: Words, lengths: Iterable[int] = (SEED,)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of each n-gram of the given lengths."""
    parts = []
    for length in lengths:
        hashes, owners = shingles(words, length)
        firsts = np.searchsorted(owners, np.arange(len(words.bounds) - 1))
        parts.append((hashes, owners, np.arange(len(hashes)) - firsts[owners]))
    hashes, owners, places = map(np.concatenate, zip(*parts))
    return hashes, owners, places


class Items:
    """Benchmark passages with their n-grams, ready for lookup."""

    def __init__(self, texts: pa.Array, ids: np.ndarray):
        words = _words(texts)
        parts = np.maximum(-(-words.counts // ITEM_WORDS), 1)
        owner = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begins = words.bounds[owner] + part * ITEM_WORDS
        self.ids = ids[owner]
        self.sizes = np.minimum(words.bounds[owner + 1] - begins, ITEM_WORDS)
        unspaced = pc.count_substring_regex(texts, UNSPACED).to_numpy(zero_copy_only=False)
        self.least = LEAST_MATCH * (1 + unspaced / np.maximum(words.counts, 1))[owner]
        # An item too short for a seed of full length is known by all its words.
        self.lengths = np.unique(np.clip(self.sizes, 1, SEED)).tolist()
        self.words = np.zeros((len(owner), max(1, self.sizes.max(initial=1))), dtype=np.uint64)
        for row, begin, size in zip(self.words, begins, self.sizes):
            row[:size] = words.hashes[begin : begin + size]
        cut = Words(words.hashes, words.starts, words.ends, np.append(begins, words.bounds[-1]), [])
        hashes, self.items, self.places = _grams(cut)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes
        self.distinct = np.unique(hashes)

    def keep_rare(self, counts: np.ndarray, documents: int) -> None:
        """Keep as seeds the n-grams that are rare, or the rarest among their neighbours. Items of
        fewer words than a seed are looked for only where they are rare."""
        count = counts[np.searchsorted(self.distinct, self.hashes)]
        group = self.items * (ITEM_WORDS + 1) + self.places // NEIGHBOURS
        order = np.lexsort((count, group))
        first = np.ones(len(order), dtype=bool)
        first[1:] = group[order][1:] != group[order][:-1]
        first &= self.sizes[self.items[order]] >= SEED
        seeds = order[first | (count[order] <= max(FEW, documents // COMMON))]
        self.order = seeds[np.argsort(self.hashes[seeds], kind="stable")]

    def candidates(self, words: Words) -> np.ndarray:
        """(text, item, first word of a window) wherever enough seeds lie close together."""
        hashes, owners, places = _grams(words, self.lengths)
        known = self.hashes[self.order]
        low, high = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
        at = np.flatnonzero(high > low)
        times = (high - low)[at]
        hit = np.repeat(at, times)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(times) - times, times)
        seed = self.order[low[hit] + nth]
        item = self.items[seed]
        # Windows overlap by half, so that an item's seeds share at least one of them.
        window = (places[hit] - self.places[seed]) // self.sizes[item]
        rows = np.column_stack([owners[hit], item, window])
        rows = np.vstack([rows, rows - [0, 0, 1]])
        found, count = np.unique(rows, axis=0, return_counts=True)
        need = np.minimum(LEAST_SEEDS, -(-np.maximum(self.sizes[found[:, 1]] - SEED + 1, 1) // NEIGHBOURS))
        found = found[count >= need]
        found[:, 2] *= self.sizes[found[:, 1]]
        return found

    def align(self, words: Words, found: np.ndarray) -> np.ndarray:
        """Smith-Waterman score of each candidate's window with its item, by item length."""
        items, sizes = self.words[found[:, 1]], self.sizes[found[:, 1]]
        width = 3 * int(sizes.max(initial=1))
        place = found[:, 2:] + np.arange(width)
        inside = (place >= 0) & (place < words.counts[found[:, 0]][:, None]) & (np.arange(width) < 3 * sizes[:, None])
        at = np.where(inside, words.bounds[found[:, 0]][:, None] + place, 0)
        window = np.where(inside, words.hashes[at], np.uint64(1))
        slope = np.arange(width + 1, dtype=np.int32)
        row = np.zeros((len(found), width + 1), dtype=np.int32)
        best = np.zeros(len(found), dtype=np.int32)
        for k in range(int(sizes.max(initial=0))):
            step = row - 1
            np.maximum(step[:, 1:], row[:, :-1] + np.where(window == items[:, k : k + 1], 1, -1), out=step[:, 1:])
            np.maximum(step, 0, out=step)
            row = np.maximum.accumulate(step + slope, axis=1) - slope
            np.maximum(best, row.max(1), out=best)
        return best / np.maximum(sizes, 1)

    def leaks(self, words: Words) -> list[tuple[int, int, float]]:
        """(text, benchmark item, score) of each item found in a text, with its best score."""
        found = self.candidates(words)
        best: dict[tuple[int, int], float] = {}
        for i in range(0, len(found), 2_000):
            part = found[i : i + 2_000]
            scores = self.align(words, part)
            enough = scores >= np.minimum(LEAST_SCORE, self.least[part[:, 1]] / np.maximum(self.sizes[part[:, 1]], 1))
            for (text, item, _), score in zip(part[enough].tolist(), scores[enough].tolist()):
                key = (text, int(self.ids[item]))
                if score > best.get(key, 0):
                    best[key] = score
        return [(*key, score) for key, score in best.items()]


def _count_grams(docs: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many documents each distinct n-gram of the items occurs, and how many there are."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.distinct), dtype=np.int64)
        documents = 0
        for batch in batches:
            documents += batch.num_rows
            for part in slices(batch):
                hashes, owners, _ = _grams(_words(part.column("text")), items.lengths)
                at = np.minimum(np.searchsorted(items.distinct, hashes), max(0, len(total) - 1))
                hit = items.distinct[at] == hashes if len(total) else np.zeros(0, bool)
                pairs = np.unique(owners[hit] * len(total) + at[hit])
                total += np.bincount(pairs % max(1, len(total)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"gram": np.append(seen, len(total)), "n": np.append(total[seen], documents)})

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(items.distinct) + 1, dtype=np.int64)
    total[rows["gram"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total[:-1], int(total[-1])


def _item_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, with seeds chosen by the corpus. Items without
    words or id are left out."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and trim(text) != ''")
    blocks = 1 + rows.count() // ITEMS
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if len(found):
            items = Items(pa.array(found["text"], pa.string()), found["item_id"].to_numpy())
            items.keep_rare(*_count_grams(docs, items))
            yield items


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for each benchmark item in each document that holds it.

    Clean documents, and null or empty texts, have no row; repeated rows have one each. The
    score is 1 for a whole verbatim copy. Columns other than doc_id and text are ignored.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for items in _item_blocks(docs, benchmark):

        def find(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    rows = items.leaks(_words(part.column("text")))
                    text, item, score = zip(*rows) if rows else ((), (), ())
                    doc_id = part.column("doc_id").take(pa.array(text, pa.int64()))
                    yield pa.record_batch({"doc_id": doc_id, "item_id": pa.array(item, pa.int64()), "score": pa.array(score, pa.float64())})

        out = out.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, out.schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    blocks = list(_item_blocks(docs, benchmark))
    for items in blocks:

        def keep(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[[text for text, _, _ in items.leaks(_words(part.column("text")))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, T.StructType(docs.schema.fields))
    return docs
