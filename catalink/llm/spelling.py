"""Spelling variants: words one edit apart from a far more frequent word.

One edit cannot touch two disjoint chunks of a word at once. So each word is cut into two
chunks, and every other word offers the strings of its own that lie within one place of a
chunk: words that are one edit apart share a chunk with such a string. The half that was hit
is cut in two again, and one part of it is unhurt as well, so a key holds about three quarters
of a word. That keeps words with a common beginning or ending from meeting all at once. What
meets is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.words import slices
from catalink.sinks.scratch import saved

#: Letters of a word: Latin ones, accents included.
LETTERS = "A-Za-zÀ-ÿ"
#: Code points and occurrences that a word needs.
SHORTEST = 7
LEAST_USES = 2
#: A variant's form is at least this many times as frequent.
MORE_USED = 10


def lower_ascii(text: str) -> str:
    """A-Z as a-z; other letters keep their case."""
    return text.encode().lower().decode()


def word_uses(docs: DataFrame) -> DataFrame:
    """(word, n) of all long enough words of the texts; A-Z count as a-z."""
    # Runs are matched greedily from the left, so a match is a whole run.
    pattern = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, limit=1 << 24):
                texts = (lower_ascii(text) for text in rows.column("text").to_pylist() if text)
                found = Counter(chain.from_iterable(map(pattern.findall, texts)))
                yield pa.record_batch({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(size: Column, shift: int) -> Column:
    """For each quarter that an edit may hit, the rest of a word of `size` letters: the half
    that is whole, and the unhurt part of the other. With shift 0 they are cut from that word
    itself, with -1 from one that lacks a letter of the quarter: what stands behind is then one
    place further left."""

    def cut(start: Column, end: Column, moved: int = 0) -> Column:
        return F.substr(F.col("word"), start + moved + 1, end - start)

    zero, half = F.lit(0), F.floor(size / 2).cast("int")
    quarter, last = F.floor(half / 2).cast("int"), (half + F.floor((size - half) / 2)).cast("int")
    rests = [
        (cut(half, size, shift), cut(quarter, half, shift)),
        (cut(half, size, shift), cut(zero, quarter)),
        (cut(zero, half), cut(last, size, shift)),
        (cut(zero, half), cut(half, last)),
    ]
    return F.array(*(F.concat_ws("\t", size.cast("string"), F.lit(str(i)), *rest) for i, rest in enumerate(rests)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words that one inserted, deleted or replaced letter sets apart, both ways."""
    size = F.length("word")
    chunks = words.select("word", F.explode(_keys(size, 0)).alias("key"))
    strings = chunks.union(words.select("word", F.explode(_keys(size + 1, -1)).alias("key")))
    met = chunks.join(strings.withColumnRenamed("word", "near"), "key")
    once = (F.length("word") > F.length("near")) | (F.col("word") < F.col("near"))
    pairs = saved(met.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct())
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): each word's last form. Every step at least multiplies the number of uses,
    so paths are short; each round halves them."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word of at least 7 letters and 2 uses: word, form (the most used word one edit away,
    if it is used at least 10 times as often; ties go to the first in code-point order), root
    (where the forms lead; the word itself without one), n (uses), n_near (words one edit away)
    and form_n.

    Null and empty texts have no words; repeated rows count each. Other columns are ignored; no
    document gives no rows.
    """
    uses = saved(word_uses(docs).where(F.col("n") >= LEAST_USES))
    pairs = near_words(uses.select("word")).join(uses.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = uses.join(near, "word", "left")
    enough = -F.col("best.n") >= MORE_USED * F.col("n")
    found = saved(
        joined.select(
            "word",
            F.when(enough, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
