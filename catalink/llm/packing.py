"""Pack tokenised documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, not over pieces: best fit takes the
lengths in descending order and puts whole runs of equal pieces into runs of equally full
sequences. Its size depends on the sequence length alone. Each piece then takes the slot
planned for its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.numbering import with_rank
from catalink.llm.tokens import encoder
from catalink.llm.words import slices
from catalink.sinks.scratch import saved

END = 0


class Rule(NamedTuple):
    """Pieces of `length` ranked `first` to `last` go to sequences from `sequence` on,
    `each` to a sequence, the first of them at `at`."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    at: int


def plan(counts: dict[int, int], capacity: int) -> list[Rule]:
    """Best fit decreasing over counts of pieces by length."""
    rules: list[Rule] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by free room: (first sequence, sequences)
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, run: tuple[int, int]) -> None:
        if room and run[1]:
            if room not in open_runs:
                bisect.insort(rooms, room)
            open_runs.setdefault(room, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            i = bisect.bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                start, size = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[i]
            else:
                room, start, size = capacity, sequences, -(-rest // (capacity // length))
                sequences += size
            each = min(room // length, rest)
            used = min(size, rest // each)
            rules.append(Rule(length, rank, rank + used * each - 1, each, start, capacity - room))
            leave(room - each * length, (start, used))
            leave(room, (start + used, size - used))
            rank, rest = rank + used * each, rest - used * each
    return rules


def token_pieces(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Per piece of a tokenised document: doc_id, piece, start, length and ids_crc32.

    A null text counts as empty; each document ends with id 0. Only documents of more than
    `capacity` ids are cut.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            for rows in slices(batch, limit=1 << 22):
                texts = [np.append(ids, END).astype("<u4") for ids in coder.encode(rows.column("text"))]
                sizes = np.array([len(ids) for ids in texts])
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                sums = [zlib.crc32(texts[i][s : s + capacity].tobytes()) for i, s in zip(owner, start)]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id").take(pa.array(owner)),
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": np.minimum(sizes[owner] - start, capacity),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Per piece its place: sequence_id and offset, beside the columns of `token_pieces`.

    Repeated rows are packed each; ties among equal lengths go by doc_id and piece. Columns
    other than doc_id and text are ignored. No document gives no pieces.
    """
    pieces = saved(token_pieces(docs, definition, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, last long, each long, sequence long, at long"
    rules = docs.sparkSession.createDataFrame(plan(counts, capacity), schema)
    nth = F.col("rank") - F.col("first")
    return (
        with_rank(pieces, "length", "rank", "doc_id", "piece", "ids_crc32")
        .join(F.broadcast(rules), "length")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            F.expr("sequence + (rank - first) div each").alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )
