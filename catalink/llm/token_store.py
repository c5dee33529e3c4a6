"""Token ids of a corpus on disk: frequency-ranked numbers in a byte-aligned code.

Ids are replaced by their rank in the corpus, most frequent first, so that common ones
take one byte. A number takes one to four bytes; the lengths stand apart, two bits each,
four to a control byte. Decoding looks the control bytes up in a table of lengths and
gathers the data bytes with numpy, with no loop over ids.

The files are Parquet: one row a document (doc_id, n_tokens, place in its part, control
bytes, data bytes), in ascending doc_id order within and across parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.numbering import range_bounds
from catalink.llm.tokens import encoder
from catalink.llm.words import slices
from catalink.sinks.scratch import saved, shared_folder

END = 0

_SHIFTS = np.array([0, 2, 4, 6], dtype=np.uint8)
#: For each control byte, the byte lengths of its four numbers.
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, dtype="<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[: len(numbers)] = extra
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << _SHIFTS, axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    begins = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    out = raw[begins].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= raw[begins[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) of every text, an end id included, as bytes of the encoder's number type.
    They are written once, since both their counts and the files draw on them."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        end = np.array([END], dtype=coder.ids).tobytes()
        for batch in batches:
            for rows in slices(batch, limit=1 << 22):
                texts = [ids.tobytes() + end for ids in coder.encode(rows.column("text"))]
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": pa.array(texts, pa.binary())})

    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"), "zstd")


def token_counts(texts: DataFrame, definition: str) -> np.ndarray:
    """How often each id of the vocabulary occurs in all encoded texts."""
    coder = encoder(definition)
    size, kind = coder.tokenizer.get_vocab_size(), coder.ids

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                ids = b"".join(batch.column("ids").slice(i, 1_000).to_pylist())
                total += np.bincount(np.frombuffer(ids, dtype=kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": seen.astype(np.int32), "n": total[seen]})

    rows = texts.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size, dtype=np.int64)
    total[rows["id"]] = rows["n"]
    return total


def write_tokens(docs: DataFrame, definition: str, path: str) -> np.ndarray:
    """Write every text's ids and an end id to `path`; returns the ids in rank order.

    A null text counts as empty. Null doc_ids come first; rows of equal doc_id stay apart, in
    any order. Other columns are ignored. No document gives no rows.
    """
    spark = docs.sparkSession
    texts, kind = encoded(docs, definition), encoder(definition).ids
    by_rank = np.argsort(-token_counts(texts, definition), kind="stable").astype(np.uint32)
    rank_of = np.empty_like(by_rank)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(range_bounds(texts, "doc_id", parts), dtype=np.int64)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                rows = batch.slice(i, 1_000)
                ids = [np.frombuffer(x, dtype=kind) for x in rows.column("ids").to_pylist()]
                packed = [pack(rank_of[x]) for x in ids]
                doc_ids = rows.column("doc_id")
                part = np.searchsorted(cuts, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "left")
                yield pa.record_batch(
                    {
                        "part": part.astype(np.int32),
                        "doc_id": doc_ids,
                        "n_tokens": np.array(list(map(len, ids)), dtype=np.int64),
                        "control": pa.array([c for c, _ in packed], pa.binary()),
                        "data": pa.array([d for _, d in packed], pa.binary()),
                    }
                )

    coded = texts.mapInArrow(rank, "part int, doc_id long, n_tokens long, control binary, data binary")
    sorted_parts = coded.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    schema = "part int, doc_id long, n_tokens long, control binary, data binary, start_in_part long"
    sorted_parts.mapInArrow(_with_starts, schema).write.option("compression", "none").parquet(path)
    return by_rank


def _with_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of ids before each row in its part; rows come sorted by part."""
    last, total = -1, 0
    for batch in batches:
        part, size = batch.column("part").to_numpy(), batch.column("n_tokens").to_numpy()
        starts = np.cumsum(size) - size
        firsts = np.flatnonzero(np.diff(part, prepend=last))
        base = np.full(len(part), -total)
        for i in firsts:
            base[i:] = starts[i]
        starts = starts - base
        if len(part):
            last, total = part[-1], starts[-1] + size[-1]
        yield batch.append_column("start_in_part", pa.array(starts, pa.int64()))


def read_tokens(spark, path: str, by_rank: np.ndarray) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of its ids as little-endian unsigned 32-bit numbers."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
            sums = [zlib.crc32(by_rank[unpack(*row)].astype("<u4").tobytes()) for row in zip(*columns)]
            yield batch.drop_columns(["control", "data"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    files = spark.read.parquet(path)
    sizes = sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    begins = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, begin long")
    return (
        files.select("part", "doc_id", "start_in_part", "n_tokens", "control", "data")
        .mapInArrow(decode, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(begins), "part")
        .select("doc_id", (F.col("begin") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
    )


def stored_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Write a corpus as token files in the shared folder and describe it from these files."""
    path = shared_folder(docs.sparkSession)
    by_rank = write_tokens(docs, definition, path)
    return read_tokens(docs.sparkSession, path, by_rank)
