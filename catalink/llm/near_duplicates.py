"""Near-duplicate documents by SuperMinHash, banding, exact confirmation and union-find.

Documents are compared as sets of word shingles. Documents with equal sets form one node, so
exact copies never meet one by one. Nodes that agree in a whole band of their signature are
candidates; a link holds only if the full sets overlap enough. In a crowded band, nodes are
tried against a few of its members, which joins most of them. Those still apart are compared
only where they share rare shingles, as linked sets must. So no link between components is
lost, and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.components import components
from catalink.llm.minhash import LANES, signatures
from catalink.llm.words import mix, shingles, slices, split_words
from catalink.sinks.scratch import saved

SHINGLE = 5
#: Least intersection for each 100 members of the union.
LEAST_OVERLAP = 75
#: Lanes in a band. 40 bands of 6 miss a pair at the threshold once in 2,500.
ROWS = 6
#: A band's members are compared pair by pair if there are no more than this.
CROWD = 12
#: Members of a crowded band that all others are tried against first. They are chosen alike in
#: every band, so that a group meets the same few in all its bands.
CENTRES = 2
#: How often new centres are chosen among the members still apart.
TURNS = 2
#: Signature bits (one a lane) in which linked nodes may differ: at the threshold 30 of 240 do
#: on average, with a standard deviation of 5.
MOST_BITS_APART = 58

_U64 = np.uint64


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and their text's index."""
    hashes, owners = shingles(split_words(column), SHINGLE)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, LANES + 1, dtype=_U64)) | _U64(1)
    for batch in batches:
        for part in slices(batch):
            hashes, owners = shingle_sets(part.column("text"))
            sizes = np.bincount(owners, minlength=part.num_rows)
            lanes = signatures(hashes, owners, part.num_rows)
            bands = mix((mix(lanes) * salts).reshape(part.num_rows, -1, ROWS).sum(2))
            packed = np.packbits(lanes.astype(np.uint8) & 1, axis=1)
            bits = np.zeros((part.num_rows, 32), dtype=np.uint8)
            bits[:, : packed.shape[1]] = packed
            node = mix(np.bincount(owners, minlength=part.num_rows).astype(_U64))
            np.add.at(node, owners, mix(hashes))
            starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            short = (hashes & _U64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": sizes,
                    "node": node.view(np.int64),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    "bits": pa.array(list(bits.view(np.int64)), pa.list_(pa.int64())),
                    "members": pa.ListArray.from_arrays(pa.array(starts), pa.array(short)),
                }
            )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose full sets overlap enough."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= LEAST_OVERLAP * union).select("a", "b")


def _apart(crowd: DataFrame, links: DataFrame) -> DataFrame:
    """(band, node, root) of the bands whose members do not hang together yet."""
    rooted = crowd.select("band", "node").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return saved(rooted.join(split.select("band"), "band", "left_semi"))


def _with_centres(apart: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of all members with a few of their band."""
    picks = [F.min_by(F.struct("node", "root"), F.xxhash64("node", F.lit(turn * CENTRES + i))) for i in range(CENTRES)]
    centres = apart.groupBy("band").agg(F.array_distinct(F.array(*picks)).alias("centres"))
    met = apart.join(centres.select("band", F.explode("centres").alias("centre")), "band").where("root != centre.root")
    return met.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()


def _sharing_rare(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that can still be links: they share one of their rarest shingles.

    With all shingles ordered by how many sets hold them, and two sets that must share n of
    them, one is among the first size - n + 1 of both. The wording that a crowd has in common
    comes last and joins nobody.
    """
    rest = apart.select("node", "root").distinct().join(sets, "node")
    held = rest.select("node", "root", F.size("members").alias("size"), F.explode("members").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count("*").alias("uses"))
    ordered = held.join(uses, "shingle").groupBy("node", "root", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("held"))
    # A partner has three quarters of the size at least, so a quarter of the places can count.
    some = F.slice("held", F.lit(1), F.expr("cast(size - ceil(3 * size / 4) + 1 as int)"))
    rare = saved(ordered.select("node", "root", "size", F.posexplode(some).alias("place", "rare")).where("rare.uses > 1").select("node", "root", "size", "place", "rare.shingle"))

    one, two = rare.alias("one"), rare.alias("two")
    both = F.col("one.size") + F.col("two.size")
    spare = [F.col(f"{x}.size") - F.ceil(LEAST_OVERLAP * both / (100 + LEAST_OVERLAP)) for x in ("one", "two")]
    early = (F.col("one.place") <= spare[0]) & (F.col("two.place") <= spare[1])
    alike = (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.root") != F.col("two.root")) & (F.col("one.node") < F.col("two.node"))
    return one.join(two, alike & early).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()


def _links(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) of all nodes that are linked with another one."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = saved(banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))
    few = shared.where(F.col("size") <= CROWD).join(nodes.select("node", "n_shingles", "bits"), "node")
    one, two = few.alias("one"), few.alias("two")
    apart = sum(F.bit_count(F.col("one.bits")[i].bitwiseXOR(F.col("two.bits")[i])) for i in range(4))
    smaller, larger = F.least("one.n_shingles", "two.n_shingles"), F.greatest("one.n_shingles", "two.n_shingles")
    close = (100 * smaller >= LEAST_OVERLAP * larger) & (apart <= MOST_BITS_APART)
    pairs = one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.node") < F.col("two.node")) & close)
    links = saved(_confirmed(pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct(), sets))

    crowd = shared.where(F.col("size") > CROWD)
    for turn in range(TURNS):
        crowd = _apart(crowd, links)
        links = links.union(saved(_confirmed(_with_centres(crowd, turn), sets)))
    return components(links.union(_confirmed(_sharing_rare(_apart(crowd, links), sets), sets)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (least doc_id that links lead to) and
    kept (whether that is its own).

    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows
    are copies of each other; a null doc_id takes part, but names no component while another
    member can. Other columns are ignored; no document gives no rows.
    """
    schema = "doc_id long, n_shingles long, node long, bands array<long>, bits array<long>, members array<int>"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(rows.mapInArrow(_sketch, schema))
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # Rows of a node differ in doc_id alone, so any of them serves.
    about = ("n_shingles", "bands", "bits", "members")
    nodes = saved(filled.groupBy("node").agg(*(F.first(c).alias(c) for c in about)))
    linked = _links(nodes, nodes.select("node", "members"))
    labels = firsts.join(linked, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = firsts.join(linked, "node", "left").join(labels, "root", "left")
    named = named.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    member = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    component = F.coalesce("component_id", "doc_id")
    return member.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
