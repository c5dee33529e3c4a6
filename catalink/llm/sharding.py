"""Deal a corpus to shards of equal bytes that stay narrow in language, source and size.

A k-d tree over the documents' metadata: each node is cut along its widest dimension at a
weighted median, the weight being bytes, until each leaf is one shard. All nodes of a level
are cut together, and a median comes from sums over ever finer key ranges, so that the
driver sees bounded histograms and the rows stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.numbering import with_rank
from catalink.sinks.scratch import saved

#: Bits of a key settled by one histogram. A key is a coordinate, a hash of the text and a
#: hash of the document, so that rows of equal coordinates can be told apart.
STEP = 12
TEXT_BITS = DOC_BITS = 2 * STEP
KEY_BITS = STEP + TEXT_BITS + DOC_BITS

#: Shares of a shard's bytes: a cut may miss its median by the first, and by the second to
#: keep equal texts together.
SLACK = 0.001
GROUP_SLACK = 0.02
#: Groups of equal texts that a cut may move to one side whole, before it takes the nearest
#: place between two groups instead.
MOVES = 4

DIMENSIONS = ("lang", "source", "size")


@dataclass
class Node:
    shard: int
    shards: int
    test: Column
    key: str = ""
    total: int = 0
    low: int = 0
    before: int = 0
    cut: int | None = None
    bits: int = field(default=KEY_BITS)
    moved: dict[bool, list[int]] = field(default_factory=lambda: {True: [], False: []})
    moved_left: int = 0

    @property
    def goal(self) -> float:
        """Bytes that belong on the left of the cut."""
        return self.total * (self.shards // 2) / self.shards

    def is_moved(self, left: bool) -> Column:
        """Whether a row's text was moved to that side."""
        text = F.shiftright(F.col(self.key), DOC_BITS).bitwiseAND((1 << TEXT_BITS) - 1)
        return text.isin(self.moved[left]) if self.moved[left] else F.lit(False)

    def is_left(self) -> Column:
        return ((F.col(self.key) < self.cut) & ~self.is_moved(False)) | self.is_moved(True)


def _text_order(name: str) -> Column:
    """A number that orders strings by their first six bytes; null comes first."""
    head = F.substring(F.encode(F.coalesce(F.col(name), F.lit("")), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")


def _points(docs: DataFrame) -> DataFrame:
    """One narrow row a document; equal texts share the coordinates of their group."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            _text_order("lang").alias("at_lang"),
            _text_order("source").alias("at_source"),
        )
    )
    groups = rows.groupBy("text_hash").agg(F.min("at_lang").alias("at_lang"), F.min("at_source").alias("at_source"))
    rows = rows.drop("at_lang", "at_source").join(groups, "text_hash").withColumn("at_size", F.log2("size"))
    ends = groups.agg(*(f(f"at_{d}") for d in DIMENSIONS[:2] for f in (F.min, F.max))).first()
    sizes = rows.agg(F.min("at_size"), F.max("at_size")).first()
    spans = dict(zip(DIMENSIONS, [ends[:2], ends[2:], sizes[:]]))
    tail = F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), DOC_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - DOC_BITS
    )

    def key(name: str) -> Column:
        low, high = (x or 0.0 for x in spans[name])
        place = (F.col(f"at_{name}") - low) / ((high - low) or 1.0) * ((1 << STEP) - 1)
        return (F.shiftleft(F.floor(place).cast("long"), TEXT_BITS + DOC_BITS) + tail).alias(name + "_key")

    return saved(rows.select("doc_id", "size", "text_crc32", *(key(d) for d in DIMENSIONS)))


def _choose(nodes: list[Node], of: "callable") -> Column:
    """The value of `of(i, node)` for the node that a row is in, else null."""
    out = F
    for i, node in enumerate(nodes):
        out = out.when(node.test, of(i, node))
    return out


def _find_medians(points: DataFrame, nodes: list[Node], slack: float) -> None:
    """Set each node's key dimension and cut."""
    place = _choose(nodes, lambda i, _: F.lit(i)).alias("node")
    keys = [d + "_key" for d in DIMENSIONS]
    wide = [(F.max(k) - F.min(k)).alias(k) for k in keys]
    for row in points.groupBy(place).agg(F.sum("size").alias("total"), *wide).where("node is not null").collect():
        node = nodes[row["node"]]
        node.total, node.key = row["total"], max(keys, key=lambda k: row[k])
    for node in nodes:
        if not node.total:
            node.cut, node.key = 0, keys[0]
    while open_nodes := [n for n in nodes if n.cut is None]:
        # Nodes that started anew after a move have more bits left than others; they go first.
        shift = max(n.bits for n in open_nodes) - STEP
        waiting = [n for n in open_nodes if n.bits == shift + STEP]
        key = _choose(waiting, lambda _, n: F.col(n.key))
        low = _choose(waiting, lambda _, n: F.lit(n.low))
        bin_ = F.shiftright(key - low, shift).alias("bin")
        free = _choose(waiting, lambda _, n: ~(n.is_moved(True) | n.is_moved(False)))
        inside = free & (key >= low) & (F.shiftright(key - low, shift) < (1 << STEP))
        bins = points.where(inside).groupBy(_choose(waiting, lambda i, _: F.lit(i)).alias("node"), bin_)
        sums: dict[int, list[tuple[int, int]]] = {}
        for n, b, size in sorted(bins.agg(F.sum("size")).collect()):
            sums.setdefault(n, []).append((b, size))
        for i, node in enumerate(waiting):
            _narrow(node, sums.get(i, []), shift, slack)


def _narrow(node: Node, bins: list[tuple[int, int]], shift: int, slack: float) -> None:
    """Move to the bin that holds the median, and cut there once that is close enough.

    A group of equal texts across the median goes to one side whole, and the median of the
    other rows is searched anew; only a group larger than a shard is cut by document.
    """
    for at, size in bins:
        if node.before + size >= node.goal:
            break
        node.before += size
    else:
        node.cut = node.low + (1 << (shift + STEP))
        return
    node.low += at << shift
    node.bits = shift
    shard = node.total / node.shards
    near = min(node.goal - node.before, node.before + size - node.goal)
    one_group = shift == DOC_BITS and size <= shard
    moves = sum(map(len, node.moved.values()))
    if near <= (GROUP_SLACK if shift == DOC_BITS else slack) * shard or not shift or (one_group and moves == MOVES):
        node.cut = node.low + (1 << shift) * (node.before + size - node.goal < node.goal - node.before)
    elif one_group:
        left = node.moved_left + size <= node.goal
        node.moved[left].append((node.low >> DOC_BITS) & ((1 << TEXT_BITS) - 1))
        node.moved_left += size * left
        node.before, node.low, node.bits = node.moved_left, 0, KEY_BITS


def sharded(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document: doc_id, size (UTF-8 bytes and 8 more), text_crc32, law, shard, slot and
    grown_shard (null: adding a shard moves documents in any shard).

    Shards get near equal bytes. Equal texts stay in one shard, unless their group has more
    bytes than a shard; it is then split by document. A null text counts as
    empty, a null language or source comes before all others, and repeated rows each take a
    slot. Other columns are ignored; no document gives no rows.
    """
    points = _points(docs)
    nodes = [Node(0, shards, F.lit(True))]
    while parents := [n for n in nodes if n.shards > 1]:
        _find_medians(points, parents, SLACK)
        children = []
        for n in parents:
            left, below = n.shards // 2, n.is_left()
            children += [Node(n.shard, left, n.test & below), Node(n.shard + left, n.shards - left, n.test & ~below)]
        nodes = [n for n in nodes if n.shards == 1] + children
    dealt = points.select("doc_id", "size", "text_crc32", _choose(nodes, lambda _, n: F.lit(n.shard)).alias("shard"))
    return with_rank(dealt, "shard", "slot", "doc_id", "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
