"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits all documents again and again at a weighted median: it takes the
metadata dimension (source, language or size) in which a node is widest, and cuts
where the bytes on either side match the number of shards that the side becomes.
A shard thus holds documents that are alike, and all shards are equal in bytes.

Medians are found by histograms that Spark sums over all rows, for all nodes of a
level in one pass; each pass looks closer at the bins in which the medians lie.
Only histograms reach the driver, and their size depends on the number of shards.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored, with_slots

BINS = 1024
AXIS_BITS, TIE_BITS = 21, 32
ROWS_PER_GROUP = 50_000


class Node(NamedTuple):
    """A node of the tree (its children are 2n and 2n + 1) that becomes ``shards`` shards from ``first`` on."""

    number: int
    shards: int
    first: int


class Cut(NamedTuple):
    """Rows whose key on the axis is below ``key`` go to the left child."""

    axis: str
    key: int


def _key(axis: str) -> Column:
    """Order of the rows on an axis; rows that are equal there follow their text and then their id."""
    return F.shiftleft(F.col(axis), TIE_BITS) + F.col("_tie")


def _node(cuts: dict[int, Cut]) -> Column:
    """The number of the deepest node that a row belongs to."""

    def walk(n: int) -> Column:
        return F.when(_key(cuts[n].axis) < cuts[n].key, walk(2 * n)).otherwise(walk(2 * n + 1)) if n in cuts else F.lit(n)

    return walk(1)


def _of_node(values: dict[int, Column]) -> Column:
    """The value of the row's node; null for other nodes."""
    low = min(values)
    return F.get(F.array(*[values.get(n, F.lit(None)) for n in range(low, max(values) + 1)]), F.col("_node") - low)


def _medians(rows: DataFrame, nodes: list[Node], axis: dict[int, str], tolerance: float) -> dict[int, Cut]:
    """Where to cut each node, so that the bytes left of the cut are its left shards' part."""
    span = {n.number: (0, 1 << (AXIS_BITS + TIE_BITS)) for n in nodes}
    left = dict.fromkeys(span, 0)  # bytes below the span
    target: dict[int, float] = {}
    cuts: dict[int, Cut] = {}
    while span:
        width = {n: max(1, -(-(hi - lo) // BINS)) for n, (lo, hi) in span.items()}
        key = _of_node({n: _key(axis[n]) for n in span})
        look = _of_node({n: F.struct(F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"), F.lit(width[n]).cast("long").alias("w")) for n, (lo, hi) in span.items()})
        inside = rows.select("_node", "size", key.alias("k"), look.alias("look")).select("_node", "size", "k", "look.*").filter("k >= lo and k < hi")
        bins: dict[int, list] = {n: [] for n in span}
        for r in inside.groupBy("_node", F.expr("(k - lo) div w").alias("bin")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():
            bins[r["_node"]].append((r["bin"], r["bytes"], r["n"]))
        for node in [n for n in nodes if n.number in span]:
            n, (lo, _) = node.number, span[node.number]
            target.setdefault(n, sum(b for _, b, _ in bins[n]) * (node.shards // 2) / node.shards)
            for place, size, count in sorted(bins[n]):
                if left[n] + size >= target[n]:
                    break
                left[n] += size
            start = lo + place * width[n]
            if count > 1 and width[n] > 1 and size > tolerance:
                span[n] = (start, start + width[n])
                continue
            nearer_after = left[n] + size - target[n] < target[n] - left[n]
            cuts[n] = Cut(axis[n], start + width[n] * nearer_after)
            del span[n]
    return cuts


def _widest(rows: DataFrame, axes: list[str]) -> dict[int, str]:
    """Per node with rows the axis on which its rows lie furthest apart."""
    ends = rows.groupBy("_node").agg(*[(F.max(a) - F.min(a)).alias(a) for a in axes]).collect()
    return {r["_node"]: max(axes, key=lambda a: r[a]) for r in ends}


def shard_by_bytes(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang"), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Puts every row of ``docs`` into one of ``shards`` shards of near-equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text and 8 more; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard, counted from 0
    without gaps.  Nulls are values like any other.  Repeated rows each get a slot.
    Missing dimensions are left out, other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = [F.pmod(F.hash(F.col(c).cast("string")), F.lit(1 << 20)).cast("long").alias(f"_axis{i}") for i, c in enumerate(d for d in dimensions if d in docs.columns)]
    measured = docs.select(F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *named)
    axes = [c for c in measured.columns if c.startswith("_axis")] + ["_size"]
    rows = stored(
        measured.withColumns({
            "_size": F.least(F.log2("size") * (1 << 15), F.lit((1 << AXIS_BITS) - 1)).cast("long"),
            # the top half of the tie comes from the text, so that equal texts stay close
            "_tie": F.shiftleft(F.pmod(F.xxhash64("text_crc32"), F.lit(1 << 16)), 16) + F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 16)),
        }),
        "shards",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("n")).first()

    cuts: dict[int, Cut] = {}
    level, leaves = [Node(1, shards, 0)], []
    while level:
        leaves += [n for n in level if n.shards == 1]
        level = [n for n in level if n.shards > 1]
        placed = rows.withColumn("_node", _node(cuts)).filter(F.col("_node").isin([n.number for n in level])) if level else rows
        axis = _widest(placed, axes) if level else {}
        cuts |= _medians(placed, [n for n in level if n.number in axis], axis, total["bytes"] / shards / 1000)
        cuts |= {n.number: Cut(axes[-1], 0) for n in level if n.number not in axis}  # a node without rows
        level = [child for n in level for child in (Node(2 * n.number, n.shards // 2, n.first), Node(2 * n.number + 1, n.shards - n.shards // 2, n.first + n.shards // 2))]

    shard = _of_node({n.number: F.lit(n.first) for n in leaves})
    groups = math.ceil(total["n"] / shards / ROWS_PER_GROUP) or 1
    dealt = rows.withColumn("_node", _node(cuts)).select(
        id_col, "size", "text_crc32", shard.cast("int").alias("shard"), F.pmod(F.xxhash64(F.col(id_col), "text_crc32"), F.lit(groups)).alias("_group")
    )
    return with_slots(dealt, "shard", "_group", [id_col, "text_crc32"])
