"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document is the set of its word shingles, hashed by one function; its sketch is the
k smallest hashes.  Two sets of similarity 0.8 or more share well over half of their
sketches, so they share a value even among the rarest ones, of which each document
puts up to k/2 + 1 into inverted lists.  Values that many unlike documents hold (a common
passage) are the last in that order and hardly ever enter a list.

Documents that share listed values form candidate groups.  Within a group the sketches
of all pairs are compared by their union, and what is left is compared on the full sets.
Large groups are cut into blocks, and each pair of blocks is one small piece of work that
returns links to representatives only, never all pairs.  Documents with equal sets count as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored
from pageprofile.llm.components import components
from pageprofile.llm.text_arrays import mix, pieces, shingles, words

SKETCH = 64
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 4_000_000
MATRIX_CELLS = 1 << 23
BIT_ROWS, ROW_BITS = 1024, 32768  # a filter of 4 MB, however many documents there are


def sets_of(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    hashes, first = shingles(words(texts, lower=True), n)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """Per row (id, text): set size, a 128-bit digest of the whole set, and its k smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = sets_of(part.column("text"), n)
                digest = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64) for s in sets]
                low, high = np.array(digest, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low), pa.array(high), pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n", "low", "high", "sketch"],
                )

    return docs.mapInArrow(sketch, "id long, n long, low long, high long, sketch array<long>")


def candidate_links(found: DataFrame) -> DataFrame:
    """Links between documents (id, sketch) that share one of their rarer sketch values, one per value and document."""
    values = found.select("id", F.size("sketch").alias("m"), F.explode("sketch").alias("v"))
    common = values.groupBy("v").agg(F.count("*").alias("docs")).filter("docs > 1")
    of_doc = Window.partitionBy("id")
    listed = (
        values.join(common, "v")
        .select("id", "m", "v", F.count("*").over(of_doc).alias("shared"), F.row_number().over(of_doc.orderBy("docs", "v")).alias("rank"))
        # values of no other document come first in the order
        .filter("m - shared + rank <= m - greatest(1, m div 2) + 1")
        .select("id", "v")
    )
    listed = stored(listed, "listed-values")
    return listed.join(listed.groupBy("v").agg(F.min("id").alias("first")), "v").filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over pairs with a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    sketch = [s[:SKETCH] for s in sets]
    held = np.array([len(s) for s in sketch])
    shared = overlaps(sketch)
    hopeful = 3 * shared >= held[:, None] + held - shared  # at least a third of the joint sketch
    np.fill_diagonal(hopeful, False)
    rows = np.flatnonzero(hopeful.any(1))
    label = np.arange(len(sets))
    if not len(rows):
        return label
    shared, sizes = overlaps([sets[i] for i in rows]), sizes[rows]
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    reach = np.arange(len(rows))
    while True:
        lower = np.where(linked, reach, len(rows)).min(1)
        lower = lower[lower]
        if (lower == reach).all():
            label[rows] = rows[reach]
            return label
        reach = lower


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = count > 1
    place = np.cumsum(kept) - 1
    row, column = row[kept[column]], place[column[kept[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float64), max(1, MATRIX_CELLS // len(sets))
    for start in range(0, int(kept.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), min(width, int(kept.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    sizes = [len(s) for s in sets]
    np.fill_diagonal(total, sizes)
    return total.astype(np.int64)


def likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and a few others.

    A table of bits, one for each hash of an id, goes to every task, so that most other texts
    stay out of the shuffle of a later join.  The table doesn't grow: with very many ids it lets more pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BIT_ROWS * ROW_BITS))
    row, bit = F.floor(place / ROW_BITS), place % ROW_BITS
    bits = ids.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    octet = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = texts.withColumn("row", row).join(F.broadcast(bits), "row")
    return held.filter(octet.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0).select(*texts.columns)


def exact_links(texts: DataFrame, grouped: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` that span every set of similar documents within the candidate groups.

    ``texts`` has (id, text), ``grouped`` has (id, n, group).
    """
    sizes = grouped.groupBy("group").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = stored(grouped.join(sizes.select("group", blocks.alias("blocks")), "group").select("id", "group", "blocks"), "candidates")
    tasks = math.ceil(dealt.count() / BLOCK_TEXTS) or 1

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("group"), part.column("blocks"), pa.array([s.tobytes() for s in sets_of(part.column("text"), n)], pa.binary())],
                    ["id", "group", "blocks", "set"],
                )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("id", "ascending")])
        ids, group = table.column("id").to_numpy(), table.column("group").to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table.column("set").to_pylist()]
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(ids)]
        first = [a + similar(sets[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
        other = ids[np.concatenate(first)] if first else ids
        return pa.table({"a": ids[ids != other], "b": other[ids != other]})

    full = likely_among(texts, dealt).join(dealt, "id").mapInArrow(load, "id long, group long, blocks int, set binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = full.select("id", "group", "set", "blocks", own.cast("int").alias("own"), other.alias("other")).select(
        "id", "group", "set",
        # small groups share a task; each pair of blocks of a large group has its own
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.col("group")).alias("task"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("i"),
        F.greatest("own", "other").alias("j"),
    )
    return paired.groupBy("task", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns per row ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept``, true for that document.  A text with fewer than n words is one
    shingle; an empty or null text has none and is linked with nothing.  Ids are integers;
    rows with the same id and text all stay, other columns are ignored.  Texts of any length are
    compared whole; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(sketches(texts, n), "sketches")
    alike = found.filter("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first"))
    alike = stored(found.select("id", "n", "low", "high").join(alike, ["n", "low", "high"], "left").select("id", "n", F.coalesce("first", "id").alias("first")), "equal-sets")
    single = found.join(alike.filter("id = first and n > 0").select("id"), "id").dropDuplicates(["id"])
    groups = components(candidate_links(single.select("id", "sketch")))
    grouped = single.select("id", "n").join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id")
    merged = components(exact_links(texts, grouped, n, percent))
    return (
        alike.join(merged.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
