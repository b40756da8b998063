"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own.  Every pair of
codewords is a cell, so two small codebooks make a fine grid.  A vector is listed in the
cell of its two nearest codewords.  To find its neighbours, it walks through the two
sequences of codewords, nearest first, and visits the cells that they combine to, until
neighbours at the very threshold would have been met with the wanted probability.  How far
that is comes from trial neighbours, made around a sample of the vectors.  What meets in a
cell is compared by the exact cosine, so no pair below the threshold is ever linked.

A cell with many vectors is cut into blocks, and every two blocks are a piece of work of
their own.  Equal vectors are compared once and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored
from pageprofile.llm.components import components
from pageprofile.llm.text_arrays import mix

SAMPLE = 16_384  # vectors from which the codebooks are learned; all others are only listed
CELL_VECTORS = 64  # vectors that a cell holds on average, were all equally full
MOST_WORDS = 1024  # codewords of a half
RECALL = 0.99  # share of the neighbours right at the threshold that must be met; closer ones are met more often
BLOCK = 2048
TASK_ROWS = 4096
STEPS = 10


class Codebooks(NamedTuple):
    """Codewords of both halves, the distances between those of a half, and how far a walk goes."""

    words: list[np.ndarray]
    apart: list[np.ndarray]
    width: int
    reach: float


def unit_rows(vectors: list[bytes], kind: str, width: int | None = None) -> np.ndarray:
    """Stored vectors as rows of length 1 in double precision, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, kind) for v in vectors]
    wide = width or len(rows[0])
    if all(len(r) == wide for r in rows):
        table = np.array(rows, np.float64)
    else:
        table = np.zeros((len(rows), wide))
        for i, row in enumerate(rows):
            table[i, : len(row)] = row
    table /= np.abs(table).max(1, keepdims=True)  # squares of very large or small numbers would not fit
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def usable(vectors: DataFrame, kind: str) -> DataFrame:
    """The rows (id, label, vector) with the vector's bytes, null if it can't be compared with any other."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(kind)  # a null number is not a number
            end = np.cumsum(size)
            odd, ink = (np.concatenate(([0], np.cumsum(x))) for x in (~np.isfinite(flat), flat != 0))
            good = (odd[end] == odd[end - size]) & (ink[end] > ink[end - size]) & pc.is_valid(batch.column("label")).to_numpy(zero_copy_only=False)
            held = [flat[b - n : b].tobytes() if g else None for b, n, g in zip(end, size, good, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(held, pa.binary())], ["id", "label", "vector"])

    return vectors.mapInArrow(read, "id long, label long, vector binary")


def codewords(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of the points by k-means from evenly spread points."""
    words = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(STEPS):
        nearest = ((words**2).sum(1) - 2 * points @ words.T).argmin(1)
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        size = np.bincount(nearest, minlength=count)
        words[size > 0] = total[size > 0] / size[size > 0, None]
    return words


def detours(books: Codebooks, half: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point how far it lies from where each codeword would be its nearest, and its nearest one."""
    words, apart = books.words[half], books.apart[half]
    square = (points**2).sum(1)[:, None] + (words**2).sum(1) - 2 * points @ words.T
    nearest = square.argmin(1)
    gap = np.maximum(apart[nearest], 1e-12)
    return np.maximum(square - square[np.arange(len(points)), nearest][:, None], 0) / (2 * gap), nearest


def learn(sample: np.ndarray, total: int, least: float, recall: float) -> Codebooks:
    """Codebooks for ``total`` vectors like those of the sample, and the reach that the recall asks for."""
    width, cut = sample.shape[1], sample.shape[1] // 2
    count = int(min(MOST_WORDS, len(sample), max(1, np.ceil(np.sqrt(total / CELL_VECTORS)))))
    words = [codewords(half, count) for half in (sample[:, :cut], sample[:, cut:])]
    apart = [np.sqrt(np.maximum((w**2).sum(1)[:, None] + (w**2).sum(1) - 2 * w @ w.T, 0)) for w in words]
    books = Codebooks(words, apart, width, 0.0)
    aside = np.random.default_rng(11).standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    trial = least * sample + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cost = np.zeros(len(sample))
    for half, part in enumerate((slice(0, cut), slice(cut, width))):
        cost += detours(books, half, sample[:, part])[0][np.arange(len(sample)), detours(books, half, trial[:, part])[1]] ** 2
    return books._replace(reach=float(np.quantile(cost, recall)))


def visits(books: Codebooks, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home cell of each point, and every visit: the point's row and the cell."""
    cut, count = books.width // 2, len(books.words[0])
    (first, i), (second, j) = (detours(books, half, points[:, part]) for half, part in enumerate((slice(0, cut), slice(cut, books.width))))
    order = np.argsort(second, axis=1, kind="stable")
    sequence = np.take_along_axis(second, order, 1) ** 2
    row, word = np.nonzero(first**2 <= books.reach)
    left = books.reach - first[row, word] ** 2
    # for each codeword of one half, those of the other half are met in order, until the reach is used up
    steps = np.array([np.searchsorted(sequence[r], x, side="right") for r, x in zip(row, left, strict=True)], int)
    place = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    visitor = np.repeat(row, steps)
    return i * count + j, visitor, np.repeat(word, steps) * count + order[visitor, place]


def linked_within(probes: np.ndarray, members: np.ndarray, probe_id: np.ndarray, member_id: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Per probe the number of linked members; and links that join all that reach each other here."""
    near = (probes @ members.T >= least) & (probe_id[:, None] != member_id)
    count = near @ copies
    row, column = np.flatnonzero(count), np.flatnonzero(near.any(0))
    near = near[np.ix_(row, column)]
    none = np.iinfo(np.int64).max
    low, other = probe_id[row], member_id[column]
    while len(row):
        fresh = np.minimum(other, np.where(near, low[:, None], none).min(0))
        lower = np.minimum(low, np.where(near, fresh, none).min(1))
        if (lower == low).all() and (fresh == other).all():
            break
        low, other = lower, fresh
    return count, np.concatenate((probe_id[row], member_id[column])), np.concatenate((low, other))


def near_vectors(
    vectors: DataFrame, least: float = 0.98, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links vectors of the same label whose cosine is ``least`` or more.

    Returns per row ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id that links lead to) and ``kept``, true for that row.  A vector that is
    null, empty or zero, or holds a null, NaN or infinite number, and one without a label are linked with
    nothing; nor are vectors of different length.  Repeated rows all stay and are linked with each
    other.  Ids and labels are integers; other columns are ignored; an empty table gives none.

    Links found are exact.  Of the pairs right at the threshold at least about ``recall`` are
    found, closer ones hardly ever missed.
    """
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    read = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    found = stored(usable(read, kind).withColumn("digest", F.md5("vector")), "vectors")
    compared, alone = found.filter("vector is not null"), found.filter("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # the digest stands for the vector, whose bytes stay out of the grouping
    alike = compared.groupBy("label", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    known = stored(compared.select("id", "label", "digest").join(alike, ["label", "digest"]).select("id", "label", "digest", "first", "copies"), "equal-vectors")
    single = compared.join(known.filter("id = first").select("id", "label", "digest", "copies").dropDuplicates(["id", "label", "digest"]), ["id", "label", "digest"])
    single = stored(single.dropDuplicates(["id", "label", "digest"]).select("id", "label", "copies", "vector"), "single-vectors")

    total = single.count()
    if total:
        sample = single.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().column("vector").to_pylist()
        width = single.agg(F.max(F.octet_length("vector"))).first()[0] // np.dtype(kind).itemsize
        books = learn(unit_rows(sample, kind, width), total, least, recall)
        links = stored(cell_links(single, books, kind, least), "vector-links")
        groups = components(links.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
        counts = links.groupBy("id").agg(F.sum("n").alias("n")).filter("n > 0")
        ends = counts.join(groups, F.col("id") == F.col("node"), "full").select(F.coalesce("id", "node").alias("first"), "n", "component")
        linked = known.join(ends, "first", "left").select(
            "id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
        )
        alone = linked.union(alone)
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def cell_links(single: DataFrame, books: Codebooks, kind: str, least: float) -> DataFrame:
    """Per vector (id, label, copies, vector) and piece of work, linked vectors ``n`` and links ``id``-``other``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                held = part.column("vector").to_pylist()
                home, visitor, cell = visits(books, unit_rows(held, kind, books.width))
                row = np.concatenate((np.arange(len(held)), visitor))
                # only vectors of one label and length meet
                own = mix(part.column("label").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.array([len(v) for v in held], np.uint64))
                key = mix(own[row] + np.concatenate((home, cell)).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(np.arange(len(row)) < len(held)), taken.column("id"), taken.column("copies"), taken.column("vector")],
                    ["cell", "member", "id", "copies", "vector"],
                )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, member, ids, copies = (table.column(c).to_numpy() for c in ("cell", "member", "id", "copies"))
        held = table.column("vector").to_pylist()
        cuts, out = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            lists, asks = a + np.flatnonzero(member[a:b]), a + np.flatnonzero(~member[a:b])
            if not len(lists) or not len(asks) or b - a == 2 and ids[a] == ids[a + 1]:
                continue  # most cells hold one vector and its own visit
            rows = unit_rows(held[a:b], kind)
            count, one, other = linked_within(rows[asks - a], rows[lists - a], ids[asks], ids[lists], copies[lists], least)
            hit = np.flatnonzero(count)
            joined = np.flatnonzero(one != other)
            out.append((np.concatenate((ids[asks][hit], one[joined])), np.concatenate((count[hit], np.zeros(len(joined), np.int64))), np.concatenate((np.full(len(hit), -1), other[joined])), np.arange(len(hit) + len(joined)) < len(hit)))
        one, n, other, counted = (np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.int64) for i in range(4))
        return pa.table({"id": pa.array(one, pa.int64()), "n": pa.array(n, pa.int64()), "other": pa.array(other, pa.int64(), mask=counted.astype(bool))})

    dealt = stored(single.mapInArrow(place, "cell long, member boolean, id long, copies long, vector binary"), "cells")
    tasks = dealt.count() // TASK_ROWS + 1
    large = dealt.groupBy("cell").agg(F.count_if("member").alias("m"), F.count("*").alias("rows")).filter(F.col("rows") > BLOCK)
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    spread = dealt.join(large.select("cell", blocks(F.col("m")).alias("lists"), blocks(F.col("rows") - F.col("m")).alias("asks")), "cell", "left")
    of_member, other_side = lambda n: F.pmod(F.xxhash64("id"), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1))
    rows = ["cell", "member", "id", "copies", "vector"]
    small = spread.filter("lists is null").select(*rows, F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    split = spread.filter("lists > 0")
    listed = split.filter("member").select(*rows, F.col("cell").alias("task"), of_member(F.col("lists")).alias("i"), other_side(F.col("asks")).alias("j"))
    asking = split.filter("not member").select(*rows, F.col("cell").alias("task"), other_side(F.col("lists")).alias("i"), of_member(F.col("asks")).alias("j"))
    return small.union(listed).union(asking).groupBy("task", "i", "j").applyInArrow(compare, "id long, n long, other long")
