"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed character n-grams, present in a text or not.  Each is scaled by
its naive Bayes log-count ratio: the log of how much likelier toxic texts are to hold
it than others.  A logistic regression is trained on the scaled features.  The ratio
gives rare but telling n-grams weight from the start; the regression takes it from
those that only come along with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored
from pageprofile.llm.text_arrays import pieces

SIZES = (4, 5, 6)
TABLE_BITS = 20
SAMPLE = 8_000  # labelled texts that the classifier learns from at most, half of each class if there are enough
LEAST_TEXTS = 3  # training texts that must hold an n-gram
LEAST_RATIO = 0.7  # n-grams about as likely in either class are left out
ROUNDS = 300
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Weight of each hashed n-gram (0 for most), and the log odds of a text without any of them."""

    weight: np.ndarray
    bias: float


def ngrams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n-gram size the hashes of all n-grams in order of their start, and where each text ends.

    The start and end of a text count as characters.
    """
    gap = "\0" * max(SIZES)
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer(gap.join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(t) + len(gap) for t in lowered])
    rolled, found = chars, []
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * _FACTOR + chars[n - 1 :]
        if n in SIZES:
            found.append(((rolled * _FACTOR) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
    return found, ends


def held(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a wanted n-gram that it holds, each once."""
    found, ends = ngrams(texts)
    pairs = []
    for grams in found:
        hit = np.flatnonzero(wanted[grams])
        text = np.minimum(np.searchsorted(ends, hit, side="right"), len(texts) - 1)
        pairs.append((text.astype(np.int64) << TABLE_BITS) | grams[hit])
    pair = np.unique(np.concatenate(pairs))
    return pair >> TABLE_BITS, pair & ((1 << TABLE_BITS) - 1)


def telling_ngrams(sample: DataFrame, sizes: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that enough texts (text, toxic) hold, much likelier in one class, and the log ratio of each (ascending)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros((2, 1 << TABLE_BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                held_by[label, np.unique(np.concatenate(ngrams([text.as_py()])[0]))] += 1
        gram = np.flatnonzero(held_by.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(gram), *(pa.array(n[gram].astype(np.int64)) for n in held_by)], ["gram", "clean", "toxic"])

    summed = sample.mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2))
    found = summed.filter((F.col("clean") + F.col("toxic") >= LEAST_TEXTS) & (F.abs(ratio) >= LEAST_RATIO)).select("gram", ratio.alias("ratio")).toArrow()
    gram, ratio = (found.column(c).to_numpy() for c in ("gram", "ratio"))
    order = np.argsort(gram)
    return gram[order], ratio[order]


def fit(sample: DataFrame, rate: float) -> Model:
    """Trains the classifier on texts (text, toxic); ``rate`` is the share of toxic texts to expect where it is used.

    The driver gets the numbers of the telling n-grams that each text holds, and no text.
    """
    size = 1 << TABLE_BITS
    prior = float(np.log(max(rate, 1e-4) / max(1 - rate, 1e-4)))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(size, np.float32), prior)
    used, scale = telling_ngrams(sample, sizes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(size, bool)
        wanted[used] = True
        for batch in batches:
            for part in pieces(batch, "text"):
                text, gram = held(part.column("text").to_pylist(), wanted)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(used, gram).astype(np.int32)))], ["toxic", "grams"])

    blocks = []
    for batch in sample.mapInArrow(find, "toxic int, grams array<int>").toArrow().to_batches():
        grams = batch.column("grams")
        text = np.repeat(np.arange(batch.num_rows, dtype=np.int32), grams.value_lengths().to_numpy())
        blocks.append((text, grams.flatten().to_numpy(), batch.column("toxic").to_numpy()))
    texts = sum(sizes.values())
    weight, bias, moment, square = np.full(len(used), 0.01), 0.0, np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, ROUNDS + 1):  # Adam on the regularised log loss
        scaled, slope = scale * weight, np.zeros(len(used) + 1)
        for text, column, label in blocks:
            margin = np.bincount(text, scaled[column], len(label)) + bias
            error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - label
            slope[:-1] += np.bincount(column, error[text], len(used))
            slope[-1] += error.sum()
        slope /= texts
        slope[:-1] = scale * slope[:-1] + 1e-4 * weight
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.02 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    table = np.zeros(size, np.float32)
    table[used] = scale * weight
    seen = sizes[1] / texts
    return Model(table, float(bias + prior - np.log(seen / (1 - seen))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """Learns from at most ``sample`` labelled texts, picked by a hash of their id.

    Rows of ``labels`` without a label or a text are ignored.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
    rate = known.agg(F.avg("toxic")).first()[0]
    if rate is None:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), float(np.log(1e-4)))
    picked = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(sample // 2) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).filter("text is not null")
    return fit(stored(texts.join(picked[0].union(picked[1]), "_id").select("text", "toxic"), "training-texts"), rate)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id and ``score``, the probability from 0 to 1 that the text is toxic.

    An empty or null text gets the score of a text without telling n-grams.  Repeated
    rows stay; other columns are ignored.
    """
    used = np.flatnonzero(model.weight).astype(np.int32)
    values, bias = model.weight[used], model.bias

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << TABLE_BITS, np.float32)
        weight[used] = values
        for batch in batches:
            for part in pieces(batch, "text"):
                text, gram = held(part.column("text").to_pylist(), weight != 0)
                margin = np.bincount(text, weight[gram], part.num_rows) + bias
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -40, 40))))], ["id", "score"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(rate, f"id {read.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
