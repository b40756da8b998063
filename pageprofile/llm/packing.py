"""Training batches with little padding, from length buckets that are chosen optimally.

All texts are cut into sequences of at most the context length.  Their lengths form a
histogram, and dynamic programming over it finds the bucket limits for which padding each
sequence to its bucket's limit wastes the fewest tokens.  Within a bucket, sequences fill
batches up to the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored, with_slots

CONTEXT = 8192
BUCKETS = 16
BATCH_TOKENS = 1 << 18
ROWS_PER_GROUP = 50_000


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The limits of at most ``buckets`` buckets that need the least padding for these lengths (ascending)."""
    upto, tokens = np.concatenate(([0], np.cumsum(counts))), np.concatenate(([0], np.cumsum(counts * lengths)))
    padding = lambda i, j: lengths[j - 1] * (upto[j] - upto[i]) - (tokens[j] - tokens[i])  # lengths i to j - 1 in one bucket
    n = len(lengths)
    least, chosen = np.array([0.0, *(padding(0, j) for j in range(1, n + 1))]), []
    for _ in range(1, min(buckets, n)):
        cost, start = np.zeros(n + 1), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            each = least[:j] + padding(np.arange(j), j)
            start[j] = each.argmin()
            cost[j] = each[start[j]]
        least = cost
        chosen.append(start)
    limits, j = [], n
    for start in reversed(chosen):
        if j:
            limits.append(int(lengths[j - 1]))
            j = start[j]
    return sorted({*limits, *([int(lengths[j - 1])] if j else [])})


def byte_tokens(text_col: str = "text") -> Column:
    """Tokens of a byte-level model: one for each UTF-8 byte, and one for the end of the text."""
    return F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1


def pack(docs: DataFrame, length: Column | None = None, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, id_col: str = "doc_id", text_col: str | None = None) -> DataFrame:
    """Puts every token of every text into a training batch.

    Returns per sequence: the id, ``part`` (from 0; longer texts have several), its ``start`` and
    ``length`` in tokens, the ``bucket`` (length that it is padded to), the ``batch`` within the
    bucket and its ``place`` in the batch.  ``length`` gives the tokens of a row, by default
    :func:`byte_tokens`; rows of null or no tokens give no sequence.  Repeated rows each get
    their own; other columns are ignored.  The driver gets a count per length, of which there
    are no more than ``context``.

    With ``text_col`` a sequence also has its ``content``: those of the text's UTF-8 bytes that are its
    byte tokens, without the one for the end of the text.
    """
    carried = [] if text_col is None else ["content"]
    measured = docs.select(F.col(id_col), *[F.col(text_col).cast("binary").alias(c) for c in carried], (byte_tokens(text_col or "text") if length is None else length).cast("long").alias("_tokens")).filter("_tokens > 0")
    cut = measured.select(id_col, *carried, "_tokens", F.explode(F.sequence(F.lit(0), F.expr(f"cast((_tokens - 1) div {context} as int)"))).alias("part"))
    start = F.col("part").cast("long") * context
    sequences = stored(cut.select(id_col, "part", start.alias("start"), F.least(F.lit(context), F.col("_tokens") - start).cast("int").alias("length"), *[F.substring(c, (start + 1).cast("int"), F.lit(context)).alias(c) for c in carried]), "sequences")

    histogram = sorted((r["length"], r["n"]) for r in sequences.groupBy("length").agg(F.count("*").alias("n")).collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    limits = best_limits(lengths, counts, buckets) if len(lengths) else [context]
    known = F.array(*map(F.lit, limits))
    groups = max(1, int(counts.sum()) // ROWS_PER_GROUP)
    dealt = sequences.withColumns({
        "bucket": F.element_at(F.filter(known, lambda limit: limit >= F.col("length")), 1),
        "_group": F.pmod(F.xxhash64(id_col, "part"), F.lit(groups)),
        "_mixed": F.xxhash64("part", id_col),
    })
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket"))).cast("long")
    return with_slots(dealt, "bucket", "_group", ["_mixed", id_col, "part"]).select(
        id_col, "part", "start", "length", "bucket", F.floor(F.col("slot") / rows).alias("batch"), (F.col("slot") % rows).cast("int").alias("place"), *carried
    )
