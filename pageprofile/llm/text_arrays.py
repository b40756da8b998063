"""Words of many texts at once, as numpy arrays.

An Arrow column of texts is one long run of UTF-8 bytes, so words are found and
hashed for all texts together, without a Python object per word.  The work goes
through the column in pieces of whole texts, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\f\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: word i of text t is at ``first[t] + i``."""

    key: np.ndarray  # uint64 hash of each word
    first: np.ndarray  # int64, one more than there are texts
    start: np.ndarray  # byte position of each word in the piece
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of their bits can serve as a key."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows with about ``most`` bytes of text; a longer text is alone."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    upto, row = np.cumsum(size), 0
    while row < batch.num_rows:
        before = upto[row] - size[row]
        stop = max(row + 1, int(np.searchsorted(upto, before + most, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    up, down = np.full(size, base), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        values[65:91] = values[97:123]
    return values


def prefix_hashes(flat: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of the bytes, and the factors that make a span's hash free of its place."""
    size = PIECE_BYTES + 1 if len(flat) <= PIECE_BYTES else 1 << int(len(flat) + 1).bit_length()
    up, down = _powers(size)
    run = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[flat] * up[: len(flat)], out=run[1:])
    return run, down


def span_hashes(run: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from start to end of each span."""
    return mix((run[end] - run[start]) * down[start] + (end - start).astype(np.uint64))


def split_spans(flat: np.ndarray, at: np.ndarray, breaks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes that are not in ``breaks``, within single texts."""
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    word = np.zeros(len(flat) + 2, bool)
    word[1:-1] = inside[flat]
    edge = np.zeros(len(flat) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return start, end


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between white space (ASCII) of each text; ``lower`` treats A-Z as a-z."""
    flat, at = text_bytes(texts)
    start, end = split_spans(flat, at, SPACES)
    run, down = prefix_hashes(flat, lower)
    return Words(span_hashes(run, down, start, end), np.searchsorted(start, at), start, end)


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n consecutive words of a text, and where each text's begin.

    A text with fewer words gives its whole sequence as one; a text without words gives none.
    """
    count = np.diff(found.first)
    per_text = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(per_text)))
    text = np.repeat(np.arange(len(count)), per_text)
    at = np.arange(first[-1]) - first[text] + found.first[text]
    stop = found.first[text + 1]
    padded = np.concatenate((found.key, np.zeros(n, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD1342543DE82EF95) + np.where(at + i < stop, padded[at + i], np.uint64(i + 1))
    return mix(total), first
