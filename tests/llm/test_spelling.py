"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pageprofile.llm import spelling

SCHEMA = "text string, n int, word string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(texts):
    """Form, root, count, near words and the form's count of every word."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    count = {w: n for w, n in count.items() if n >= 3}
    near = {w: sorted((v for v in count if one_apart(v, w)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= 2 * count[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def found(spark, texts):
    rows = spark.createDataFrame([(t, 1, "clash") for t in texts], SCHEMA)
    return {tuple(r) for r in spelling.variants(rows).collect()}


def test_words_are_linked_as_by_all_pairs(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé", k=draw.randint(5, 7))) for _ in range(300)]
    words += ["x" * n + draw.choice("ab") for n in range(36, 44)] + ["ab" * 20 + c + "ba" * 20 for c in ("", "a", "c")]
    texts = [" ".join(word.upper() if draw.random() < 0.2 and word.isascii() else word for word in draw.choices(words, weights=[1 + i % 17 for i in range(len(words))], k=400)) for _ in range(12)]
    want = all_pairs(texts)
    assert found(spark, texts) == want
    assert sum(form is not None for _, form, *_ in want) > 30
    assert any(len(w) > spelling.LONG + 1 and near for w, _, _, _, near, _ in want)


def test_forms_are_followed_to_the_last(spark):
    texts = ["planet " * 40, "planets " * 20, "plaanets " * 10, "plaanetts " * 5, "Ästen ästen " * 3]
    got = {r[0]: r[1:] for r in found(spark, texts)}
    assert got["plaanetts"] == ("plaanets", "planet", 5, 1, 10)
    assert got["planet"] == (None, "planet", 40, 1, None)
    assert got["Ästen"] == (None, "Ästen", 3, 1, None)  # only A-Z are lower-cased


def test_null_empty_and_long_texts(spark):
    assert found(spark, [None, "", "12 34", "ab-cd"]) == set()
    assert found(spark, []) == set()
    long = "wörter, " * 200_000 + "z" * 100_000
    assert found(spark, [long, "z" * 100_000 + " " + "z" * 100_000]) == {("wörter", None, "wörter", 200_000, 0, None), ("z" * 100_000, None, "z" * 100_000, 3, 0, None)}
