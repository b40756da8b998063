"""Corpus operators against brute-force versions, on small made-up texts with nulls, repeats and empty rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pageprofile.llm import decontamination, license_scan, near_dedup, packing, quality_rules, sharding, token_counts, toxicity
from pageprofile.llm.text_arrays import shingles, words

SCHEMA = "doc_id long, text string, lang string, source string, id int, line string"  # the last two clash with inner names


def invented(n: int, seed: int = 1) -> list[str]:
    """Random sentences, made up for the test."""
    rng = random.Random(seed)
    names = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(names, k=rng.randint(12, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = invented(60)
    near = [t.replace(t.split()[5], "other", 1) for t in base[:20]]
    return [*base, *near, *base[:10], None, "", " \n\t", "one", "one", "One", "x" * 300_000, "a b\n" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", 7, "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_shingles_of_short_and_long_texts():
    hashes, first = shingles(words(pa.array(["a b c d", "A  b\nc d e", "a b", None, ""]), lower=True), 4)
    assert np.diff(first).tolist() == [1, 2, 1, 0, 0]
    assert hashes[0] == hashes[1]


def test_near_duplicates_match_brute_force(docs, texts, empty):
    def grams(text):
        w = lower(text).split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(docs, n=4).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows) == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_filter_keeps_every_wanted_text(spark):
    texts = spark.range(-5000, 5000).withColumn("text", F.lit("x"))
    wanted = spark.range(-3000, 3000, 7)
    found = {r["id"] for r in near_dedup.likely_among(texts, wanted).collect()}
    assert set(range(-3000, 3000, 7)) <= found
    assert len(found) < 900
    assert near_dedup.likely_among(texts, wanted.limit(0)).count() == 0


def test_quality_measurements(docs, texts, empty):
    for r in quality_rules.ledger(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    entries = quality_rules.ledger(docs).filter("n_words < 10")
    short = {r["rule"]: r["fail"] for r in quality_rules.ablations(entries, [quality_rules.BASE]).collect()}
    assert short["few_words"] == entries.count()
    assert quality_rules.ledger(empty).count() == 0


def test_shards_are_gapless_and_even(docs, texts, empty):
    rows = sharding.shard_by_bytes(docs.filter("length(text) < 1000 or text is null"), 6).collect()
    assert len(rows) == len(texts) - 2
    by = {s: [r for r in rows if r["shard"] == s] for s in range(6)}
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by.values())
    sizes = [sum(r["size"] for r in part) for part in by.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard_by_bytes(empty, 6).count() == 0


def test_license_labels(spark, empty):
    rows = [(1, "x\nReleased under the MIT License."), (2, "All RIGHTS reserved, cc by"), (3, None), (4, "mit der the under"), (4, "mit der the under")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["labels"], r["n_base"], r["first_word"], r["last_word"]) for r in found] == [("mit", 0, None, None), ("cc-by,reserved", 2, 0, 3), *[("", 0, None, None)] * 3]
    assert license_scan.scan(empty).count() == 0


def test_wrapped_license_notices(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    apart = "Released\n" + "some words\n" * 20 + "under the MIT\nLicense"
    texts = [mit, f"{'word ' * 90}\n{bsd}\n{mit}", apart, "Released under\r\n\r\nthe MIT"]
    found = license_scan.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in found] == [("mit", 1.0), ("bsd,mit", 1.0), ("", 0.0), ("", 0.0)]


def test_token_counts_match_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False))
    for r in token_counts.prefix_counts(docs, path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["tokens"][-1] == size(text)
        middle = len(r["ends"]) // 2
        assert r["tokens"][middle] == size(text[: r["ends"][middle]])
    assert token_counts.word_counter(open(path, encoding="utf-8").read()).at("Some wording <|endoftext|> here", 9) == size("Some word")
    assert token_counts.prefix_counts(empty, path).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    rows = packing.pack(docs, context=500, buckets=4, batch_tokens=2000).collect()
    held = Counter()
    for r in rows:
        held[r["doc_id"]] += r["length"]
        assert r["length"] <= r["bucket"]
    assert held == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert len({(r["bucket"], r["batch"], r["place"]) for r in rows}) == len(rows)
    assert packing.pack(empty).count() == 0


def test_benchmark_passages_are_found(spark, empty):
    items = invented(30, seed=3)
    clean = invented(60, seed=4)
    words_left = items[3].split()
    rows = [(i, t) for i, t in enumerate(clean)] + [(100 + i, f"{clean[i]} {t} {clean[i + 1]}") for i, t in enumerate(items)]
    rows += [(200, " ".join(words_left[: len(words_left) // 2] + ["new"] + words_left[len(words_left) // 2 :])), (201, None)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {*((100 + i, i) for i in range(30)), (200, 3)}
    assert decontamination.leaks(empty, benchmark).count() == 0
    assert decontamination.leaks(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark.limit(0)).count() == 0


def test_reworded_benchmark_item_of_one_sentence(spark):
    item = [f"word{i}" for i in range(30)]
    reworded = ["other" if i % 3 == 1 and i < 25 else w for i, w in enumerate(item)]
    other_end = [*reworded[:-1], "end"]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([reworded, other_end])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item) + ".")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()] == [(0, 7)]


def test_short_benchmark_passages_among_many(spark):
    """1,024 items, made up for the test, from one small vocabulary; the short ones are looked for, with a word left out of some."""
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(1500)]
    items = [rng.choices(names, k=rng.randint(10, 19) if i < 300 else rng.randint(20, 60)) for i in range(1024)]
    held = [item if i % 2 else item[:4] + item[5:] for i, item in enumerate(items[:300])]
    rows = [(i, " ".join([*rng.choices(names, k=60), *item, *rng.choices(names, k=60)])) for i, item in enumerate(held)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {(i, i) for i in range(300)}


def test_toxicity_on_held_out_texts(spark, empty):
    """The insult is a made-up word."""
    rows = [(i, f"{t} {'grubblefink' + 'aeiou'[i % 5] if i % 3 == 0 else ''}", int(i % 3 == 0)) for i, t in enumerate(invented(300, seed=5))]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id % 2 = 0").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    wrong = sum((scores[i] >= 0.5) != bool(toxic) for i, _, toxic in rows if i % 2)
    assert wrong <= 5
    assert scores[900] == scores[901] < 0.5
    assert toxicity.score(empty, toxicity.train(empty, docs.limit(0))).count() == 0
