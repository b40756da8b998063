"""The corpus pipeline from documents to batches, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 9))) for _ in range(words))


def test_every_document_ends_where_it_should(spark, scratch):
    draw = random.Random(2)
    clean = {i: f"{prose(draw, 60)}\n{prose(draw, 30)}" for i in range(40)}
    footer, item = prose(draw, 12), prose(draw, 25)
    texts = dict(clean)
    texts |= {100 + i: "\n".join(f"{line} {prose(draw, 1)}" for line in clean[i].split("\n")) for i in range(5)}  # near copies
    texts |= {200 + i: f"{prose(draw, 50)}\n{footer}" for i in range(3)}  # one common line
    texts |= {300: f"{prose(draw, 40)} {item} {prose(draw, 40)}"}  # a benchmark passage
    texts |= {400 + i: f"{prose(draw, 30)} vilewordhere nastyphrase {prose(draw, 5)} vilewordhere" for i in range(20)}  # toxic
    texts |= {500: None, 501: ""}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(400 <= i < 500)) for i in texts if i not in (3, 405)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    parts = {}
    for r in corpus_pipeline.run(spark, scratch).collect():
        parts.setdefault(r["doc_id"], []).append((r["part"], bytes(r["content"] or b"")))
    got = {i: b"".join(content for _, content in sorted(held)).decode() for i, held in parts.items()}
    assert got.keys() == {*range(40), 200, 201, 202, 500, 501}
    assert all(got[i] == text for i, text in clean.items())
    assert sorted(got[i].count(footer) for i in (200, 201, 202)) == [0, 0, 1]
    assert got[500] == got[501] == ""


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
