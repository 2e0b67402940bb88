"""All stages of the corpus pipeline on rows made for the test, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, piece string"
STEMS = {"en": ["the", "and", "with", "house", "which", "people", "water", "through"], "de": ["und", "der", "nicht", "haus", "wasser", "über", "leute", "durch"]}


def _prose(chance, lang, words=60):
    return " ".join(chance.choice(STEMS[lang]) + chance.choice(["", "", "s", "er", "ing"]) + str(chance.randrange(10)) * (chance.random() < 0.3) for _ in range(words))


def _write(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_each_stage_takes_out_its_own(spark, scratch_dir):
    chance = random.Random(11)
    texts = {i: _prose(chance, "en" if i % 2 else "de") for i in range(60)}
    item = _prose(chance, "en", 30)
    texts |= {100: texts[0], 101: texts[1] + " end", 102: f"{texts[2][:40]} {item} {texts[3][:40]}", 103: None, 104: "", 105: "1234 !", 106: "long text " * 5000}
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "de", None, None if t is None else len(t), "kept") for i, t in texts.items()]
    _write(spark, scratch_dir, [*rows, rows[7]], [(1, item), (2, None), (3, "too short")])
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    left = {r.doc_id for r in pieces}
    assert len(left & {0, 100}) == len(left & {1, 101}) == 1 and not left & {102, 103, 104, 105}
    assert {*range(2, 60), 106} <= left
    assert sum(r.doc_id == 7 for r in pieces) == 1
    assert max(r.offset + r.length for r in pieces) <= 2048
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labelled = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert labelled.columns == docs.columns
    assert {r.doc_id: r.lang for r in labelled.filter("doc_id in (5, 10, 15, 20)").collect()} == {5: "en", 10: "de", 15: "en", 20: "de"}


def test_no_documents(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
