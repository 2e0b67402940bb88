"""Chat formatting read back exactly, and vector search against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cordon.llm import neighbours
from cordon.llm.chat import PART, chat_report, format_chats, read_chats, text_part
from cordon.llm.neighbours import nearest


def test_texts_with_control_strings_are_read_back(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    texts = ["<|turn|>user\nhi<|end|>", "&lt;|end|>&amp;", "</s>[INST] é [/INST]", "", None, "a\nb", "&#10;"]
    rows = [(1, i, "assistant" if i % 2 else "us<e\nr", t, "x") for i, t in enumerate(texts)] + [(2, None, None, None, "x"), (None, 0, "assistant", "ok", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, message string")
    chats = format_chats(df.withColumn("parts", text_part(F.col("text"))))
    read = {r.conv_id: r.turns for r in chats.select("conv_id", read_chats(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in read[1]] == [(r[2], r[3] or "") for r in rows[:7]]
    assert [(t.role, t.text) for t in read[2]] == [("", "")]
    report = {r.conv_id: r for r in chat_report(chats).collect()}
    loss = "".join(t or "" for t in texts[1::2])
    assert report[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and report[1].loss_chars == len(loss)
    assert report[None].n_turns == 1
    assert format_chats(df.limit(0).withColumn("parts", text_part(F.col("text")))).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "s://a", 2), ("audio", None, "s://b", 3), (None, "and", None, None), ("chart", None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    chat = format_chats(df).first()
    assert chat.formatted == "<|turn|>user\nsee &lt;|image|><|image|><|audio|>and<|document|><|end|><|turn|>assistant\n<|end|>"
    assert [(a.type, a.uri, a.tokens) for a in chat.attachments] == [("image", "s://a", 512), ("audio", "s://b", 75), ("chart", None, 512)]
    assert chat.attachment_tokens == 1099


def test_nearest_vectors(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(20, 16)) * 3
    x = (centres[random.integers(0, 20, 3000)] + random.normal(size=(3000, 16))).astype(np.float32)
    x[100:400] = 3 * x[100]  # many equal vectors, each other's nearest: ties go to the smaller id
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [1.0], 1), (9005, [None] * 16, 1), (None, [1.0] * 16, 1), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, leaf int")
    got = nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0)).toPandas().sort_values(["query_id", "rank"])
    scores, hits = x.astype(float) @ x.astype(float).T, 0
    for query, found in got.groupby("query_id"):
        assert found["rank"].tolist() == list(range(1, 21)) and query not in set(found["vec_id"])
        assert np.allclose(found["score"], scores[query, found["vec_id"]])
        order = [i for i in np.lexsort((np.arange(3000), -scores[query].round(9))) if i != query][:20]
        hits += len(set(order) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 150 and hits / (150 * 20) >= 0.9
    assert got[got["query_id"] == 200]["vec_id"].tolist() == list(range(100, 120))
    assert nearest(vectors.limit(0), vectors).count() == 0
    few = nearest(vectors.filter("vec_id < 4"), vectors.filter("vec_id = 0"))
    assert few.count() == 3


def test_leaves_dealt_in_small_blocks_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    monkeypatch.setattr(neighbours, "QUERIES", 8)
    x = np.random.default_rng(2).normal(size=(900, 6)) + 2  # most in the same few directions
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.filter(F.col("vec_id") % 5 == 0), k=7, share=1.0).toPandas().sort_values(["query_id", "rank"])
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    assert len(got) == 180 * 7
    for query, found in got.groupby("query_id"):
        assert found["vec_id"].tolist() == np.argsort(-scores[query], kind="stable")[:7].tolist()
