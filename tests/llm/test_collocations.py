"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cordon.llm import collocations


def _plain(rows, min_count, top):
    """All phrases counted in dictionaries, one language at a time."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            seen.update(words[i : i + k] for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return out


def _texts(count):
    """Made-up texts in which some words often follow each other, with odd marks between them."""
    chance = random.Random(3)
    stock = ["Über", "new york city", "of the", "New York", "a", "b", "c", "über", "x y", "it's", "the", "the the", "end of the line", "ÉÀ"]
    rows = []
    for i in range(count):
        text = "".join(chance.choice(stock) + chance.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " !", "\x1f"])
                       for _ in range(chance.randrange(80)))
        rows.append((text, chance.choice(["en", "en", "en", "de", None])))
    return [*rows, (None, "en"), ("", "fr"), ("  .,\n", "de"), ("one two " * 5000, "long"), ("one two " * 5000, "long")]


def _found(df):
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


def test_equals_plain_count(spark):
    rows = _texts(300)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, key int, n int").repartition(5)
    for min_count, top in ((30, 2000), (5, 40)):
        want = _plain(rows, min_count, top)
        assert _found(collocations.find_collocations(docs, min_count=min_count, top=top)) == want
        assert len(want) > 20


def test_counts_survive_flushes_and_a_full_bitmap(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_HELD", 5)
    monkeypatch.setattr(collocations, "MAX_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "BITS_PER_KEY", 1)
    rows = _texts(100)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert _found(collocations.find_collocations(docs, min_count=3)) == _plain(rows, 3, 2000)


def test_large_counts_stay_exact(spark):
    # made-up counts near what a very large corpus has: the product with the scale passes 64 bits
    a, l, r = 9_000_000_000_001, 9_000_000_000_007, 27_000_000_000_003
    phrases = spark.createDataFrame([([1, 2], a)], "words array<long>, n long")
    words = spark.createDataFrame([(1, l), (2, r)], "key long, n long")
    assert collocations.score_phrases(phrases, words).first().score == 2_000_000 * a // (l + r)


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_counts_travel_in_a_row_for_each_part():
    rows = pa.table({"low": [5, 7, 7, 1, 2], "n": [1, 2, 3, 4, 5]})
    blocks = collocations._blocks(rows, np.array([0, 0, 3, 3, 9]))
    assert blocks.to_pydict() == {"part": [0, 3, 9], "low": [[5, 7], [7, 1], [2]], "n": [[1, 2], [3, 4], [5]]}
