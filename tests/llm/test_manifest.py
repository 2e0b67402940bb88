"""Hash trees and proofs against a plain tree built level by level."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _plain(hashes):
    """The root of a row of nodes and each node's siblings on its way up."""
    ways = [([], i) for i in range(len(hashes))]
    while len(hashes) > 1:
        ways = [(way + [h for k, h in enumerate(hashes) if k // 8 == at // 8 and k != at], at // 8) for way, at in ways]
        hashes = [_hash("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
    return hashes[0], [way for way, _ in ways]


def _rows(sizes):
    """Made-up documents; every third one's text is in capitals, which the test then changes."""
    chance = random.Random(4)
    rows = []
    for lang, size in sizes.items():
        rows += [(chance.randrange(10**6), chance.choice(["web", None, ""]), lang, chance.choice([None, 5]),
                  chance.choice(["Ünïcode", "", None, "TEXT", "a:b-"])) for _ in range(size)]
    return rows + rows[:3]


@pytest.mark.parametrize("bits,sizes", [(15, {"en": 700, None: 9, "de": 1, "": 64}), (3, {"en": 150, "fr": 8}), (15, {"en": 1})])
def test_equals_plain_tree(spark, monkeypatch, bits, sizes):
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits)  # small blocks need nodes of other blocks and further passes
    monkeypatch.setattr(manifest, "PASS_LEVELS", bits // 3)
    rows = _rows(sizes)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree int")
    found = manifest.prove_documents(docs.repartition(5), now={"text": F.lower("text")}).collect()
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], _leaf(row), _leaf((*row[:4], row[4] and row[4].lower()))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: _plain([leaf for _, leaf, _ in sorted(trees[lang])]) for lang in order}
    root, above = _plain([built[lang][0] for lang in order])
    want = []
    for lang, way_up in zip(order, above, strict=True):
        subroot, ways = built[lang]
        for (doc_id, leaf, present), way in zip(sorted(trees[lang]), ways, strict=True):
            want.append((doc_id, leaf, subroot, root, _hash("".join(way + way_up)), present == leaf))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(want)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_fewest_nodes_for_scattered_leaves():
    leaves = np.array([0, 1, 77, 513])
    hashes = [_hash(str(i)) for i in range(600)]
    root, _ = _plain(hashes)
    nodes = {(0, i): h for i, h in enumerate(hashes)}
    level, row = 0, hashes
    while len(row) > 1:
        row, level = [_hash("".join(row[i : i + 8])) for i in range(0, len(row), 8)], level + 1
        nodes |= {(level, i): h for i, h in enumerate(row)}
    asked = manifest.missing_nodes(leaves, 600)
    assert len(set(asked)) == len(asked) == (6 + 7 + 7) + 3 * 7 + (6 + 1)
    assert manifest.derive({i: hashes[i] for i in leaves.tolist()}, 600, {at: nodes[at] for at in asked})[1] == root


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.prove_documents(docs).count() == 0
