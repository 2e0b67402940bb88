"""Token files: an exact round trip, and each document's place and checksum against plain tokenizing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cordon.llm import token_files


def test_planes_give_back_every_id():
    random_ids = np.random.default_rng(1)
    for ids in (np.zeros(7), np.array([2**32 - 1, 0, 50256]), random_ids.integers(0, 50257, 5000)):
        ids = ids.astype(np.uint32)
        assert np.array_equal(token_files.from_planes(token_files.to_planes(ids), len(ids)), ids)


def _rows():
    chance = random.Random(2)
    words = ["token", " the", "!", "  ", "\n", "über", "漢字", "<|endoftext|>", "x" * 50, "\u0000", "1234"]
    rows = [(i * 7 % 301, "".join(chance.choices(words, k=chance.randrange(60)))) for i in range(301)]
    return [*rows, (500, None), (501, ""), (502, "long text " * 3000), (502, "long text " * 3000), (502, "!"), (None, "no id"), (-5, "first")]


def test_documents_read_back_equal_plain_tokenizing(spark, scratch_dir):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, part int, ids string").repartition(6)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_tokens(docs, path, block=64)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for key, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.setdefault(key, []).append((len(ids), zlib.crc32(ids.tobytes()), ids))
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    blocks = sorted((r.start, r.ids) for r in token_files.read_ids(spark, path).collect())
    whole = np.concatenate([ids for _, ids in blocks])
    start = 0
    for r in found:
        assert r.start == start
        n, crc, ids = next(w for w in want[r.doc_id] if w[:2] == (r.n_tokens, r.ids_crc32))
        assert np.array_equal(whole[start : start + n], ids)
        start += n
    assert start == len(whole)
    some = sorted((r.start, r.ids) for r in token_files.read_ids(spark, path, 1000, 1100).collect())
    assert some[0][0] <= 1000 and some[-1][0] + len(some[-1][1]) >= 1100 and all(b in blocks for b in some) and len(some) < 6


def test_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_documents(spark, path).count() == token_files.read_ids(spark, path).count() == 0
