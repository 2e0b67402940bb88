"""Word and shingle hashes of whole texts, computed on Arrow buffers without a Python object per word.

A word is a maximal run of characters other than ASCII white space; the letters A-Z count
as lower case. A word's hash is a polynomial over its bytes modulo 2**64, so one pass of
prefix sums gives the hash of every word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LETTER = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_powers: dict[int, np.ndarray] = {}


def text_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1024, any_case: bool = False
) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, slice) of bounded size; a longer text stands alone. NULL reads as empty.

    With ``any_case`` the slices are in lower case, so that words compare alike whatever the case
    of their letters, accented ones included.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        last = min(last, first + max_rows, len(texts))
        part = texts.slice(first, last - first)
        yield first, pc.utf8_lower(part) if any_case else part
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice from ``text_slices`` and where each row starts in them (one more than rows)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 1 << 22:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(
    texts: pa.Array, split_marks: bool = False, separators: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of a slice in order, each row's first word (one more than rows), and the
    words' first and last-plus-one byte in ``text_bytes``. With ``split_marks`` ASCII punctuation
    separates words too; ``separators`` says for each of the 256 byte values whether it does."""
    raw, rows = text_bytes(texts)
    n = len(raw)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none
    white = (separators if separators is not None else _MARKS if split_marks else _WHITE)[raw]
    edge = np.ones(n + 1, bool)
    edge[1:n] = white[1:] != white[:-1]
    edge[rows] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    words = ~white[starts]
    starts, ends = starts[words], ends[words]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[raw] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, rows), starts, ends


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)


def ranges(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs first, first + 1, ...: which run each element belongs to, and the elements."""
    run = np.repeat(np.arange(len(firsts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(firsts, counts)


def char_offsets(raw: np.ndarray) -> np.ndarray:
    """Code points before each byte (one more than bytes)."""
    out = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=out[1:])
    return out
