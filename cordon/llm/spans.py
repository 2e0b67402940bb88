"""Spans found inside texts: their order, digest and written form."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

Span = tuple[int, str, int]  # start, kind, end: code points, the end exclusive


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by kind as listed, then by end."""
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[1]), s[2]))


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, joined with commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def digest(spans: list[Span]) -> str:
    """SHA-256 of the written spans, in lowercase hex."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


class Covered:
    """The places of a text that given spans cover."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, _, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        """Whether a covered place lies between ``start`` and ``end``."""
        before = bisect_left(self.starts, end) - 1
        return before >= 0 and self.ends[before] > start
