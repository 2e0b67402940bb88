"""License scan: find known license notices and texts inside documents.

Every word position starts a window as long as a template, or as a piece of a longer one.
Windows whose MinHash agrees with a template's in one of ``BANDS`` bands of ``ROWS`` values
are candidates; at a similarity of 0.8 a window is missed with probability
(1 - 0.8**ROWS)**BANDS, under 0.0003. The share of the template's shingles that the
passage really holds then decides. Nothing is shuffled; the templates are a fixed list.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cordon.llm.words import char_offsets, mix, ranges, shingle_hashes, text_bytes, text_slices, word_hashes

SHINGLE = 5
BANDS, ROWS = 8, 2
PIECE = 32
_LOW = (1 << 20) - 1

# Notices and permission texts of common licenses, under their SPDX identifiers.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


class TemplateIndex:
    """Band values of the templates' windows, grouped by window length."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.shingles: list[np.ndarray] = []
        windows: dict[int, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(templates):
            words = word_hashes(next(text_slices(pa.array([text])))[1], split_marks=True)[0]
            if len(words) < SHINGLE:
                raise ValueError(f"a template needs at least {SHINGLE} words: {text!r}")
            shingles = shingle_hashes(words, SHINGLE)
            self.shingles.append(shingles)
            size = min(len(shingles), PIECE)
            for at in range(0, len(shingles) - size + 1, PIECE // 2):
                windows.setdefault(size, []).append((i, at))
        self.sizes = sorted(windows)
        self.seen, self.keys, self.where = {}, {}, {}
        for size, places in windows.items():
            for band in range(BANDS):
                keys = np.array(
                    [self._bands({1: self._mins(self.shingles[i][at : at + size])}, size, band)[0] for i, at in places],
                    np.uint64,
                )
                order = np.argsort(keys, kind="stable")
                self.keys[size, band], self.where[size, band] = keys[order], np.array(places)[order]
                self.seen[size, band] = np.zeros(_LOW + 1, bool)
                self.seen[size, band][keys & np.uint64(_LOW)] = True

    @staticmethod
    def _mins(shingles: np.ndarray) -> list[np.ndarray]:
        """A row of hash values of the shingles for each of the BANDS * ROWS hash functions."""
        odd = np.arange(1, 2 * BANDS * ROWS, 2, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        return [(shingles ^ (shingles >> np.uint64(29))) * a for a in odd | np.uint64(1)]

    @staticmethod
    def _smallest(levels: dict[int, list[np.ndarray]], size: int, k: int) -> np.ndarray:
        """Hash k's minimum over ``size`` shingles from each position on, out of minima over powers of two."""
        power = 1 << (size.bit_length() - 1)
        width = 1
        while width < power:
            if 2 * width not in levels:
                levels[2 * width] = [None] * (BANDS * ROWS)
            if levels[2 * width][k] is None:
                row = levels[width][k]
                levels[2 * width][k] = np.minimum(row[: max(0, len(row) - width)], row[width:])
            width *= 2
        row = levels[power][k]
        return np.minimum(row[: max(0, len(row) - (size - power))], row[size - power :])

    def _bands(self, levels: dict[int, list[np.ndarray]], size: int, band: int) -> np.ndarray:
        key = np.uint64(0)
        for k in range(band * ROWS, (band + 1) * ROWS):
            key = (key ^ self._smallest(levels, size, k)) * np.uint64(0x9E3779B97F4A7C15)
        return mix(key)

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Distinct (template, shingle where it would start) of windows that agree in a band."""
        padded = np.concatenate([shingles, np.zeros(PIECE, np.uint64)])
        levels, found = {1: self._mins(padded)}, [np.zeros((0, 2), np.int64)]
        for size in self.sizes:
            for band in range(BANDS):
                keys = self._bands(levels, size, band)
                at = np.flatnonzero(self.seen[size, band][keys & np.uint64(_LOW)])
                first = np.searchsorted(self.keys[size, band], keys[at], "left")
                window, place = ranges(first, np.searchsorted(self.keys[size, band], keys[at], "right") - first)
                template, offset = self.where[size, band][place].T
                found.append(np.stack([template, at[window] - offset], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array, containment: float) -> Iterator[tuple[int, str, int, int, float]]:
        """(row, license, first character, last plus one, containment) of each passage found in a slice."""
        words, rows, starts, ends = word_hashes(texts, split_marks=True)
        if len(words) < SHINGLE:
            return
        shingles = shingle_hashes(words, SHINGLE)
        raw, row_bytes = text_bytes(texts)
        chars = None
        passages: dict[int, list[tuple]] = {}
        for template, at in self.candidates(shingles).tolist():
            own = self.shingles[template]
            slack = len(own) // 4
            row = int(np.searchsorted(rows, min(max(at, 0) + len(own) // 2, len(words) - 1), "right")) - 1
            low = max(at - slack, int(rows[row]))
            high = min(at + len(own) + slack, int(rows[row + 1]) - SHINGLE + 1)
            inside = np.flatnonzero(np.isin(shingles[low:high], own)) + low
            held = len(np.unique(shingles[inside]))
            share = held / len(np.unique(own))
            if share >= containment:
                passages.setdefault(row, []).append((-held, -share, int(inside[0]), template, int(inside[-1]) + SHINGLE))
        for row, found in sorted(passages.items()):
            chars = char_offsets(raw) if chars is None else chars
            base = chars[row_bytes[row]]
            for first, last, template, share in _fullest(found):
                yield row, self.names[template], int(chars[starts[first]] - base), int(chars[ends[last - 1]] - base), share


def _fullest(found: list[tuple]) -> list[tuple[int, int, int, float]]:
    """Of passages that overlap, the one that holds most of its template; in the order of the text."""
    kept: list[tuple[int, int, int, float]] = []
    for _, share, first, template, last in sorted(found):
        at = bisect_left(kept, (first,))
        if (at == 0 or kept[at - 1][1] <= first) and (at == len(kept) or kept[at][0] >= last):
            kept.insert(at, (first, last, template, -share))
    return kept


def find_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """One row for each passage that holds a license template: doc_id, license, start, end, containment.

    Positions are code points, the end exclusive; letter case and punctuation don't count.
    Licenses share wording, so of overlapping passages only the one that holds most of its template
    counts; of equals the first. NULL, empty and
    short texts hold nothing; repeated documents give repeated rows; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("license", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )

    def search(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                hits = list(index.value.search(texts, containment))
                if hits:
                    row, *columns = zip(*hits, strict=True)
                    ids = batch.column("doc_id").take(pa.array([first + r for r in row]))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], schema.names)

    return docs.mapInArrow(search, schema)
