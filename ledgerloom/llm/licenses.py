"""Find license notices in documents.

A text is looked at in overlapping windows, as long as the notice that is searched for. A
window and a notice that share one of ``BANDS`` minimum hashes over their five-word shingles
are candidates; the share of the notice's shingles that the text holds there then decides.
With a step of a quarter of the notice, some window has at least 0.45 of its shingles in
common with any notice that the text holds to 75 percent, and misses it in fewer than one of
a hundred million cases.

A window can only share a notice's minimum hash if it holds that shingle. So one look-up
for each word of the corpus finds the places where windows are worth hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import blocks, find_words, mix, window_hashes

SHINGLE = 5
BANDS = 32
CONTAINED = 75  # percent of the notice's shingles
FILTER_BITS = 20

# Characters that end a word here: all of ASCII but letters and digits.
MARKS = np.zeros(256, bool)
MARKS[:128] = True
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

# Common short notices and opening paragraphs of licenses.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

_seeds = np.random.default_rng(5).integers(0, 2**63, BANDS, dtype=np.uint64)


class Templates:
    """Shingles and minimum hashes of the notices to search for."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names, self.shingles, self.lows, self.spread = [], [], [], []
        for block in blocks(pa.array([text for _, text in notices], pa.large_string())):
            words = find_words(block, True, separators=MARKS)
            for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                grams = window_hashes(words.hashes[a:b], SHINGLE)
                if len(grams):  # shorter notices can't be told from other text
                    self.names.append(notices[block.first + k][0])
                    self.spread.append(len(grams))
                    self.shingles.append(np.unique(grams))
                    self.lows.append(mix(grams[:, None] ^ _seeds).min(axis=0))
        # For each notice, the shingles that give its minimum hashes.
        self.marks = [(k, s[mix(s[:, None] ^ _seeds).argmin(axis=0)]) for k, s in enumerate(self.shingles)]
        every = np.concatenate([np.zeros(0, np.uint64), *(m for _, m in self.marks)])
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[every >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, grams: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Notices in the shingles of a text: (notice, first shingle, shingles, percent held)."""
        out = []
        for k, marks in self.marks:
            size, step = self.spread[k], max(1, self.spread[k] // 4)
            spots = np.flatnonzero(np.isin(grams, marks))
            starts = {s for p in spots.tolist() for s in range(max(0, p - size + 1 + (-(p - size + 1)) % step), p + 1, step)}
            best: list[tuple[int, int, int]] = []
            for start in sorted(starts):
                window = grams[start : start + size]
                if not (mix(window[:, None] ^ _seeds).min(axis=0) == self.lows[k]).any():
                    continue
                before = max(0, start - step)
                near = grams[before : start + size + step]
                held = 100 * int(np.isin(self.shingles[k], near).sum()) // len(self.shingles[k])
                if held < CONTAINED:
                    continue
                hits = np.append(0, np.cumsum(np.isin(near, self.shingles[k])))
                fullest = int((hits[size:] - hits[:-size]).argmax()) if len(near) > size else 0
                own = np.flatnonzero(np.diff(hits[fullest : fullest + size + 1]))
                match = (before + fullest + int(own[0]), held, int(own[-1] - own[0]) + 1)
                if best and match[0] < best[-1][0] + best[-1][2]:  # windows over one place give one match
                    if match[1:] > best[-1][1:]:
                        best[-1] = match
                else:
                    best.append(match)
            out += [(k, start, n, held) for start, held, n in best]
        # Notices that differ in a word or two meet at one place: the best match stands.
        kept: list[tuple[int, int, int, int]] = []
        for x in sorted(out, key=lambda x: (-x[3], -x[2], x[1], x[0])):
            if all(x[1] >= y[1] + y[2] or y[1] >= x[1] + x[2] for y in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: x[1])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, first_word, n_words, percent`` for each notice in a document.

    Words are runs of letters and digits, case of A-Z ignored. ``percent`` tells how many of
    the notice's shingles the text holds. Notices of fewer than five words, and null or
    empty texts match nothing; repeated rows are searched one by one. ``notices`` is a
    short list of (name, text).
    """
    names = ["doc_id", "license", "first_word", "n_words", "percent"]
    templates = Templates(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, ids = [], batch.column("doc_id")
            for texts in blocks(batch.column("text")):
                words = find_words(texts, True, separators=MARKS)
                grams = window_hashes(words.hashes, SHINGLE)
                hits = np.flatnonzero(templates.known[grams >> np.uint64(64 - FILTER_BITS)])
                for text in np.unique(np.searchsorted(words.bounds, hits, "right") - 1).tolist():
                    first, last = words.bounds[text], words.bounds[text + 1]
                    for k, start, n, held in templates.search(grams[first : max(first, last - SHINGLE + 1)]):
                        out.append((ids[texts.first + text].as_py(), templates.names[k], start, n + SHINGLE - 1, held))
            if out:
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, license string, first_word long, n_words long, percent long")
