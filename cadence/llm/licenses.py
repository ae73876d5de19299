"""Licence notices and texts in documents, by similarity to templates.

Lines and paragraphs are normalised and compared with licence templates by the Dice
coefficient of their sets of word pairs.  The coefficient bounds the ratio of the
sets' sizes, so only templates of a similar size are compared.  Notices inside longer
lines, and texts of several paragraphs, are found in windows of a template's length,
placed where enough of its word pairs occur.  The templates are short notices, the
headers that licences ask for, and the full texts in ``license_texts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.words import chunks, distinct, hash_words, plain, shingles

MIN_DICE = 0.8
MIN_RATIO = MIN_DICE / (2 - MIN_DICE)    # smaller set to larger set, at least; also shared pairs to either set

# SPDX identifiers and the notices by which works name their licence
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0",
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
     "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("MPL-2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
     "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
     "details."),
    ("GPL-3.0",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later "
     "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
     "details."),
    ("LGPL-2.1",
     "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
     " License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
     "version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for "
     "more details."),
    ("LGPL-3.0",
     "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
     " License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later "
     "version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for "
     "more details."),
    ("AGPL-3.0",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
     " License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later "
     "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for "
     "more details."),
)


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and full texts of licences."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


class Templates:
    """Templates as sets of word pairs, in the order of their sizes."""

    def __init__(self, templates: list[tuple[str, str]]):
        runs = [(name, shingles(hash_words(plain(text.encode())).hashes, 2)) for name, text in templates]
        runs = sorted(((name, distinct(r), len(r)) for name, r in runs if len(r)), key=lambda x: (len(x[1]), x[0]))
        self.sets = [x[:2] for x in runs]
        self.sizes = np.array([len(s) for _, s in self.sets], np.int64)
        self.lengths = [n for _, _, n in runs]
        every = np.concatenate([s for _, s in self.sets] or [np.empty(0, np.uint64)])
        self.pairs = distinct(every)
        # the templates of each pair, one after the other
        place = np.searchsorted(self.pairs, every)
        self.owners = np.repeat(np.arange(len(self.sets)), self.sizes)[np.argsort(place, kind="stable")]
        self.owned = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(self.pairs)))])

    def best(self, pairs: np.ndarray) -> tuple[float, str, int] | None:
        """The most similar template of a distinct set of pairs, if similar enough, and how many pairs they share."""
        low, high = np.searchsorted(self.sizes, [len(pairs) * MIN_RATIO - 1e-9, len(pairs) / MIN_RATIO + 1e-9])
        shared = [(len(np.intersect1d(s, pairs, True)), len(s) + len(pairs), name) for name, s in self.sets[low:high]]
        return max(((2 * n / both, name, n) for n, both, name in shared if 2 * n / both >= MIN_DICE), default=None)

    def windows(self, pairs: np.ndarray, hits: np.ndarray, known: np.ndarray) -> Iterator[tuple[float, float, str, int, int]]:
        """``(weight, dice, license, first pair, last pair)`` of windows like a template; ``known`` numbers the pairs at ``hits``."""
        n = self.owned[known + 1] - self.owned[known]
        owner = self.owners[np.repeat(self.owned[known] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        counts = np.bincount(owner, minlength=len(self.sets))
        places = None
        for t in np.flatnonzero(counts >= self.sizes * MIN_RATIO - 1e-9):
            if places is None:
                places = np.repeat(hits, n)
            (name, own), length, at = self.sets[t], self.lengths[t], places[owner == t]
            end = np.searchsorted(at, at + length)
            inside = end - np.arange(len(at))
            inside[inside < len(own) * MIN_RATIO - 1e-9] = 0
            while inside.any():
                i = int(inside.argmax())
                first, last = int(at[i]), int(at[end[i] - 1])
                window = distinct(pairs[first:last + 1])
                shared = len(np.intersect1d(own, window, True))
                dice = 2 * shared / (len(own) + len(window))
                if dice >= MIN_DICE:
                    yield shared * dice, dice, name, first, last
                # go on outside a match, or past the windows that are nearly the same
                near = length if dice >= MIN_DICE else length // 8 + 1
                inside[np.searchsorted(at, first - near, "right"):np.searchsorted(at, first + near)] = 0

    def find(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """``(license, dice, first line, number of lines)`` of each notice in a text."""
        text = plain(text)
        words = hash_words(text)
        pairs = shingles(words.hashes, 2)
        if not len(pairs) or not len(self.pairs):
            return []
        near = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hits = np.flatnonzero(self.pairs[near] == pairs)
        if not len(hits):
            return []
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
        line = np.searchsorted(breaks, words.starts)
        filled = np.unique(line)
        paragraph = np.cumsum(np.concatenate([[0], np.diff(filled) > 1])) if len(filled) else filled
        spans = {(int(n), 1) for n in filled}
        for _, own in groupby(zip(paragraph.tolist(), filled.tolist()), key=lambda x: x[0]):
            lines = [n for _, n in own]
            spans.add((lines[0], len(lines)))
        found = []                                            # weight, first pair, last pair, row
        for first, n in sorted(spans):
            a, b = np.searchsorted(line, [first, first + n])
            own, most = None, np.searchsorted(hits, b) - np.searchsorted(hits, a)
            if most:
                own = distinct(shingles(words.hashes[a:b], 2))
            if most and most >= len(own) * MIN_RATIO - 1e-9 and (best := self.best(own)):
                found.append((best[2], int(a), int(b) - 2, (best[1], best[0], first, n)))
        # a window counts where no whole line, paragraph or better window does; what lies in a longer text is part of it
        for weight, dice, name, a, b in sorted(self.windows(pairs, hits, near[hits]), key=lambda x: (-x[0], x[2:])):
            if not any(w >= weight and a <= y and x <= b for w, x, y, _ in found):
                first, last = int(line[a]), int(line[min(b + 1, len(line) - 1)])
                found = [x for x in found if x[1] > b or x[2] < a] + [(weight, a, b, (name, dice, first, last - first + 1))]
        return [x[3] for x in sorted(found, key=lambda x: (x[3][2], x[3][3], x[1]))]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, license, dice, first_line, n_lines`` of each licence notice or text.

    ``templates`` are pairs of a licence's name and a text; a licence may have several.
    Lines, and paragraphs between blank lines, are compared whole; other places by windows
    of a template's length.  Texts that are null,
    empty or without notices give no rows; repeated rows each give their own.
    """
    known = Templates(list(templates or [*TEMPLATES, *license_texts()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            rows = [(doc, *x) for doc, text in zip(part.column("doc_id").to_pylist(), texts) for x in known.find(text)]
            kinds = {"doc_id": pa.int64(), "license": pa.string(), "dice": pa.float64(), "first_line": pa.int32(), "n_lines": pa.int32()}
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds.values())], list(kinds))

    return docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text")).mapInArrow(
        search, "doc_id long, license string, dice double, first_line int, n_lines int")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return find_licenses(tables.documents(spark, data_dir))
