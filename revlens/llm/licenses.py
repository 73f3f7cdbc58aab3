"""Licence texts and notices inside documents.

A passage is compared with a template by the Dice coefficient of their word
pairs, twice the shared pairs over all pairs of both. A passage can reach a
score only if its size lies within bounds that follow from the template's, and
only if it shares enough pairs; both rule out nearly all templates before any
passage is compared.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+")

TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}

BSD_CLAUSES = ("""Redistribution and use in source and binary forms, with or without modification, are
     permitted provided that the following conditions are met: 1. Redistributions of source code must
     retain the above copyright notice, this list of conditions and the following disclaimer.
     2. Redistributions in binary form must reproduce the above copyright notice, this list of
     conditions and the following disclaimer in the documentation and/or other materials provided with
     the distribution.""",
               """3. Neither the name of the copyright holder nor the names of its contributors may be used to
     endorse or promote products derived from this software without specific prior written permission.""")
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
     OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
     FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
     CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
     DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
     DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
     CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
     USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
     Notwithstanding any other provision of this License, if you modify the Program, your modified version
     must prominently offer all users interacting with it remotely through a computer network (if your version
     supports such interaction) an opportunity to receive the Corresponding Source of your version by providing
     access to the Corresponding Source from a network server at no charge, through some standard or customary
     means of facilitating copying of software. """


def _affero_text(general: str) -> str:
    """The GPL-3.0 with the title and the section on networks that set the AGPL-3.0 apart.

    Its preamble is not the exact one, but near enough to fit better than the GPL's text.
    """
    before, rest = general.split("13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("14. Revised Versions"):]
    return (before + AFFERO_SECTION + after).replace("GNU GENERAL", "GNU AFFERO GENERAL").replace(
        "GNU General Public License", "GNU Affero General Public License")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The usual notices of the GNU licences."""
    for short, kind, versions in (("GPL", "General", ("2", "3")), ("AGPL", "Affero General", ("3",)),
                                  ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",))):
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield name, f"This work is licensed under the GNU {kind} Public License, version {version}."
            for what in ("program", "library"):
                yield name, f"""This {what} is free software: you can redistribute it and/or modify it under the terms
                    of the GNU {kind} Public License as published by the Free Software Foundation, either version
                    {version} of the License, or (at your option) any later version."""


# Notices and licences, by SPDX identifier where there is one.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to deal in the Software without
     restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions: The above copyright notice
     and this permission notice shall be included in all copies or substantial portions of the
     Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
     without fee is hereby granted, provided that the above copyright notice and this permission
     notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
     file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification,
     are permitted provided that the following conditions are met: 1. Redistributions of source code
     must retain the above copyright notice, this list of conditions and the following disclaimer."""),
    ("BSD-2-Clause", BSD_CLAUSES[0]),
    ("BSD-2-Clause", BSD_CLAUSES[0] + BSD_DISCLAIMER),
    ("BSD-2-Clause", "This project is licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", " ".join(BSD_CLAUSES)),
    ("BSD-3-Clause", " ".join((*BSD_CLAUSES, BSD_DISCLAIMER))),
    ("BSD-3-Clause", "This project is licensed under the BSD 3-Clause License."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
     of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "This project is licensed under the Mozilla Public License, version 2.0."),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-1.0", """All rights reserved. This program and the accompanying materials are made available under the
     terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at
     http://www.eclipse.org/legal/epl-v10.html"""),
    ("CC0-1.0", "This work is licensed under CC0 1.0."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or
     neighboring rights to this work."""),
    *_gnu_notices(),
    *TEXTS.items(),
    ("AGPL-3.0", _affero_text(TEXTS["GPL-3.0"])),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
)


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class Scanner:
    """Finds passages that score at least ``least`` against a template."""

    templates: tuple[tuple[str, str], ...]
    least: float

    def __getstate__(self):
        return {"templates": self.templates, "least": self.least}

    @cached_property
    def _numbers(self) -> dict[str, int]:
        return {w: n for n, w in enumerate(sorted({w for _, text in self.templates for w in _words(text)}))}

    @cached_property
    def _pairs(self) -> list[tuple[str, Counter]]:
        return [(name, Counter(self._paired(_words(text)).tolist())) for name, text in self.templates]

    @cached_property
    def _wanted(self) -> np.ndarray:
        return np.unique([pair for _, pairs in self._pairs for pair in pairs])

    @cached_property
    def _counts(self) -> list[tuple[str, int, np.ndarray]]:
        """(license, pairs in all, how often it holds each wanted pair) of every template."""
        out = []
        for name, pairs in self._pairs:
            counts = np.zeros(len(self._wanted), dtype=np.int32)
            counts[np.searchsorted(self._wanted, list(pairs))] = list(pairs.values())
            out.append((name, pairs.total(), counts))
        return out

    def _paired(self, words: list[str]) -> np.ndarray:
        """A number for every pair of neighbours that templates know; -1 for others."""
        known = np.fromiter(map(self._numbers.get, words, repeat(-1)), np.int64, len(words))
        return np.where((known[1:] < 0) | (known[:-1] < 0), -1, known[:-1] * len(self._numbers) + known[1:])

    def _passages(self, kinds: np.ndarray, at: np.ndarray, size: int,
                  counts: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(score, first pair, last pair) of the best passage from each possible start."""
        longest = int(size * (2 - self.least) / self.least)
        needed = max(1, int(np.ceil(size * self.least / (2 - self.least) - 1e-9)))
        if len(at) < needed:
            return
        own = counts[kinds] > 0
        at, kinds = at[own], kinds[own]
        if len(at) < needed:
            return
        starts = np.flatnonzero(at[needed - 1:] - at[:len(at) - needed + 1] < longest)
        if not len(starts):
            return
        # A pair is shared unless the passage already holds it as often as the template does.
        places: dict[int, list[int]] = defaultdict(list)
        used_up = np.full(len(at), -1)
        for i, (kind, count) in enumerate(zip(kinds.tolist(), counts[kinds].tolist(), strict=True)):
            if len(places[kind]) >= count:
                used_up[i] = places[kind][-count]
            places[kind].append(i)
        for first in starts.tolist():
            ends = at[first:np.searchsorted(at, at[first] + longest)]
            shared = np.cumsum(used_up[first:first + len(ends)] < first)
            scores = 2 * shared / (size + ends - at[first] + 1)
            best = len(ends) - 1 - int(np.argmax(scores[::-1]))
            if scores[best] >= self.least:
                yield float(scores[best]), int(at[first]), int(ends[best])

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, score, start, end) of passages that do not overlap, in order.

        Where passages overlap, the one with the highest product of length and
        score stays: a whole text before a notice in it, and of related licences
        the one that fits better.
        """
        lowered = (text or "").translate(_LOWER)
        pairs = self._paired(WORD.findall(lowered))
        at = np.flatnonzero(pairs >= 0)
        kinds = np.searchsorted(self._wanted, pairs[at])
        known = self._wanted[np.minimum(kinds, len(self._wanted) - 1)] == pairs[at]
        at, kinds = at[known], kinds[known]
        found = [((last - first + 1) * score, score, name, first, last) for name, size, counts in self._counts
                 for score, first, last in self._passages(kinds, at, size, counts)]
        kept: list[tuple[int, int, str, float]] = []
        for _, score, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if all(last + 1 < a or first > b + 1 for a, b, _, _ in kept):
                kept.append((first, last, name, score))
        if not kept:
            return []
        spans = [m.span() for m in WORD.finditer(lowered)]
        return [(name, score, spans[first][0], spans[last + 1][1]) for first, last, name, score in sorted(kept)]


# Lower-casing A-Z alone keeps every character's place.
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def license_passages(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                     least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, license, score, start, end, passage) for every licence passage of whole texts.

    ``start`` and ``end`` count characters from 0. Documents without a licence
    passage, with a null or an empty text give no row; repeated rows give
    repeated ones. Other columns are not read.
    """
    scanner = Scanner(tuple(templates), least)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(key, *hit, text[hit[2]:hit[3]]) for key, text in zip(batch["id"], batch["text"], strict=True)
                 for hit in scanner.scan(text)],
                columns=["id", "license", "score", "start", "end", "passage"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.where("text is not null").mapInPandas(
        scan, "id long, license string, score double, start long, end long, passage string",
    ).withColumnRenamed("id", id_column)
