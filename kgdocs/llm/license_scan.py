"""Find license notices in texts and say how much of each is there, and where.

Templates become words in lower case without signs. An inverted index leads from
three-word runs to the template and the place. Winnowing thins the runs only as far
as a text with enough of the template must still hold one that is indexed; where a
changed word can leave no three words together, word pairs are indexed too. Where a text has such a
run, the template is aligned with the words around it inside a diagonal band,
so added, missing and changed words are tolerated. A match is reported if it
covers enough of the template; of overlapping ones the fullest stays.

The index is as large as the templates and goes to every task; documents are
read once and not shuffled. A null or empty text has no match. Equal rows report
equal matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kgdocs.llm.common import slices, text_bytes

RUN = 3
LEAST_COVERAGE = 0.8

_MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software"""
_MIT_CONDITIONS = """, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met"""
_BSD_CONDITIONS = """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_ISC_OPENING = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_REST = """provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""
_GPL_OPENING = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation"""
_GPL_REST = """either version 3 of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have
received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

#: Notices by SPDX identifier; "/" tells several wordings of one license apart.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT/licensed": "Licensed under the MIT License.",
    "MIT/text": f"{_MIT_OPENING} {_MIT_CONDITIONS} {_MIT_DISCLAIMER}",
    "MIT/opening": _MIT_OPENING,
    "MIT/disclaimer": _MIT_DISCLAIMER,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/header": f"{_APACHE_OPENING} {_APACHE_REST}",
    "Apache-2.0/opening": _APACHE_OPENING,
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL/header": f"{_GPL_OPENING} {_GPL_REST}",
    "GPL/opening": _GPL_OPENING,
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD": f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD/opening": _BSD_OPENING,
    "BSD/disclaimer": _BSD_DISCLAIMER,
    "ISC": f"{_ISC_OPENING} {_ISC_REST}",
    "ISC/opening": _ISC_OPENING,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY/text": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def plain(text: bytes) -> bytes:
    """The text in lower case with spaces for ASCII signs; every byte keeps its place."""
    return text.lower().translate(_PLAIN)


def winnow(hashes: list[int], window: int) -> set[int]:
    """Places of the least hash (the last of equals) in each run of ``window`` hashes."""
    return {min(range(s, min(s + window, len(hashes))), key=lambda i: (hashes[i], -i))
            for s in range(max(1, len(hashes) - window + 1))} if hashes else set()


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Best alignment of a template with words inside a band of diagonals.

    Word ``i`` of the template may meet words ``i + shift - band`` to ``i + shift
    + band``. An equal word scores 2, a changed, added or missing one -1. Returns
    the number of equal words and the first and last place + 1 in ``words``.
    """
    best, row = (0, 0, 0, 0), {}  # (score, equal words, first, end) by place in the words
    for i, t in enumerate(template.tolist()):
        now: dict[int, tuple] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            before = row.get(j - 1, (0, 0, j, j))
            if words[j] == t:
                found = (before[0] + 2, before[1] + 1, before[2] if before[1] else j, j + 1)
            else:
                found = max(((x[0] - 1, *x[1:]) for x in (before, row.get(j), now.get(j - 1)) if x),
                            key=lambda x: x[0])
                if found[0] <= 0:
                    continue
            now[j] = found
            if found[0] > best[0]:
                best = found
        row = now
    return best[1:]


class TemplateIndex:
    """Templates as word numbers, and where their winnowed runs are."""

    def __init__(self, templates: Mapping[str, str], least: float = LEAST_COVERAGE):
        self.least = least
        texts = {name: plain(t.encode()).split() for name, t in templates.items()}
        vocabulary = sorted({w for ws in texts.values() for w in ws})
        self.number = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: any other word
        self.base = len(vocabulary) + 1
        self.templates = [(name, np.array([self.number[w] for w in ws])) for name, ws in texts.items()]
        self.index: dict[int, list[tuple[int, int]]] = {}
        for t, (name, x) in enumerate(self.templates):
            if len(x) < RUN:
                raise ValueError(f"template {name} has under {RUN} words")
            runs = self.runs(x).tolist()
            changed = int((1 - least) * len(x) + 1e-9)
            intact = -(-(len(x) - changed) // (changed + 1))  # words that stay together at least
            for i in winnow([xxhash.xxh64_intdigest(str(r)) for r in runs], max(1, intact - RUN + 1)):
                self.index.setdefault(runs[i], []).append((t, i))
            if intact < RUN:
                for i, pair in enumerate(self.pairs(x).tolist()):
                    self.index.setdefault(pair, []).append((t, i))
        self.keys = np.array(sorted(self.index))

    def runs(self, x: np.ndarray) -> np.ndarray:
        """A number for each run of three words."""
        return (x[:-2] * self.base + x[1:-1]) * self.base + x[2:]

    def pairs(self, x: np.ndarray) -> np.ndarray:
        """A number below 0 for each pair of words."""
        return -(x[:-1] * self.base + x[1:])

    def matches(self, text: bytes) -> list[tuple[str, float, int, int, int]]:
        """``(name, coverage, equal words, start, end)`` with places in characters."""
        text_plain = plain(text)
        words = text_plain.split()
        get = self.number.get
        x = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        if len(x) < RUN or not len(self.keys):
            return []
        hits = []
        for keys, known in ((self.runs(x), (x[:-2] > 0) & (x[1:-1] > 0) & (x[2:] > 0)),
                            (self.pairs(x), (x[:-1] > 0) & (x[1:] > 0))):
            at = np.flatnonzero(known)
            at = at[np.isin(keys[at], self.keys)]
            hits += zip(at.tolist(), keys[at].tolist())
        found, tried = [], set()
        for p, key in hits:
            for t, i in self.index[key]:
                name, template = self.templates[t]
                band = max(3, len(template) // 8)
                place = (t, (p - i) // band)  # hits of one occurrence lie on close diagonals
                if place in tried:
                    continue
                tried.add(place)
                first = max(0, p - i - band)
                around = x[first:p - i + len(template) + band]
                if np.isin(template, around).sum() < self.least * len(template):
                    continue
                equal, start, end = align(template, around, p - i - first, band)
                if equal >= self.least * len(template):
                    found.append((equal, equal / len(template), first + start, first + end, name))
        kept: list[tuple] = []
        for m in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3], m[4])):
            if all(m[3] <= k[2] or m[2] >= k[3] for k in kept):
                kept.append(m)
        if not kept:
            return []
        at = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text_plain)]
        character = lambda byte: len(text[:byte].decode("utf-8", "replace"))
        return [(name, coverage, equal, character(at[s][0]), character(at[e - 1][1]))
                for equal, coverage, s, e, name in sorted(kept, key=lambda m: m[2])]


def license_matches(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                    least: float = LEAST_COVERAGE) -> DataFrame:
    """``(doc_id, license, coverage, equal_words, start, end)``: a row for each notice
    found in ``docs (doc_id, text)``; start and end are places in characters."""
    index = TemplateIndex(templates, least)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found = [], []
            for i, text in enumerate(text_bytes(batch.column("text"))):
                for m in index.matches(text):
                    rows.append(i)
                    found.append(m)
            columns = list(zip(*found)) or [()] * 5
            types = (pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "license", "coverage", "equal_words", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, equal_words int, start long, end long")
