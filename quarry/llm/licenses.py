"""Licenses in texts: winnowed fingerprints of templates pick candidates, banded alignment measures them.

A template is found wherever a text holds it with few enough edits: words
missing, added or in the place of others.  That many edits leave some run of
neighbouring words whole.  Each template's fingerprints are the hashes of its
runs of up to three words, winnowed so that any such whole run has one; every
run of a text is looked up in the inverted index of all templates.  Places with
too few hits for that many edits are left out, and the rest are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WordHashes, runs, tidy

#: Notices by which texts state their license, by SPDX name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_GNU = {"GPL": ("General", "2.0", "3.0"), "LGPL": ("Lesser General", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: What texts call a license after "licensed under", by SPDX name.
CALLED = {
    "Apache-1.1": ["the Apache License, Version 1.1", "the Apache License 1.1", "the Apache 1.1 License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "the Creative Commons CC0 1.0 Universal License"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0", "the Eclipse Public License 1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1", "the Mozilla Public License 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
} | {f"CC-{short}-{v}": [f"CC {short} {v}", f"a Creative Commons {long} {v} International License", f"the Creative Commons {long} {v} License"]
     for short, long in _CC.items() for v in ("2.0", "2.5", "3.0", "4.0")
} | {f"{short}-{v}-{more}": [x + tail for x in (f"the GNU {long} Public License, version {v}", f"the GNU {long} Public License {v}", f"the {long} Public License, version {v}",
                                                f"the GNU {short} version {v}", f"the {short} version {v}", f"the {short} {v}", f"{short}v{v.removesuffix('.0')}")]
     for short, (long, *versions) in _GNU.items() for v in versions for more, tail in (("only", ""), ("or-later", " or later"))}

_CLAUSES = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
            "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution. ")
#: Every notice looked for, with its license.
TEMPLATES = [
    *NOTICES.items(),
    *((name, f"{start} under {called}") for name, some in CALLED.items() for called in some for start in ("Licensed", "Released")),
    *((name, f"SPDX-License-Identifier: {name}") for name in CALLED),
    *((f"{short}-{v}-or-later", f"under the terms of the GNU {long} Public License as published by the Free Software Foundation, "
       f"either version {v} of the License, or (at your option) any later version") for short, (long, *versions) in _GNU.items() for v in versions),
    *((f"{short}-{v}-only", f"under the terms of the GNU {long} Public License version {v} as published by the Free Software Foundation")
      for short, (long, *versions) in _GNU.items() for v in versions),
    ("BSD-2-Clause", _CLAUSES + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: SPDX names of full license texts that are stored under other names.
STORED_AS = {
    "Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause", "GFDL-1.2": "GFDL-1.2-only", "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only",
}

#: Words that tell licenses apart, as do all with a digit.  A notice that has some must have them in the text too, with nothing between.
TELLING = ["apache", "artistic", "bsd", "boost software", "eclipse public", "isc", "mit", "mozilla public", "unlicense", "zlib", "or later", "any later version",
           "distribution this software is provided", "the general public", "gnu general public", "lesser general public", "affero general public",
           *(f"gnu {x}" for x in ("gpl", "lgpl", "agpl")), *(f"the {x}" for x in ("gpl", "lgpl", "agpl")),
           *(f"cc {x}" for x in _CC), *(f"commons {x}" for x in _CC.values())]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = b".,;:!?\"'()[]*#/"
_VERSION = re.compile(rb"v?\.?(\d+(?:\.\d+)*?)(?:\.0)*")


class _Words(WordHashes):
    """Word hashes that ignore case and punctuation at a word's edges; ``v2.0``, ``2.0`` and ``2`` are one version."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        bare = word.decode().lower().encode().strip(_EDGE)
        if bare[-1:].isdigit() and (version := _VERSION.fullmatch(bare)):
            bare = version[1]
        if bare != word:
            value = self[word] = self[bare]
        return value


class Match(NamedTuple):
    """Where a template stands in a text: words ``first`` to ``end``."""

    template: int
    matched: int
    first: int
    end: int


_EDIT, _LOST = 1 << 44, 1 << 24  # an alignment's cost in one number: edits, then template words lost, then a late start
_NEVER = 1 << 60


def align(template: np.ndarray, words: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """The place that holds all of ``template`` with fewest edits: matched words, first word and end; None beyond ``edits``.

    Template word ``i`` may stand at words ``i + low`` to ``i + high``.  Of equal
    places, the one with most matched words, then the shortest, counts.
    """
    width = high - low + 1
    near = np.zeros(len(template) + width, np.uint64)
    have = words[max(low, 0):len(template) + high]
    near[max(-low, 0):max(-low, 0) + len(have)] = have
    column = np.arange(width)
    steps = column * _EDIT
    cost = np.where((column + low >= 0) & (column + low <= len(words)), -column, _NEVER)
    for i, word in enumerate(template):
        row = cost + np.where(near[i:i + width] == word, 0, _EDIT + _LOST)
        np.minimum(row[:-1], cost[1:] + (_EDIT + _LOST), out=row[:-1])  # the template's word is missing
        cost = np.minimum.accumulate(row - steps) + steps  # the text has words more
        if i % 16 == 15 and cost.min() > (edits + 1) * _EDIT:
            return None
    cost[column + low + len(template) > len(words)] = _NEVER
    at = int(cost.argmin())
    lost = int(cost[at]) + width  # the start is taken off; this makes up for it
    if lost >= (edits + 1) * _EDIT:
        return None
    start = -int(cost[at]) % _LOST
    return len(template) - lost % _EDIT // _LOST, low + start, low + len(template) + at


def best_apart(found: Iterable[Match], sizes: list[int]) -> list[Match]:
    """Of matches that overlap, the one with most words; in order of place.

    Each word that a match lacks takes two from it.
    """
    worth = lambda x: x[1] - 2 * (sizes[x[0]] - x[1])
    taken: list[tuple[int, int]] = []
    chosen = []
    for match in sorted(found, key=lambda x: (-worth(x), x[3] - x[2], x[2], x[0])):
        span = match[2:]
        k = bisect(taken, span)
        if (not k or taken[k - 1][1] <= span[0]) and (k == len(taken) or span[1] <= taken[k][0]):
            taken.insert(k, span)
            chosen.append(match)
    return sorted(chosen, key=lambda x: x[2])


def places_of(part: list[int], words: list[int]) -> list[int]:
    """Where ``part`` stands in ``words``."""
    return [i for i in range(len(words) - len(part) + 1) if words[i:i + len(part)] == part]


class Template(NamedTuple):
    license: str
    words: np.ndarray
    edits: int  #: at most so many
    hits: int  #: fingerprints that so many edits leave whole, at least
    parts: list[list[int]]  #: runs of words that tell the license from others


class LicenseIndex:
    """Inverted index from the fingerprints of templates to their places in them."""

    def __init__(self, notices: Iterable[tuple[str, str]], texts: Iterable[tuple[str, str]], coverage: float):
        if not 2 / 3 < coverage <= 1:
            raise ValueError("coverage must be over 2/3, and 1 at most")
        self.seen = _Words()
        self.blank = self.seen[b""]  # marks without letters or digits, such as those before a comment's lines
        telling = [self.words_of(x)[0].tolist() for x in TELLING]
        self.templates: list[Template] = []
        prints: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for names_license, some in ((True, notices), (False, texts)):
            for name, text in some:
                words, split = self.words_of(text)
                if not len(words):
                    continue
                have = words.tolist()
                parts = [x for x in telling if places_of(x, have)] + [
                    [w] for w, x in zip(have, split) if re.search(rb"\d", x) and not re.fullmatch(rb"\d\.", x)] if names_license else []
                edits = int((1 - coverage) * len(words) + 1e-9)
                whole = -(-(len(words) - edits) // (edits + 1))  # words of the longest run left, at least
                size, window = min(whole, 3), 2 if whole > 3 else 1
                hashes = runs(words, size)
                at = np.arange(len(hashes))
                if window == 2:  # of two neighbours, the lower hash
                    at = np.unique(np.where(hashes[1:] < hashes[:-1], at[1:], at[:-1]))
                left = len(hashes) - window + 1 - edits * (size + window - 1)
                prints.setdefault(size, []).append((hashes[at], np.full(len(at), len(self.templates)), at))
                self.templates.append(Template(name, words, edits, max(1, -(-left // window)), parts))
        self.hits = np.array([t.hits for t in self.templates])
        self.prints = {}
        for size, some in prints.items():
            hashes, numbers, places = map(np.concatenate, zip(*some))
            order = np.argsort(hashes, kind="stable")
            sieve = np.zeros(1 << 20, bool)
            sieve[hashes >> np.uint64(44)] = True
            self.prints[size] = sieve, hashes[order], numbers[order], places[order]

    def words_of(self, text: str) -> tuple[np.ndarray, list[bytes]]:
        split = [x for x in text.encode().split() if self.seen[x] != self.blank]
        return self.seen.of(split), split

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``template, lowest and highest shift`` of places that may hold a template; a shift is a text word's place less the template word's."""
        numbers, shifts = [], []
        for size, (sieve, known, of, places) in self.prints.items():
            if len(words) < size:
                continue
            hashes = runs(words, size)
            at = np.flatnonzero(sieve[hashes >> np.uint64(44)])
            first, end = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            times = end - first
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            numbers.append(of[entry])
            shifts.append(np.repeat(at, times) - places[entry])
        if not numbers or not sum(map(len, numbers)):
            return
        number, shift = np.concatenate(numbers), np.concatenate(shifts)
        enough = np.bincount(number, minlength=len(self.hits)) >= self.hits
        number, shift = number[enough[number]], shift[enough[number]]
        order = np.lexsort((shift, number))
        number, shift = number[order], shift[order]
        for k in np.split(np.arange(len(number)), np.flatnonzero(np.diff(number)) + 1) if len(number) else ():
            template, own = int(number[k[0]]), shift[k]
            edits = self.templates[template].edits
            at = 0
            while at < len(own):  # all shifts of a place differ by no more than the edits
                low, high = int(own[at]) - edits, int(own[at]) + 2 * edits
                if np.searchsorted(own, high, "right") - np.searchsorted(own, low) >= self.hits[template]:
                    yield template, low, high
                at = int(np.searchsorted(own, low + 2 * edits, "right"))

    def matches(self, words: np.ndarray) -> set[Match]:
        """Every place that holds a template with few enough edits and all that tells its license from others."""
        found = set()
        for number, low, high in self.candidates(words):
            template = self.templates[number]
            place = align(template.words, words, low, high, template.edits)
            if place and (not template.parts or all(places_of(x, words[place[1]:place[2]].tolist()) for x in template.parts)):
                found.add(Match(number, *place))
        return found

    def find(self, text: str) -> list[tuple[str, int, int, float, int, int]]:
        """``name, matched words, template words, coverage, start, end`` of each license, in characters of the text."""
        words = self.seen.of(text.encode().split())
        kept = np.flatnonzero(words != self.blank)
        found = self.matches(words[kept])
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        rows = []
        for number, matched, first, end in best_apart(found, [len(t.words) for t in self.templates]):
            name, template, *_ = self.templates[number]
            rows.append((name, matched, len(template), matched / len(template), spans[kept[first]][0], spans[kept[end - 1]][1]))
        return rows


def license_texts(folder: str) -> list[tuple[str, str]]:
    """Full license texts by SPDX name: the files of a folder, each named for its license.  Links to other files are left out."""
    return [(STORED_AS.get(x.name, x.name), x.read_text("utf-8", "replace")) for x in sorted(Path(folder).iterdir()) if x.is_file() and not x.is_symlink()]


def license_notices(docs: DataFrame, notices: Mapping[str, str] | Iterable[tuple[str, str]] = TEMPLATES, texts: Iterable[tuple[str, str]] = (),
                    coverage: float = 0.8) -> DataFrame:
    """Every place where a text holds a license notice, or the full text of a license.

    ``notices`` are licenses and short texts that name them, ``texts`` licenses
    and their full texts.  A place may differ from them by edits of up to
    ``1 - coverage`` of their words: missing, added or other words.  In a notice,
    all that tells its license from others must be there.  Case and punctuation
    do not count.  Where several match the same place, the one with most matched
    and fewest missing words counts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    null or empty text has no notices.  Returns a row for each notice:
    ``doc_id, license, matched_words, template_words, coverage, start, end``,
    the last two in characters.  A text may have several notices, of one
    license too.  The index has the templates' size, not the corpus's.
    """
    notices, texts = list(notices.items() if isinstance(notices, Mapping) else notices), list(texts)

    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(notices, texts, coverage)
        for batch in batches:
            rows = [{"doc_id": doc, **dict(zip(schema.names[1:], x))} for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for x in index.find(text or "")]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("matched_words", pa.int64()), ("template_words", pa.int64()),
                        ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, "doc_id long, license string, matched_words long, template_words long, coverage double, start long, end long"))
