"""Find license notices in documents by patience alignment.

A text and a template are aligned on the words that occur exactly once in both:
the longest run of them in the same order is kept, and the gaps between them are
aligned the same way.  The words aligned, as a share of the template's words or of
the words they span in the text, whichever are more, are its coverage.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemesh.llm import words

_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published"
    " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
)
_IDENTIFIERS = [
    "MIT", "ISC", "Unlicense", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0",
    *[f"{name}{end}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("-only", "-or-later")],
    *[f"CC-BY{part}-4.0" for part in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")],
]

#: Notices by license: one-line grants and the openings of the license texts.
STANDARD_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    (
        "GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[
        (
            f"{name}-{float(version)}-or-later",
            f"you can redistribute it and/or modify it under the terms of the GNU {title} General Public License as"
            f" published by the Free Software Foundation, either version {version} of the License, or (at your"
            " option) any later version",
        )
        for name, title, version in [
            ("LGPL", "Library", "2"), ("LGPL", "Lesser", "2.1"),
        ]
    ],
    ("LGPL-3.0-or-later", _GRANT.format("Lesser")),
    ("AGPL-3.0-or-later", _GRANT.format("Affero")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *[
        (f"CC-BY{short}-4.0", f"licensed under a Creative Commons Attribution{long} 4.0 International License")
        for short, long in [
            ("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"),
            ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"),
        ]
    ],
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    *[(name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS],
]

#: Words that tell a license from its sisters: a notice has those of its template and no others.
DECISIVE = (
    "0 1 2 3 4 5 6 7 8 9 lesser library affero by sa nd nc sharealike noderivatives noderivs noncommercial cc0"
    " mit isc bsd apache gpl lgpl agpl mpl epl unlicense only"
)

#: Every ASCII byte that is neither letter nor digit parts words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")


class Notice(NamedTuple):
    """A template ready for alignment."""

    license: str
    template: int
    words: list[int]  # numbers of the words in the template's own vocabulary
    vocabulary: np.ndarray  # sorted word hashes
    counts: np.ndarray  # how often the template has each
    decisive: np.ndarray  # hashes of its decisive words, in order


def _hashes(text: str) -> np.ndarray:
    data, at = words.text_bytes(pa.array([text], pa.string()))
    return words.split_words(_FOLD[data], at).hashes


_DECISIVE_HASHES = _hashes(DECISIVE)


def _decisive(hashes: np.ndarray) -> np.ndarray:
    return hashes[np.isin(hashes, _DECISIVE_HASHES)]


def prepare_notices(templates: list[tuple[str, str]]) -> list[Notice]:
    """Number the words of each template; those without words are left out."""
    found = []
    for number, (name, text) in enumerate(templates):
        for _, _, data, at in words.pieces(pa.array([text], pa.string())):
            hashes = words.split_words(_FOLD[data], at).hashes
            if len(hashes):
                vocabulary, numbers, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                found.append(Notice(name, number, numbers.tolist(), vocabulary, counts, _decisive(hashes)))
    return found


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [place]
    chain, place = [], piles[-1] if piles else -1
    while place >= 0:
        chain.append(place)
        place = before[place]
    return chain[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Patience alignment: matched places of text and template, both increasing."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: k for k, word in enumerate(template[b:b_end], b) if theirs[word] == 1}
        shared = [(k, place[word]) for k, word in enumerate(text[a:a_end], a) if ours[word] == 1 and word in place]
        anchors = [shared[k] for k in longest_increasing([t for _, t in shared])]
        if not anchors:
            continue
        matched += anchors
        for x, y in [*anchors, (a_end, b_end)]:
            gaps.append((a, x, b, y))
            a, b = x + 1, y + 1
    return sorted(matched)


def drawn_together(matched: list[tuple[int, int]], text: list[int]) -> list[tuple[int, int]]:
    """The alignment with words moved next to their neighbours where the text has them there too."""
    matched = list(matched)
    for order, step in ((range(len(matched) - 2, -1, -1), 1), (range(1, len(matched)), -1)):
        for k in order:
            (a, b), (near, other) = matched[k], matched[k + step]
            if other - b == step and text[near - step] == text[a]:
                matched[k] = near - step, b
    return matched


def _notices_in(hashes: np.ndarray, notice: Notice, coverage: float) -> Iterator[tuple[float, int, int]]:
    """Coverage, first word and end word of the template's places in one document."""
    size = len(notice.words)
    need = max(1, int(np.ceil(coverage * size - 1e-9)))
    number = np.minimum(np.searchsorted(notice.vocabulary, hashes), len(notice.vocabulary) - 1)
    known = notice.vocabulary[number] == hashes
    # Windows of twice the template's size, one starting every `size` words, so
    # that each place of the template lies wholly within one of them.
    total = np.concatenate([[0], np.cumsum(known)])
    starts = np.arange(-size, len(hashes), size)
    low, high = np.maximum(starts, 0), np.minimum(starts + 2 * size, len(hashes))
    for k in np.flatnonzero(total[high] - total[low] >= need):
        a, b = int(low[k]), int(high[k])
        inside = number[a:b][known[a:b]]
        if np.minimum(np.bincount(inside, minlength=len(notice.counts)), notice.counts).sum() < need:
            continue
        text = np.where(known[a:b], number[a:b], -1).tolist()
        matched = drawn_together(align(text, notice.words), text)
        # Stray words at both ends are left out where that makes the notice denser.
        spans = [
            ((j - i) / max(size, matched[j - 1][0] + 1 - matched[i][0]), a + matched[i][0], a + matched[j - 1][0] + 1)
            for i in range(len(matched) - need + 1)
            for j in range(i + need, len(matched) + 1)
        ]
        share, first, end = max(spans, default=(0, 0, 0), key=lambda s: (s[0], -s[1]))
        if share >= coverage - 1e-9 and share and np.array_equal(_decisive(hashes[first:end]), notice.decisive):
            yield share, first, end


def find_notices(hashes: np.ndarray, notices: list[Notice], coverage: float) -> list[tuple[int, float, int, int]]:
    """The notices of one document: place in `notices`, coverage, first word, end word.

    Where places overlap, the one with the most template words aligned stays,
    of equal ones the one with the higher coverage, then the earlier template.
    """
    # Most documents lack words of most templates; sorted once, their words tell so quickly.
    own = np.unique(hashes)
    found = []
    for k, notice in enumerate(notices):
        place = np.minimum(np.searchsorted(own, notice.vocabulary), len(own) - 1)
        if len(own) and notice.counts[own[place] == notice.vocabulary].sum() >= coverage * len(notice.words) - 1e-9:
            found += [(k, *place) for place in _notices_in(hashes, notice, coverage)]
    found.sort(key=lambda f: (-round(f[1] * len(notices[f[0]].words)), -f[1], f[0], f[2], f[3]))
    firsts, ends, kept = [], [], []
    for notice in found:
        _, _, first, end = notice
        place = bisect_left(ends, first + 1)
        if place == len(firsts) or firsts[place] >= end:
            firsts.insert(place, first)
            ends.insert(place, end)
            kept.append(notice)
    return sorted(kept, key=lambda f: f[2])


def license_notices(docs: DataFrame, templates: list[tuple[str, str]], coverage: float = 0.85) -> DataFrame:
    """Every license notice found: doc_id, license, template, coverage, first_word, end_word.

    ``docs``: doc_id, text; other columns are ignored.  ``templates``: license and
    text of each notice; ``template`` is its place in that list.  ``coverage`` is
    the least share of the template's words, and of the words from the first to the
    last aligned one, that must be aligned; the ``DECISIVE`` words must all agree.  Words are runs of
    letters and digits, A-Z count as a-z; ``first_word`` and ``end_word`` count
    them from 0.  Null, empty and wordless texts have no notice; repeated rows
    each give their own.
    """
    notices = prepare_notices(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, at in words.pieces(batch.column(1)):
                split = words.split_words(_FOLD[data], at)
                found = [
                    (doc + row, notices[n].license, notices[n].template, share, first, stop)
                    for doc in range(end - row)
                    for n, share, first, stop in find_notices(
                        split.hashes[split.first[doc] : split.first[doc + 1]], notices, coverage
                    )
                ]
                if found:
                    rows, *columns = zip(*found, strict=True)
                    types = [pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *map(pa.array, columns, types)],
                        ["doc_id", "license", "template", "coverage", "first_word", "end_word"],
                    )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, license string, template int, coverage double, first_word bigint, end_word bigint"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of the documents table, by the standard notices."""
    return license_notices(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), STANDARD_NOTICES)
