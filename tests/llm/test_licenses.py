"""License notices by patience alignment, on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from tidemesh.llm import licenses

NOTICES = licenses.STANDARD_NOTICES


def filler(rng, count):
    return " ".join(rng.choice(["the", "of", "under", "license", "version", "and", "sea", "wave"]) for _ in range(count))


def found(spark, texts, templates=NOTICES, **limits):
    docs = spark.createDataFrame(
        [(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id bigint, text string, license string, coverage string"
    )
    got = {k: [] for k in range(len(texts))}
    for r in licenses.license_notices(docs, templates, **limits).orderBy("doc_id", "first_word").collect():
        got[r.doc_id].append((r.license, r.first_word, r.end_word, r.coverage))
    return list(got.values())


def test_longest_increasing_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        values = rng.sample(range(20), rng.randint(0, 8))
        chain = [values[k] for k in licenses.longest_increasing(values)]
        best = max(n for n in range(len(values) + 1) for c in itertools.combinations(values, n) if list(c) == sorted(c))
        assert chain == sorted(chain) and len(chain) == best


def test_alignment_is_increasing_and_equal():
    rng = random.Random(4)
    for _ in range(300):
        text, template = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        pairs = licenses.align(text, template)
        assert all(text[a] == template[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert len(licenses.align(text := list(range(9)) * 2, text)) == 18


def test_every_notice_is_found_whole_anywhere(spark):
    rng = random.Random(5)
    texts = [f"{filler(rng, k * 7)} Xyz.\n{text} {filler(rng, 40)}" for k, (_, text) in enumerate(NOTICES)]
    for k, notices in enumerate(found(spark, texts)):
        assert [(n[0], n[1], n[3]) for n in notices] == [(NOTICES[k][0], k * 7 + 1, 1.0)]


def test_edits_noise_repeats_and_versions(spark):
    mit = NOTICES[2][1]
    got = found(
        spark,
        [
            mit.replace("free", "without").replace("copy of", "copy, of").upper(),
            " ".join(f"{w}###" for w in NOTICES[3][1].split()),
            f"{NOTICES[0][1]} {NOTICES[0][1]}\n{NOTICES[3][1]}",
            "This work is licensed under the GNU General Public License, version 2.",
            "This work is licensed under the GNU General Public License, version 3.",
            "the license of the sea under the MIT bridge",
            None,
            "",
            "?!",
        ],
    )
    assert [[n[0] for n in notices] for notices in got] == [
        ["MIT"], ["Apache-2.0"], ["MIT", "MIT", "Apache-2.0"], ["GPL-2.0"], ["GPL-3.0"], [], [], [], [],
    ]
    assert got[0][0][3] == pytest.approx(1 - 1 / len(licenses.prepare_notices([NOTICES[2]])[0].words))


def test_sister_licenses_keep_their_names(spark):
    gnu = (
        "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by"
        " the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        gnu.format("Lesser", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Affero", "3"): ["AGPL-3.0-or-later"],
        "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "Licensed under CC BY-SA 3.0.": [],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "Licensed under CC0 1.0.": ["CC0-1.0"],
        "Released under one two three the MIT License.": [],
    }
    assert [[n[0] for n in notices] for notices in found(spark, list(texts))] == list(texts.values())


def test_empty_tables_and_templates(spark):
    assert found(spark, ["Released under the MIT License."], [("none", "..."), ("none", "")]) == [[]]
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert licenses.license_notices(docs, NOTICES).count() == 0
