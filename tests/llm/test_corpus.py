"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemesh.llm import language, leaks, mixing, quality, shards, urls, versions, words

DOCS = "doc_id bigint, text string, lang string, source string, size string, shard string"


def sentence(rng, words=60, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, blanks, a long one and nulls."""
    rng = random.Random(1)
    base = [sentence(rng) for _ in range(12)]
    near = []
    for text in base[:6]:
        for _ in range(4):
            run = text.split(" ")
            run[rng.randrange(len(run))] = "changed"
            near.append(" ".join(run))
    return [*base, *near, base[0], base[0].upper(), "", None, " \n\t ", "one two", "One  two", sentence(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, f"s{k % 3}" if k % 7 else None, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[1], "en", None, None, None)], DOCS).cache()


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_leaks_are_found_with_edits_and_clean_texts_left(spark):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (8, 20, 45)]
    rows, want = [], set()
    for k in range(90):
        words = items[k % 3].split(" ")
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "edited"
        text = f"{sentence(rng, 30, 'mnopq')} {' '.join(words)} {sentence(rng, 30, 'mnopq')}"
        rows.append((k, text if k % 2 else sentence(rng, 100, "mnopq")))
        want |= {(k, k % 3)} if k % 2 else set()
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id bigint, text string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, " ")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.leaked_items(docs, bench).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    assert leaks.without_leaks(docs, bench).count() == docs.count() - len({d for d, _ in got})


@pytest.mark.parametrize("size", [8, 45, 300])
@pytest.mark.parametrize("edit", ["insert", "delete", "replace"])
def test_leaks_at_the_limit_are_found(size, edit):
    """Items with a fifth of their words edited, among one very long item."""
    rng = random.Random(size)
    items = [sentence(rng, size) for _ in range(60)]
    block = leaks.prepare_items([*range(60), 60], pa.array([*items, sentence(rng, 5000)]), 0.2)
    texts = []
    for item in items:
        run = item.split(" ")
        for _ in range(size // 5):
            k = rng.randrange(len(run))
            run[k : k + (edit != "insert")] = [] if edit == "delete" else ["edited"]
        texts.append(f"{sentence(rng, 30, 'mnopq')} {' '.join(run)} {sentence(rng, 30, 'mnopq')}")
    found = set()
    for row, _, data, at in words.pieces(pa.array(texts)):
        doc, item, _ = leaks.find_items(words.split_words(data, at), block)
        found |= set(zip((doc + row).tolist(), item.tolist()))
    assert all(doc == item for doc, item in found) and len(found) >= 0.95 * len(items)


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    rng = random.Random(9)
    texts = ["ab cd", "   leading blanks", "", None, "x", " ", *(sentence(rng, rng.randint(1, 300)) for _ in range(60))]
    inputs, bound = quality.encode_passages(*words.text_bytes(pa.array(texts)))
    model = quality.train(inputs, bound, np.arange(len(texts)) % 2, steps=30)
    alone = [quality.score_texts(pa.array([t], pa.string()), model)[0] for t in texts]
    assert np.abs(quality.score_texts(pa.array(texts), model) - alone).max() <= 1e-4
    assert np.abs(quality.score_texts(pa.array(texts[::-1]), model)[::-1] - alone).max() <= 1e-4


def test_small_groups_of_equal_texts_share_a_shard(spark):
    rows = [(k, f"text {k // 2} " + "w" * 50) for k in range(6000)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 24).toPandas()
    assert (got.groupby("text")["shard"].nunique() == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.03 * sizes.mean()


def test_edit_distance_is_exact():
    def by_hand(text, item):
        row = [0] * (len(text) + 1)
        for k, word in enumerate(item):
            new = [k + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = new
        return min(row)

    rng = np.random.default_rng(3)
    text, item = rng.integers(2, 6, (50, 12), dtype=np.uint64), rng.integers(2, 6, (50, 7), dtype=np.uint64)
    size = rng.integers(1, 8, 50)
    want = [by_hand(list(t), list(i[:n])) for t, i, n in zip(text, item, size, strict=True)]
    assert leaks.edit_distance(text, item, size).tolist() == want


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(4)
    rows = [(k, "copy" * 10 if k % 3 == 0 else sentence(rng, rng.randint(1, 40))) for k in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")
    got = shards.shard_documents(docs, 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3001 and sizes.max() - sizes.min() < 0.01 * sizes.sum() / 5 + 600
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(["w"] * rng.randint(0, 50)), "abc"[k % 3] if k % 10 else None) for k in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None, "a")], "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == 2001 and got["copies"].between(0, 2).all()
    got["taken"] = got["size"] * got["copies"]
    by = got.fillna({"source": "~"}).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (by["taken"] - by["target"]).abs().max() <= 2 and (by["target"] <= 2 * by["source_size"]).all()
    assert abs(by["target"].sum() - 1.5 * by["source_size"].sum()) < 1


def test_url_rules(spark):
    given = {
        "http://a.Example.ORG/es/x?q": ("example.org/es/", "block"),
        "https://example.org/en/17#t": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"),
        "x://notexample.org": (None, "allow"),
        "http://b.com/de/1": ("com/de/", "block"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    rules = spark.createDataFrame(urls.STANDARD_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(given)] * 2, "page_id bigint, url string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(given)
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(given.values()))


def test_versions_match_sets(spark, texts):
    """Likeness found by peeling equals that of the sets of pieces, and equal texts have equal fingerprints."""
    rows = [(k, (t or "").replace(" ", "\n", 20) or t) for k, t in enumerate(texts)]
    pairs = [(k, t, texts[k - 1], (t or "")[:90]) for k, t in rows]
    docs = spark.createDataFrame([*pairs, pairs[3]], "doc_id bigint, text string, other string, cut string")
    docs = docs.selectExpr("*", "text as own", "other as own_other", "cut as own_cut")
    got = versions.compare_versions(docs, {"other": "other", "cut": "cut"}).collect()
    assert len(got) == len(rows) + 1

    def parts(text):
        words = []
        for k, run in enumerate((text or "").split(" ")):
            rare = versions.RARITY[sum(k >= bound for bound in versions.BOUNDS)] if len(run) <= 40 else versions.RARITY[1]
            cut = re.findall(r"\w*\W|\w+", run) if len(run) > 40 else [run]
            words.append("".join(w + "\n" * (w != "" and zlib.crc32(w.encode()) % rare == 0) for w in cut))
        return {p.strip(" ") for p in " ".join(words).split("\n")} - {""}

    prints = {}
    for r in got:
        for near, other in ((r.near_other, r.own_other), (r.near_cut, r.own_cut)):
            a, b = parts(r.own), parts(other)
            assert near == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
        for text, print_ in ((r.own, r.fingerprint), (r.own_other, r.other_fingerprint), (r.own_cut, r.cut_fingerprint)):
            assert prints.setdefault(text or "", print_) == print_


def test_differing_digests_are_recovered(spark):
    left, right = list(range(1, 200)), list(range(3, 230))
    for a, b in ((left, right), ([5, 6, 7], [6, 7, 8]), ([], [1])):
        rows = spark.createDataFrame([(0, 0, a, b)], "row bigint, other int, left array<bigint>, right array<bigint>")
        cells = {f"{c}_cells": versions.sketch(rows[c]) for c in ("left", "right")}
        got = versions.differing_digests(rows.withColumns(cells)).first()
        assert (set(got.left_only), set(got.right_only)) == (set(a) - set(b), set(b) - set(a))


def test_versions_stay_alike_after_insertions_and_in_short_texts(spark):
    rng = random.Random(12)
    long, short, han = sentence(rng, 400), sentence(rng, 12), "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(900))
    pairs = [(long, "x" + long), (long, "An added sentence. " + long), (han, "x" + han), (short, short[: len(short) * 2 // 3])]
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "id int, text string, later string")
    near = {r.id: r.near_later for r in versions.compare_versions(rows, {"later": "later"}).collect()}
    assert min(near[0], near[1], near[2]) > 0.8 and near[3] > 0.5


def test_forward_backward_equals_one_pass():
    rng = np.random.default_rng(6)
    scores, switch = rng.normal(size=(500, 3)), rng.normal(size=(3, 3))
    fresh = np.zeros(500, bool)
    fresh[[0, 7, 8, 300]] = True
    got, _ = language.forward_backward(scores, fresh, switch)
    for a, b in itertools.pairwise([0, 7, 8, 300, 500]):
        ahead, back = [np.exp(scores[a])], [np.ones(3)]
        for k in range(a + 1, b):
            step = ahead[-1] @ np.exp(switch) * np.exp(scores[k])
            ahead.append(step / step.sum())
        for k in range(b - 1, a, -1):
            step = np.exp(switch) @ (np.exp(scores[k]) * back[-1])
            back.append(step / step.sum())
        want = np.array(ahead) * np.array(back[::-1])
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))


def test_language_and_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    good = {lang: [sentence(rng, 50, letters) for _ in range(60)] for lang, letters in (("aa", "abcde"), ("bb", "defgh"))}
    texts = [t for part in good.values() for t in part[:40]]
    model = language.train(pa.array(texts), ["aa"] * 40 + ["bb"] * 40)
    names, _ = language.label_batch(pa.array([*good["aa"][40:], *good["bb"][40:], None, "", "12 !?"]), model)
    assert names == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3
    rows = [(k, t if k % 2 else t.replace(" ", " ### ")) for k, t in enumerate(good["aa"] + good["bb"])]
    docs = spark.createDataFrame([*rows, (None, None), (999, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame([(k, k % 2) for k, _ in rows if zlib.crc32(str(k).encode()) % 3], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality_model(docs, marks)).collect()}
    assert len(got) == len(rows) + 2 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[k].predicted == k % 2 for k, _ in rows]) > 0.95


def test_copies_do_not_crowd_the_language_sample(spark, monkeypatch):
    rows = [(f"text {k}", "aa") for k in range(100)] + [(f"other {k}", "bb") for k in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(50_000).selectExpr("'copied text' as text", "'aa' as lang")
    monkeypatch.setattr(language, "train", lambda texts, langs: list(zip(texts.to_pylist(), langs, strict=True)))
    sample = language.fit_language_model(docs.unionByName(copies), 20)
    assert len(set(sample)) == len(sample) == 40 and {lang for _, lang in sample} == {"aa", "bb"}
