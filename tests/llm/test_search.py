"""Lexical search, tokens and spelling groups against brute force and the tokenizers library."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemesh.llm import search, tokens, variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_ranks_match_brute_force(spark):
    """Made-up texts with ties, repeated rows, nulls and shared query terms."""
    rng = random.Random(3)
    vocab = [f"w{k}" for k in range(60)] + ["Éa", "é", "ab9"]
    texts = [" ".join(rng.choices(vocab, k=rng.randint(0, 80))) for _ in range(300)]
    texts = [*texts, texts[5], texts[5].upper(), None, "", "...", "w1, W1;w1"]
    queries = {k: " ".join(rng.choices(vocab[: 10 + 10 * k], k=12)) for k in range(6)} | {7: "nowhere", 8: None, 9: "w1"}
    rows = [*enumerate(texts), (None, texts[0])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, rank int, score string")
    asked = spark.createDataFrame([*queries.items(), (9, "w2 w1")], "query_id bigint, text string")
    got = sorted(tuple(r) for r in search.rank_documents(docs, asked, 20).where("doc_id is not null").collect())

    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(k, Counter(terms(t))) for k, t in rows if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    want = []
    for query, text in (queries | {9: "w1 w2"}).items():
        scores = []
        for doc, c in counts:
            damp, score = 50 + 50 * sum(c.values()) * n // length, 0
            for t in set(terms(text)):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * damp))
            scores.append((-score, doc is None, doc))
        best = sorted(s for s in scores if s[0] < 0)[:20]
        want += [(query, k, doc, -score) for k, (score, none, doc) in enumerate(best, 1) if not none]
    assert got == sorted(want)
    assert search.rank_documents(docs.limit(0), asked).count() == 0
    assert search.rank_documents(docs, asked.limit(0)).count() == 0


def test_queries_share_partial_scores():
    """Queries that hold the same frequent terms hang below one node."""
    plan = search.share_terms({1: {10, 20, 30}, 2: {10, 20, 40}, 3: {10, 20}, 4: set(), 5: {50}})
    assert plan.ids == [1, 2, 3, 5] and len(plan.first) == 4
    assert plan.parent[plan.last[0]] == plan.parent[plan.last[1]] == plan.last[2]


ODD = [
    "", "a", "Hello, world!  It's we'll   ", "\n\n tabs\t\t x", "été ÀÉ 12³½ ٣٤", "日本語テキスト。한국어", "<|endoftext|>x <|endoftext|>",
    "a b 　c", "\x00\x1c\x85", "👩‍👩‍👧 emoji", "\U00010940\U0001246f late letters", "x" * 5000 + " " * 3000 + "ab" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_equal_the_library(spark, vocabulary_path, monkeypatch):
    rng = random.Random(4)
    texts = [*ODD, *(" ".join("".join(rng.choices("abcdeés'1 \n", k=rng.randint(1, 12))) for _ in range(99)) for _ in range(60)), None]
    library, vocabulary = Tokenizer.from_file(vocabulary_path), tokens.read_vocabulary(vocabulary_path)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n string")
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    encoded = tokens.encode_documents(docs, vocabulary, tokens.build_lexicon(docs, vocabulary, 500)).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == want and encoded.columns == ["doc_id", "n", "ids"]
    decoded = {r.doc_id: r.text for r in tokens.decode_documents(encoded, vocabulary).collect()}
    assert decoded == {k: library.decode(ids, skip_special_tokens=False) for k, ids in want.items()}
    none = docs.limit(0)
    assert tokens.encode_documents(none, vocabulary, tokens.build_lexicon(none, vocabulary)).count() == 0
    # Texts cut into pieces and words merged with a heap give the same ids.
    monkeypatch.setattr(tokens, "PIECE_CHARS", 50)
    monkeypatch.setattr(tokens, "LONG_WORD", 3)
    empty = tokens.compile_lexicon({})
    assert tokens.encode_batch(pa.array(texts), empty, vocabulary).to_pylist() == [want[k] for k in range(len(texts))]


def test_lexicon_is_minimal_and_numbers_its_words():
    words = [b"stop", b"stops", b"top", b"tops", b"s"]
    lexicon = tokens.compile_lexicon({w: [k, k] for k, w in enumerate(words)})
    found = lexicon.numbers([*words, b"sto", b"x", b"stopsx"])
    assert sorted(found[:5]) == list(range(5)) and found[5:].tolist() == [-1] * 3
    assert [lexicon.ids[lexicon.first[k]] for k in found[:5]] == list(range(5))
    # After nothing, s, (s)t, (s)to, (s)top and (s)tops: words with the same endings share them.
    assert len(lexicon.final) == 6


def near_by_hand(words):
    near = {w: set() for w in words}
    by_rest = {}
    for w in words:
        for k in range(len(w)):
            rest = w[:k] + w[k + 1 :]
            if rest in near:
                near[w].add(rest)
                near[rest].add(w)
            by_rest.setdefault((k, rest), []).append(w)
    for group in by_rest.values():
        for w in group:
            near[w] |= set(group) - {w}
    return near


def test_spelling_groups_match_all_neighbours(spark):
    """Made-up words with runs of letters, accents, chains of forms and very long words."""
    rng = random.Random(6)
    stems = ["aaaaaaa", "banana", "letters", "épées"] + ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)]
    stems += ["".join(rng.choices("xyz", k=n)) for n in (variants.LONG_WORD - 1, variants.LONG_WORD, variants.LONG_WORD + 1, 300)]
    words = set(stems)
    for stem in stems:
        for _ in range(6):
            k = rng.randrange(len(stem))
            words |= {stem[:k] + stem[k + 1 :], stem[:k] + rng.choice("abxé") + stem[k:], stem[:k] + "b" + stem[k + 1 :]}
    n = {w: 10 ** rng.randint(0, 4) * rng.randint(1, 3) for w in words}
    near = near_by_hand(words)
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 10 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = variants.spelling_groups(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in words}
    assert len(got) == len(words) and any(root(w) != form[w] for w in form)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Épée épée LETTERS letters-letters, été", None, "", "x" * 100_000, "x" * 100_000, "lettersé"]
    got = variants.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 2)
    assert {r.word: r.n for r in got.collect()} == {"letters": 3, "x" * 100_000: 2}
    assert variants.spelling_groups(got.limit(0)).count() == 0
