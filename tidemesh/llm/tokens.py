"""Encode texts as ids of a byte-level BPE vocabulary, and decode them.

The frequent words of a corpus are merged once and compiled into a minimal acyclic
transducer: an automaton in which words share their beginnings and their endings.
Every arc tells how many words come before it, so the sum along a word's path is its
number, under which its ids are listed.  The automaton is one array in a file that
tasks map into memory, so all tasks of a machine share one copy.  A word that it
lacks is merged by the vocabulary's rules, with the same result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tidemesh.session import new_folder, work_root

#: Most words in the transducer, and the longest of them in characters.
LEXICON_WORDS, LEXICON_CHARS = 200_000, 64
#: Characters encoded at a time; a longer word is one piece of its own.
PIECE_CHARS = 1 << 20
#: Most words beyond the lexicon whose ids a task remembers.
MERGED_WORDS = 200_000
#: Bytes from which on a word is merged with a heap.
LONG_WORD = 100
#: Words of a text as byte-level vocabularies cut them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BREAK = re.compile(r"(?<=\S)\s")


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary."""

    tokens: list[bytes]  # by id
    merges: dict[tuple[int, int], int]  # two neighbours: rank of their union
    unions: list[int]  # by rank: id of the union
    single: list[int]  # id of every byte
    special: dict[str, int]  # texts that are one token wherever they stand


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary in the JSON form of the tokenizers library.

    Raises for models other than byte-level BPE without normalising, prefix
    blanks and dropout, and for special tokens that take neighbouring blanks.
    """
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    model, cut = given["model"], given["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
    if not plain or given["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in given["added_tokens"]):
        raise ValueError(f"{path} has special tokens that depend on their neighbours")
    letters, ids = byte_letters(), model["vocab"]
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for text, k in ids.items():
        tokens[k] = bytes(letters[c] for c in text)
    for text, k in special.items():
        tokens[k] = text.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merges = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
    by_byte = {b: ids[c] for c, b in letters.items()}
    return Vocabulary(tokens, merges, [ids[a + b] for a, b in pairs], [by_byte[b] for b in range(256)], special)


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Ids of one word: the best-ranked pair of neighbours is joined, leftmost first, while there is one."""
    ids, merges = [vocabulary.single[b] for b in word], vocabulary.merges
    if len(ids) > LONG_WORD:
        return _merge_long(ids, vocabulary)
    none = len(merges)
    ranks = [merges.get(pair, none) for pair in pairwise(ids)]
    while ranks and (best := min(ranks)) < none:
        k = ranks.index(best)
        ids[k : k + 2] = [vocabulary.unions[best]]
        del ranks[k]
        if k:
            ranks[k - 1] = merges.get((ids[k - 1], ids[k]), none)
        if k < len(ranks):
            ranks[k] = merges.get((ids[k], ids[k + 1]), none)
    return ids


def _merge_long(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """The same for long words: pairs wait in a heap, so the time stays near the word's length."""
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(k: int) -> None:
        pair = ids[k], ids[after[k]]
        if pair in vocabulary.merges:
            heapq.heappush(heap, (vocabulary.merges[pair], k, *pair))

    for k in range(len(ids) - 1):
        offer(k)
    while heap:
        rank, k, left, right = heapq.heappop(heap)
        other = after[k]
        if ids[k] != left or other == len(ids) or ids[other] != right:
            continue
        ids[k], ids[other], after[k] = vocabulary.unions[rank], -1, after[other]
        if after[k] < len(ids):
            before[after[k]] = k
            offer(k)
        if before[k] >= 0:
            offer(before[k])
    return [k for k in ids if k >= 0]


class Lexicon(NamedTuple):
    """The transducer: arcs in order of state and byte, and the ids of its words in order."""

    arcs: np.ndarray  # state * 256 + byte
    target: np.ndarray  # state that the arc leads to
    skipped: np.ndarray  # words that come before those along the arc
    final: np.ndarray  # by state: 1 where a word ends
    first: np.ndarray  # by word: its first id; one more entry closes the last
    ids: np.ndarray

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of every word, -1 for words that are not in the lexicon; all are followed at once."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        data, at = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
        state, number = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        live, k = np.flatnonzero(size), 0
        while len(live):
            key = state[live] * 256 + data[at[live] + k]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key if len(self.arcs) else np.zeros(len(live), bool)
            number[live[~known]] = -1
            live, arc, k = live[known], arc[known], k + 1
            state[live], number[live] = self.target[arc], number[live] + self.skipped[arc]
            live = live[size[live] > k]
        number[self.final[state] == 0] = -1
        return number


def compile_lexicon(words: dict[bytes, list[int]]) -> Lexicon:
    """Build the minimal automaton of the words, state by state in their order.

    The states along the last word stay open; when the next word leaves them, each is
    replaced by an equal state if there is one.  The first state comes last.
    """
    known: dict[tuple, int] = {}
    below: list[int] = []  # words from each state on
    path: list[tuple[list, bool]] = [([], False)]  # open states: their arcs, and whether a word ends there

    def close(depth: int, last: bytes) -> None:
        while len(path) > depth:
            arcs, ends = path.pop()
            state = known.setdefault((ends, *arcs), len(known))
            if state == len(below):
                below.append(ends + sum(below[target] for _, target in arcs))
            if path:
                path[-1][0].append((last[len(path) - 1], state))

    last = b""
    for word in sorted(words):
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1, last)
        path += [([], False) for _ in word[shared:]]
        path[-1] = path[-1][0], True
        last = word
    close(1, last)
    known[(path[0][1], "first", *path[0][0])] = len(known)
    arcs, target, skipped, final = [], [], [], []
    for state, (ends, *out) in enumerate(known):
        final.append(ends)
        before = int(ends)
        for byte, to in (arc for arc in out if arc != "first"):
            arcs.append(state * 256 + byte)
            target.append(to)
            skipped.append(before)
            before += below[to]
    ids = [words[word] for word in sorted(words)]
    first = np.cumsum([0, *map(len, ids)])
    return Lexicon(*(np.array(x, np.int64) for x in (arcs, target, skipped, final, first, [*chain(*ids)])))


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Write the lexicon to the shared folder as one array and have it sent to every machine once."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_folder(spark, "lexicon"), name)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(np.concatenate([[len(part) for part in lexicon], *lexicon]).astype("<i8").tobytes())
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


@cache
def open_lexicon(name: str) -> Lexicon:
    """Map the shared lexicon into memory, once in each Python process."""
    table = np.memmap(SparkFiles.get(name), "<i8", "r")
    parts = len(Lexicon._fields)
    return Lexicon(*np.split(table[parts:], np.cumsum(table[:parts])[:-1]))


@cache
def _late_letters() -> re.Pattern:
    """Letters and digits newer than Python's own character table, on which splitters disagree."""
    ranges = regex.compile(r"[\p{L}\p{N}]")
    late = [c for c in map(chr, range(0x530, 0x110000)) if unicodedata.category(c) == "Cn" and ranges.match(c)]
    return re.compile(f"[{''.join(late)}]") if late else re.compile(r"(?!)")


_BEYOND = re.compile("[\u0530-\U0010ffff]")


def split_piece(text: str) -> list[str]:
    """The words of a text; all its characters are in one of them."""
    if not text.isascii() and _BEYOND.search(text) and _late_letters().search(text):
        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return WORDS.findall(text)


def text_words(text: str, special: re.Pattern | None) -> Iterator[list[str]]:
    """The words and special tokens of a text, in lists of bounded length.

    A blank behind another character always begins a word, so texts are cut there.
    """
    for k, part in enumerate(special.split(text) if special else [text]):
        if k % 2:
            yield [part]
            continue
        begin = 0
        while begin < len(part):
            cut = _BREAK.search(part, begin + PIECE_CHARS) if len(part) - begin > PIECE_CHARS else None
            end = cut.start() if cut else len(part)
            yield split_piece(part[begin:end])
            begin = end


def _special_pattern(vocabulary: Vocabulary) -> re.Pattern | None:
    names = sorted(vocabulary.special, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, names))})") if names else None


def take_runs(pool: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of an array that begin at `start` with `size` entries, one after another."""
    shift = start - np.cumsum(size) + size
    return pool[np.repeat(shift, size) + np.arange(size.sum())]


def encode_words(
    words: list[str], lexicon: Lexicon, vocabulary: Vocabulary, merged: dict[bytes, list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in order, and how many each word has; `merged` remembers unseen words."""
    slot = dict.fromkeys(words)
    for k, word in enumerate(slot):
        slot[word] = k
    at = np.fromiter(map(slot.__getitem__, words), np.int64, len(words))
    distinct = [word.encode("utf-8", "surrogatepass") for word in slot]
    number = lexicon.numbers(distinct)
    for word, k in vocabulary.special.items():
        if word in slot:
            number[slot[word]] = -1
    start, size = lexicon.first[number], lexicon.first[np.minimum(number + 1, len(lexicon.first) - 1)] - lexicon.first[number]
    texts, more, end = list(slot), [], len(lexicon.ids)
    for k in np.flatnonzero(number < 0):
        special = vocabulary.special.get(texts[k])
        ids = merged.get(distinct[k]) if special is None else [special]
        if ids is None:
            ids = merge_word(distinct[k], vocabulary)
            if len(merged) < MERGED_WORDS and len(ids) < LONG_WORD:
                merged[distinct[k]] = ids
        start[k], size[k] = end + len(more), len(ids)
        more += ids
    pool = np.concatenate([lexicon.ids, np.array(more, np.int64)]).astype(np.int32)
    return take_runs(pool, start[at], size[at]), size[at]


def encode_batch(
    texts: pa.Array, lexicon: Lexicon, vocabulary: Vocabulary, merged: dict[bytes, list[int]] | None = None
) -> pa.Array:
    """A list of ids for every text; null counts as empty.  `merged` may be shared by batches."""
    merged = {} if merged is None else merged
    special = _special_pattern(vocabulary)
    found, many = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    waiting: list[str] = []
    rows: list[tuple[int, int]] = []

    def encode() -> None:
        ids, size = encode_words(waiting, lexicon, vocabulary, merged)
        found.append(ids)
        owner = np.repeat([r for r, _ in rows], [n for _, n in rows]).astype(np.int64)
        many[:] += np.bincount(owner, size, minlength=len(many)).astype(np.int64)
        waiting.clear()
        rows.clear()

    for row, text in enumerate(texts):
        for words in text_words(text.as_py() or "", special):
            waiting += words
            rows.append((row, len(words)))
            if len(waiting) > PIECE_CHARS // 4:
                encode()
    encode()
    offsets = np.concatenate([[0], np.cumsum(many)])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(found)))


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``words`` of up to LEXICON_CHARS characters.

    Words are graded by frequency; whole grades are taken, so that no more than the
    result reaches the driver.  Words that occur once are not frequent.
    """
    special = _special_pattern(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                for part in text_words(text.as_py() or "", special):
                    seen.update(part)
            some = {w: n for w, n in seen.items() if len(w) <= LEXICON_CHARS}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(some), pa.string()), pa.array(list(some.values()), pa.int64())], ["word", "n"]
            )

    work_root(docs.sparkSession)
    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    graded = counts.where("n > 1").select("word", F.floor(F.log2("n") * 32).alias("grade")).checkpoint()
    room, least = words, None
    for grade, size in sorted(graded.groupBy("grade").count().collect(), reverse=True):
        if size > room:
            break
        room, least = room - size, grade
    return [r.word for r in graded.where(F.col("grade") >= least).select("word").collect()] if least is not None else []


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, words: int = LEXICON_WORDS) -> str:
    """Compile the corpus' frequent words for :func:`encode_documents`; returns the lexicon's name."""
    texts = [word.encode() for word in frequent_words(docs, vocabulary, words)]
    return share_lexicon(docs.sparkSession, compile_lexicon({word: merge_word(word, vocabulary) for word in texts}))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, lexicon: str) -> DataFrame:
    """The documents with ``ids`` (array of int) in place of ``text``.

    Null and empty texts have no ids.  Other columns and repeated rows are kept; a
    column that is already named ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.select(*[c for c in docs.columns if c not in ("ids", "text")], "text")
    kept = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[bytes, list[int]] = {}
        for batch in batches:
            *others, texts = batch.columns
            ids = encode_batch(texts, open_lexicon(lexicon), shared.value, merged)
            yield pa.RecordBatch.from_arrays([*others, ids], [*batch.schema.names[:-1], "ids"])

    return docs.mapInArrow(run, kept.withColumn("ids", F.array().cast("array<int>")).schema)


def decode_batch(lists: pa.Array, pool: np.ndarray, first: np.ndarray) -> list[str]:
    """The text of every list of ids; bytes that are no UTF-8 become replacement marks."""
    out = []
    for ids in lists:
        k = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
        out.append(take_runs(pool, first[k], first[k + 1] - first[k]).tobytes().decode("utf-8", "replace"))
    return out


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``text`` in place of ``ids``; the reverse of :func:`encode_documents`.

    Special tokens are written out.  Null and empty lists give empty texts.
    """
    first = np.cumsum([0, *map(len, vocabulary.tokens)])
    shared = docs.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(vocabulary.tokens), np.uint8), first))
    docs = docs.select(*[c for c in docs.columns if c not in ("ids", "text")], "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, ids = batch.columns
            texts = pa.array(decode_batch(ids, *shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([*others, texts], [*batch.schema.names[:-1], "text"])

    return docs.mapInArrow(run, docs.drop("ids").withColumn("text", F.lit("")).schema)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode the documents table: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The first digest is that of the decimal ids joined by commas.  The vocabulary is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    encoded = encode_documents(docs, vocabulary, build_lexicon(docs, vocabulary))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    told = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return decode_documents(told, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
