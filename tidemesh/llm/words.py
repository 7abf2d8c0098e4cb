"""Words and word shingles of Arrow text columns as 64-bit hashes.

Everything works on the UTF-8 bytes of a whole batch at once, so the cost per
character is a few array operations and no Python string is made per word.
Words are runs of bytes other than the six ASCII blanks; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer document is one piece of its own.
PIECE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """The words of some documents, in order."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word, counted from the piece's first
    ends: np.ndarray  # byte after each word's last
    first: np.ndarray  # per document its first word; one more entry closes the last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and, per row, where its text begins; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents: first row, end row, bytes, offsets."""
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    room = max(PIECE_BYTES, size) + 1
    if room > PIECE_BYTES + 1:
        return _power_row(_BASE, room), _power_row(pow(_BASE, -1, 2**64), room)
    if not _POWERS:
        _POWERS[0] = _power_row(_BASE, room), _power_row(pow(_BASE, -1, 2**64), room)
    return _POWERS[0]


def _power_row(base: int, size: int) -> np.ndarray:
    row = np.full(size, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


def split_words(data: np.ndarray, at: np.ndarray, ink: np.ndarray | None = None) -> Words:
    """Find and hash every word of the documents that begin at the offsets `at`.

    `ink` tells which bytes belong to words; by default all but blanks do.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    ink = ~_BLANK[data] if ink is None else ink
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    begins = ink.copy()
    begins[1:] &= ~ink[:-1] | cut[1:-1]
    stops = ink.copy()
    stops[:-1] &= ~ink[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, at))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `width` words; also returns each document's first shingle.

    A document with fewer words gives its whole word sequence as one shingle,
    one without words gives none.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    full = np.maximum(count - width + 1, 0)
    many = np.where(full > 0, full, (count > 0).astype(np.int64))
    bound = np.concatenate([[0], np.cumsum(many)])
    base = np.uint64(_BASE)
    runs = h[: max(len(h) - width + 1, 0)].copy()
    for k in range(1, width):
        runs *= base
        runs += h[k : k + len(runs)]
    out = np.zeros(bound[-1], np.uint64)
    long = full > 0
    keep = np.zeros(len(runs) + 1, np.int64)  # +1 where a document's runs begin, -1 behind them
    np.add.at(keep, first[:-1][long], 1)
    np.add.at(keep, first[:-1][long] + full[long], -1)
    out[np.repeat(long, many)] = runs[np.cumsum(keep[:-1]) > 0]
    for doc in np.flatnonzero((count > 0) & ~long):
        value = int(count[doc])
        for word in h[first[doc] : first[doc + 1]]:
            value = (value * _BASE + int(word)) % 2**64
        out[bound[doc]] = value
    return mix(out), bound
