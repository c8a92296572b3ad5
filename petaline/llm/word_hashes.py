"""Hashes of the words of many texts at once, for code that works on Arrow batches.

Texts are hashed where they lie, next to each other in the batch's buffer: a
running polynomial over the bytes gives every word's hash as a difference of
two of its values.  Nothing is split into Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes that are worked on together.
STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the ends of its texts, a zero first; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _parts(space: np.ndarray, ends: np.ndarray):
    """Ranges of about ``STEP`` bytes that cut no word."""
    at, size = 0, len(space)
    while at < size:
        to = min(at + STEP, size)
        if to < size:
            row_end = int(ends[np.searchsorted(ends, to)])
            gap = np.flatnonzero(space[to : min(row_end, to + 4096)])
            to = to + int(gap[0]) if len(gap) else to + int(np.argmax(space[to:row_end])) if space[to:row_end].any() else row_end
        yield at, to
        at = to


def plain_bytes() -> np.ndarray:
    """A table that reads ASCII capitals as small letters and full stops and commas as space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[44, 46]] = 32
    return table


def hash_words(texts: pa.Array, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and how many each text has.

    With a ``table``, every byte is first replaced by its entry there.
    """
    data, ends = text_bytes(texts)
    if table is not None:
        data = table[data]
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends) - 1, dtype=np.int64)
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[ends] = True
    parts = list(_parts(space, ends))
    longest = max(to - at for at, to in parts)
    up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
    hashes, starts = [], []
    for at, to in parts:
        word = ~space[at:to]
        edge = first[at : to + 1]
        before = np.concatenate(([False], word[:-1]))
        after = np.concatenate((word[1:], [False]))
        begin = np.flatnonzero(word & (~before | edge[:-1]))
        end = np.flatnonzero(word & (~after | edge[1:])) + 1
        sums = np.zeros(to - at + 1, dtype=np.uint64)
        np.cumsum((data[at:to].astype(np.uint64) + np.uint64(1)) * up[: to - at], out=sums[1:])
        hashes.append(mixed((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + at)
    counts = np.diff(np.searchsorted(np.concatenate(starts), ends))
    return np.concatenate(hashes), counts


def hash_shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A shorter text is one run of all its words; a text without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    last = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + (last - counts)[text]
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(text), dtype=np.uint64)
    short = (counts < size)[text]
    left = np.where(short, counts[text], size) if short.any() else None
    for k, power in enumerate(_powers(_BASE, size + 1)[1:]):
        term = (padded[start + k] + np.uint64(1)) * power
        total += term if left is None else np.where(k < left, term, np.uint64(0))
    return mixed(total), runs


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes in order of value, how many a text has, and how often each occurs."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.bincount(text[at], minlength=len(counts)), np.diff(np.append(at, len(hashes)))
