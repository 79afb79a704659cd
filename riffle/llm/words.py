"""Hashing the words and word n-grams of many texts at once, on UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z folded to a-z. Whole Arrow columns are hashed with numpy, in
pieces of bounded size, so a batch with one enormous text needs little more memory than its
text and eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
# Texts handed on together: large enough to vectorise, small enough for an executor.
SLICE_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# What a byte belongs to: 0 separates words, and a word has bytes of one other kind.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# Letters and digits (and all that is not ASCII) apart from punctuation.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _M1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_POWER = _powers(_BASE, PIECE_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES)


def _spans(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in ``data``; no word crosses a text bound."""
    kind = kinds[data]
    first, last = kind > 0, kind > 0
    change = kind[1:] != kind[:-1]
    change[bounds[(bounds > 0) & (bounds < len(data))] - 1] = True
    first[1:] &= change
    last[:-1] &= change
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which is at most one piece long."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[_FOLD[data]] * _POWER[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _INVERSE[start] + (end - start).astype(np.uint64) * _M1)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and for each
    text the number of words before it (one entry more than there are texts)."""
    hashes, starts = placed_word_hashes(data, offsets, kinds)
    return hashes, np.searchsorted(starts, offsets, "left")


def placed_word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where in ``data`` each word starts."""
    hashes, starts = [], []
    at, bounds = 0, np.unique(offsets)
    while at < len(data):
        stop = min(len(data), at + PIECE_BYTES)
        inside = bounds[np.searchsorted(bounds, at, "left"): np.searchsorted(bounds, stop, "right")] - at
        start, end = _spans(data[at:stop], inside, kinds)
        step = stop - at
        cut = stop < len(data) and len(end) and end[-1] == step and not (len(inside) and inside[-1] == step)
        if cut and start[-1] > 0:  # the last word goes on: leave it to the next piece
            step, start, end = int(start[-1]), start[:-1], end[:-1]
        elif cut:  # one word longer than a piece: hash its pieces in turn
            stop = _word_end(data, at, bounds, kinds)
            parts = [data[i: min(i + PIECE_BYTES, stop)] for i in range(at, stop, PIECE_BYTES)]
            total = _hash_spans(parts[0], np.array([0]), np.array([len(parts[0])]))
            for part in parts[1:]:
                total = mix(total * _M1 + _hash_spans(part, np.array([0]), np.array([len(part)])))
            hashes.append(total)
            starts.append(np.array([at]))
            at = stop
            continue
        hashes.append(_hash_spans(data[at: at + step], start, end))
        starts.append(start + at)
        at += step
    every = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    all_hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return all_hashes, every


def _word_end(data: np.ndarray, at: int, bounds: np.ndarray, kinds: np.ndarray) -> int:
    """Where the word that starts at ``at`` ends: at a byte of another kind or the end of its text."""
    after = np.searchsorted(bounds, at, "right")
    limit = int(bounds[after]) if after < len(bounds) else len(data)
    for i in range(at, limit, PIECE_BYTES):
        gap = np.flatnonzero(kinds[data[i: min(i + PIECE_BYTES, limit)]] != kinds[data[at]])
        if len(gap):
            return i + int(gap[0])
    return limit


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows with a few megabytes of text each; a null
    text counts as empty, and a text longer than that comes alone."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield slice(row, stop), raw[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row]
        row = stop


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``size`` consecutive words.

    A text with fewer words gives one hash of its whole word sequence; a text without words
    gives none.
    """
    words, bounds = word_hashes(data, offsets)
    grams = np.full(max(0, len(words) - size + 1), size, dtype=np.uint64)
    for k in range(size):
        grams = mix(grams * _M1 + words[k: len(words) - size + 1 + k])
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(grams[lo: hi - size + 1])
        elif hi > lo:
            whole = np.array([hi - lo], dtype=np.uint64)
            for word in words[lo:hi]:
                whole = mix(whole * _M1 + word)
            yield whole
        else:
            yield words[:0]
