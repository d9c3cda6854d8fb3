"""Vectorised scanning of Arrow text columns: hashes of words and marks, computed without a Python loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes scanned at a time, so that working memory does not follow the length of a text or a batch.
SCAN_BYTES = 1 << 20

_SPACE, _WORD, _MARK = 0, 1, 2
# Words are what lies between ASCII white space.
BY_SPACE = np.full(256, _WORD, np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = _SPACE
# Letters and digits (and every non-ASCII byte) form words, runs of other characters form marks.
WORDS_AND_MARKS = np.where([chr(b).isalnum() or b >= 128 for b in range(256)], _WORD, _MARK).astype(np.uint8)
WORDS_AND_MARKS[[9, 10, 11, 12, 13, 32]] = _SPACE
# Letters and digits form words, everything else separates them.
WORDS = np.where(WORDS_AND_MARKS == _WORD, _WORD, _SPACE).astype(np.uint8)

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_PLAIN = np.arange(256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each row begins (one more entry than rows); NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def token_hashes(texts: pa.Array, kinds: np.ndarray = BY_SPACE, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of a text column in order, and where each row's tokens begin.

    ``kinds`` gives each byte its kind; a token is a run of bytes of one kind in one row, white space is skipped.
    ``fold_case`` treats A-Z as a-z.
    """
    data, bounds = flat_bytes(texts)
    letters = _FOLD if fold_case else _PLAIN
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + SCAN_BYTES, len(data))
        while end < len(data) and kinds[data[end]] == kinds[data[end - 1]] != _SPACE:
            end += 1
        part = data[at:end]
        kind = kinds[part]
        first = np.ones(len(part), bool)
        first[1:] = kind[1:] != kind[:-1]
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)]
        first[rows - at] = True
        first &= kind != _SPACE
        begins = np.flatnonzero(first)
        if len(begins):
            place = np.arange(len(part), dtype=np.int32)
            place -= np.maximum.accumulate(np.where(first, place, 0))
            value = (letters[part] + np.uint64(1)) * _POWERS[place & 4095]
            value[kind == _SPACE] = 0
            hashes.append(mixed(np.add.reduceat(value, begins)))
            starts.append(begins + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))
