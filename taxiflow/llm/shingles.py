"""Word shingles as 64-bit hashes, computed with numpy over whole Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
document's shingles are its runs of ``SHINGLE_WORDS`` words; a shorter document
has its whole word sequence as its only shingle, and one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
WINDOW_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20160101))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_WEIGHTS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LENGTH_CODES = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64)
_SPACES = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BYTE_CODES[_SPACES] = 0

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, dtype=np.uint64)])


_RAISED = [_powers(_BASE, WINDOW_BYTES), _powers(_BASE_INVERSE, WINDOW_BYTES)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``; words also end at ``breaks``."""
    codes = _BYTE_CODES[data]
    in_word = codes != 0
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    starts[breaks] = in_word[breaks]
    at = np.flatnonzero(starts)
    if not at.size:
        return at, np.empty(0, np.uint64)
    if data.size > _RAISED[0].size:
        _RAISED[:] = [_powers(_BASE, data.size), _powers(_BASE_INVERSE, data.size)]
    codes *= _RAISED[0][:data.size]
    return at, mixed(np.add.reduceat(codes, at) * _RAISED[1][at])


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of a batch at document starts or white space, about every ``WINDOW_BYTES``."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(start + WINDOW_BYTES, end)
        if stop < end:
            document = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if document > start:
                stop = document
            else:
                while stop < end and data[stop] not in _SPACES and stop != offsets[np.searchsorted(offsets, stop)]:
                    stop += 1
        yield start, stop
        start = stop


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column between rows, so that each has ``BATCH_BYTES`` of text at most beside its largest row.

    The hashes of a text take several times its memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // BATCH_BYTES
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(batch)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and where each document's words begin (with the end)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    places, hashes = [], []
    for start, stop in _windows(data, offsets):
        inside = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)]
        at, found = _window_words(data[start:stop], inside - start)
        places.append(at + start)
        hashes.append(found)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch, repeats included, and where each document's begin (with the end)."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    starts = np.r_[0, np.cumsum(n)]
    if not words.size:
        return words, starts
    padded = np.r_[words, np.zeros(SHINGLE_WORDS - 1, np.uint64)]
    runs = padded[:words.size] * _WORD_WEIGHTS[0]
    for k in range(1, SHINGLE_WORDS):
        runs += padded[k:k + words.size] * _WORD_WEIGHTS[k]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[bounds[i]:bounds[i + 1]]
        runs[bounds[i]] = np.r_[own * _WORD_WEIGHTS[:own.size], _LENGTH_CODES[own.size]].sum()
    keep = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], n)
    return mixed(runs[keep]), starts
