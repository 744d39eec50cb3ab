"""Hashes of words, chunks and shingles, computed over whole Arrow text columns with numpy.

Texts are handled as one byte array with row offsets, in slices of about a megabyte, so
memory stays bounded however many rows a batch has. One very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POSITION = np.random.default_rng(20_241).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows as (UTF-8 bytes, row offsets); a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _position_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, for ``size`` positions."""
    if len(_powers[0]) < size:
        for at, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[at] = np.cumprod(steps)
    powers = _powers[0][:size], _powers[1][:size]
    if size > 2 * SLICE_BYTES:
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``lower`` makes A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    forward, inverse = _position_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * forward, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, and each row's first word index."""
    solid = ~_SPACE[data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][filled]] = solid[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = solid[offsets[1:][filled] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each row's sorted distinct ``size``-word shingles, as 64-bit hashes of lower-cased words.

    A row with fewer words has its whole word sequence as one shingle; a row without words
    has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    windows = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        windows += words[k:k + len(windows)] * _POSITION[k]
    windows = mixed(windows)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            found = np.sort(windows[begin:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > begin:
            few = words[begin:end] * _POSITION[:end - begin]
            sets.append(mixed(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
