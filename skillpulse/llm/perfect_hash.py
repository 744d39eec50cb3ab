"""A minimal perfect hash: distinct 64-bit keys to the numbers 0 to n - 1, in about 3 bits a key.

Every level has twice as many places as keys are left. Keys that are alone at their place
stay there; the others go on to the next level. A key's number is the rank of its place.
"""

from __future__ import annotations

import numpy as np

from skillpulse.llm.text_arrays import mixed

_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * _STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """The size of each level and all levels' bits. Raises ValueError for repeated keys."""
    if len(np.unique(keys)) != len(keys):
        raise ValueError("keys must be distinct")
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys) + 8
        places = _places(keys, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        keys = keys[~alone[places]]
        sizes.append(size)
        bits.append(alone)
    return sizes, np.packbits(np.concatenate([np.zeros(0, bool), *bits])).tobytes()


def numbers(sizes: list[int], packed: bytes, keys: np.ndarray) -> np.ndarray:
    """Each key's number; a key that was not built in gets any number, or -1."""
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
    ranks = np.cumsum(bits) - 1
    found, low = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(sizes):
        places = low + _places(keys, level, size)
        here = (found < 0) & bits[places]
        found[here] = ranks[places[here]]
        low += size
    return found
