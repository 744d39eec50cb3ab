"""Tokenize each distinct chunk of text once and join the ids back by position.

It serves tokenizers whose tokens never cross certain places in a text. The text is cut
there; equal chunks have equal ids, so each distinct chunk is tokenized once per worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from skillpulse.llm.text_arrays import span_hashes

#: A worker's table starts anew when its chunks and their ids take this many bytes.
TABLE_BYTES = 64 << 20


class Pile:
    """An array that grows at its end; ``data`` has room for more than ``size`` values."""

    def __init__(self, kind: type):
        self.data, self.size = np.zeros(1 << 16, kind), 0

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            # New zeros take no memory until they are written.
            grown = np.zeros(self.size + end, self.data.dtype)
            grown[:self.size] = self.data[:self.size]
            self.data = grown
        self.data[self.size:end] = values
        self.size = end


class ChunkTable:
    """Ids by chunk, filled as new chunks appear. Chunks are found by hash and then compared."""

    def __init__(self, tokenize: Callable[[list[str]], list[list[int]]], most: int = TABLE_BYTES):
        self.tokenize, self.most = tokenize, most
        self._clear()

    def _clear(self) -> None:
        #: Hashes in order, and the number of each one's chunk.
        self.keys, self.chunks = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        #: Where each chunk's ids and text start; the next one's start is their end.
        self.id_starts, self.text_starts = Pile(np.int32), Pile(np.int32)
        self.ids, self.text = Pile(np.int32), Pile(np.uint8)
        for starts in (self.id_starts, self.text_starts):
            starts.add(np.zeros(1, np.int32))

    def _size(self) -> int:
        return 20 * len(self.keys) + 4 * self.ids.size + self.text.size

    def _tokenized(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, and how many each has."""
        found = self.tokenize([chunk.decode() for chunk in chunks])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, counts.sum()), counts

    def _learn(self, places: np.ndarray, keys: np.ndarray, chunks: list[bytes]) -> None:
        """Add chunks, whose keys are sorted, before the given places of the sorted keys."""
        ids, counts = self._tokenized(chunks)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        self.chunks = np.insert(self.chunks, places, np.arange(len(self.keys), len(self.keys) + len(keys)))
        self.keys = np.insert(self.keys, places, keys)
        self.id_starts.add(self.ids.size + np.cumsum(counts))
        self.text_starts.add(self.text.size + np.cumsum(sizes))
        self.ids.add(ids)
        self.text.add(np.frombuffer(b"".join(chunks), np.uint8))

    def _strangers(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Chunks that only share their hash with the chunk that was found."""
        begins = self.text_starts.data[own]
        places = np.repeat((begins - starts).astype(np.int32), sizes)
        places += np.arange(len(data), dtype=np.int32)
        same = self.text.data.take(places, mode="clip") == data
        equal = self.text_starts.data[own + 1] - begins == sizes
        if not same.all():
            equal &= np.logical_and.reduceat(same, starts)
        return np.flatnonzero(~equal)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``data``, which is cut at ``starts`` (0 is the first), and the number of each chunk's ids."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if self._size() > self.most:
            self._clear()
        ends = np.append(starts[1:], len(data))
        distinct, sample, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            self._learn(at[new], distinct[new], [data[s:e].tobytes() for s, e in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            at = np.searchsorted(self.keys, distinct)
        own, ids = self.chunks[at][inverse], self.ids.data
        begins = self.id_starts.data[own].astype(np.int64)
        counts = self.id_starts.data[own + 1] - begins
        strangers = self._strangers(data, starts, ends - starts, own)
        if len(strangers):
            found, sizes = self._tokenized([data[starts[i]:ends[i]].tobytes() for i in strangers])
            begins[strangers], counts[strangers] = len(ids) + np.cumsum(sizes) - sizes, sizes
            ids = np.concatenate([ids, found])
        places = np.repeat(begins - (np.cumsum(counts) - counts), counts)
        return ids[places + np.arange(len(places))], counts
