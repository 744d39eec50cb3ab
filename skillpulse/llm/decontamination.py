"""Find documents that hold benchmark passages, also lightly reworded ones.

Texts and benchmark items are cut into passages, weighted by TF-IDF over all documents. A
randomised singular value decomposition gives a latent space in which passages with a similar
choice of words are close. Close passages are only candidates: a longest common subsequence
of words and a check of the item's ending, where its answer stands, decide.

Items of a few words have too little for that. They are found word for word; those of one or two
words, which any text may hold, only where they are the whole text.

Words outside the benchmark's vocabulary have no part in any match and are left out. Common
words weigh little but never nothing, as a leak with very many copies makes its words common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.text_arrays import span_hashes, text_slices, word_spans

#: A document's passage is two neighbouring steps, so any step-long piece of an item is in one.
STEP = 32
#: Benchmark items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 500
MIN_COSINE = 0.5
#: Share of an item's words, in order, that a leak has; and of its last words, the answer.
MIN_COMMON, SURE_COMMON, MIN_ANSWER = 0.6, 0.8, 0.5
ANSWER_SHARE, MIN_ITEM_WORDS = 5, 6
#: Shorter items only count as whole texts.
MIN_SHORT_WORDS = 3


@dataclass
class Benchmark:
    """Items as word hashes, their vocabulary, and what the documents say about it."""

    ids: list[int]
    items: list[np.ndarray]
    words: np.ndarray
    weights: np.ndarray | None = None
    axes: np.ndarray | None = None
    queries: np.ndarray | None = None
    owners: np.ndarray | None = None
    short: dict[tuple[int, ...], list[int]] | None = None
    """Ids of items of a few words, by their word hashes."""

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words & np.uint64((1 << 20) - 1)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are in the vocabulary, and their numbers there."""
        near = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
        same = self.words[at] == hashes[near]
        return near[same], at[same]


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation at their ends, and each row's first word."""
    starts, ends, first = word_spans(data, offsets)
    for _ in range(3):
        last = data[ends - 1]
        mark = (ends - starts > 1) & (last < 128) & ~((last >= 48) & (last < 58) | ((last | 32) >= 97) & ((last | 32) < 123))
        ends = ends - mark
    return span_hashes(data, starts, ends, lower=True), first


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step of every word, numbered over all rows, and each row's first step."""
    sizes = np.diff(first)
    begins = np.append(0, np.cumsum(-(-sizes // STEP)))
    inside = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    return np.repeat(begins[:-1], sizes) + inside // STEP, begins


def load_benchmark(rows: list) -> Benchmark:
    """A benchmark from (item id, text) rows; an item without an id or without a word is left out."""
    rows = [(i, text) for i, text in rows if i is not None and text]
    ids, items, short = [], [], {}
    for (i, _), (data, offsets) in zip(rows, (s for _, text in rows for s in text_slices(pa.array([text])))):
        hashes = _hashed_words(data, offsets)[0]
        if len(hashes) >= MIN_ITEM_WORDS:
            ids.append(i)
            items.append(hashes)
        elif len(hashes):
            short.setdefault(tuple(hashes.tolist()), []).append(i)
    return Benchmark(ids, items, np.unique(np.concatenate([np.zeros(0, np.uint64), *items])), short=short)


def _short_leaks(benchmark: Benchmark, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """(row, item id) of all items of a few words that a text holds word for word."""
    found = []
    for size in {len(item) for item in benchmark.short}:
        items = {item: ids for item, ids in benchmark.short.items() if len(item) == size}
        begins = np.flatnonzero(np.isin(hashes[:max(0, len(hashes) - size + 1)], np.array([item[0] for item in items], np.uint64)))
        rows = np.searchsorted(first, begins, "right") - 1
        inside = begins + size <= first[rows + 1]
        if size < MIN_SHORT_WORDS:
            inside &= (begins == first[rows]) & (begins + size == first[rows + 1])
        for row, at in zip(rows[inside].tolist(), begins[inside].tolist()):
            found += [(row, i) for i in items.get(tuple(hashes[at:at + size].tolist()), ())]
    return found


def _weigh_words(benchmark: Benchmark, df: DataFrame, text: str) -> None:
    """Set the inverse document frequency of each vocabulary word over the passages of all documents."""
    def count(batches):
        for batch in batches:
            seen, total = np.zeros(len(benchmark.words), np.int64), 0
            for data, offsets in text_slices(batch.column(0)):
                hashes, first = _hashed_words(data, offsets)
                step, begins = _steps(first)
                at, word = benchmark.places(hashes)
                total += int(begins[-1])
                seen += np.bincount(np.unique(step[at] * len(seen) + word) % len(seen), minlength=len(seen))
            used = np.flatnonzero(seen)
            yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], total))], names=["word", "n"])

    found = df.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in found}
    seen = np.array([counts.get(i, 0) for i in range(len(benchmark.words))], np.float64)
    total = counts.get(-1, 0) + 1
    benchmark.weights = np.log1p(total / (seen + 1)).astype(np.float32)


def _summed(vectors: np.ndarray, index: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each run of ``index``, the sum of the vectors that it names.

    Runs are cut into short ones, which are summed together: first their first vectors, then
    the second ones, and so on. That is several times as fast as a reduction of all rows.
    """
    counts = np.diff(begins, append=len(index))
    cuts = -(-counts // STEP)
    first = np.cumsum(cuts) - cuts
    starts = np.repeat(begins - first * STEP, cuts) + np.arange(cuts.sum()) * STEP
    sizes = np.minimum(STEP, np.repeat(begins + counts, cuts) - starts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    sums = np.zeros((len(starts), vectors.shape[1]), np.float32)
    for low in range(0, len(starts), 1_024):
        here, size = starts[low:low + 1_024], sizes[low:low + 1_024]
        for k in range(int(size[0])):
            some = int(np.searchsorted(-size, -k))
            sums[low:low + some] += vectors[index[here[:some] + k]]
    ordered = np.empty_like(sums)
    ordered[order] = sums
    return ordered if len(ordered) == len(begins) else np.add.reduceat(ordered, first, axis=0)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _passage_rows(step: np.ndarray, word: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps that have words of the vocabulary, and the sums of those words' vectors."""
    begins = _runs(step)
    return step[begins], _summed(vectors, word, begins)


def _fit_axes(benchmark: Benchmark, df: DataFrame, text: str) -> None:
    """Set the latent axes: leading singular vectors of the passages of documents and benchmark.

    Each task multiplies its part of the word covariance with a random matrix; the sums have
    one row per vocabulary word. The benchmark's own passages weigh as much as all documents,
    so that rare items have a place in the space too.
    """
    pieces = [(i, item[low:low + STEP]) for i, item in enumerate(benchmark.items) for low in range(0, max(1, len(item) - STEP // 4), STEP)]
    own = np.zeros((len(pieces), len(benchmark.words)), np.float32)
    for row, (_, piece) in zip(own, pieces):
        np.add.at(row, np.searchsorted(benchmark.words, piece), 1)
    own *= benchmark.weights
    width = min(len(benchmark.words), len(pieces) + 16)
    guess = np.random.default_rng(11).standard_normal((len(benchmark.words), width)).astype(np.float32)

    def multiply(batches):
        weighted, total = guess * benchmark.weights[:, None], np.zeros_like(guess)
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                hashes, first = _hashed_words(data, offsets)
                at, word = benchmark.places(hashes)
                step = _steps(first)[0]
                steps, sums = _passage_rows(step[at], word, weighted)
                row, order = np.searchsorted(steps, step[at]), np.argsort(word, kind="stable")
                begins = _runs(word[order])
                total[word[order][begins]] += _summed(sums, row[order], begins)
        total *= benchmark.weights[:, None]
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array([r.tobytes() for r in total])], names=["word", "row"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float32).reshape(len(rows), -1)
        return pa.table([rows["word"][:1], pa.array([total.sum(axis=0, dtype=np.float64).tobytes()])], names=["word", "row"])

    product = np.zeros(guess.shape)
    for r in df.select(text).mapInArrow(multiply, "word bigint, row binary").groupBy("word").applyInArrow(add, "word bigint, row binary").collect():
        product[r.word] = np.frombuffer(r.row)
    extra = own.T.astype(np.float64) @ (own @ guess)
    product += extra * max(1.0, np.linalg.norm(product) / max(np.linalg.norm(extra), 1e-9))
    # Nystrom's method: the covariance is close to P (G'P)^-1 P' for its product P with G.
    values, vectors = np.linalg.eigh((guess.T @ product + product.T @ guess) / 2)
    kept = values > values.max(initial=0) * 1e-9
    axes = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0]
    benchmark.axes = (axes * benchmark.weights[:, None]).astype(np.float32)
    queries = own @ axes.astype(np.float32)
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    benchmark.queries = np.divide(queries, length, out=np.zeros_like(queries), where=length > 0)
    benchmark.owners = np.array([i for i, _ in pieces], np.int64)


def common_words(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words of ``item`` that a longest common subsequence with ``text`` covers."""
    length = np.zeros((len(item) + 1, len(text) + 1), np.int32)
    for i, word in enumerate(item, 1):
        length[i, 1:] = np.maximum(length[i - 1, 1:], (length[i - 1, :-1] + 1) * (text == word))
        np.maximum.accumulate(length[i], out=length[i])
    marks, i, j = np.zeros(len(item), bool), len(item), len(text)
    while i and j:
        if length[i, j] == length[i - 1, j]:
            i -= 1
        elif length[i, j] == length[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            marks[i] = True
    return marks


def is_leak(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether the text has enough of the item's words in order, and of its last words."""
    if len(np.intersect1d(item, text)) < MIN_COMMON * len(np.unique(item)):
        return False
    marks = common_words(item, text)
    answer = marks[-max(3, len(item) // ANSWER_SHARE):].mean()
    return marks.mean() >= SURE_COMMON or marks.mean() >= MIN_COMMON and answer >= MIN_ANSWER


def _leaks(texts: pa.Array, shared: Broadcast) -> pa.Array:
    benchmark, out = shared.value, []
    for data, offsets in text_slices(texts):
        hashes, first = _hashed_words(data, offsets)
        short = [set() for _ in range(len(offsets) - 1)]
        for row, i in _short_leaks(benchmark, hashes, first):
            short[row].add(i)
        if not benchmark.items:
            out += map(sorted, short)
            continue
        step, begins = _steps(first)
        at, word = benchmark.places(hashes)
        steps, sums = _passage_rows(step[at], word, benchmark.axes)
        row_of_step = np.searchsorted(begins, steps, "right") - 1
        found = [set() for _ in range(len(offsets) - 1)]
        for low in range(0, len(steps), 8_192):
            here = np.arange(low, min(low + 8_192, len(steps)))
            after = np.minimum(here + 1, len(steps) - 1)
            joined = (steps[after] == steps[here] + 1) & (row_of_step[after] == row_of_step[here])
            # A passage is compared alone and together with the next step.
            for passages in (sums[here], sums[here] + sums[after] * joined[:, None]):
                length = np.maximum(np.linalg.norm(passages, axis=1), 1e-9)
                close = np.argwhere(passages @ benchmark.queries.T >= MIN_COSINE * length[:, None])
                for i, q in close.tolist():
                    row, item = int(row_of_step[here[i]]), int(benchmark.owners[q])
                    if item in found[row]:
                        continue
                    words, middle = benchmark.items[item], int(first[row] + (steps[here[i]] - begins[row]) * STEP)
                    region = hashes[max(first[row], middle - len(words)):min(first[row + 1], middle + 2 * STEP + len(words))]
                    if is_leak(words, region):
                        found[row].add(item)
        out += [sorted({benchmark.ids[i] for i in items} | few) for items, few in zip(found, short)]
    return pa.array(out, pa.list_(pa.int64()))


def _search(shared: Broadcast):
    def search(texts: pa.Array) -> pa.Array:
        return _leaks(texts, shared)

    return F.arrow_udf(search, "array<bigint>").asNondeterministic()


def leaked_items(df: DataFrame, text: str, benchmark: DataFrame) -> Column:
    """array<bigint>: the benchmark items that a text of ``df`` holds; none for a null text.

    ``benchmark`` has the columns (item id, text). It is a stated, small set; a large one is
    searched in several passes, each with a bounded part of it.
    """
    rows = [tuple(r) for r in benchmark.collect()]
    found = F.array().cast("array<bigint>")
    for low in range(0, len(rows), ITEMS_PER_PASS):
        part = load_benchmark(rows[low:low + ITEMS_PER_PASS])
        if part.items:
            _weigh_words(part, df, text)
            _fit_axes(part, df, text)
        if part.items or part.short:
            shared = df.sparkSession.sparkContext.broadcast(part)
            found = F.concat(found, _search(shared)(F.col(text)))
    return found
