"""Align the tokens of two tokenizers, and count which ids stand for the same text.

Both tokenizers see the whole text. Where tokens of both end at the same byte and both go on
with a token that opens with a space, the text can be cut. Between two cuts lies a window, most
often a single word. The same windows come back all the time, so each distinct pair of id
tuples is aligned once for a block of texts.

Two tokens are linked where their bytes overlap. How often a pair of ids is linked is counted
over all texts, and each text learns how usual its own links are. For that, a block needs only
the counts of its own distinct links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.sentence_pieces import MARK, default_model, piece_ids
from skillpulse.llm.storage import stored
from skillpulse.llm.token_files import default_tokenizer, token_ids

#: Texts are aligned in blocks of about this many bytes, or of one longer text.
BLOCK_BYTES = 8 << 20
#: A link is the first tokenizer's id times this, plus the second one's.
SECOND = 1 << 32


class Vocabulary:
    """The bytes that each id stands for, and the id as text followed by each of ``marks``."""

    def __init__(self, tokens: list[bytes], marks: str):
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.opens = np.array([token.startswith(b" ") for token in tokens])
        self.names = np.array([[f"{i}{mark}" for i in range(len(tokens))] for mark in marks], object)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level tokenizers write bytes.

    Visible characters of Latin-1 are themselves; all other bytes follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def vocabularies(tokenizer: str, model: str) -> tuple[Vocabulary, Vocabulary]:
    """What the ids of a byte-level tokenizer and of a SentencePiece model stand for."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, characters = Tokenizer.from_file(tokenizer), _byte_characters()
    second = sentencepiece.SentencePieceProcessor(model_file=model)

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if second.is_byte(i) else text.replace(MARK, " ").encode()

    return (Vocabulary([bytes(characters[c] for c in first.id_to_token(i)) for i in range(first.get_vocab_size())], ",|"),
            Vocabulary([piece(i) for i in range(second.vocab_size())], ",;\n"))


def align(a: np.ndarray, b: np.ndarray, window_ends: np.ndarray, first: Vocabulary, second: Vocabulary) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each window's groups as text, and the links with the bytes at which they end.

    ``a`` and ``b`` are the ids of windows one after another. A group ends where tokens of both
    end; it is written as ``a1,a2|b1``, and groups are separated by semicolons.
    """
    ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    # From any token's end to the next, one token of each side overlap.
    ends = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    closes = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)]
    group_a, group_b = np.searchsorted(closes, ends_a), np.searchsorted(closes, ends_b)
    in_window = np.isin(ends_b, window_ends, invert=True)
    names_a = first.names[(closes[group_a] == ends_a).astype(int), a]
    names_b = second.names[np.where(closes[group_b] == ends_b, np.where(in_window, 1, 2), 0), b]
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    groups = "".join(np.concatenate([names_a, names_b])[order].tolist()).split("\n")[:-1]
    return groups, a[at_a].astype(np.int64) * SECOND + b[at_b], ends


class Windows(dict):
    """Numbers of windows by their ids; ``fresh`` lists those that have not been aligned yet."""

    def __init__(self):
        self.fresh: list[tuple[bytes, bytes]] = []

    def __missing__(self, ids: tuple[bytes, bytes]) -> int:
        self.fresh.append(ids)
        self[ids] = number = len(self)
        return number


class Block:
    """Some texts as window numbers, and each distinct window's groups and links."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.first, self.second = first, second
        self.size, self.windows, self.texts = 0, Windows(), []
        self.groups: list[str] = []
        self.links, self.sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(self, key, text: bytes, a: np.ndarray, b: np.ndarray) -> None:
        """Add a text with its ids, unless they do not give the text back."""
        self.size += len(text)
        if not text or self.first.text(a) != text or self.second.text(b) != text:
            self.texts.append((key, 0, 0, np.zeros(0, np.int32)))
            return
        # Cuts are before tokens that open with a space, where tokens of both end at one byte.
        open_a, open_b = (np.flatnonzero(v.opens[ids[1:]]) + 1 for v, ids in ((self.first, a), (self.second, b)))
        ends_a, ends_b = np.cumsum(self.first.sizes[a])[open_a - 1], np.cumsum(self.second.sizes[b])[open_b - 1]
        at = np.searchsorted(ends_b, ends_a)
        shared = np.append(ends_b, -1)[at] == ends_a
        cuts_a = [0, *(4 * open_a[shared]).tolist(), 4 * len(a)]
        cuts_b = [0, *(4 * open_b[at[shared]]).tolist(), 4 * len(b)]
        raw_a, raw_b, windows = a.tobytes(), b.tobytes(), self.windows
        found = [windows[raw_a[i:j], raw_b[k:m]] for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        self.texts.append((key, len(a), len(b), np.array(found, np.int32)))

    def align_fresh(self) -> None:
        """Align all new windows in one go."""
        fresh, self.windows.fresh = self.windows.fresh, []
        if fresh:
            a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in zip(*fresh))
            begins = np.cumsum([0, *(len(ids) // 4 for ids, _ in fresh[:-1])])
            window_ends = np.cumsum(np.add.reduceat(self.first.sizes[a], begins))
            groups, links, ends = align(a, b, window_ends, self.first, self.second)
            self.groups += groups
            self.links.append(links)
            self.sizes.append(np.diff(np.searchsorted(ends, window_ends, "right"), prepend=0))

    def rows(self, block: int, key_type: pa.DataType, names: list[str]) -> Iterator[pa.RecordBatch]:
        """A row per text, with the numbers of its links, and a row per distinct link."""
        sizes = np.concatenate(self.sizes)
        begins = np.cumsum(sizes) - sizes
        distinct, numbers = np.unique(np.concatenate(self.links), return_inverse=True)
        numbers, times = numbers.astype(np.int32), np.zeros(len(distinct), np.int64)
        for low in range(0, len(self.texts), 500):
            keys, n_a, n_b, windows = zip(*self.texts[low:low + 500])
            aligned = [";".join([self.groups[w] for w in own.tolist()]) for own in windows]
            ends = np.cumsum([0, *map(len, windows)])
            own = np.concatenate(windows)
            counts = sizes[own]
            before = np.append(0, np.cumsum(counts))
            links = numbers[np.repeat(begins[own] - before[:-1], counts) + np.arange(before[-1])]
            times += np.bincount(links, minlength=len(times))
            rows = len(keys)
            yield pa.record_batch(
                [pa.array(np.full(rows, block)), pa.array(keys, key_type), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(aligned, pa.string()),
                 pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)), pa.array(links)), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64())], names=names)
        rows = len(distinct)
        yield pa.record_batch(
            [pa.array(np.full(rows, block)), pa.nulls(rows, key_type), *(pa.nulls(rows, t) for t in (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()))),
             pa.array(np.arange(rows, dtype=np.int32)), pa.array(distinct), pa.array(times)], names=names)


def _aligned_blocks(df: DataFrame, key: str, text: str, tokenizer: str, model: str) -> DataFrame:
    """Rows of two sorts, in numbered blocks: texts with the numbers of their links, and these links."""
    names = ["block", "id", "n_a", "n_b", "aligned", "links", "number", "link", "times"]

    def tokenize(batches):
        first, second = vocabularies(tokenizer, model)
        number, block, kind = TaskContext.get().partitionId() << 32, Block(first, second), pa.null()
        for batch in batches:
            for low in range(0, len(batch), 500):
                keys, texts = batch.slice(low, 500).columns
                kind, texts = keys.type, [t or "" for t in texts.to_pylist()]
                spaced = [" " + t if t else "" for t in texts]
                a, sizes_a = token_ids(pa.array(spaced, pa.large_string()), tokenizer, with_end=False, special=False)
                b, sizes_b = piece_ids(pa.array(texts, pa.large_string()), model, with_end=False)
                own_a, own_b = (np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in ((a, sizes_a), (b, sizes_b)))
                for one in zip(keys.to_pylist(), map(str.encode, spaced), own_a, own_b):
                    block.add(*one)
                block.align_fresh()
                if block.size >= BLOCK_BYTES:
                    yield from block.rows(number, kind, names)
                    number, block = number + 1, Block(first, second)
        if block.texts:
            yield from block.rows(number, kind, names)

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(tokenize, f"block bigint, id {kind}, n_a bigint, n_b bigint, aligned string, links array<int>, number int, link bigint, times bigint")


def link_counts(links: DataFrame) -> DataFrame:
    """Each link's count over all texts, and whether it is the highest of its second id."""
    counts = links.groupBy("link").agg(F.sum("times").alias("count"))
    # There are at most as many links of one second id as the first tokenizer has ids.
    highest = F.max("count").over(Window.partitionBy(F.col("link").bitwiseAND(F.lit(SECOND - 1))))
    return counts.select("link", "count", (F.col("count") == highest).alias("best"))


def align_tokens(df: DataFrame, key: str, text: str, tokenizer: str | None = None, model: str | None = None,
                 report: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Per row: its ``key``, tokens, groups and links of both tokenizers, and how usual the links are.

    ``n_a`` and ``n_b`` count the tokens. ``aligned`` is what ``report`` makes of the groups' text,
    which is written as ``a1,a2|b1;a3|b2,b3``; a digest, say, spares the result that text.
    ``count_sum`` adds up the links' counts over all texts, and ``n_best`` tells how many links are
    the most frequent ones of their second id.

    Both tokenizers see the text with one space before it. A text that is null or empty, or that
    a tokenizer changes so that its tokens do not give the text back, has no tokens. Repeated
    rows and keys each give a row.
    """
    blocks = _aligned_blocks(df, key, text, tokenizer or default_tokenizer(), model or default_model())
    # A group has one bar.
    n_groups = F.octet_length("aligned") - F.octet_length(F.replace("aligned", F.lit("|"), F.lit("")))
    rows = stored(blocks.select("block", "id", "n_a", "n_b", n_groups.cast("bigint").alias("n_groups"), report(F.col("aligned")).alias("aligned"),
                                "links", "number", "link", "times"), "token-links")
    texts = rows.where("links IS NOT NULL").select("block", "id", "n_a", "n_b", "n_groups", "aligned", "links")
    links = rows.where("number IS NOT NULL").select(F.col("block").alias("home"), "number", "link", "times")
    known = links.join(link_counts(links), "link").select("home", "number", "count", "best")
    names = [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "aligned"]

    def gather(own: pa.Table, held: pa.Table) -> pa.Table:
        counts, best = np.zeros((2, len(held)), np.int64)
        numbers = held["number"].to_numpy()
        counts[numbers], best[numbers] = held["count"].to_numpy(), held["best"].to_numpy()
        lists = own["links"].combine_chunks()
        at, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(sizes))
        n_best, count_sum = (np.diff(np.append(0, np.cumsum(values[at]))[ends]) for values in (best, counts))
        return pa.table([*(own[c] for c in ("id", "n_a", "n_b", "n_groups")), pa.array(sizes), pa.array(n_best), pa.array(count_sum), own["aligned"]], names=names)

    kind, aligned = df.schema[key].dataType.simpleString(), rows.schema["aligned"].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, aligned {aligned}"
    return texts.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(gather, schema)
