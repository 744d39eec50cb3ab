"""Token ids of all documents in binary shard files, with constant-time access by document key.

A shard file is an 8-byte header, the text ``IDS`` and the byte width of an id padded with
zeros, and then the ids of its documents one after another, little-endian. Shards follow each
other in key order. The index has a minimal perfect hash from a document's key to its shard
and offset, with a fingerprint that tells keys that are not there. It is stored in buckets of
bounded size, so that neither building nor asking needs the index in one place.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm import perfect_hash
from skillpulse.llm.chunk_table import ChunkTable
from skillpulse.llm.shared_files import new_file, new_folder, read_file, write_file
from skillpulse.llm.storage import stored
from skillpulse.llm.text_arrays import mixed, text_slices

HEADER_BYTES = 8
END_ID = 0
#: An index bucket holds about this many documents; small corpora get this many buckets at least.
BUCKET_ROWS, MIN_BUCKETS = 100_000, 64

_COPY = np.uint64(0xD1B54A32D192ED03)
_PRINT = np.uint64(0xA0761D6478BD642F)
#: First bytes of UTF-8 characters that may be white space, and ASCII white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def default_tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _tokenizer(path: str, special: bool) -> tuple[ChunkTable, np.ndarray, int]:
    """The chunk table, the first bytes of characters before which texts stay whole, and an id's width."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, careful = Tokenizer.from_file(path), Tokenizer.from_file(path)
    # Looking for special tokens takes long, so only chunks that hold the string of one are searched.
    tokenizer.encode_special_tokens = True
    strings = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    joined = _MAYBE_SPACE.copy()
    joined[[string.encode()[0] for string in strings]] = True

    def tokenize(chunks: list[str]) -> list[list[int]]:
        ids = [found.ids for found in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        for string in strings if special else ():
            for i, chunk in enumerate(chunks):
                if string in chunk:
                    ids[i] = careful.encode(chunk, add_special_tokens=False).ids
        return ids

    return ChunkTable(tokenize), joined, 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def token_ids(texts: pa.Array, path: str, with_end: bool = True, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each text's followed by an end id if wanted, and how many each text has.

    A byte-level tokenizer of this kind starts a new token at a space before a visible
    character, so texts are cut there. White space before a special token belongs to the text
    before it. With ``special`` off, the strings of special tokens are ordinary text.
    """
    (table, joined, _), parts, sizes = _tokenizer(path, special), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for data, offsets in text_slices(texts):
        opens = np.zeros(len(data), bool)
        opens[:-1] = (data[:-1] == 32) & ~joined[data[1:]]
        opens[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
        opens[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(opens)
        ids, counts = table.encode(data, starts)
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets[1:])]
        parts.append(np.insert(ids, ends, END_ID) if with_end else ids)
        sizes.append(np.diff(ends, prepend=0) + with_end)
    return np.concatenate(parts), np.concatenate(sizes)


def write_token_files(df: DataFrame, key: str, text: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids in key order; returns one entry per document.

    Entries are (key, copy, shard, low, offset, n_tokens); ``copy`` numbers rows that share a
    key from 0, ``low`` is the shard's smallest key. A null key sorts first; a null text is empty.
    """
    path, folder = tokenizer or default_tokenizer(), new_folder(df.sparkSession, "token-files")

    def write(batches):
        out, last, copies, offset = None, object(), 0, 0
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                keys, texts = batch.slice(at, 2_000).columns
                ids, sizes = token_ids(texts, path)
                keys = keys.to_pylist()
                if out is None:
                    width, address, low = _tokenizer(path, True)[2], new_file(folder, ".ids"), keys[0]
                    out = write_file(address)
                    out.write(b"IDS" + bytes([width]) + bytes(HEADER_BYTES - 4))
                out.write(ids.astype(f"<u{width}").tobytes())
                numbers = []
                for one in keys:
                    copies = copies + 1 if one == last else 0
                    numbers.append(copies)
                    last = one
                begins = offset + np.cumsum(sizes) - sizes
                offset += int(sizes.sum())
                rows = len(keys)
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array([address] * rows), pa.array([low] * rows, pa.int64()),
                                       pa.array(begins), pa.array(sizes)], names=["key", "copy", "shard", "low", "offset", "n_tokens"])
        if out is not None:
            out.close()

    ordered = df.select(F.col(key).cast("long").alias("key"), text).repartitionByRange("key").sortWithinPartitions("key", text)
    return stored(ordered.mapInArrow(write, "key bigint, copy int, shard string, low bigint, offset bigint, n_tokens bigint"), "token-entries")


def _hashed(keys: pa.ChunkedArray, copies: pa.ChunkedArray) -> np.ndarray:
    """A distinct 64-bit value per key and copy; a null key counts as the smallest long."""
    values = keys.fill_null(-(1 << 63)).to_numpy().astype(np.int64).view(np.uint64)
    return mixed(values) + copies.to_numpy().astype(np.uint64) * _COPY


def _prints(hashed: np.ndarray) -> np.ndarray:
    return (mixed(hashed ^ _PRINT) >> np.uint64(32)).astype(np.uint32)


def build_index(entries: DataFrame) -> DataFrame:
    """The stored index: one row per bucket with its hash, fingerprints, shards and offsets."""
    buckets = max(MIN_BUCKETS, -(-entries.count() // BUCKET_ROWS))

    def build(rows: pa.Table) -> pa.Table:
        hashed = _hashed(rows["key"], rows["copy"])
        sizes, bits = perfect_hash.build(hashed)
        order = np.argsort(perfect_hash.numbers(sizes, bits, hashed))
        shards = rows["shard"].combine_chunks().dictionary_encode()
        columns = (_prints(hashed), shards.indices.to_numpy().astype(np.int32), rows["offset"].to_numpy(), rows["n_tokens"].to_numpy())
        packed = [pa.array([column[order].tobytes()]) for column in columns]
        return pa.table([rows["bucket"][:1], pa.array([buckets], pa.int32()), pa.array([sizes], pa.list_(pa.int64())), pa.array([bits]), *packed, pa.array([shards.dictionary.to_pylist()])],
                        names=["bucket", "buckets", "sizes", "bits", "prints", "shard", "offset", "n_tokens", "shards"])

    placed = entries.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))
    kinds = "bucket int, buckets int, sizes array<bigint>, bits binary, prints binary, shard binary, offset binary, n_tokens binary, shards array<string>"
    return stored(placed.groupBy("bucket").applyInArrow(build, kinds), "token-index")


def find_documents(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Shard, offset and number of ids for each (key, copy); keys without a document give no row."""
    buckets = (index.select("buckets").head() or [1])[0]

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["key", "copy", "shard", "offset", "n_tokens"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        if not len(asked) or not len(held):
            return pa.table([pa.array([], kind) for kind in kinds], names=names)
        row = held.to_pylist()[0]
        prints, shard, offset, sizes = (np.frombuffer(row[name], kind) for name, kind in (("prints", np.uint32), ("shard", np.int32), ("offset", np.int64), ("n_tokens", np.int64)))
        hashed = _hashed(asked["key"], asked["copy"])
        at = perfect_hash.numbers(row["sizes"], row["bits"], hashed)
        known = (at >= 0) & (prints[at] == _prints(hashed))
        at, asked = at[known], asked.filter(pa.array(known))
        shards = pa.array(row["shards"]).take(pa.array(shard[at]))
        return pa.table([asked["key"], asked["copy"], shards, pa.array(offset[at]), pa.array(sizes[at])], names=names)

    placed = keys.select("key", "copy", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket"))
    return placed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(find, "key bigint, copy int, shard string, offset bigint, n_tokens bigint")


def read_token_ids(found: DataFrame) -> DataFrame:
    """Add ``ids`` to found documents: their ids as little-endian 32-bit integers."""
    def read(batches):
        address, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part, payloads = batch.slice(at, 1_000), []
                for shard, offset, size in zip(*(part.column(name).to_pylist() for name in ("shard", "offset", "n_tokens"))):
                    if shard != address:
                        address, file = shard, read_file(shard)
                        header = file.read(HEADER_BYTES)
                        if header[:3] != b"IDS":
                            raise ValueError(f"{shard} is no token file")
                        width = header[3]
                    file.seek(HEADER_BYTES + offset * width)
                    payloads.append(np.frombuffer(file.read(size * width), f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch([*part.columns, pa.array(payloads, pa.binary())], names=[*part.schema.names, "ids"])

    schema = found.select("*", F.lit(b"").alias("ids")).schema
    return found.repartition("shard").sortWithinPartitions("shard", "offset").mapInArrow(read, schema)


def shard_starts(entries: DataFrame) -> DataFrame:
    """Per shard, the number of ids in all shards before it. There are as many rows as files."""
    sizes = entries.groupBy("shard", "low").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy(F.col("low").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
