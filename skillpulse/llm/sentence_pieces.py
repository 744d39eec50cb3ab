"""SentencePiece ids of whole texts, and texts from ids.

Pieces of the supported models never reach over the start of a white-space run, so a text is
cut there and each distinct chunk is segmented once (see ``chunk_table``). The ids are those
of the sentencepiece library on the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpulse.llm.chunk_table import ChunkTable
from skillpulse.llm.text_arrays import text_slices

MARK = "▁"


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


@lru_cache(maxsize=2)
def _chunk_table(model: str) -> ChunkTable:
    processor = _processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces) or processor.encode("a  b ", out_type=str)[-1] != MARK:
        raise ValueError(f"{model}: its pieces or its normalizer join text across white space")
    mark = [processor.piece_to_id(MARK)]

    def tokenize(chunks: list[str]) -> list[list[int]]:
        # The library puts one space before every text; here it is the chunk's own first one.
        return [ids or mark for ids in processor.encode([chunk[1:] for chunk in chunks], num_threads=1)]

    return ChunkTable(tokenize)


def piece_ids(texts: pa.Array, model: str, with_end: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each text's followed by the end id if wanted, and how many each text has."""
    table, end_id = _chunk_table(model), _processor(model).eos_id()
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
    space, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
    texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
    parts, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for data, offsets in text_slices(texts):
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(opens)
        ids, counts = table.encode(data, starts)
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets[1:])]
        parts.append(np.insert(ids, ends, end_id) if with_end else ids)
        sizes.append(np.diff(ends, prepend=0) + with_end)
    return np.concatenate(parts), np.concatenate(sizes)


def _encode(texts: pa.Array, model: str) -> pa.Array:
    ids, sizes = piece_ids(texts, model)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids.astype(np.int32)))


def _decode(ids: pa.Array, model: str) -> pa.Array:
    processor = _processor(model)
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    values = ids.flatten().to_numpy(zero_copy_only=False)
    return pa.array([processor.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """array<int> of the text's ids and the end id; a null or empty text has only the end id."""
    path = model or default_model()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, path)

    return encode(text)


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text of an array of ids; null ids give an empty text."""
    path = model or default_model()

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return _decode(values, path)

    return decode(ids)
