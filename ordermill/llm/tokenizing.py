"""Fast tokenization using a per-worker cache of encoded chunks.

Text is split into chunks of about one word, at boundaries that no token spans. Words repeat throughout a
corpus, so each worker encodes a chunk once and looks up the cached token ids for later occurrences.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ordermill.llm.arrays import WHITE_SPACE, build_byte_mask, pack, unpack
from ordermill.llm.documents import select_id_and_text
from ordermill.llm.tasks import (
    Batches,
    map_partitions,
    iter_slices,
    materialize_and_clean_shuffle,
)

IDS_TYPE = pa.list_(pa.int32())
MAX_VOCABULARY_BYTES = 64 * 2**20

_CACHE_BYTES = 64 * 2**20
_CACHE_PARTS = 256
# Small enough for the results of one call to fit in the CPU cache.
_CHUNKS_PER_ENCODE_CALL = 128
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": IDS_TYPE})
_IS_WHITESPACE = build_byte_mask(WHITE_SPACE)
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BE_WHITESPACE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = build_byte_mask(string.punctuation.encode())
_PROBE_TEXT = (
    "It's  a test,\n\n\tin 2024: naïve words.\nThe  (last) line. \r\n"
    + "word".join(string.punctuation)
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local vocabulary file so that executors do not need their own copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def mark_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where common pre-tokenizer patterns always split, based on adjacent bytes.

    These are the last byte of a whitespace run, and punctuation after a letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    space_candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_start[space_candidates] = (
        _IS_WHITESPACE[data[space_candidates]]
        & ~_MAY_BE_WHITESPACE[data[space_candidates + 1]]
    )
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_start[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_start


class ChunkEncoder:
    """Encode texts chunk by chunk with ``encode``, keeping the results in a size-bounded cache."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._known = _CACHE_SCHEMA.empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = unpack(texts)
        is_start = mark_chunk_starts(data)
        # Ignore splits at a text's last byte, where the lookahead reads the first byte of the next text.
        is_start[text_offsets - 1] = False
        is_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_start)
        chunks = pack(data, chunk_offsets).view(pa.string()).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side, the distinct chunks of this slice.
        chunk_indices = pc.index_in(self._known["chunk"], chunks)
        cached_ids = self._known["ids"].filter(chunk_indices.is_valid())
        take_indices = np.full(len(chunks), -1)
        take_indices[chunk_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = np.flatnonzero(take_indices < 0)
        cache_misses = cache_misses[
            pc.sort_indices(chunks.take(cache_misses)).to_numpy()
        ]
        take_indices[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        return pa.concat_arrays(
            [*cached_ids.chunks, self._learn(chunks.take(cache_misses))]
        ).take(take_indices)

    def _learn(self, chunks: pa.Array) -> pa.ListArray:
        batches = batched(
            chunks.to_numpy(zero_copy_only=False), _CHUNKS_PER_ENCODE_CALL
        )
        encoded = (pa.array(self._encode(list(batch)), IDS_TYPE) for batch in batches)
        ids = pa.chunked_array(encoded, IDS_TYPE).combine_chunks()
        new_entries = pa.table([chunks, ids], schema=_CACHE_SCHEMA)
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if self._known.nbytes < _CACHE_BYTES
            else new_entries
        )
        if self._known["ids"].num_chunks > _CACHE_PARTS:
            self._known = self._known.combine_chunks()
        return ids


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from a ``tokenizers`` definition. Special tokens are neither added nor parsed from the text.

    Falls back to encoding whole texts if tokens could span chunk boundaries.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    has_regular_added_tokens = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not has_regular_added_tokens and _splits_at_chunks(tokenizer):
        return ChunkEncoder(encode)
    return lambda texts: pa.array(encode(texts.to_pylist()), IDS_TYPE)


def _splits_at_chunks(tokenizer: Tokenizer) -> bool:
    """Check whether a text with every kind of chunk boundary pre-tokenizes identically whole and chunk by chunk."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    data = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
    chunks = (
        chunk.tobytes().decode()
        for chunk in np.split(data, np.flatnonzero(mark_chunk_starts(data)))
    )
    return tokenizer.pre_tokenizer is not None and [
        piece for chunk in chunks for piece in pre_tokenize(chunk)
    ] == pre_tokenize(_PROBE_TEXT)


def store_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, str]:
    """Tokenize each row once, append ``end_id`` and materialize the result in the shared folder.

    Returns the DataFrame and the NumPy dtype of its packed ``ids``. ``block`` is the id of the partition that
    a document was read in, and ``block_start`` is the document's token offset within that partition.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def encode_partition(batches: Batches) -> Batches:
        batch_start = 0
        for batch in iter_slices(batches):
            ids = load_tokenizer(definition.value)(batch["text"])
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(
                ids.flatten().to_numpy().astype(dtype), offsets[1:], end_id
            )
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "block": np.full(len(batch), TaskContext.get().partitionId()),
                    "block_start": batch_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(terminated_ids, offsets),
                }
            )
            batch_start += offsets[-1]

    schema = (
        "doc_id bigint, block bigint, block_start bigint, n_tokens bigint, ids binary"
    )
    return (
        materialize_and_clean_shuffle(
            map_partitions(select_id_and_text(docs), encode_partition, schema)
        ),
        dtype,
    )
