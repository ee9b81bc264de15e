"""Encode, decode and edit documents with a byte-level BPE rank file. No shuffle is required."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.documents import select_id_and_text
from ordermill.llm.prefix_bpe import Vocabulary
from ordermill.llm.tasks import map_slices
from ordermill.llm.tokenizing import (
    IDS_TYPE,
    ChunkEncoder,
    mark_chunk_starts,
    broadcast_vocabulary,
)

_ENCODED_COLUMNS = (
    "CAST(doc_id AS bigint) AS doc_id",
    "coalesce(CAST(ids AS array<int>), array()) AS ids",
)


def encode_documents(
    docs: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and token ``ids`` without special tokens.

    Null or empty text yields no tokens. ``with_decoded`` adds the decoded bytes in the same pass, for
    verifying a lossless round trip.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = _load_codec(ranks.value)
        ids = codec.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids} | (
            {"decoded": codec.decode(ids)} if with_decoded else {}
        )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_slices(select_id_and_text(docs), encode_batch, schema)


def decode_documents(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id`` and ``decoded`` bytes: empty for null, null if an id is unknown."""
    ranks = broadcast_vocabulary(df.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": _load_codec(ranks.value).decode(batch["ids"]),
        }

    return map_slices(
        df.selectExpr(*_ENCODED_COLUMNS),
        decode_batch,
        "doc_id bigint, decoded binary",
        sized_by="ids",
    )


def edit_documents(edits_df: DataFrame, ranks_path: str) -> DataFrame:
    """Apply edits to tokenized documents and return their new ``ids``, re-encoding only the affected words.

    Each row has ``doc_id``, ``ids``, and the ``replacement`` text for the byte range [``start``, ``end``). Offsets
    must fall on character boundaries. A null or too large offset means the end of the text, so two nulls append.
    """
    ranks = broadcast_vocabulary(edits_df.sparkSession, ranks_path)

    def edit_batch(batch: pa.RecordBatch) -> dict:
        codec = _load_codec(ranks.value)
        edited_ids = [
            codec.edit(**row) for row in batch.drop_columns("doc_id").to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "ids": pa.array(edited_ids, IDS_TYPE)}

    normalized_df = edits_df.selectExpr(
        *_ENCODED_COLUMNS, "start", "end", "coalesce(replacement, '') AS replacement"
    )
    return map_slices(
        normalized_df, edit_batch, "doc_id bigint, ids array<int>", sized_by="ids"
    )


class _Codec:
    def __init__(self, vocabulary: Vocabulary):
        self.encode = ChunkEncoder(vocabulary.encode)
        self._vocabulary = vocabulary
        self._ids = pa.array(list(vocabulary.tokens), pa.int32())
        self._tokens = pa.array(list(vocabulary.tokens.values()), pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.flatten(), self._ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens),
            b"",
        )

    def edit(
        self, ids: list[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        tokens = [self._vocabulary.tokens[token_id] for token_id in ids]
        data = b"".join(tokens)
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = len(data) if end is None else min(max(end, start), len(data))
        # A chunk boundary remains valid as long as its own byte and both adjacent bytes are unchanged.
        boundaries = np.flatnonzero(mark_chunk_starts(np.frombuffer(data, np.uint8)))
        low = boundaries[boundaries + 2 <= start].max(initial=0)
        high = boundaries[boundaries > end].min(initial=len(data))
        (reencoded_ids,) = self._vocabulary.encode(
            [data[low:start].decode() + replacement + data[end:high].decode()]
        )
        token_start, token_end = np.searchsorted(
            lengths_to_offsets([len(token) for token in tokens]), [low, high]
        )
        return ids[:token_start] + reencoded_ids + ids[token_end:]


@lru_cache(maxsize=1)
def _load_codec(ranks: bytes) -> _Codec:
    return _Codec(Vocabulary.parse(ranks))
