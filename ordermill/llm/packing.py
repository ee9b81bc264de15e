"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and records its token count. A prefix sum over these counts, one row per
partition, gives every token its global offset. The second pass splits the tokens into windows within each
partition. Only the few partial windows at the edges of a task's slices are shuffled to be merged.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import pack, unpack
from ordermill.llm.documents import with_start_offset
from ordermill.llm.tasks import (
    Batches,
    map_partitions,
    iter_slices,
    materialize_and_clean_shuffle,
)
from ordermill.llm.tokenizing import store_tokens
from ordermill.operators.joins import broadcast_if_small

ID_BYTES = 4
_WINDOW_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "boundaries array<struct<offset: bigint, length: bigint, doc_id: bigint, start: bigint, doc_tokens: bigint>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences of ``sequence_length`` token ids, numbered consecutively from 0.

    ``ids`` holds little-endian uint32 values, and ``n_tokens`` counts the non-padding tokens. Only the last
    sequence is padded. ``boundaries`` has one record per document piece: its ``offset`` and ``length`` in the
    sequence, the ``doc_id``, its ``start`` within the document, and the document's token count ``doc_tokens``.

    Documents are concatenated in read order, each terminated by ``end_id``. A null or empty text produces only
    ``end_id``. Every row is packed, including duplicates and rows with a null id. Empty input produces no sequences.
    """
    tokens, dtype = store_tokens(docs, tokenizer_path, end_id)
    totals = tokens.groupBy("block").agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = broadcast_if_small(
        materialize_and_clean_shuffle(
            with_start_offset(totals, "block").select("block", "start")
        )
    )
    positioned_tokens = tokens.join(offsets, "block").selectExpr(
        "doc_id", "start + block_start AS position", "ids"
    )
    # Which windows are partial depends on how the input is split when read, so materialize to read it only once.
    pack_fn = partial(_pack_partition, dtype=dtype, length=sequence_length)
    windows = materialize_and_clean_shuffle(
        map_partitions(positioned_tokens, pack_fn, _WINDOW_SCHEMA)
    )
    is_full = F.col("n_tokens") == sequence_length

    sorted_parts = F.expr(
        "array_sort(collect_list(struct(boundaries[0].offset, ids, boundaries))) AS parts"
    )
    concatenated_ids = F.expr(
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    )
    padded = F.rpad(
        concatenated_ids,
        sequence_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    merged = (
        windows.filter(~is_full)
        .groupBy("sequence_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_parts)
    )
    return windows.filter(is_full).union(
        merged.select("sequence_id", "n_tokens", padded, F.flatten("parts.boundaries"))
    )


def explode_document_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``boundaries`` into one row per document piece, with its ``sequence_id`` and slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("boundaries"))
    return pieces.withColumn(
        "ids", F.expr(f"substring(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})")
    )


def _pack_partition(batches: Batches, dtype: str, length: int) -> Batches:
    """Yield the windows for each contiguous run of documents. A run's first and last windows may be partial."""
    for batch in iter_slices(batches, "ids"):
        ids, bounds = unpack(batch["ids"], dtype)
        positions = batch["position"].to_numpy()
        run_starts = np.flatnonzero(np.diff(positions - bounds[:-1])) + 1
        for start, end in pairwise([0, *run_starts, len(batch)]):
            doc_bounds = bounds[start : end + 1] - bounds[start] + positions[start]
            yield _split_run_into_windows(
                batch["doc_id"][start:end],
                doc_bounds,
                ids[bounds[start] : bounds[end]],
                length,
            )


def _split_run_into_windows(
    doc_ids: pa.Array, doc_bounds: np.ndarray, ids: np.ndarray, length: int
) -> pa.RecordBatch:
    start, end = doc_bounds[0], doc_bounds[-1]
    window_bounds = np.concatenate(
        [[start], np.arange(start // length * length + length, end, length), [end]]
    )
    piece_bounds = np.union1d(doc_bounds, window_bounds)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, piece_starts, "right") - 1
    pieces = pa.record_batch(
        {
            "offset": piece_starts % length,
            "length": np.diff(piece_bounds),
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_bounds[doc_indices],
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
        }
    )
    list_offsets = pa.array(np.searchsorted(piece_bounds, window_bounds), pa.int32())
    return pa.record_batch(
        {
            "sequence_id": window_bounds[:-1] // length,
            "n_tokens": np.diff(window_bounds),
            "ids": pack(ids.astype("<u4"), window_bounds - start),
            "boundaries": pa.ListArray.from_arrays(
                list_offsets, pieces.to_struct_array()
            ),
        }
    )
