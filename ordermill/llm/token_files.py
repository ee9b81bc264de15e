"""Read and write a tokenized corpus as compact binary shards, in ascending ``doc_id`` order.

Token ids are replaced by their corpus-wide frequency rank and encoded with Stream VByte, so the 256 most
common tokens take one data byte each. A folder holds the shards and a Parquet ``manifest``, which is written
last and records each shard's offset in the corpus. Each shard can be decoded independently; all integers
are little-endian::

    shard = "RANKSVB1", u32 number of ranks, u32 token id of each rank, block...
    block = u32 document count, u32 null doc_id count, u64 data byte count,
            i64 doc_id of each document, u32 token count of each document, control bytes, data bytes
"""

import math
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import stream_vbyte
from ordermill.llm.arrays import lengths_to_offsets, pack, unpack
from ordermill.llm.documents import with_start_offset
from ordermill.llm.tasks import (
    Batches,
    map_partitions,
    new_file,
    create_output_folder,
    open_file,
    iter_slices,
    materialize_and_clean_shuffle,
)
from ordermill.llm.tokenizing import store_tokens
from ordermill.sources.folders import full_uri

MAGIC = b"RANKSVB1"
_SHARD_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<IIQ")
_SHARD_SCHEMA = "shard bigint, first_doc_id bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = 2**25,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write shards to the new ``folder`` and return the manifest.

    Shards hold about ``tokens_per_shard`` tokens, or fewer if the session is configured with more shuffle partitions.
    A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` come first. Rows with a duplicate
    ``doc_id`` are all written, ordered by a hash of their token ids. Empty input produces no shards.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    tokens, dtype = store_tokens(docs, tokenizer_path, end_id)
    ranked_ids, total_tokens = _rank_ids(tokens, dtype)
    n_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    n_shards = max(math.ceil(total_tokens / tokens_per_shard), n_partitions)

    # The hash spreads a heavily duplicated doc_id across partitions to avoid skew.
    sort_keys = ["doc_id", F.xxhash64("ids")]
    sorted_tokens = (
        tokens.select("doc_id", "ids")
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard, folder=folder, ranked_ids=ranked_ids, dtype=dtype
    )
    with_start_offset(
        materialize_and_clean_shuffle(
            map_partitions(sorted_tokens, write_partition, _SHARD_SCHEMA)
        ),
        "shard",
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``shard``'s ``first_doc_id``, ``n_docs``, ``n_tokens`` and ``start`` (token offset in the corpus)."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids`` (little-endian uint32).

    The read fails if a shard is truncated or does not match the manifest.
    """
    manifest = read_manifest(spark, folder)
    shards = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    read_partition = partial(_read_shards, folder=full_uri(spark, folder))
    return map_partitions(
        shards,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:07d}.svb"


def read_blocks(shard: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc ids, token offsets and token ids of each block in an open shard."""
    magic, n_ranks = _SHARD_HEADER.unpack(shard.read(_SHARD_HEADER.size))
    if magic != MAGIC:
        raise ValueError("not a token shard")
    ranked_ids = np.frombuffer(shard.read(4 * n_ranks), "<u4", n_ranks)
    while header := shard.read(_BLOCK_HEADER.size):
        n_docs, n_null_ids, n_bytes = _BLOCK_HEADER.unpack(header)
        doc_ids = pa.array(
            np.frombuffer(shard.read(8 * n_docs), "<i8", n_docs),
            mask=np.arange(n_docs) < n_null_ids,
        )
        offsets = lengths_to_offsets(
            np.frombuffer(shard.read(4 * n_docs), "<u4", n_docs)
        )
        control = shard.read(stream_vbyte.count_control_bytes(offsets[-1]))
        yield doc_ids, offsets, ranked_ids.take(
            stream_vbyte.decode(control, shard.read(n_bytes), offsets[-1])
        )


def _rank_ids(tokens: DataFrame, dtype: str) -> tuple[np.ndarray, int]:
    """Return the token ids sorted by descending frequency, then ascending id, and the total token count."""
    partial_counts = map_partitions(
        tokens.select("ids"), partial(_count_ids, dtype=dtype), "id bigint, n bigint"
    )
    # At most one row per vocabulary entry is collected to the driver.
    counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ranked = counts.sort_by([("n", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4"), int(ranked["n"].to_numpy().sum())


def _count_ids(batches: Batches, dtype: str) -> Batches:
    totals = np.zeros(0, np.int64)
    for batch in iter_slices(batches, "ids"):
        counts = np.bincount(unpack(batch["ids"], dtype)[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})


def _write_shard(
    batches: Batches, folder: str, ranked_ids: np.ndarray, dtype: str
) -> Batches:
    blocks = iter_slices(batches, "ids")
    first_block = next(blocks, None)
    if first_block is None:
        return
    rank_by_id = np.zeros(int(ranked_ids.max()) + 1, np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    shard_id = TaskContext.get().partitionId()
    n_docs = 0
    n_tokens = 0
    with new_file(f"{folder}/{shard_name(shard_id)}") as shard:
        shard.write(_SHARD_HEADER.pack(MAGIC, len(ranked_ids)) + ranked_ids.tobytes())
        for block in chain([first_block], blocks):
            ids, offsets = unpack(block["ids"], dtype)
            control, data = stream_vbyte.encode(rank_by_id.take(ids))
            shard.write(
                _BLOCK_HEADER.pack(len(block), block["doc_id"].null_count, len(data))
            )
            shard.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
            shard.write(np.diff(offsets).astype("<u4").tobytes() + control + data)
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "first_doc_id": first_block["doc_id"][:1],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with open_file(f"{folder}/{shard_name(entry['shard'])}") as shard:
            for doc_ids, offsets, ids in read_blocks(shard):
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    pack(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += offsets[-1]
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{shard_name(entry['shard'])} does not hold the tokens that the manifest lists"
            )
