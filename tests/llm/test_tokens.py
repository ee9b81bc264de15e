"""Tests for token shards and sequence packing against unchunked encoding by the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from ordermill.llm import stream_vbyte, tokenizing
from ordermill.llm.packing import explode_document_pieces, pack_documents
from ordermill.llm.queries import packed_pieces, token_file_contents
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import ChunkEncoder, load_tokenizer, vocabulary_path
from ordermill.session import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    reference_token_ids,
    random_text,
    stored,
)
from tests.support import sample_data_dir

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_end_token(vocabulary_name: str, rows, end_id: int) -> list[tuple]:
    encoded = reference_token_ids(vocabulary_name, [text for _, text in rows])
    return [
        (doc_id, as_bytes([*ids, end_id])) for (doc_id, _), ids in zip(rows, encoded)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trips(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control, data) == (bytes([0b11_10_01_00]), bytes(range(1, 11)))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = [random_text(seed, 6, "ab1's. \n\t\r  ́é\x1f") for seed in range(2_000)]
    encode = load_tokenizer(Path(vocabulary_path(name)).read_bytes())
    assert isinstance(encode, ChunkEncoder)
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(name, texts)


def test_falls_back_to_full_text_encoding_when_chunking_is_unsupported():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encode = load_tokenizer(tokenizer.to_str().encode())
    assert encode(pa.array(["a\nb"])).to_pylist() == [tokenizer.encode("a\nb").ids]


def test_chunk_encodings_are_reused_until_cache_is_full(monkeypatch):
    cache_misses = []
    encode = ChunkEncoder(
        lambda chunks: cache_misses.extend(chunks) or [[len(chunk)] for chunk in chunks]
    )
    assert encode(pa.array(["a bb bb", "a"])).to_pylist() == [[1, 3, 3], [1]]
    assert encode(pa.array(["c bb"])).to_pylist() == [[1, 3]] and cache_misses == [
        " bb",
        "a",
        "c",
    ]
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 0)
    assert [encode(pa.array([text])).to_pylist() for text in "da"] == [
        [[1]]
    ] * 2 and cache_misses[3:] == ["d", "a"]


def test_shards_contain_all_edge_case_rows_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        vocabulary_path(WORD_BPE),
        2,
        20_000,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = encode_with_end_token(WORD_BPE, EDGE_CASE_ROWS, 2)
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shards = sorted(Path(output_dir).glob("*.svb"))
    assert len(shards) == manifest_df.count() > 4
    counts = Counter(
        np.frombuffer(b"".join(ids for _, ids in expected), "<u4").tolist()
    )
    ids_by_frequency = np.frombuffer(
        shards[0].read_bytes(), "<u4", len(counts), offset=12
    )
    assert ids_by_frequency.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_rejects_existing_output_and_detects_truncated_shard(spark, tmp_path):
    args = (
        documents(spark, [(1, random_text(1, 50))]),
        str(tmp_path),
        vocabulary_path(WORD_BPE),
        2,
    )
    write_token_files(*args)
    with pytest.raises(FileExistsError):
        write_token_files(*args)
    (shard,) = tmp_path.glob("*.svb")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="do not fit"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_shards_or_sequences(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary_path(WORD_BPE), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_documents(documents(spark, []), vocabulary_path(BYTE_BPE), 0).collect()
        == []
    )


def test_token_file_query_matches_reference_tokenizer(spark):
    expected = encode_with_end_token(
        WORD_BPE, sorted(stored("documents", "doc_id", "text")), 2
    )
    starts = accumulate((len(ids) // 4 for _, ids in expected), initial=0)
    assert to_multiset(token_file_contents(spark, sample_data_dir())) == to_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(expected, starts)
    )


@pytest.mark.parametrize(("length", "batch_rows"), [(7, 10_000), (1_024, 2)])
def test_sequences_are_fully_packed_and_contain_each_edge_case_row_once(
    spark, length, batch_rows
):
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        packed_df = pack_documents(
            documents(spark, EDGE_CASE_ROWS),
            vocabulary_path(BYTE_BPE),
            0,
            length,
            pad_id=9,
        )
        sequences = sorted(packed_df.collect())
        chunks = explode_document_pieces(packed_df).collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert (
        {row.n_tokens for row in sequences[:-1]}
        == {len(row.ids) // 4 for row in sequences}
        == {length}
    )
    assert sequences[-1].ids[4 * sequences[-1].n_tokens :] == as_bytes(
        [9] * (length - sequences[-1].n_tokens)
    )

    reassembled, position = [], 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            reassembled.append([chunk.doc_id, bytearray()])
        assert (chunk.doc_id, 4 * chunk.start) == (
            reassembled[-1][0],
            len(reassembled[-1][1]),
        )
        assert chunk.sequence_id * length + chunk.offset == position
        reassembled[-1][1] += chunk.ids
        position += chunk.length
    assert to_multiset(
        (doc_id, bytes(ids)) for doc_id, ids in reassembled
    ) == to_multiset(encode_with_end_token(BYTE_BPE, EDGE_CASE_ROWS, 0))


def assert_chunks_cover_documents(chunks_df, rows):
    expected = dict(encode_with_end_token(BYTE_BPE, rows, 0))
    covered_tokens = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, offset in sorted(
        chunks_df.collect()
    ):
        assert (start, 4 * doc_tokens) == (
            covered_tokens[doc_id],
            len(expected[doc_id]),
        ) and offset + length <= 1_024
        assert checksum == zlib.crc32(
            expected[doc_id][4 * start : 4 * (start + length)]
        )
        covered_tokens[doc_id] += length
    assert covered_tokens == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}


def test_packing_query_covers_every_document(spark):
    assert_chunks_cover_documents(
        packed_pieces(spark, sample_data_dir()), stored("documents", "doc_id", "text")
    )
