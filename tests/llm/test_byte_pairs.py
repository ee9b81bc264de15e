"""Tests for the BPE prefix table and its operators, using tiktoken as the reference."""

import hashlib
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.byte_pairs import decode_documents, edit_documents, encode_documents
from ordermill.llm.prefix_bpe import SPLIT_PATTERN, PrefixTable, Vocabulary
from ordermill.llm.queries import byte_pair_round_trip
from ordermill.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    stored,
)
from tests.support import sample_data_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TEXTS = st.text("aehnt .-0é日", max_size=60) | st.text(max_size=20)


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary.parse(Path(vocabulary_path(RANKS_FILE)).read_bytes())


@cache
def library(pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary().ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_without_splitting(text: str) -> list[int]:
    return library("(?s).+")(text)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_prefix_table_matches_tiktoken_for_every_prefix(text):
    table = PrefixTable(vocabulary())
    for character in text:
        table.append(character.encode())
    for end in range(len(text) + 1):
        assert table.ids(len(text[:end].encode())) == encode_without_splitting(
            text[:end]
        )
    assert vocabulary().encode([text]) == [library()(text)]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_replace_matches_full_reencoding(prefix, old, new, suffix):
    table = PrefixTable(vocabulary())
    table.append((prefix + old + suffix * 4).encode())
    table.replace(len(prefix.encode()), len((prefix + old).encode()), new.encode())
    assert table.ids() == encode_without_splitting(prefix + new + suffix * 4)


def test_replace_recomputes_only_nearby_positions():
    text = random_text(1, 3_000)
    table = PrefixTable(vocabulary())
    table.append(text.encode())
    assert table.replace(100, 104, b"changed") < 100
    assert table.ids() == encode_without_splitting(f"{text[:100]}changed{text[104:]}")


def test_every_token_encodes_to_its_own_rank():
    table = PrefixTable(vocabulary())
    for token, rank in sorted(vocabulary().ranks.items()):
        table.rewrite(token)
        assert table.ids() == [rank]


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_encodes_and_decodes_edge_case_rows(spark):
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS), vocabulary_path(RANKS_FILE)
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, library()(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded_df = decode_documents(encoded_df, vocabulary_path(RANKS_FILE))
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_token_ids(spark, rows):
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary_path(RANKS_FILE), with_decoded=True
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, [], b"") for doc_id, _ in rows
    )


def test_unknown_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        [(1, [10**6]), (2, [None]), (3, None)], "doc_id int, ids array<int>"
    )
    assert to_multiset(
        decode_documents(df, vocabulary_path(RANKS_FILE))
    ) == to_multiset([(1, None), (2, None), (3, b"")])


def test_edits_and_appends_match_full_reencoding(spark):
    text = "it  is the\n\nend, isn't it "
    spans = [
        (start, end)
        for start in range(len(text) + 1)
        for end in (start, start + 1, start + 4)
    ]
    edits = [
        (*span, new)
        for span in [*spans, (None, None)]
        for new in (None, " ", "s", "'ll \n")
    ]
    rows = [(doc_id, library()(text), *edit) for doc_id, edit in enumerate(edits)]
    edits_df = spark.createDataFrame(
        rows, "doc_id int, ids array<int>, start int, end int, replacement string"
    )
    edited_texts = [
        text[:start] + (new or "") + ("" if end is None else text[end:])
        for start, end, new in edits
    ]
    assert to_multiset(
        edit_documents(edits_df, vocabulary_path(RANKS_FILE))
    ) == to_multiset(enumerate(map(library(), edited_texts)))


def test_round_trip_query_digests_match_tiktoken(spark):
    def expected_row(doc_id, text):
        ids = library()(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    rows = stored("documents", "doc_id", "text")
    assert to_multiset(byte_pair_round_trip(spark, sample_data_dir())) == to_multiset(
        expected_row(*row) for row in rows
    )
