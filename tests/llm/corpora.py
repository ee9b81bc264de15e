"""Small synthetic corpora and shared test helpers."""

import random
import string
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ordermill.llm.tokenizing import vocabulary_path
from ordermill.statements import sql_statement
from tests.support import sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "ids",
    "row",
    "row_id",
    "spans",
    "digest",
    "kept",
    "key",
    "score",
    "start",
    "block",
    "text_hash",
    "toxic",
    "set_id",
)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "12345 67 !!! ...",
    "It's   they'll\n\n\nwe've   non breaking　space \x1c\x85  end  ",
    "naïve é ́ ΟΔΟΣ İ ß 日本語のテキスト 👩‍👩‍👧 🙂🙂 \x00 ﻿ a՘b",
    "a <|endoftext|> b<|startoftext|>",
    "x" * 5_000,
    " " * 3_000 + "y",
    random_text(1, 40_000),
]
# The edge-case texts, plus a duplicate row, an ID with two different texts, null IDs and a negative ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "no id"),
    (None, None),
    (-7, "negative"),
]


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def stored(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_data_dir()}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison, converting list values to tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_reference_sql(query_name: str, rows) -> Counter:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
        )
        return to_multiset(connection.sql(sql_statement(query_name)).fetchall())


def reference_token_ids(vocabulary_name: str, texts) -> list[list[int]]:
    """Encode each text with the tokenizers library, without chunking."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
