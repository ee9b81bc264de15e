"""Quality filters that reject short and repetitive documents.

Each task builds one word-level suffix array per slice of documents. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    Words,
    lengths_to_offsets,
    build_byte_mask,
    count_per_row,
    split_words,
    unpack,
)
from ordermill.llm.documents import select_id_and_text, sanitize_text
from ordermill.llm.suffix_arrays import find_maximal_repeats, non_overlapping_starts
from ordermill.llm.tasks import filter_slices, map_slices

_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_WINDOW_WORDS = 3
_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Quality filter thresholds. The first two define the base rules; the rest apply to maximal repeats."""

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics over each full text and check them against ``limits``.

    Returns one row per input row, even if its ``doc_id`` is null or duplicated:

    - ``n_words``, ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated trigrams, including the first occurrence.
    - ``covered_fraction``: the fraction of words in repeats of at least ``passage_words`` words.
    - ``longest_repeat``: the longest repeat in words, or 0 if shorter than three. Occurrences may overlap.
    - ``base_failed``: the text has too few words (including null and empty texts) or too many in repeated trigrams.
    - ``kept``: the base rules pass, and both the covered fraction and the longest repeat are within their limits.
    """
    input_df = select_id_and_text(docs)
    return map_slices(
        input_df,
        lambda batch: {"doc_id": batch["doc_id"]}
        | _compute_repetition_metrics(batch["text"], limits),
        _SCHEMA,
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the documents that pass ``evaluate_repetition``, preserving all columns."""
    return filter_slices(
        docs,
        sanitize_text(),
        lambda texts: _compute_repetition_metrics(texts, limits)["kept"],
    )


def _compute_repetition_metrics(
    texts: pa.Array, limits: RepetitionLimits
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    word_chars = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    doc_indices, starts, ends = _find_repeats(
        words, n_words, min(_WINDOW_WORDS, limits.passage_words)
    )

    def count_covered_words(min_length: int) -> np.ndarray:
        mask = ends - starts >= min_length
        lengths = ends[mask] - non_overlapping_starts(starts[mask], ends[mask])
        return np.bincount(doc_indices[mask], lengths, len(texts)).astype(np.int64)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices, ends - starts)
    n_repeat_words = count_covered_words(_WINDOW_WORDS)
    coverage = count_covered_words(limits.passage_words) / np.maximum(n_words, 1)
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    text_bytes, bounds = unpack(texts)
    return {
        "n_words": n_words,
        "word_chars": np.bincount(words.owners, word_chars, len(texts)).astype(
            np.int64
        ),
        "n_symbols": count_per_row(_IS_SYMBOL[text_bytes], bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (coverage <= limits.max_covered_fraction)
        & (longest_repeat <= limits.max_repeat_words),
        "covered_fraction": coverage,
        "longest_repeat": longest_repeat,
    }


def _find_repeats(
    words: Words, n_words: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and end of each maximal repeat.

    Each document gets a disjoint symbol range and an end sentinel, so repeats cannot match across documents.
    """
    alphabet_size = len(words.vocabulary) + 1
    sentinels = np.arange(len(n_words)) * alphabet_size + alphabet_size - 1
    symbols = np.insert(
        words.owners * alphabet_size + words.ids,
        lengths_to_offsets(n_words)[1:],
        sentinels,
    )
    starts, ends = find_maximal_repeats(symbols, min_length)
    return symbols[starts] // alphabet_size, starts, ends


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    n_distinct = len(lines.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (pc.list_parent_indices(lines_per_doc).to_numpy() * n_distinct + line_ids)[
            has_word[line_ids]
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // n_distinct, minlength=len(texts)
    )
