"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

The models are byte-level: each byte is predicted from the previous six bytes of the same word. They therefore
need no vocabulary, work in any script and recognise a stem with unseen suffixes. A word gets class-specific counts
only if one of its n-grams is significantly associated with the toxic class. All other words, including all rare
ones, use counts pooled over both classes, as do the continuation counts of the backoff levels. This cancels
sampling noise out of the likelihood ratio, where it would otherwise dominate the few informative words.

All n-grams are stored in a table, without pruning. The models differ only at the highest order, so a byte whose
context has the same distribution in both has a log ratio of exactly 0. Scoring therefore reads only the contexts
that differ and their backoff contexts.
"""

import math
import string
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    Words,
    lengths_to_offsets,
    build_byte_mask,
    pack,
    split_words,
    unpack,
)
from ordermill.llm.documents import select_id_and_text
from ordermill.llm.shingles import build_shingle_sets
from ordermill.llm.tasks import map_slices, materialize_and_clean_shuffle
from ordermill.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_per_key,
)

NGRAM_ORDER = 7
DISCOUNT = 0.75

_CLASSES = ("ordinary", "toxic")
_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = np.where(
    build_byte_mask(string.punctuation.encode()), _SPACE, np.arange(256)
).astype(np.uint8)
# Fixed-point scale for document votes, so that duplicates can split one vote and sums stay exact.
_VOTE_SCALE = 2**16
_STANDARD_ERRORS = 1.5
# Fraction of the pooled count added to class-specific counts as smoothing, which bounds one word's influence.
_SHARED_PART = 0.1
# Worst-case size of a level entry: three 64-bit values for the n-gram, plus three if its context is unique to it.
_ENTRY_BYTES = 48
_MIN_BACKOFF = 1e-15


class NgramLevel(NamedTuple):
    """Lookup tables for one n-gram order: sorted n-grams and contexts, each with a value column per class."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class LocalModel:
    """In-memory copy of both models, with ``levels`` ordered from unigrams upwards."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def collect(cls, ngrams: DataFrame) -> "LocalModel":
        """Collect an n-gram table to the driver. It must contain all n-grams of each of its contexts."""
        entries = ngrams.toArrow().sort_by("gram")
        return cls(
            tuple(
                _build_ngram_level(entries.filter(pc.field("n") == order))
                for order in range(1, NGRAM_ORDER + 1)
            )
        )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the ordinary and toxic probabilities of each n-gram's last byte given its context."""
        probs = np.full((len(grams), len(_CLASSES)), 1 / 256)
        for order, level in enumerate(self.levels, 1):
            suffixes = pa.array(grams % 256**order).dictionary_encode()
            distinct = suffixes.dictionary.to_numpy()
            indices = suffixes.indices.to_numpy()
            probs *= _look_up(level.contexts, level.backoff, distinct // 256, 1.0).take(
                indices, axis=0
            )
            probs += _look_up(level.grams, level.discounted, distinct, 0.0).take(
                indices, axis=0
            )
        return probs

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's mean toxic-to-ordinary log-likelihood ratio per word, or null if it has no words."""
        words = _tokenize(texts)
        grams = _extract_ngrams(words.vocabulary)
        encoded = grams.values.dictionary_encode()
        ordinary, toxic = self.probabilities(encoded.dictionary.to_numpy()).T
        byte_ratios = np.log(toxic / ordinary).take(encoded.indices.to_numpy())
        word_ratios = np.add.reduceat(byte_ratios, grams.offsets.to_numpy()[:-1])
        word_counts = np.bincount(words.owners, minlength=len(texts))
        ratio_sums = np.bincount(words.owners, word_ratios[words.ids], len(texts))
        return pa.array(ratio_sums / np.maximum(word_counts, 1), mask=word_counts == 0)


@dataclass(frozen=True)
class ToxicityModel:
    """All ``ngrams`` of both models, and the mean log ratios of the ordinary and toxic training texts.

    ``deciding`` holds the discriminative n-grams, which are the only ones that affect a ratio. ``local`` is their
    in-memory copy, if they are small enough to broadcast.
    """

    ngrams: DataFrame
    deciding: DataFrame
    local: LocalModel | None
    ordinary_mean: float = 0.0
    toxic_mean: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    min_rate_ratio: float = 8.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ToxicityModel:
    """Fit both models on the full text of every document whose ``toxic`` value in ``labels`` is 0 or 1.

    Words are counted once per document. An n-gram is associated with the toxic class if the lower confidence bound
    of its toxic-to-ordinary rate ratio exceeds ``min_rate_ratio``. Rare n-grams are not pruned. If the
    discriminative n-grams exceed ``max_broadcast_bytes``, scoring falls back to joins, with the same results.

    Conflicting labels resolve to 1, and null labels and ids are ignored. If either class has no text, the
    two models are identical and nothing is classified as toxic.
    """
    texts = select_id_and_text(docs)
    doc_labels = materialize_and_clean_shuffle(
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    votes = broadcast_if_small(
        _compute_document_votes(texts.join(broadcast_if_small(doc_labels), "doc_id"))
    )
    labelled = texts.join(votes, "doc_id")
    counts = materialize_and_clean_shuffle(
        _count_ngrams_by_class(
            materialize_and_clean_shuffle(_build_word_ngrams(labelled)), min_rate_ratio
        )
    )
    ngrams = materialize_and_clean_shuffle(_apply_kneser_ney(counts))
    discriminative = materialize_and_clean_shuffle(
        _select_discriminative_ngrams(ngrams)
    )
    can_broadcast = discriminative.count() * _ENTRY_BYTES <= max_broadcast_bytes
    model = ToxicityModel(
        ngrams,
        discriminative,
        LocalModel.collect(discriminative) if can_broadcast else None,
    )

    ratios = (
        score_toxicity(labelled, model)
        .join(votes, "doc_id")
        .filter("log_ratio IS NOT NULL")
    )
    means = dict(ratios.groupBy("toxic").agg(F.round(F.avg("log_ratio"), 6)).collect())
    return replace(
        model, ordinary_mean=means.get(False, 0.0), toxic_mean=means.get(True, 0.0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.125
) -> DataFrame:
    """Return each row's ``doc_id``, the ``log_ratio`` of its full text, and a ``score`` from 0 to 1.

    The score increases with the ratio and crosses 0.5 at ``threshold``, on a scale where the ordinary mean is 0
    and the toxic mean is 1. A text that is null or has no words gets a null ratio and a score of 0.
    No shuffle is needed if the model can be broadcast; otherwise the words of the texts are shuffled.
    """
    texts = select_id_and_text(docs)
    ratios = (
        _compute_ratios_by_broadcast(texts, model.local)
        if model.local
        else _compute_ratios_by_join(texts, model.deciding)
    )
    scaled_ratio = (F.col("log_ratio") - model.ordinary_mean) / max(
        model.toxic_mean - model.ordinary_mean, 1e-3
    )
    log_odds = 4 * (scaled_ratio / threshold - 1)
    return ratios.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )


def _compute_ratios_by_broadcast(texts: DataFrame, model: LocalModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    return map_slices(
        texts,
        lambda batch: {
            "doc_id": batch["doc_id"],
            "log_ratio": broadcast_model.value.log_ratios(batch["text"]),
        },
        "doc_id bigint, log_ratio double",
    )


def _compute_ratios_by_join(texts: DataFrame, discriminative: DataFrame) -> DataFrame:
    """Compute each row's ``log_ratio`` for a model of any size. Duplicate and null ids are supported."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        word_counts = np.bincount(words.owners, minlength=len(batch))
        word_lists = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(word_counts), pa.int32()),
            words.vocabulary.take(words.ids),
        )
        return {"doc_id": batch["doc_id"], "n_words": word_counts, "words": word_lists}

    tokenized = map_slices(
        texts, tokenize_batch, "doc_id bigint, n_words bigint, words array<string>"
    )
    tokenized = materialize_and_clean_shuffle(
        tokenized.withColumn("row_id", F.monotonically_increasing_id())
    )
    tokens = tokenized.select("row_id", F.explode("words").alias("word"))
    word_ratios = broadcast_if_small(
        materialize_and_clean_shuffle(
            _compute_word_ratios(
                materialize_and_clean_shuffle(tokens.select("word").distinct()),
                discriminative,
            )
        )
    )
    ratio_sums = materialize_and_clean_shuffle(
        tokens.join(word_ratios, "word")
        .groupBy("row_id")
        .agg(F.sum("log_ratio").alias("total"))
    )
    return tokenized.join(ratio_sums, "row_id", "left").selectExpr(
        "doc_id", "try_divide(nvl(total, 0), n_words) AS log_ratio"
    )


def _compute_word_ratios(words: DataFrame, discriminative: DataFrame) -> DataFrame:
    """Compute the ``log_ratio`` of each of the distinct ``words``, omitting those whose ratio can only be 0."""

    def extract_batch_ngrams(batch: pa.RecordBatch) -> dict:
        return {"word_id": batch["word_id"], "grams": _extract_ngrams(batch["word"])}

    # Use a surrogate key: repeating the word on each of its n-grams would be quadratic in its length.
    words = materialize_and_clean_shuffle(
        words.withColumn("word_id", F.monotonically_increasing_id())
    )
    word_ngrams = map_slices(
        words,
        extract_batch_ngrams,
        "word_id bigint, grams array<bigint>",
        sized_by="word",
    )
    context = F.expr("gram DIV 256").alias("context")
    backoff_exprs = (
        F.greatest(1 - F.sum(name), F.lit(_MIN_BACKOFF)).alias(name)
        for name in _CLASSES
    )
    backoffs = materialize_and_clean_shuffle(
        discriminative.groupBy("n", context).agg(*backoff_exprs)
    )
    exploded = word_ngrams.select("word_id", F.explode("grams").alias("gram")).select(
        "*", context
    )
    exploded = materialize_and_clean_shuffle(
        exploded.join(
            backoffs.filter(F.col("n") == NGRAM_ORDER), "context", "left_semi"
        )
    )
    ngram_ratios = materialize_and_clean_shuffle(
        _compute_ngram_ratios(
            exploded.select("gram").distinct(), discriminative, backoffs
        )
    )
    ratio_sums = (
        exploded.join(ngram_ratios, "gram")
        .groupBy("word_id")
        .agg(F.sum("log_ratio").alias("log_ratio"))
    )
    return words.join(ratio_sums, "word_id").drop("word_id")


def _compute_ngram_ratios(
    grams: DataFrame, ngrams: DataFrame, backoffs: DataFrame
) -> DataFrame:
    """Compute each n-gram's ``log_ratio``. Mirrors ``LocalModel.probabilities``, using joins for the lookups."""

    def select_level(
        table: DataFrame, order: int, join_key: str, alias: str
    ) -> DataFrame:
        return table.filter(F.col("n") == order).select(
            F.expr(join_key), F.struct(*_CLASSES).alias(alias)
        )

    probs = grams.withColumns(dict.fromkeys(_CLASSES, F.lit(1 / 256)))
    interpolation_exprs = [
        f"{name} * nvl(backoff.{name}, 1) + nvl(discounted.{name}, 0) AS {name}"
        for name in _CLASSES
    ]
    for order in range(1, NGRAM_ORDER + 1):
        probs = (
            probs.selectExpr(
                "*",
                f"gram % {256**order} AS suffix",
                f"gram % {256**order} DIV 256 AS context",
            )
            .join(
                select_level(backoffs, order, "context", "backoff"), "context", "left"
            )
            .join(
                select_level(ngrams, order, "gram AS suffix", "discounted"),
                "suffix",
                "left",
            )
            .selectExpr("gram", *interpolation_exprs)
        )
    return probs.selectExpr("gram", "ln(toxic / ordinary) AS log_ratio")


def _compute_document_votes(labelled: DataFrame) -> DataFrame:
    """Compute each document's ``vote`` weight. Duplicates and most near-duplicates share a MinHash and one vote."""

    def compute_min_hashes(batch: pa.RecordBatch) -> dict:
        hashes, offsets = build_shingle_sets(batch["text"], width=5)
        min_hashes = np.where(
            np.diff(offsets) > 0, np.append(hashes, 0)[offsets[:-1]], 0
        )
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "min_hash": min_hashes,
        }

    hashed = materialize_and_clean_shuffle(
        map_slices(
            labelled,
            compute_min_hashes,
            "doc_id bigint, toxic boolean, min_hash bigint",
        )
    )
    votes_by_hash = hashed.groupBy("toxic", "min_hash").agg(
        F.ceil(_VOTE_SCALE / F.count("*")).alias("vote")
    )
    doc_votes = join_per_key(hashed, votes_by_hash, ["toxic", "min_hash"])
    return materialize_and_clean_shuffle(
        doc_votes.groupBy("doc_id", "toxic").agg(F.min("vote").alias("vote"))
    )


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    data, offsets = unpack(pc.utf8_lower(texts))
    return split_words(
        pack(_PUNCTUATION_TO_SPACE.take(data), offsets).view(pa.string())
    )


def _extract_ngrams(words: pa.Array) -> pa.ListArray:
    """Return each word's integer-encoded n-grams: one ending at each byte and one at the trailing space."""
    # Left-pad each word with seven spaces so that a full 64-bit window ends at every byte.
    data, offsets = unpack(pc.binary_join_element_wise(" " * 7, words, " ", ""))
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1).astype(np.int64)
    lengths = np.diff(offsets) - 7
    indices = np.arange(lengths.sum()) + 7 * np.repeat(np.arange(len(words)), lengths)
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()),
        windows[indices] & (256**NGRAM_ORDER - 1),
    )


def _build_word_ngrams(labelled: DataFrame) -> DataFrame:
    """Return each distinct word's ``grams`` and its total votes per class."""

    def count_word_votes(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        doc_word_keys = np.sort(words.owners << 32 | words.ids)
        doc_indices, word_ids = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], 2**32
        )
        word_class_bins = (
            2 * word_ids + batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        )
        votes = np.bincount(
            word_class_bins,
            batch["vote"].to_numpy()[doc_indices],
            2 * len(words.vocabulary),
        ).astype(np.int64)
        return {"word": words.vocabulary, "ordinary": votes[::2], "toxic": votes[1::2]}

    def extract_batch_ngrams(batch: pa.RecordBatch) -> dict:
        return {
            "grams": _extract_ngrams(batch["word"]),
            "ordinary": batch["ordinary"],
            "toxic": batch["toxic"],
        }

    partial_counts = map_slices(
        labelled, count_word_votes, "word string, ordinary bigint, toxic bigint"
    ).filter("word != ''")
    words = materialize_and_clean_shuffle(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in _CLASSES)
        )
    )
    word_ngrams = map_slices(
        words,
        extract_batch_ngrams,
        "grams array<bigint>, ordinary bigint, toxic bigint",
        sized_by="word",
    )
    return word_ngrams.withColumn("word_id", F.monotonically_increasing_id())


def _count_ngrams_by_class(words: DataFrame, min_rate_ratio: float) -> DataFrame:
    """Count each n-gram for both models.

    A word contributes its pooled count to both models. If it contains an n-gram associated with the toxic class,
    it contributes class-specific counts instead, scaled to the combined size of both classes.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _CLASSES]
    totals = words.agg(*sum_exprs).first()
    words = words.withColumn("support", F.col("ordinary") + F.col("toxic"))
    counts = dict.fromkeys(_CLASSES, F.col("support"))
    if totals.ordinary and totals.toxic:
        exploded = words.withColumn("gram", F.explode("grams"))
        ordinary, toxic = (F.col(name) / _VOTE_SCALE + 0.5 for name in _CLASSES)
        lower_bound = F.log(toxic / ordinary) - _STANDARD_ERRORS * F.sqrt(
            1 / toxic + 1 / ordinary
        )
        toxic_ngrams = (
            exploded.groupBy("gram")
            .agg(*sum_exprs)
            .filter(
                lower_bound > math.log(min_rate_ratio * totals.toxic / totals.ordinary)
            )
        )
        toxic_words = exploded.join(
            materialize_and_clean_shuffle(toxic_ngrams), "gram", "left_semi"
        ).select("word_id", F.lit(True).alias("leans"))
        words = words.join(
            materialize_and_clean_shuffle(toxic_words.distinct()), "word_id", "left"
        )
        for name in _CLASSES:
            class_count = F.col(name) * (
                sum(totals) / totals[name]
            ) + _SHARED_PART * F.col("support")
            counts[name] = F.when(F.col("leans"), F.ceil(class_count)).otherwise(
                F.col("support")
            )
    grams = (
        words.withColumns(counts).withColumn("gram", F.explode("grams")).groupBy("gram")
    )
    return grams.agg(*((F.sum(name) / _VOTE_SCALE).alias(name) for name in _CLASSES))


def _apply_kneser_ney(counts: DataFrame) -> DataFrame:
    """Compute the discounted probability of every n-gram at each order ``n``. A context has at most 256 rows."""
    discounted = [
        f"greatest({name} - {DISCOUNT}D, 0) / greatest(sum({name}) OVER (PARTITION BY gram DIV 256), 1) AS {name}"
        for name in _CLASSES
    ]
    levels = []
    for order in range(NGRAM_ORDER, 0, -1):
        levels.append(counts.selectExpr(f"{order} AS n", "gram", *discounted))
        # Lower orders use continuation counts: the number of distinct preceding bytes, pooled over both classes.
        counts = counts.groupBy((F.col("gram") % 256 ** (order - 1)).alias("gram")).agg(
            *(F.count("*").alias(name) for name in _CLASSES)
        )
    return reduce(DataFrame.union, levels)


def _select_discriminative_ngrams(ngrams: DataFrame) -> DataFrame:
    """Select all n-grams of the contexts in which the models differ, and of every suffix of those contexts."""
    suffix_exprs = (
        f"struct({order} AS n, gram DIV 256 % {256 ** (order - 1)} AS context)"
        for order in range(1, NGRAM_ORDER + 1)
    )
    contexts = (
        ngrams.filter("ordinary != toxic")
        .selectExpr(f"inline(array({', '.join(suffix_exprs)}))")
        .distinct()
    )
    with_context = ngrams.selectExpr("*", "gram DIV 256 AS context")
    return with_context.join(
        broadcast_if_small(materialize_and_clean_shuffle(contexts)),
        ["n", "context"],
        "left_semi",
    ).drop("context")


def _build_ngram_level(entries: pa.Table) -> NgramLevel:
    """Build the lookup tables for one order. A context's backoff weight is its remaining probability mass."""
    grams = entries["gram"].to_numpy()
    discounted = np.column_stack([entries[name].to_numpy() for name in _CLASSES])
    contexts, start_indices = np.unique(grams // 256, return_index=True)
    return NgramLevel(
        grams,
        discounted,
        contexts,
        np.maximum(1 - np.add.reduceat(discounted, start_indices), _MIN_BACKOFF),
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full((len(query_keys), len(_CLASSES)), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(
        (keys[indices] == query_keys)[:, None], values.take(indices, axis=0), default
    )
