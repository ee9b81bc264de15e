"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary, which is simply a sample of its text. A document
is lowercased, compressed with each dictionary, and assigned the language with the smallest compressed
size. Classification requires no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.documents import select_id_and_text
from ordermill.llm.tasks import Batches, map_partitions, iter_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
# With a target length, the fast strategy skips entropy coding of literals. The compressed size then reflects
# dictionary matches rather than the text's character distribution, which is the same for every dictionary.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 17,
}
# A long text would mostly match itself instead of the dictionary, so compress it in windows and sum the sizes.
_WINDOW_BYTES = 4096
# Difference in compressed bytes that changes the odds between two languages by a factor of e.
_BYTES_PER_LOG_ODDS = 3
_SCHEMA = "doc_id bigint, language string, closest string, score double, margin double"


def train_dictionaries(
    labelled_docs: DataFrame, max_passages: int = 256, passage_chars: int = 512
) -> dict[str, bytes]:
    """Build a compression dictionary per language, ordered by descending document count.

    Rows with a null ``lang`` or no letters are ignored. Up to ``max_passages`` documents per language are sampled
    by hash, each contributing its middle ``passage_chars`` characters. Dictionaries are then truncated to the
    size of the smallest, because a larger dictionary compresses any text better. The truncation limit is at
    least an eighth of ``max_passages * passage_chars``.
    """
    docs = select_id_and_text(labelled_docs, F.col("lang").cast("string"))
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}

    # Downsample each language to about twice its quota first to keep the window partitions below small.
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, 2 * max_passages / count)
        )
    )
    candidates = docs.withColumn("draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5)
    candidates = candidates.filter(F.col("draw") <= rates[F.col("lang")])
    passage_sql = f"substring(text, greatest(length(text) - {passage_chars}, 0) DIV 2 + 1, {passage_chars}) AS passage"
    sample = candidates.groupBy("lang", F.expr(passage_sql)).agg(
        F.min("draw").alias("draw")
    )
    sample = sample.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
    )
    concatenated_passages = F.expr(
        "array_join(array_sort(collect_list(struct(place, passage))).passage, ' ')"
    )
    texts = (
        sample.filter(F.col("place") <= max_passages)
        .groupBy("lang")
        .agg(concatenated_passages)
        .collect()
    )

    texts.sort(key=lambda row: (-counts[row.lang], row.lang))
    dictionaries = {lang: pc.utf8_lower(text).as_py().encode() for lang, text in texts}
    max_bytes = max(
        min(map(len, dictionaries.values()), default=0),
        max_passages * passage_chars // 8,
    )
    return {lang: content[:max_bytes] for lang, content in dictionaries.items()}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from its full text, without using any metadata.

    - ``closest``: the language with the smallest compressed size; ties go to the first in ``dictionaries``.
    - ``margin``: the size reduction relative to the runner-up; 1 if there is only one language.
    - ``language``: ``closest``, or ``und`` if the margin is below ``min_margin``.
    - ``score``: the confidence in ``closest``, from 0 to 1, derived from the differences in compressed size.

    Null texts and texts without letters get ``und`` with a score and margin of 0, as do all texts if
    ``dictionaries`` is empty.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify_partition(batches: Batches) -> Batches:
        compressors = [
            _create_compressor(content) for content in broadcast_dicts.value.values()
        ]
        languages = np.array([*broadcast_dicts.value, UNDETERMINED], object)
        for batch in iter_slices(batches):
            valid_indices = np.flatnonzero(
                batch["has_letter"].to_numpy(zero_copy_only=False) & bool(compressors)
            )
            closest = np.full(len(batch), -1)
            score = np.zeros(len(batch))
            margin = np.zeros(len(batch))
            if len(valid_indices):
                texts = (
                    pc.utf8_lower(batch["text"].take(valid_indices))
                    .cast(pa.binary())
                    .to_pylist()
                )
                sizes = np.array(
                    [
                        [_compressed_size(compressor, text) for text in texts]
                        for compressor in compressors
                    ]
                )
                closest[valid_indices], score[valid_indices], margin[valid_indices] = (
                    _select_best_language(sizes)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "language": languages[np.where(margin >= min_margin, closest, -1)],
                    "closest": languages[closest],
                    "score": score,
                    "margin": margin,
                }
            )

    input_df = select_id_and_text(docs).withColumn(
        "has_letter", F.col("text").rlike(_LETTER)
    )
    return map_partitions(input_df, classify_partition, _SCHEMA)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, dict_size=len(content), **_COMPRESSION_PARAMS
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    return sum(
        len(compressor.compress(text[i : i + _WINDOW_BYTES]))
        for i in range(0, len(text), _WINDOW_BYTES)
    )


def _select_best_language(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's best language index, score and margin, given ``sizes`` of shape (languages, texts)."""
    sorted_sizes = np.sort(sizes, axis=0)
    runner_up = sorted_sizes[1] if len(sorted_sizes) > 1 else np.inf
    score = 1 / np.exp((sorted_sizes[0] - sorted_sizes) / _BYTES_PER_LOG_ODDS).sum(
        axis=0
    )
    return sizes.argmin(axis=0), score, 1 - sorted_sizes[0] / runner_up
