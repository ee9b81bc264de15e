"""Queries that run each operator on a full corpus table, replacing large outputs with checksums.

Files and indexes are written to scratch folders. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.byte_pairs import encode_documents
from ordermill.llm.digest_index import DigestIndex
from ordermill.llm.documents import read_corpus
from ordermill.llm.language import identify_languages, train_dictionaries
from ordermill.llm.packing import explode_document_pieces, pack_documents
from ordermill.llm.repetition import evaluate_repetition
from ordermill.llm.similarity_join import ShingleJoin
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import vocabulary_path
from ordermill.llm.toxicity import train_toxicity_model, score_toxicity
from ordermill.llm.warc_reader import read_archives, resolve_revisits
from ordermill.llm.warc_writer import write_archives
from ordermill.session import scratch_folder


def is_held_out() -> Column:
    """Flag about 20% of documents as held out from classifier training, based on the CRC32 of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact deduplication result, ignoring whitespace and starting from an empty index."""
    dedup_results = DigestIndex(spark, scratch_folder(spark, "digest-index")).add(
        read_corpus(spark, data_dir)
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus(spark, data_dir),
        output_dir,
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return evaluate_repetition(read_corpus(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return encode_documents(
        read_corpus(spark, data_dir), ranks_path, with_decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as ``rejected``."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(~is_held_out()))
    )
    rejected = (F.col("language") != F.col("closest")).alias("rejected")
    return predictions.select(
        "doc_id",
        is_held_out(),
        F.col("closest").alias("lang_pred"),
        "score",
        "margin",
        rejected,
    )


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each document piece's position, checksum and ``ids``."""
    sequences = pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), end_id=0, sequence_length=1024
    )
    return explode_document_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(read_corpus(spark, data_dir)).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    components = ShingleJoin(
        read_corpus(spark, data_dir), width=3, threshold=0.9
    ).components()
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after training on the labelled documents outside the holdout set."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted, "log_ratio"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read back each page's record with revisits resolved."""
    output_dir = scratch_folder(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    return resolve_revisits(read_archives(spark, output_dir))
