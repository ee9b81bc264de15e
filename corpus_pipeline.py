"""From raw documents to packed training sequences: filter, deduplicate twice, mask secrets and pack.

Each stage is materialized as Parquet and read back as the input of the next. All but the last preserve the input
schema. The first stage drops null and empty texts, the second removes duplicate rows, and an empty input
produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.digest_index import DigestIndex, drop_exact_duplicates
from ordermill.llm.documents import read_corpus
from ordermill.llm.queries import pack_into_pieces
from ordermill.llm.repetition import drop_repetitive
from ordermill.llm.secret_scan import redact_secrets
from ordermill.llm.similarity_join import drop_near_duplicates
from ordermill.llm.tasks import materialize_and_clean_shuffle
from ordermill.session import build_session, scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_folder(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents, and update ``n_chars`` where the text changes."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and return each piece with its position and ids."""
    return pack_into_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's ``documents`` table, materializing each result in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the packed pieces",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
