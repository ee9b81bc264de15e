"""File I/O for order events: JSON Lines exports and Parquet archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.events import EVENT_COLUMNS, parse_events, archive_to_events
from ordermill.sources.tables import read_input

_BYTE_ORDER_MARK = "\ufeff"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at ``path`` as ``line_text``, along with its ``source_file``.

    Spark's JSON reader would skip blank lines and coerce types, so the files are read as text.
    """
    reader = spark.read.schema("line_text string").options(
        lineSep="\n", recursiveFileLookup=True
    )
    return reader.text(path).selectExpr(
        "line_text", "_metadata.file_path AS source_file"
    )


def write_json_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``line_text`` as JSON Lines files to a new directory.

    Line feeds inside a payload are replaced with carriage returns, which JSON treats the same way,
    to keep each payload on one line. Readers strip one byte-order mark (BOM) at the start of a file,
    so an extra BOM is prepended if a file's first line already starts with one.
    """
    line = F.translate("line_text", "\n", "\r")
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(F.concat(bom_prefix, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(path, lineSep="\n")


def scan_order_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read 'json' lines or archived 'parquet' as typed, unvalidated events with a common schema.

    Lines that are not a single JSON object are kept and flagged with ``is_corrupt``. Fields of the
    wrong type and non-finite amounts become null.
    """
    if file_format == "json":
        events_df = parse_events(read_json_lines(spark, path), "line_text").withColumn(
            "is_corrupt", ~F.col("is_object")
        )
    elif file_format == "parquet":
        events_df = archive_to_events(
            read_input(spark, path, "order_archive")
        ).withColumn("is_corrupt", F.lit(False))
    else:
        raise ValueError(
            f"file_format must be 'json' or 'parquet', not {file_format!r}"
        )
    finite_amounts = {
        "price": _finite_or_null(F.col("price")),
        "items": F.transform(
            "items",
            lambda item: item.withField(
                "unit_price", _finite_or_null(item["unit_price"])
            ),
        ),
    }
    source_format = F.lit(file_format).alias("source_format")
    return events_df.withColumns(finite_amounts).select(
        source_format, "is_corrupt", *EVENT_COLUMNS
    )


def _finite_or_null(amount: Column) -> Column:
    return F.when(F.abs(amount) < float("inf"), amount)
