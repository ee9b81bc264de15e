"""Read WARC archives and reassemble segmented records.

Tasks stream whole files. Unsegmented records are decoded in the task that reads them. Only segments are shuffled,
keyed by their origin record id, so they can be spread across files in any order.
"""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.tasks import (
    SLICE_SIZE,
    Batches,
    map_partitions,
    open_file,
    materialize_and_clean_shuffle,
)
from ordermill.llm.warc_format import (
    extract_http_payload,
    parse_records,
    payload_digest,
)
from ordermill.operators.joins import join_per_key

_HEADER_FIELDS = {
    "path": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "content_type": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    _HEADER_FIELDS
    | {"n_segments": pa.int64(), "problem": pa.string(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "header": pa.struct(_HEADER_FIELDS),
        "block": pa.binary(),
    }
)
_BASE32_SHA1_CHARS = 32
_ROW_BYTES = 512


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, returning one row per logical record.

    ``payload`` is the de-chunked body for an HTTP message, the content block for other records, and null for a
    revisit, whose ``refers_to`` is a record id. ``payload_digest`` is the base32 SHA-1. A corrupt record has a null
    payload and a ``problem``: ``missing_segment``, ``length_mismatch``, ``bad_framing`` or ``digest_mismatch``.
    A truncated or malformed file yields the records before the error, plus one row with ``broken_file``.
    Repeated segments are deduplicated.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path")
    unsegmented = map_partitions(
        files, _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = map_partitions(files, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    return unsegmented.union(
        map_partitions(
            _reassemble_segments(segments),
            _decode_reassembled,
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return metadata for responses and revisits, taking a revisit's ``payload_bytes`` from its original response.

    ``refers_to`` becomes that response's ``page_id``. If the response is missing or corrupt, or has a different
    digest, the revisit's ``problem`` is ``unresolved_revisit``.
    """
    captures = records.where(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    captures = materialize_and_clean_shuffle(
        captures.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    originals = (
        captures.where("record_type = 'response' AND problem IS NULL")
        .groupBy(F.col("record_id").alias("refers_to"), "payload_digest")
        .agg(
            F.min("page_id").alias("original_id"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    revisits = join_per_key(
        revisits, originals, ["refers_to", "payload_digest"], "left"
    ).withColumn(
        "problem", F.expr("if(payload_bytes IS NULL, 'unresolved_revisit', problem)")
    )
    non_revisits = captures.where("record_type IS DISTINCT FROM 'revisit'")
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True).withColumn(
        "refers_to", F.col("original_id")
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "n_segments",
        "problem",
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin and validate them. Each group is one record, so it is no larger than its output row."""
    records = segments.groupBy("origin").agg(
        F.expr("min_by(header, number) AS header"),
        F.expr("max(total) AS total"),
        F.expr("array_sort(collect_set(struct(number, block))) AS parts"),
    )
    problem_expr = """CASE
        WHEN total IS NULL OR array_distinct(parts.number) != sequence(1L, size(array_distinct(parts.number)))
            THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (length, part) -> length + length(part.block)) != total THEN 'length_mismatch'
    END AS problem"""
    return records.selectExpr("origin", "header", "parts.block AS blocks", problem_expr)


def _scan_records(files: Batches) -> Iterator[tuple[str, dict[str, str] | None, bytes]]:
    """Yield each record's path, fields and block. Fields of ``None`` mean the rest of the file is unreadable."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in files):
        with open_file(path) as stream:
            try:
                for fields, block in parse_records(
                    gzip.open(stream) if path.endswith(".gz") else stream
                ):
                    yield path, fields, block
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
                yield path, None, b""


def _read_unsegmented_records(files: Batches) -> Batches:
    rows = (
        (
            {"path": path, "problem": "broken_file"}
            if fields is None
            else _decode_record(_parse_header(path, fields), [block])
        )
        for path, fields, block in _scan_records(files)
        if fields is None or "warc-segment-number" not in fields
    )
    return _batch_rows(rows, _RECORD_SCHEMA, "payload")


def _read_segments(files: Batches) -> Batches:
    rows = (
        {
            "origin": fields.get("warc-segment-origin-id")
            or fields.get("warc-record-id")
            or path,
            "number": _parse_int64(fields["warc-segment-number"]) or 0,
            "total": _parse_int64(fields.get("warc-segment-total-length")),
            "header": _parse_header(path, fields),
            "block": block,
        }
        for path, fields, block in _scan_records(files)
        if fields is not None and "warc-segment-number" in fields
    )
    return _batch_rows(rows, _SEGMENT_SCHEMA, "block")


def _decode_reassembled(batches: Batches) -> Batches:
    def decode(record: dict) -> dict:
        header = record["header"] | {"record_id": record["origin"]}
        if record["problem"]:
            return header | {
                "n_segments": len(record["blocks"]),
                "problem": record["problem"],
            }
        return _decode_record(header, record["blocks"])

    records = (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    )
    return _batch_rows(map(decode, records), _RECORD_SCHEMA, "payload")


def _parse_header(path: str, fields: dict[str, str]) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return {
        "path": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "content_type": fields.get("content-type"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": (
            digest.upper()
            if algorithm.lower() == "sha1" and len(digest) == _BASE32_SHA1_CHARS
            else None
        ),
    }


def _decode_record(header: dict, blocks: list[bytes]) -> dict:
    record = header | {"n_segments": len(blocks)}
    payload = b"".join(blocks)
    if header["record_type"] == "revisit":
        return record
    if (header["content_type"] or "").startswith("application/http"):
        try:
            payload = extract_http_payload(payload)
        except ValueError:
            return record | {"problem": "bad_framing"}
    digest = payload_digest(payload)
    if header["payload_digest"] not in (None, digest):
        return record | {"problem": "digest_mismatch"}
    return record | {"payload": payload, "payload_digest": digest}


def _parse_int64(text: str | None) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _batch_rows(rows: Iterable[dict], schema: pa.Schema, sized_by: str) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(sized_by) or b"") + _ROW_BYTES
        if buffered_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
