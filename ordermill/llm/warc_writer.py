"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import sanitize_text
from ordermill.llm.tasks import (
    Batches,
    map_partitions,
    new_file,
    create_output_folder,
    iter_slices,
    materialize_and_clean_shuffle,
)
from ordermill.llm.warc_format import encode_chunked, format_record, payload_digest
from ordermill.operators.joins import join_per_key

NO_URL = "about:blank"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds in bytes for splitting bodies into chunks, records into segments and archives into files."""

    chunk_bytes: int = 2**12
    segment_bytes: int = 2**14
    file_bytes: int = 2**30


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` to a new ``folder``, and return one row per file.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id (nulls last) is written as the response and
    the others as revisits. A null URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Rows that match in all three columns are written once. Empty input produces no files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    captures = (
        pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url"),
            sanitize_text("html").cast("binary"),
        )
        .toDF("page_id", "url", "payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "record_id", F.expr("unhex(md5(to_json(struct(page_id, url, digest))))")
        )
    )
    # Identify revisits from digests alone, then join back to the pages on record_id, which is never a hot key.
    digests = materialize_and_clean_shuffle(
        captures.filter(F.length("payload") >= min_revisit_bytes).select(
            "digest", "page_id", "record_id"
        )
    )
    originals = digests.groupBy("digest").agg(
        F.expr(
            "min(struct(page_id IS NULL, page_id, record_id)).record_id AS refers_to"
        ),
        F.count("*").alias("copies"),
    )
    revisits = join_per_key(digests, originals.filter("copies > 1"), ["digest"]).filter(
        "record_id != refers_to"
    )
    revisits = materialize_and_clean_shuffle(
        revisits.select("record_id", "refers_to").distinct()
    )
    records = (
        captures.drop("digest")
        .dropDuplicates(["record_id"])
        .join(revisits, "record_id", "left")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder=folder, date=date, layout=layout)
    return materialize_and_clean_shuffle(
        map_partitions(
            records.sortWithinPartitions("record_id"),
            write,
            "path string, n_bytes bigint",
        )
    )


def _write_partition(
    batches: Batches, folder: str, date: str, layout: ArchiveLayout
) -> Batches:
    """Write a partition, rolling over to a new file at the size threshold. A record's segments may span files."""
    pages = chain.from_iterable(
        batch.to_pylist() for batch in iter_slices(batches, "payload")
    )
    records = chain.from_iterable(
        _format_page_records(page, date, layout) for page in pages
    )
    for file_index, first_record in enumerate(records):
        filename = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        with new_file(f"{folder}/{filename}") as archive:
            bytes_written = archive.write(
                _format_warcinfo_record(folder, filename, date)
            )
            for record in chain([first_record], records):
                bytes_written += archive.write(record)
                if bytes_written >= layout.file_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "n_bytes": [bytes_written]}
        )


def _format_warcinfo_record(folder: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{folder}/{filename}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: ordermill\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = uuid.UUID(bytes=page["record_id"], version=3)
    url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"] or NO_URL)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"]:
        original_id = f"<{uuid.UUID(bytes=page['refers_to'], version=3).urn}>"
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield format_record(fields | revisit_fields, _HTTP_HEADER)
        return

    block = _HTTP_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[offset : offset + segment_bytes])
