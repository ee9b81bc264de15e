"""Tests for writing and reading WARC archives. The pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from ordermill.llm.queries import archived_pages
from ordermill.llm.tasks import new_file
from ordermill.llm.warc_format import format_record, extract_http_payload, parse_records
from ordermill.llm.warc_reader import read_archives, resolve_revisits
from ordermill.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.corpora import to_multiset, random_text, stored
from tests.support import sample_data_dir

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
)
INVENTORY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS record_id", "4 AS refers_to"
    )


def expected_inventory(rows, min_revisit_bytes=0):
    first_seen = {}
    for index, (page_id, _, html) in enumerate(
        sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    ):
        payload = (html or "").encode()
        first_index, first_page_id = first_seen.setdefault(
            payload if len(payload) >= min_revisit_bytes else index, (index, page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if first_index == index else ("revisit", first_page_id)
        )


def segment(
    origin: str, number: int, block: bytes, total: int | None = None, **extra_headers
) -> bytes:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total,
    }
    return format_record(
        (response_headers if number == 1 else continuation_headers)
        | segment_headers
        | extra_headers,
        block,
    )


def test_parses_chunk_extensions_trailers_and_folded_headers():
    assert extract_http_payload(CHUNKED_RESPONSE) == b"ab\r\n0123456789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nplain") == b"1\r\nplain"
    record = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    assert (
        list(parse_records(io.BytesIO(record * 2)))
        == [({"note": "one two", "content-length": "2"}, b"hi")] * 2
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"xyz\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError):
        extract_http_payload(CHUNKED_HEADERS + body)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip_across_chunks_segments_and_files(
    spark, tmp_path, min_revisit_bytes
):
    html_with_delimiters = "é🙂\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    long_html = random_text(1, 20_000)
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        html_with_delimiters,
        long_html,
        long_html,
        html_with_delimiters,
    ]
    rows = [(9 - i, f"http://site.invalid/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[6],
        (None, None, long_html),
        (9, "http://site.invalid/a b\r\nPage-ID: 1", "same id"),
    ]
    output_dir = str(tmp_path / "crawl 100%")
    manifest_df = write_archives(
        pages(spark, rows),
        output_dir,
        min_revisit_bytes,
        ArchiveLayout(7, 1_000, 30_000),
    )
    assert manifest_df.count() == len(list(tmp_path.rglob("*.warc.gz"))) > 4

    records_df = read_archives(spark, output_dir)
    assert to_multiset(
        resolve_revisits(records_df).select(*INVENTORY_COLUMNS)
    ) == to_multiset(expected_inventory(rows, min_revisit_bytes))
    responses = records_df.filter("record_type = 'response'").collect()
    assert {row.payload.decode() for row in responses} == {
        html or "" for _, _, html in rows
    }
    assert max(row.n_segments for row in responses) > 100


def test_reassembles_segments_across_files_and_reports_each_corruption_type(
    spark, tmp_path
):
    head = CHUNKED_RESPONSE[:20]
    middle = CHUNKED_RESPONSE[20:52]
    tail = CHUNKED_RESPONSE[52:]
    total = len(CHUNKED_RESPONSE)
    wrong_digest = {"WARC-Payload-Digest": "sha1:" + "A" * 32}
    first_file_records = [
        segment("whole", 3, tail, total),
        segment("whole", 1, head),
        segment("whole", 2, middle),
    ]
    first_file_records += [
        segment("gap", 1, head),
        segment("gap", 3, tail, total),
        segment("open", 1, head),
    ]
    second_file_records = [
        segment("whole", 2, middle),
        segment("orphan", 2, tail, total),
        segment("short", 1, head, total),
    ]
    second_file_records += [
        segment("cut", 1, head + middle, 52),
        segment("changed", 1, CHUNKED_RESPONSE, total, **wrong_digest),
    ]
    second_file_records += [
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "again",
                "WARC-Refers-To": "gone",
            },
            b"",
        )
    ]
    (tmp_path / "one.warc").write_bytes(gzip.decompress(b"".join(first_file_records)))
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(second_file_records) + first_file_records[0][:40]
    )

    records_df = read_archives(spark, str(tmp_path))
    assert to_multiset(
        records_df.filter("problem IS NULL").select("record_id", "payload")
    ) == to_multiset([("whole", b"ab\r\n0123456789"), ("again", None)])
    assert dict(
        records_df.filter("problem IS NOT NULL")
        .select("record_id", "problem")
        .collect()
    ) == {
        **dict.fromkeys(["gap", "open", "orphan"], "missing_segment"),
        "short": "length_mismatch",
        "cut": "bad_framing",
        "changed": "digest_mismatch",
        None: "broken_file",
    }
    assert (
        resolve_revisits(records_df).filter("problem = 'unresolved_revisit'").count()
        == 1
    )


def test_empty_input_and_failed_task_produce_no_readable_records(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
    with pytest.raises(InterruptedError), new_file(
        f"file:{tmp_path}/lost.warc.gz"
    ) as archive:
        archive.write(format_record({"WARC-Type": "response"}, b""))
        raise InterruptedError
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0


def test_query_reports_every_page(spark):
    expected = expected_inventory(stored("pages", "page_id", "url", "html"))
    assert to_multiset(
        archived_pages(spark, sample_data_dir()).select(*INVENTORY_COLUMNS)
    ) == to_multiset(expected)
