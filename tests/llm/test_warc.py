"""Tests for WARC round trips and reading segmented or corrupt archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from covercount.llm import queries, warc, warc_format
from covercount.storage.scratch import materialize
from tests.llm.support import (
    assert_matches_corpus_sql,
    generate_random_text,
    table,
    with_colliding_columns,
)
from tests.support import with_failing_column, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_RECORD_HEADERS = {"WARC-Type": "response", "Content-Type": "application/http"}


def make_segmented_records(record_id, payload, segment_size=40, total=None):
    block = warc_format.format_chunked_response(payload, 7)
    segments = [
        block[start : start + segment_size]
        for start in range(0, len(block), segment_size)
    ]
    records = [
        (
            {
                **HTTP_RECORD_HEADERS,
                "WARC-Record-ID": record_id,
                "WARC-Segment-Number": 1,
            },
            segments[0],
        )
    ]
    for segment_number, segment in enumerate(segments[1:], 2):
        headers = {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
        }
        records.append(({"WARC-Type": "continuation", **headers}, segment))
    records[-1][0]["WARC-Segment-Total-Length"] = total or len(block)
    return [warc_format.format_record(*record) for record in records]


@given(st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n")), st.integers(1, 30))
def test_records_round_trip_with_any_chunk_size(payloads, size):
    blocks = [
        warc_format.format_chunked_response(payload, size) for payload in payloads
    ]
    content = b"".join(
        warc_format.format_record(HTTP_RECORD_HEADERS, block) for block in blocks
    )
    records = warc_format.parse_records(
        content[i : i + size] for i in range(0, len(content), size)
    )
    assert [
        warc_format.extract_http_payload(record.block) for record in records
    ] == payloads


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n0123456789\r\n1\nx\n000\r\nTrailer: 1\r\n\r\n",
            b"0123456789x",
        ),
        (b"5\r\nabc\r\n0\r\n\r\n", None),
        (b"3\r\nabc\r\n", None),
        (b"f" * 40 + b"\r\nabc", None),
        (b"plain", None),
    ],
)
def test_chunked_framing(body, payload):
    header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert warc_format.extract_http_payload(header + body) == payload
    assert warc_format.extract_http_payload(b"HTTP/1.0 200 OK\n\n" + body) == body


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_random_text(random.Random(1), 300_000)
    embedded_warc = "\r\n\r\nWARC/1.1\r\n\x00예🎂" * 30
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        embedded_warc,
        long_text,
        long_text,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[5],
        (None, None, "é" * 50),
        (-9, "http://a.test/a b\r\nPage-ID: 1", "short"),
    ]
    pages_df = with_colliding_columns(
        table(spark, PAGES_SCHEMA, rows), "payload", "first_id"
    )
    warc.write_archives(pages_df, str(tmp_path), segment_bytes=500, chunk_bytes=64)

    result_df = warc.resolve_revisits(
        materialize(warc.read_archives(spark, str(tmp_path)))
    )
    expected = [(page_id, (html or "").encode(), None) for page_id, _, html in rows]
    assert Counter(
        collect_sorted_tuples(result_df, "page_id", "payload", "problem")
    ) == Counter(expected)
    revisits_df = result_df.where("record_type != 'response' OR refers_to IS NOT NULL")
    assert collect_sorted_tuples(revisits_df, "page_id", "refers_to") == [
        (5, 4),
        (5, 4),
        (8, 7),
    ]
    assert collect_sorted_tuples(result_df, "page_id", "target_uri")[:2] == [
        (None, "about:blank"),
        (-9, "http://a.test/a%20b%0D%0APage-ID:%201"),
    ]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = table(spark, PAGES_SCHEMA, [(1, "u", "x" * 250)])
    warc.write_archives(pages_df, str(tmp_path), segment_bytes=200)
    content = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        (record,) = warc_format.parse_records([decompressor.decompress(content)])
        members.append((record.headers["warc-type"], decompressor.eof))
        content = decompressor.unused_data
    assert members == [("response", True), ("continuation", True)]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    payload = bytes(range(256))
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record(record_id, block, **headers):
        return warc_format.format_record(
            {"WARC-Record-ID": record_id, **headers}, block
        )

    gap_segments = make_segmented_records("gap", payload)
    changed_segments = make_segmented_records("changed", payload)
    records = [
        *make_segmented_records("sound", payload) * 2,
        *make_segmented_records("headless", payload)[1:],
        *make_segmented_records("tailless", payload)[:-1],
        *gap_segments[:3],
        *gap_segments[4:],
        *changed_segments,
        make_segmented_records("changed", payload[::-1])[5],
        *make_segmented_records("miscounted", payload, total=3),
        make_record(
            "resource", payload, **{"WARC-Payload-Digest": f"\r\n sha1:{sha1}"}
        ),
        make_record("forged", b"other", **{"WARC-Payload-Digest": f"sha1:{sha1}"}),
        make_record(
            "unframed", warc_format.HTTP_RESPONSE_HEADER + b"zz", **HTTP_RECORD_HEADERS
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[0::3]) + make_record("cut", payload)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::3])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(b"noise\r\n".join(records[2::3]))
    )
    assert collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        ("changed", None, "conflicting_segments"),
        ("cut", None, "damaged_record"),
        ("forged", None, "wrong_digest"),
        ("gap", None, "missing_segment"),
        ("headless", None, "missing_segment"),
        ("miscounted", None, "wrong_total_length"),
        ("resource", payload, None),
        ("sound", payload, None),
        ("tailless", None, "missing_segment"),
        ("unframed", None, "broken_framing"),
    ]


def test_orphaned_revisit_reports_missing_response(spark, tmp_path):
    revisit = warc_format.format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "gone"}, b""
    )
    (tmp_path / "a.warc").write_bytes(revisit)
    result_df = warc.resolve_revisits(
        materialize(warc.read_archives(spark, str(tmp_path)))
    )
    assert collect_sorted_tuples(result_df, "payload_bytes", "problem") == [
        (None, "missing_response")
    ]


def test_empty_input_and_failed_write_add_no_records(spark, tmp_path):
    warc.write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    with pytest.raises(Exception, match="simulated outage"):
        warc.write_archives(
            with_failing_column(table(spark, PAGES_SCHEMA, [(1, "u", "x")]), "url"),
            str(tmp_path),
        )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_archived_pages_match_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_corpus_sql(result_df, "archived_pages", sample_dir)
