"""Write web pages to WARC archives and read them back, reassembling segmented records.

All I/O uses Spark's built-in readers and writers, so any storage Spark supports will work.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from covercount.llm import warc_format
from covercount.llm.tasks import SLICE_BYTES, with_arrow_columns
from covercount.llm.warc_format import BLANK_LINE, Record
from covercount.operators.joins import broadcast_if_small, skew_safe_join
from covercount.session import ship_package
from covercount.storage.files import Folder
from covercount.storage.scratch import dropping_shuffle_files, open_workspace

_HEADER_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, page_id long,"
    " refers_to_id string, content_type string, declared_digest string"
)
_PAYLOAD_SCHEMA = "payload binary, problem string"
_SEGMENT_SCHEMA = "origin_id string, number long, total_length long, block binary"
_GZIP_OPTIONS = {"level": 1, "wbits": 31}
# A gzip member ends with the high byte of its uncompressed size, which is zero below this limit.
_MAX_RECORD_BYTES = 1 << 24


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
) -> None:
    """Add ``*.warc.gz`` files to ``output_dir``, one record per (``page_id``, ``url``, ``html``) row.

    The html is stored as the UTF-8 payload of a chunked HTTP response. Responses longer than
    ``segment_bytes`` are split into continuation records. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id is stored and the rest become revisit records.
    Each record is a separate gzip member. Files are staged and renamed only after all are written.

    Null html becomes an empty payload, and long html is not truncated. A null URL becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. A page with a null id
    is always written as a response. Duplicate rows are written again with the same record id. Empty
    input writes no records.
    """
    if not (0 < segment_bytes <= _MAX_RECORD_BYTES // 2 and chunk_bytes > 0):
        raise ValueError(
            "segment_bytes must be 1 to 8 MiB, and chunk_bytes must be positive"
        )
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("version", xxhash64("url", "payload"))

    target = Folder(spark, output_dir)
    with open_workspace(spark) as workspace, dropping_shuffle_files(
        spark
    ), target.staging_area() as staging:
        digests = captures.where(length("payload") >= min_revisit_bytes).select(
            "page_id", "version", unhex(sha2("payload", 256)).alias("digest")
        )
        revisits = broadcast_if_small(
            workspace.store(_find_revisits(workspace.store(digests)))
        )
        gzip_members = with_arrow_columns(
            captures.join(revisits, ["page_id", "version"], "left"),
            _WarcWriter(date, segment_bytes, chunk_bytes).members,
            "members binary",
            *("payload", make_valid_utf8("url"), *revisits.columns),
        )
        # The text writer appends a NUL separator to each row, restoring the gzip member's last byte.
        gzip_members.select(col("members").cast("string")).write.text(
            f"{output_dir}/{staging}", compression="none", lineSep="\0"
        )
        for name in target.names(f"{staging}/part-*"):
            target.move_into_place(
                f"{staging}/{name}", f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files in ``input_dir``, one row per reassembled record.

    Each row has the main headers, the ``payload`` without HTTP headers or chunked framing, its size
    in ``payload_bytes`` and its SHA-256 ``payload_digest``. The payload columns are null for revisits
    and when ``problem`` is ``damaged_record``, ``missing_segment``, ``conflicting_segments``,
    ``wrong_total_length``, ``broken_framing`` or ``wrong_digest``. Segments may be spread across
    files in any order and are deduplicated. A directory with no archives returns an empty result.

    The files are scanned twice so that only segments are shuffled. Compressed files are streamed;
    uncompressed files are loaded fully into memory.
    """
    ship_package(spark)
    content = concat(col("value").cast("binary"), lit(BLANK_LINE)).alias("content")
    compressed = spark.read.text(
        input_dir, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.warc")
    chunks = uncompressed.select("path", "content").union(
        compressed.select("_metadata.file_path", content)
    )

    def scan_records(
        to_row: Callable[[Record], tuple | None], columns: str
    ) -> DataFrame:
        schema = DataType.fromDDL(f"head struct<{_HEADER_SCHEMA}>, {columns}")
        return chunks.mapInArrow(
            partial(_scan, to_row, to_arrow_schema(schema)), schema
        )

    records = scan_records(_to_unsegmented_row, _PAYLOAD_SCHEMA).unionByName(
        _reassemble_segments(scan_records(_to_segment_row, _SEGMENT_SCHEMA))
    )
    return records.select(
        "head.*",
        "payload",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "problem",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and ``refers_to`` page id from the referenced response.

    Revisits with no matching response get the problem ``missing_response``. ``records`` is scanned
    several times, so materialize it first and drop ``payload`` unless it is needed.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit & col("problem").isNull()).select(
        col("record_id").alias("refers_to_id"),
        struct("page_id", *payload_columns).alias("response"),
    )
    responses = responses.where("refers_to_id IS NOT NULL").dropDuplicates(
        ["refers_to_id"]
    )
    response = col("response")
    revisits = skew_safe_join(
        records.where(is_revisit), responses, ["refers_to_id"]
    ).withColumns(
        {
            **{name: response[name] for name in payload_columns},
            "refers_to": response["page_id"],
            "problem": coalesce("problem", when(response.isNull(), "missing_response")),
        }
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits.drop("response"))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Map each capture that duplicates a smaller page id's payload to that payload's first capture."""
    digests_with_id = digests.where("page_id IS NOT NULL")
    first_captures = digests_with_id.groupBy("digest").agg(
        F.min(struct("page_id", "version")).alias("first")
    )
    return (
        skew_safe_join(digests_with_id, first_captures, ["digest"], "inner")
        .where("page_id > first.page_id")
        .selectExpr(
            "page_id",
            "version",
            "first.page_id first_id",
            "first.version first_version",
        )
        .distinct()
    )


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, *columns: pa.Array) -> dict:
        """Serialize each page's records as concatenated gzip members, omitting the final zero byte."""
        pages = zip(*(column.to_pylist() for column in columns))
        return {
            "members": [
                b"".join(map(_gzip, self._records(*page)))[:-1] for page in pages
            ]
        }

    def _records(
        self,
        payload: bytes,
        url: str,
        page_id: int | None,
        version: int,
        first_id: int | None,
        first_version: int | None,
    ) -> Iterator[bytes]:
        common_headers = {
            "WARC-Date": self.date,
            "WARC-Target-URI": re.sub(
                r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
            ),
        }
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, version),
            **common_headers,
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if first_id is not None:
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": _record_id(first_id, first_version),
            }
            yield warc_format.format_record(
                headers | revisit_headers, warc_format.HTTP_RESPONSE_HEADER
            )
            return

        block = warc_format.format_chunked_response(payload, self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        first, *rest = (
            block[offset : offset + self.segment_bytes] for offset in offsets
        )
        yield warc_format.format_record(
            {**headers, "WARC-Segment-Number": 1 if rest else None}, first
        )
        for segment_number, segment in enumerate(rest, 2):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, version, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
            yield warc_format.format_record(continuation_headers, segment)


def _record_id(page_id: int | None, version: int, segment_number: int = 1) -> str:
    """Derive a deterministic record id from the content, so task retries write the same ids."""
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}/{version}/{segment_number}').urn}>"


def _gzip(record: bytes) -> bytes:
    if len(record) >= _MAX_RECORD_BYTES:
        raise ValueError("a record's headers exceed 8 MiB")
    return zlib.compress(record, **_GZIP_OPTIONS)


def _scan(
    to_row: Callable[[Record], tuple | None],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse a partition's files. Neither format is splittable, so a file's chunks arrive in order."""
    chunks = (pair for batch in batches for pair in zip(*map(_values, batch.columns)))
    rows, buffered_bytes = [], 0
    for _, file_chunks in groupby(chunks, itemgetter(0)):
        for record in warc_format.parse_records(map(itemgetter(1), file_chunks)):
            if row := to_row(record):
                rows.append(row)
                buffered_bytes += len(record.block or b"") + 1024
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _values(column: pa.Array) -> Iterable:
    return column.to_numpy(zero_copy_only=False)


def _parse_headers(record: Record) -> dict:
    get_header = record.headers.get
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": record.number("page-id"),
        "refers_to_id": get_header("warc-refers-to"),
        "content_type": get_header("content-type"),
        "declared_digest": get_header("warc-payload-digest"),
    }


def _origin_id(record: Record) -> str | None:
    """Return the id shared by all segments of a record, or None if the record is not segmented."""
    if "warc-segment-number" not in record.headers:
        return None
    return record.headers.get("warc-segment-origin-id") or record.headers.get(
        "warc-record-id"
    )


def _to_unsegmented_row(record: Record) -> tuple | None:
    if _origin_id(record):
        return None
    headers = _parse_headers(record)
    return headers, *_extract_payload(record.block, headers)


def _to_segment_row(record: Record) -> tuple | None:
    if not (origin_id := _origin_id(record)):
        return None
    segment_fields = map(
        record.number, ("warc-segment-number", "warc-segment-total-length")
    )
    return _parse_headers(record), origin_id, *segment_fields, record.block


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, sort by segment number, validate, and extract the payload."""
    is_valid = col("block").isNotNull() & (col("number") > 0)
    valid_segment = when(
        is_valid, struct("number", col("block").cast("string").alias("block"))
    )
    grouped = segments.groupBy("origin_id").agg(
        min_by("head", coalesce("number", lit(2))).alias("head"),
        sort_array(collect_set(valid_segment)).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.max("number").alias("last_number"),
    )
    num_segments = size(array_distinct("parts.number"))
    problem = (
        when(size("parts") > num_segments, "conflicting_segments")
        .when(
            col("total_length").isNull() | (num_segments != col("last_number")),
            "missing_segment",
        )
        .when(length("block") != col("total_length"), "wrong_total_length")
    )
    reassembled = grouped.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    ).select(
        "block",
        col("head").withField("record_id", col("origin_id")).alias("head"),
        problem.alias("problem"),
    )
    return with_arrow_columns(
        reassembled, _extract_payloads, _PAYLOAD_SCHEMA, "block", "head", "problem"
    ).drop("block")


def _extract_payloads(*columns: pa.Array) -> dict:
    results = [
        (None, problem) if problem else _extract_payload(block, headers)
        for block, headers, problem in zip(*(column.to_pylist() for column in columns))
    ]
    return dict(zip(("payload", "problem"), zip(*results)))


def _extract_payload(
    block: bytes | None, headers: dict
) -> tuple[bytes | None, str | None]:
    """Return ``(payload, problem)`` for a complete record. At most one of the two is set."""
    if block is None:
        return None, "damaged_record"
    if headers["record_type"] == "revisit":
        return None, None
    is_http = (headers["content_type"] or "").lower().startswith("application/http")
    payload = warc_format.extract_http_payload(block) if is_http else block
    if payload is None:
        return None, "broken_framing"
    if warc_format.is_digest_mismatch(headers["declared_digest"], payload):
        return None, "wrong_digest"
    return payload, None
