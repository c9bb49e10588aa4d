"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import io
import random
from hashlib import sha256

import pytest

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_random_text,
    with_conflicting_columns,
)
from tests.rows import table
from tickloom.llm import queries
from tickloom.llm.warc import (
    ArchiveOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tickloom.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    serialize_record,
    iter_records,
)

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: yes\r\n\r\n"
)
HTTP_RECORD_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def make_segmented_records(
    record_id: str, block: bytes, total_length: int
) -> list[bytes]:
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
        **HTTP_RECORD_HEADERS,
    }
    continuation_headers = [
        {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": n,
        }
        for n in (2, 3)
    ]
    continuation_headers[1]["WARC-Segment-Total-Length"] = total_length
    segments = zip(
        [first_headers, *continuation_headers], [block[:20], block[20:60], block[60:]]
    )
    return [
        serialize_record(headers | {"WARC-Target-URI": record_id}, content, 1)
        for headers, content in segments
    ]


def test_pages_round_trip_and_revisits_reference_original_response(scattered, tmp_path):
    long_text = make_random_text(random.Random(7), 50_000)
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    htmls = [*EDGE_CASE_TEXTS, long_text, warc_like_text, "é" * 50, "x" * 99] * 2
    rows = [(n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, long_text),
        (None, None, "y" * 500),
        (-1, "https://example.com/a b\r\nX: 1", None),
    ]
    rows += [
        (50, "twice", "z" * 900),
        (50, "twice", "z" * 900),
        (51, "later", "z" * 900),
    ]
    options = ArchiveOptions(segment_bytes=257, chunk_bytes=100)
    assert write_archives(pages(scattered, rows), tmp_path, options=options) == len(
        rows
    )

    expected_metadata, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id not in (None, page_id)
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected_metadata.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
        expected_payloads.append((page_id, None if is_revisit else payload))
    archived_df = read_archives(scattered, tmp_path)
    assert_rows(archived_df.select("page_id", "payload"), expected_payloads)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
    assert_rows(resolve_revisits(archived_df).select(*columns), expected_metadata)

    raw = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    all_headers = [headers for headers, _ in iter_records(io.BytesIO(raw))]
    headers_by_id = {headers["warc-record-id"]: headers for headers in all_headers}
    assert (
        len(headers_by_id) == len(all_headers) > 1000
        and max(int(headers["content-length"]) for headers in all_headers) == 257
    )
    revisits = [headers for headers in all_headers if "warc-refers-to" in headers]
    assert revisits and "https://example.com/a%20b%0D%0AX:%201" in {
        headers["warc-target-uri"] for headers in all_headers
    }
    assert all(
        headers_by_id[revisit["warc-refers-to"]]["warc-payload-digest"]
        == revisit["warc-payload-digest"]
        for revisit in revisits
    )


def test_deduplicates_identical_segments_and_reports_conflicting_segments(
    scattered, tmp_path
):
    duplicated = [
        segment
        for n in range(300)
        for segment in make_segmented_records(
            f"copied{n}", CHUNKED_RESPONSE, len(CHUNKED_RESPONSE)
        )
    ]
    conflicting = [
        make_segmented_records("rival", message, len(CHUNKED_RESPONSE))
        for message in (CHUNKED_RESPONSE, CHUNKED_RESPONSE.replace(b"arch", b"ARCH"))
    ]
    for n, segments in enumerate(conflicting):
        (tmp_path / f"{n}.warc.gz").write_bytes(
            b"".join(duplicated * 3 + duplicated[:1] * 1000 + segments)
        )
    expected = [(f"copied{n}", b"hello, archives", None) for n in range(300)]
    actual_df = read_archives(scattered, tmp_path).select("url", "payload", "problem")
    assert_rows(actual_df, [*expected, ("rival", None, "conflicting segments")])


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete, missing_middle, missing_last, missing_first = (
        make_segmented_records(record_id, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE))
        for record_id in ("good", "gap", "end", "head")
    )
    malformed = make_segmented_records(
        "length", CHUNKED_RESPONSE, len(CHUNKED_RESPONSE) + 1
    ) + make_segmented_records("chunk", CHUNKED_RESPONSE[:70], 70)
    bad_digest_headers = {
        "WARC-Payload-Digest": f"sha256:{'0' * 64}",
        **HTTP_RECORD_HEADERS,
    }
    bad_digest_record = serialize_record(
        {"WARC-Type": "response", "WARC-Target-URI": "digest", **bad_digest_headers},
        CHUNKED_RESPONSE,
        1,
    )
    orphan_revisit = serialize_record(
        {"WARC-Type": "revisit", "WARC-Target-URI": "orphan", **bad_digest_headers},
        CHUNKED_HEADERS,
        1,
    )
    resource_record = serialize_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "plain"}, b"as it is", 1
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [
                complete[2],
                missing_middle[0],
                *missing_last[:2],
                complete[0],
                *malformed,
                bad_digest_record,
            ]
        )
    )
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(
            b"".join(
                [
                    complete[1],
                    complete[1],
                    missing_middle[2],
                    *missing_first[1:],
                    orphan_revisit,
                ]
            )
        )
    )
    (tmp_path / "c.warc").write_bytes(
        gzip.decompress(resource_record + resource_record)[:-8]
    )
    (tmp_path / "d.warc.gz").write_bytes(resource_record[:-20])
    archived_df = read_archives(spark, tmp_path)
    expected_valid = [("good", b"hello, archives"), ("plain", b"as it is")]
    assert_rows(
        archived_df.filter("payload is not null").select("url", "payload"),
        expected_valid,
    )
    assert_rows(
        resolve_revisits(archived_df)
        .filter("problem is not null")
        .select("url", "problem"),
        [
            *((url, "missing segments") for url in ("gap", "end", "head")),
            ("length", "wrong total length"),
            ("chunk", "bad chunk framing"),
            ("digest", "wrong payload digest"),
            ("orphan", "revisit without response"),
            (None, "truncated record"),
            (None, "damaged compression"),
        ],
    )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nhello\r\n",
        b"4\r\nhello\r\n0\r\n\r\n",
        b"-1\r\n",
        b"f" * 30 + b"\r\n",
    ],
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HEADERS + body)
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n" + body) == body


def test_empty_table_produces_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), tmp_path) == 0
    assert resolve_revisits(read_archives(spark, tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    assert_matches_corpus_sql(
        queries.archived_pages(spark, medium_tables),
        queries.ARCHIVED_PAGES_SQL,
        medium_tables,
    )
