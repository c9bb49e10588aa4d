"""Write and read WARC archives, with support for revisit records, segmented records and chunked HTTP responses.

Archives are streamed record by record, one file per task. A record's segments can span files, so the reader shuffles
only the segments by origin id, sorts them by segment number, and validates the numbering and total length. Chunked
encoding is decoded after reassembly, because chunk boundaries are independent of segment boundaries.
"""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import split_batches_by_bytes
from tickloom.llm.steps import (
    broadcast_or_salted_join,
    scratch_tables,
    stored,
    text_or_empty,
)
from tickloom.llm.task_files import list_files, new_folder, open_input_stream, published
from tickloom.llm.warc_format import (
    WarcFormatError,
    build_chunked_response,
    extract_http_payload,
    number,
    serialize_record,
    iter_records,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20

_HEADER_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "stated_digest": pa.string(),
    "file": pa.string(),
}
_PAYLOAD_FIELDS = {
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "problem": pa.string(),
}
_RECORD_FIELDS = _HEADER_FIELDS | _PAYLOAD_FIELDS
_SEGMENT_FIELDS = {
    "origin_id": pa.string(),
    "number": pa.int64(),
    "total_length": pa.int64(),
    "block": pa.binary(),
}


class ArchiveOptions(NamedTuple):
    """WARC writer options. Record blocks are split by ``segment_bytes`` and HTTP payloads by ``chunk_bytes``."""

    min_revisit_bytes: int = 100
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    content_type: str = "text/html; charset=utf-8"
    gzip_level: int = 3


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    options: ArchiveOptions = ArchiveOptions(),
) -> int:
    """Write one record per row to ``.warc.gz`` files in an empty directory and return the row count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is written as a response
    and the others as revisit records that refer to it. The integer id is stored in the ``Page-ID`` header field.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Spaces and control characters in URLs
    are percent-encoded. A row with a null id has no ``Page-ID`` and is never the target of a revisit. Duplicate rows
    each get a record of the same type. Other columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    payload = text_or_empty(pages, html_col).cast("binary")
    hashed_pages = pages.select(
        pages[id_col].cast("long").alias("id"),
        coalesce(pages[url_col], lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    with new_folder(spark, path) as folder, scratch_tables(spark) as store:
        originals = store(
            _find_original_records(
                hashed_pages.where(length("payload") >= options.min_revisit_bytes)
            )
        )
        is_revisit = col("original").isNotNull() & ~col("original.id").eqNullSafe(
            col("id")
        )
        flagged_pages = broadcast_or_salted_join(
            hashed_pages, originals, ["digest"], "n_rows", "left"
        ).select(
            "id",
            "url",
            "digest",
            is_revisit.alias("is_revisit"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
            col("original.url").alias("original_url"),
            (col("original.n_rows") == 1).alias("has_one_original"),
        )
        write_partition = partial(
            _write_archive,
            folder,
            uuid.uuid4(),
            f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            options,
        )
        return (
            flagged_pages.mapInArrow(write_partition, "n_pages long")
            .agg(F.sum("n_pages"))
            .first()[0]
            or 0
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, returning one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``content_type``, ``stated_digest``,
    ``file``, ``payload``, ``payload_bytes``, ``payload_digest`` (hex SHA-256) and ``problem``. The payload is null for
    revisits (see `resolve_revisits`) and for corrupt records, where ``problem`` gives the reason. The unreadable
    remainder of a file is reported as one corrupt record. Identical segments are deduplicated, but conflicting segments
    with the same number mark their record as corrupt.
    """
    files = list_files(spark, path, "*.{warc,warc.gz}")
    parsed = stored(
        files.mapInArrow(
            _parse_archives,
            from_arrow_schema(pa.schema(_RECORD_FIELDS | _SEGMENT_FIELDS)),
        )
    )
    is_segment = col("origin_id").isNotNull()
    reassembled = _reassemble_segments(parsed.where(is_segment)).mapInArrow(
        _extract_payloads, from_arrow_schema(pa.schema(_RECORD_FIELDS))
    )
    return (
        parsed.where(~is_segment)
        .select(*_RECORD_FIELDS)
        .unionByName(stored(reassembled))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads from `read_archives` output and fill in each revisit's size and digest from its original response.

    ``refers_to`` is the smallest ``page_id`` among the valid responses with the same ``stated_digest``. A revisit with
    no matching response is flagged in ``problem``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    is_source = (
        (col("record_type") == "response")
        & col("problem").isNull()
        & col("stated_digest").isNotNull()
    )
    metadata = records.drop("payload")
    source = F.min(
        when(is_source, struct("page_id", "payload_bytes", "payload_digest"))
    )
    by_digest = metadata.groupBy("stated_digest").agg(
        source.alias("source"), count_if(is_revisit).alias("n_rows")
    )
    revisit_sources = stored(by_digest.where("n_rows > 0"))
    revisits = broadcast_or_salted_join(
        metadata.where(is_revisit), revisit_sources, ["stated_digest"], "n_rows"
    )
    resolved = revisits.withColumns(
        {
            "payload_bytes": col("source.payload_bytes"),
            "payload_digest": col("source.payload_digest"),
            "problem": coalesce(
                "problem", when(col("source").isNull(), "revisit without response")
            ),
            "refers_to": col("source.page_id"),
        }
    )
    return metadata.where(~is_revisit).unionByName(
        resolved.drop("source", "n_rows"), allowMissingColumns=True
    )


def _find_original_records(pages: DataFrame) -> DataFrame:
    """Return each duplicated digest's ``n_rows`` and ``original``: the smallest id, with that id's URL and row count."""
    by_id = pages.groupBy("digest", "id").agg(
        F.min("url").alias("url"), count("*").alias("n_rows")
    )
    original = F.min(when(col("id").isNotNull(), struct("id", "url", "n_rows")))
    return (
        by_id.groupBy("digest")
        .agg(original.alias("original"), F.sum("n_rows").alias("n_rows"))
        .where("n_rows > 1")
    )


def _write_archive(
    folder: str,
    run: uuid.UUID,
    date: str,
    options: ArchiveOptions,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    with published(f"{folder}/pages-{partition_id:06d}.warc.gz") as archive:
        for n_pages, page in enumerate(itertools.chain([first_page], pages), 1):
            for fields, block in _build_page_records(
                page, run, f"{partition_id}/{n_pages}", date, options
            ):
                archive.write(serialize_record(fields, block, options.gzip_level))
    yield pa.record_batch({"n_pages": [n_pages]})


def _build_page_records(
    page: dict, run: uuid.UUID, row_key: str, date: str, options: ArchiveOptions
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and block of a page's record, or of each segment if the record is split."""

    def make_record_id(name: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(run, name)}>"

    # Derive the response's record id from its digest so that revisits in other tasks can refer to it. Record ids must
    # be unique, so this only applies when the digest has exactly one original.
    original_id = make_record_id(page["digest"]) if page["has_one_original"] else None
    record_id = (
        original_id
        if original_id and not page["is_revisit"]
        else make_record_id(row_key)
    )
    capture_fields = {"WARC-Date": date, "WARC-Target-URI": _escape_url(page["url"])}
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": record_id,
        **capture_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        fields["WARC-Profile"], fields["WARC-Refers-To"] = _REVISIT_PROFILE, original_id
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
            _escape_url(page["original_url"]),
            date,
        )
    block = build_chunked_response(
        None if page["is_revisit"] else page["payload"],
        options.content_type,
        options.chunk_bytes,
    )
    offsets = range(0, len(block), options.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(f"{row_key}/{segment_number}"),
                **capture_fields,
            }
            fields["WARC-Segment-Origin-ID"] = record_id
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield fields, block[offset : offset + options.segment_bytes]


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for uri in batch["path"].to_pylist()
        for row in _parse_archive(uri)
    )
    return _to_record_batches(rows, pa.schema(_RECORD_FIELDS | _SEGMENT_FIELDS))


def _parse_archive(uri: str) -> Iterator[dict]:
    """Yield unsegmented records with their extracted payloads, and segments with their raw blocks."""
    with io.BufferedReader(open_input_stream(uri), 1 << 20) as stream:
        try:
            for fields, block in iter_records(stream):
                row = _parse_record_header(fields) | {"file": uri, "block": block}
                yield row if row["origin_id"] else _extract_payload(row)
        except WarcFormatError as error:
            yield {"file": uri, "problem": str(error)}
        except OSError as error:
            # Arrow raises OSError for both corrupt gzip data and I/O failures. Only I/O failures are worth a task retry.
            if not re.search("zlib|compressed stream", str(error)):
                raise
            yield {"file": uri, "problem": "damaged compression"}


def _parse_record_header(fields: dict[str, str]) -> dict:
    record_id = fields.get("warc-record-id")
    segment_number = number(fields.get("warc-segment-number"))
    return {
        "record_id": record_id,
        "record_type": fields.get("warc-type"),
        "page_id": number(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": fields.get("content-type"),
        "stated_digest": fields.get("warc-payload-digest"),
        "origin_id": fields.get("warc-segment-origin-id")
        or (record_id if segment_number else None)
        or None,
        "number": segment_number,
        "total_length": number(fields.get("warc-segment-total-length")),
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per origin id with the first segment's header, the ordered ``blocks`` and any ``problem``.

    Each group holds a single record. Segments are deduplicated map-side, before the only shuffle.
    """
    parts = col("parts")
    grouped = segments.groupBy("origin_id").agg(
        min_by(struct(*_HEADER_FIELDS), "number").alias("head"),
        F.max("total_length").alias("total_length"),
        sort_array(collect_set(struct("number", "block"))).alias("parts"),
    )
    is_complete = (parts["number"] == sequence(lit(1).cast("long"), size(parts))) & col(
        "total_length"
    ).isNotNull()
    actual_length = aggregate(
        parts["block"], lit(0).cast("long"), lambda acc, block: acc + length(block)
    )
    problem = (
        when(
            size(array_distinct(parts["number"])) < size(parts), "conflicting segments"
        )
        .when(~is_complete, "missing segments")
        .when(actual_length != col("total_length"), "wrong total length")
    )
    return grouped.select(
        "head.*", parts["block"].alias("blocks"), problem.alias("problem")
    )


def _extract_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return _to_record_batches(
        (
            _extract_payload(row | {"block": b"".join(row.pop("blocks"))})
            for row in rows
        ),
        pa.schema(_RECORD_FIELDS),
    )


def _extract_payload(row: dict) -> dict:
    """Replace a complete record's block with its payload, or set ``problem`` if parsing or the digest check fails."""
    block = row.pop("block")
    if row.get("problem") or row["record_type"] == "revisit":
        return row
    try:
        payload = (
            extract_http_payload(block)
            if (row["content_type"] or "").startswith("application/http")
            else block
        )
    except WarcFormatError as error:
        return row | {"problem": str(error)}
    digest = hashlib.sha256(payload).hexdigest()
    digest_match = re.fullmatch(
        "sha-?256:([0-9a-f]{64})", (row["stated_digest"] or "").lower()
    )
    if digest_match and digest_match[1] != digest:
        return row | {"problem": "wrong payload digest"}
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 1024 + len(row.get("payload") or row.get("block") or b"")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
