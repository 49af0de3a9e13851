"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to a bundle, a frame and an offset within that frame. Fetching a record decompresses one
frame. Only indexed bundles belong to the archive, and Spark commits the index, so orphan files
from failed or retried tasks are never read.
"""

import base64
import hashlib
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hyeto import folders
from hyeto.files import new_file, open_file
from hyeto.llm.corpus import load
from hyeto.llm.scratch import ScratchSpace, materialise
from hyeto.llm.seekable import SeekableReader, SeekableWriter

REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
"""

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# The standard WARC profile for a revisit whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_TASK_BYTES = 64 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_frames: int = 4096,
    level: int = 3,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new archive, one record each, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id is written as
    a response and the others as revisits of it. A null html becomes an empty payload, a null url
    becomes ``about:blank``, and a url's spaces, control and non-ASCII characters are
    percent-encoded. Rows with a null page_id have no record id and are dropped; duplicate rows are
    each written. Records are never split, so a large record produces an oversized frame. Empty
    input produces an empty archive.
    """
    spark = pages.sparkSession
    valid_pages = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    )
    write_partition = partial(
        _write_bundles,
        folder=f"{folders.qualify_path(spark, folder)}/bundles",
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_frames=bundle_frames,
        level=level,
    )
    with ScratchSpace(spark, "revisits") as scratch:
        with_revisits = scratch.lookup(
            valid_pages,
            _find_revisits(valid_pages, min_revisit_bytes, scratch),
            "page_id",
        )
        return materialise(
            with_revisits.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
            f"{folder}/index",
        )


def read_archive(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those matching ``keys`` (a single ``record_id`` or ``page_id`` column).

    A response includes its payload, which is verified against its digest. A revisit has the
    payload's size and digest, and ``refers_to`` identifies the page that stores it.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    if keys is not None:
        index = index.join(keys, keys.columns, "left_semi")
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _READ_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    read_partition = partial(
        _read_records, folder=f"{folders.qualify_path(spark, folder)}/bundles"
    )
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartitionByRange(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the records back and return their metadata."""
    folder = ScratchSpace(spark, "archive").root
    write_archive(load(spark, data_dir, "pages"), folder)
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return read_archive(spark, folder).select(*metadata_columns)


def _find_revisits(
    pages: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find pages whose payload is stored by another page, shuffling digests instead of payloads."""
    digests = scratch.keep(
        pages.where(F.length("payload") >= min_bytes).select(
            "page_id", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    responses = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = scratch.lookup(digests, responses, "digest", "inner", spread="page_id")
    revisits = duplicates.where(col("page_id") != col("refers_to"))
    return revisits.groupBy("page_id").agg(
        map_from_entries(collect_set(struct(F.hex("digest"), "refers_to"))).alias(
            "responses"
        )
    )


def _format_record_id(page_id: int) -> str:
    return f"<urn:hyeto:page:{page_id}>"


def _parse_page_id(record_id: str | None) -> int | None:
    return None if record_id is None else int(record_id.rstrip(">").rpartition(":")[2])


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _serialise_record(page: dict, date: str) -> bytes:
    payload, refers_to = page["payload"], None
    if page["responses"]:
        refers_to = dict(page["responses"]).get(
            hashlib.sha256(payload).hexdigest().upper()
        )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": _format_record_id(refers_to),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _iter_frames(
    pages: Iterable[dict], date: str, target_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    frame, buffered_bytes = [], 0
    for page in pages:
        frame.append((page["page_id"], _serialise_record(page, date)))
        buffered_bytes += len(frame[-1][1])
        if buffered_bytes >= target_bytes:
            yield frame
            frame, buffered_bytes = [], 0
    if frame:
        yield frame


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_frames: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    frames = _iter_frames(_iter_rows(batches), date, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with new_file(f"{folder}/{bundle}") as stream:
            writer = SeekableWriter(stream, level)
            for records in chain([first_frame], islice(frames, bundle_frames - 1)):
                frame_index = writer.add_frame(
                    b"".join(record for _, record in records)
                )
                entries, offset = [], 0
                for page_id, record in records:
                    entry = (
                        _format_record_id(page_id),
                        page_id,
                        bundle,
                        frame_index,
                        offset,
                        len(record),
                    )
                    entries.append(entry)
                    offset += len(record)
                yield pa.record_batch(
                    [list(column) for column in zip(*entries)], _INDEX_SCHEMA
                )
            writer.finish()


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with open_file(f"{folder}/{bundle}") as stream:
            reader = SeekableReader(stream)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame_index)
                spans = ((entry["offset"], entry["length"]) for entry in entries)
                records = [
                    _parse_record(content[start : start + length])
                    for start, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
