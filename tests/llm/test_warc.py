import base64
import hashlib
import io

import pyarrow as pa
import pytest
import zstandard

from hyeto.llm.seekable import SeekableReader
from hyeto.llm.warc import REVISITS_SQL, archived_pages, read_archive, write_archive
from tests.llm.helpers import (
    assert_matches_sql,
    generate_text,
    read_table_rows,
    create_df,
    collect_sorted_rows,
)

# Synthetic test data. One page embeds a WARC record boundary, and one URL embeds a WARC header.
PAGES = [
    (
        1,
        "https://a.invalid/é x\r\nWARC-Type: revisit",
        "<p>één</p>\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (2, None, None),
    (3, "", ""),
    (4, "https://a.invalid/long", generate_text(1, 50_000)),
    (-5, "https://a.invalid/twice", "twice"),
    (-5, "https://a.invalid/twice", "twice"),
    *((n, f"https://a.invalid/{n}", generate_text(n % 2, 30)) for n in range(10, 60)),
]


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archive_round_trips_and_deduplicates_payloads(spark, tmp_path, no_broadcasts):
    archive_dir = str(tmp_path / "an archive")
    pages_df = create_pages_df(spark, [*PAGES, (None, "https://a.invalid/", "no id")])
    index_df = write_archive(pages_df, archive_dir, frame_bytes=2000, bundle_frames=3)
    records = read_archive(spark, archive_dir).toArrow().to_pylist()

    html_by_id = {page_id: text or "" for page_id, _, text in PAGES}
    payloads = {record["page_id"]: record["payload"] for record in records}
    assert sorted(record["page_id"] for record in records) == sorted(
        page[0] for page in PAGES
    )
    for record in records:
        html = html_by_id[record["page_id"]]
        canonical_id = max(
            page_id for page_id in html_by_id if html_by_id[page_id] == html
        )
        expected = (
            ("response", None)
            if canonical_id == record["page_id"]
            else ("revisit", canonical_id)
        )
        assert (record["record_type"], record["refers_to"]) == expected
        assert payloads[canonical_id] == html.encode() and record[
            "payload_digest"
        ] == digest(html)
        assert record["payload_bytes"] == len(html.encode())

    record_ids_df = index_df.where("page_id = 1").select("record_id")
    url = "https://a.invalid/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert collect_sorted_rows(
        read_archive(spark, archive_dir, record_ids_df).select("url")
    ) == [(url,)]

    bundles = [
        path.read_bytes() for path in (tmp_path / "an archive/bundles").iterdir()
    ]
    assert max(len(SeekableReader(io.BytesIO(bundle))) for bundle in bundles) == 3
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(bundles), read_across_frames=True
    )
    assert stream.read().count(b"\r\nWARC-Record-ID: ") == len(PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archive(
        create_pages_df(spark, PAGES[1:3]), str(tmp_path), min_revisit_bytes=1
    )
    assert (
        collect_sorted_rows(read_archive(spark, str(tmp_path)).select("record_type"))
        == [("response",)] * 2
    )


def test_empty_archive(spark, tmp_path):
    write_archive(create_pages_df(spark, []), str(tmp_path))
    assert collect_sorted_rows(read_archive(spark, str(tmp_path))) == []


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(zstandard.compress(b"plain frame")))


def test_sample_matches_sql_and_reference_digests(spark, sample_dir):
    records_df = archived_pages(spark, sample_dir)
    assert_matches_sql(records_df.drop("payload_digest"), REVISITS_SQL, sample_dir)
    expected = [
        (page["page_id"], digest(page["html"]))
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert collect_sorted_rows(
        records_df.select("page_id", "payload_digest")
    ) == sorted(expected)
