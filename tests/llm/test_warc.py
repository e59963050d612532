# The pages and corrupt archives here are synthetic test data.
import gzip
import zlib
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from cabstand.llm.queries import archived_pages
from cabstand.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import frame, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
NESTED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\r"
PAGES = [
    (3, "http://a.example/3", LARGE),
    (9, "http://a.example/9", LARGE),
    (None, None, LARGE),
    (3, "http://a.example/3", LARGE),
    (4, "http://a.example/4\r\nPage-ID: 1", SMALL),
    (5, "http://a.example/5", SMALL),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", NESTED_WARC_RECORD),
    (8, "http://a.example/8", "long\t" * 3_500_000),
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_page_ids = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 1000 and page_id != max_page_ids[payload]
        record = (
            ("revisit", max_page_ids[payload]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *record


def test_full_table_round_trips(spark, data_dir):
    assert_rows(
        archived_pages(spark, data_dir),
        expected_records(
            read_parquet_rows(data_dir, "pages", "page_id", "url", "html")
        ),
    )


def test_duplicates_become_revisits_of_max_page_id(spark, tmp_path):
    pages = [*PAGES[:-1], PAGES[1]]
    frame(spark, SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(archived_pages(spark, str(tmp_path)), expected_records(pages))


def test_deduplicated_payloads_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(
            frame(spark, SCHEMA, PAGES), "page", "digest", "payload"
        ),
        str(archive_dir),
    )
    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    by_page = {row.page_id: row for row in records}
    assert len(records) == len(PAGES) and all(
        by_page[n].payload == (html or "").encode() for n, _, html in PAGES
    )
    assert by_page[3].refers_to_record == by_page[9].record_id != by_page[3].record_id
    assert (by_page[None].url, by_page[4].url) == (
        "about:blank",
        "http://a.example/4%0D%0APage-ID:%201",
    )

    archives = [path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))]
    assert (
        sum(gzip.decompress(archive).count(LARGE.encode()) for archive in archives) == 1
    )
    first_member = zlib.decompressobj(wbits=31).decompress(archives[0])
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Record-ID") == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(frame(spark, SCHEMA, []), str(tmp_path / "archives"))
    assert_rows(resolve_revisits(read_archives(spark, str(tmp_path / "archives"))), [])


def test_revisit_without_matching_response_has_null_payload(spark):
    schema = "page_id long, record_type string, payload_digest string, payload binary"
    orphan_df = frame(spark, schema, [(1, "revisit", "sha1:0", None)])
    assert_rows(resolve_revisits(orphan_df), [(1, "revisit", "sha1:0", None, None)])


def test_reading_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()
