"""Tests for WARC archives: round trips, revisit records and format compatibility. All pages are synthetic."""

import hashlib
import io
import shutil
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tallyhouse.llm import warc
from tallyhouse.llm.seekable_zstd import SeekableReader, SeekableWriter
from tallyhouse.llm.warc_records import parse
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

URL = "https://example.com/a?b=c%20d"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages_df(spark, rows):
    return frame(spark, "page_id long, url string, html string", rows)


def expected_report_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    generator = TextGenerator()
    archive_dir = tmp_path_factory.mktemp("web archive 100%")
    htmls = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADER,
        generator.text(300_000),
        *(generator.text(50) for _ in range(200)),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(n, URL, html) for n, html in enumerate(htmls)]),
        "record_id",
        "date",
    )
    warc.write_archive(
        pages_df,
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        frame_bytes=3000,
        bundle_bytes=5000,
    )
    return archive_dir, htmls


def test_round_trip_preserves_all_pages(spark, archive):
    archive_dir, htmls = archive
    records_df = warc.read_records(
        warc.read_index(spark, str(archive_dir)), str(archive_dir)
    )
    expected = [
        (n, URL, "2025-01-02T00:00:00Z", (html or "").encode())
        for n, html in enumerate(htmls)
    ]
    assert_rows(records_df.select("page_id", "url", "date", "payload"), expected)


def test_bundles_decompress_to_plain_warc_with_standard_zstd_decoder(spark, archive):
    archive_dir, htmls = archive
    bundles = list(archive_dir.glob("bundles/*.warc.zst"))
    decompressed = b"".join(
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes()).readall()
        for path in bundles
    )
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert len({record.record_id for record in parse(decompressed)}) == len(htmls)
    assert (
        4
        < len(bundles)
        < warc.read_index(spark, str(archive_dir))
        .select("bundle", "frame")
        .distinct()
        .count()
        < 100
    )


def test_audit_ignores_orphan_bundles_from_failed_tasks(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive[0], tmp_path / "moved")
    htmls = archive[1]
    (archive_dir / "bundles/lost.warc.zst").write_bytes(
        b"made-up remains of a failed attempt"
    )
    assert_rows(
        warc.audit_archive(spark, str(archive_dir)),
        [expected_report_row(*page) for page in enumerate(htmls)],
    )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, []), str(archive[0]))


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, as_if_large
):
    large_html = "é" * 50
    small_html = "x" * 99
    skewed_html = "hot " * 100
    cases = [
        (5, large_html, -2),
        (-2, large_html, None),
        (-2, large_html, None),
        (None, large_html, -2),
    ]
    cases += [
        (7, small_html, None),
        (8, small_html, None),
        *((n, skewed_html, 10 if n > 10 else None) for n in range(10, 400)),
    ]
    warc.write_archive(
        make_pages_df(spark, [(page_id, URL, html) for page_id, html, _ in cases]),
        str(tmp_path),
    )
    assert_rows(
        warc.audit_archive(spark, str(tmp_path)),
        [expected_report_row(*case) for case in cases],
    )
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path)), str(tmp_path))
    assert records_df.where("payload IS NOT NULL").count() == 5


def test_empty_or_unsafe_urls_do_not_corrupt_headers(spark, tmp_path):
    expected_urls = {
        None: None,
        "": None,
        "//example.com/é\r\nWARC-Type: x": "//example.com/%C3%A9%0D%0AWARC-Type:%20x",
    }
    warc.write_archive(
        make_pages_df(spark, [(1, url, "page") for url in expected_urls]), str(tmp_path)
    )
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path)), str(tmp_path))
    assert_rows(records_df.select("url"), zip(expected_urls.values()))


def test_seekable_reader_reads_frames_independently_and_detects_corruption():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    assert [writer.write_frame(content) for content in (b"first" * 9, b"second")] == [
        0,
        1,
    ]
    writer.finish()
    compressed = buffer.getvalue()
    assert compressed.endswith(struct.pack("<IIBI", len(b"second"), 2, 0, 0x8F92EAB1))

    # The first frame is corrupted on purpose.
    reader = SeekableReader(io.BytesIO(compressed[:12] + b"?" + compressed[13:]))
    assert reader.frame(1) == b"second"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    for truncated in compressed[:-1], compressed[1:], b"":
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert warc.audit_archive(spark, str(tmp_path)).collect() == []
