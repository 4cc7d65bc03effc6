"""Test WARC archives: lossless round trips, file format and random access."""

import io
import re
import shutil
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.llm.warc import WebArchive, resolve_revisits
from tunemill.operators.reshape import create_local_df

# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages(spark, rows):
    return create_local_df(
        spark, rows, "page_id LONG, url STRING, html STRING"
    ).repartition(3)


def numbered(spark, htmls):
    return make_pages(
        spark, [(i, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    )


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(
        spark, f"{tmp_path}/an archive", frame_bytes=900, bundle_bytes=100_000
    )


@pytest.fixture
def bundles(tmp_path):
    return lambda: sorted(tmp_path.glob("*/bundles/*.warc.zst"))


@pytest.mark.usefixtures("as_if_large")
def test_payloads_round_trip_and_duplicates_reference_lowest_page_id(
    spark, archive, bundles
):
    htmls = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, "x" * 99, "é" * 50] * 2
    htmls += [generate_prose(seed if seed % 3 else 0) for seed in range(600)]
    assert archive.write(numbered(spark, htmls)) == len(htmls)
    assert len(bundles()) > 3

    expected = []
    for page_id, html in enumerate(htmls):
        payload = (html or "").encode()
        first_id = htmls.index(html)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append((page_id, payload, *type_and_ref))
    records_df = archive.records()
    resolved_df = resolve_revisits(records_df, ["payload"])
    actual_df = resolved_df.select("page_id", "payload", "record_type", "refers_to")
    assert_same_rows(collect_sorted_rows(actual_df), expected)
    assert records_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()


def test_bundle_is_valid_zstandard_and_index_locates_records_in_frames(
    spark, archive, bundles
):
    captured_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    archive.write(
        numbered(spark, [generate_prose(s, 9) for s in range(30)]).coalesce(1),
        captured_at=captured_at,
    )
    (data,) = (path.read_bytes() for path in bundles())
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert reader.read().count(b"WARC-Date: 2025-03-09T02:30:00Z\r\n") == 30

    num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    assert (descriptor, magic) == (0, 0x8F92EAB1)
    frames, offset = [], 0
    for compressed_size, raw_size in struct.iter_unpack(
        "<II", data[-9 - 8 * num_frames : -9]
    ):
        frames.append(zstandard.decompress(data[offset : offset + compressed_size]))
        assert len(frames[-1]) == raw_size
        offset += compressed_size
    assert data[offset : offset + 8] == struct.pack(
        "<II", 0x184D2A5E, 8 * num_frames + 9
    )
    assert 1 < len(frames) < 30
    for entry in archive.index().collect():
        record = frames[entry.frame][
            entry.offset : entry.offset + entry.length
        ].decode()
        assert re.fullmatch(
            rf"(?s)WARC/1.1\r\n.*Record-ID: <{entry.record_id}>.*\r\n\r\n", record
        )


def test_fetch_reads_only_requested_frames_and_corruption_is_reported(
    spark, archive, bundles
):
    htmls = [generate_prose(seed) for seed in range(20)]
    archive.write(numbered(spark, htmls).coalesce(1))
    (path,) = bundles()
    data = path.read_bytes()
    # Deliberately corrupt the first frame.
    path.write_bytes(data[:40] + bytes(20) + data[60:])
    fetched = archive.fetch(archive.index().filter("frame > 0")).collect()
    assert len(fetched) >= 18
    assert all(record.payload.decode() == htmls[record.page_id] for record in fetched)
    with pytest.raises(PythonException, match="Frame 0 of the bundle is damaged"):
        archive.records().collect()
    path.write_bytes(data[:-1])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        archive.records().collect()


def test_ignores_bundles_from_lost_tasks_and_previous_writes(spark, archive, bundles):
    archive.write(numbered(spark, ["old"]))
    archive.write(numbered(spark, ["new"]))
    shutil.copy(bundles()[0], bundles()[0].with_name("lost.warc.zst"))
    assert collect_sorted_rows(archive.records().select("payload")) == [(b"new",)]


def test_handles_nulls_duplicates_unsafe_urls_and_conflicting_columns(spark, archive):
    html = generate_prose(1)
    rows = [
        (None, None, html),
        (5, "http://é.org/a b\r\nX: y", html),
        *[(2, "", html)] * 2,
    ]
    archive.write(with_conflicting_columns(make_pages(spark, rows)))
    resolved_df = resolve_revisits(archive.records(), ["payload"])
    assert collect_sorted_rows(resolved_df.select("page_id", "url", "refers_to")) == [
        (2, None, None),
        (2, None, None),
        (5, "http://%C3%A9.org/a%20b%0D%0AX:%20y", 2),
        (None, None, 2),
    ]


def test_handles_empty_input(spark, archive):
    assert archive.write(make_pages(spark, [])) == 0
    assert resolve_revisits(archive.records(), ["payload"]).isEmpty()
