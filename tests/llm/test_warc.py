"""Tests for reading and writing WARC files, using synthetic pages and deliberately corrupted archives."""

import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from changeflow.llm.warc import read_archives, write_archives
from changeflow.llm.warc_format import compress_records, build_page_record, read_records
from tests.llm.corpus import generate_text, records, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2026-03-01T00:00:00Z"
SAMPLE_RECORD = build_page_record(1, "http://a.test/", b"<p>hello</p>", None, DATE)
SAMPLE_RECORDS = [
    build_page_record(
        i, f"http://a.test/{i}", generate_text(200, i).encode(), None, DATE
    )
    for i in range(100)
]


def _read_archive(archive, max_record_bytes=1 << 20):
    return list(read_records(io.BytesIO(archive), max_record_bytes))


def _compress_zstd_frame(record):
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def test_pages_round_trip_with_in_memory_and_streaming_reads(
    spark, as_if_huge, tmp_path
):
    rows = [
        (i, f"http://a.test/{i}", f"<p>{generate_text(100, i)} é😀</p>")
        for i in range(200)
    ]
    rows += [
        (200, "http://a.test/", "x" * 3_000_000),
        (201, "http://a.test/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    write_archives(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), f"{tmp_path}/out"
    )
    expected = [
        (page_id, url, html.encode(), "response", None) for page_id, url, html in rows
    ]
    for max_loaded_bytes in (1 << 30, 0):
        records_df = read_archives(
            spark, f"{tmp_path}/out", max_loaded_bytes=max_loaded_bytes
        )
        assert_rows_equal(
            records_df.select("page_id", "url", "payload", "record_type", "error"),
            expected,
        )


def test_output_is_standard_zstandard_with_leading_dictionary_frame(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(i, f"http://a.test/{i}", generate_text(200, i)) for i in range(100)],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_archives(
        pages_df, f"{tmp_path}/out", captured_at=datetime(2026, 3, 1, tzinfo=UTC)
    )
    (archive,) = (
        path.read_bytes() for path in (tmp_path / "out").glob("part-*.warc.zst")
    )
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    with zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    ) as reader:
        assert reader.read() == b"".join(SAMPLE_RECORDS)


def test_duplicate_payloads_become_revisit_records_of_smallest_page_id(
    spark, as_if_huge, tmp_path
):
    rows = [
        (7, "http://a.test/\r\nPage-ID: 1", "same"),
        (-3, None, "same"),
        (-3, None, "same"),
        (None, "u", "same"),
    ]
    write_archives(
        make_df(spark, [*rows, (1, "u", None), (2, "u", "")], PAGES_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=1,
    )
    records_df = read_archives(spark, f"{tmp_path}/out", strict=True)
    expected = [
        (7, "http://a.test/%0D%0APage-ID:%201", "revisit", -3, 4),
        (None, "u", "response", None, 4),
    ]
    expected += [(-3, "about:blank", "response", None, 4)] * 2 + [
        (page_id, "u", "response", None, 0) for page_id in (1, 2)
    ]
    assert_rows_equal(
        records_df.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes"
        ),
        expected,
    )
    records_by_id = {row["page_id"]: row for row in records(records_df)}
    assert (records_by_id[7]["refers_to_record"], records_by_id[7]["payload"]) == (
        records_by_id[-3]["record_id"],
        None,
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").count() == 0


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"WARC/1.1", b"WARC/9.9")),
            "version",
        ),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"WARC-Date", b"Other-Date")),
            "missing headers: warc-date",
        ),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"hello", b"hell")),
            "Content-Length",
        ),
        (_compress_zstd_frame(SAMPLE_RECORD + SAMPLE_RECORD), "Content-Length"),
        (_compress_zstd_frame(SAMPLE_RECORD[:-4]), "Content-Length"),
        (_compress_zstd_frame(SAMPLE_RECORD.replace(b"hello", b"jello")), "digest"),
        (_compress_zstd_frame(SAMPLE_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (_compress_zstd_frame(bytes(2 << 20)), "larger"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    first, corrupt, last = _read_archive(
        _compress_zstd_frame(SAMPLE_RECORD)
        + damaged
        + _compress_zstd_frame(SAMPLE_RECORD)
    )
    assert complaint in corrupt["error"] and corrupt["offset"] == len(
        _compress_zstd_frame(SAMPLE_RECORD)
    )
    assert first["payload"] == last["payload"] == b"<p>hello</p>"


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(2048, SAMPLE_RECORDS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    archive = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    archive += b"".join(map(compressor.compress, SAMPLE_RECORDS))
    assert [record["page_id"] for record in _read_archive(archive)] == list(range(100))


def test_random_corruption_never_crashes_or_yields_wrong_payload():
    archive = b"".join(compress_records(iter(SAMPLE_RECORDS)))
    payloads = {
        record["page_id"]: record["payload"] for record in _read_archive(archive)
    }
    assert "cut off" in _read_archive(archive[:-1])[-1]["error"]
    for offset in random.Random(1).sample(range(len(archive)), 100) + list(range(20)):
        actual = _read_archive(
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        assert all(
            "error" in record or record["payload"] == payloads[record["page_id"]]
            for record in actual
        )
        assert len(actual) == 100 or any("error" in record for record in actual)


def test_strict_mode_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "bad.warc.zst").write_bytes(b"no archive")
    assert (
        read_archives(spark, str(tmp_path))
        .where("error LIKE 'no Zstandard frame%'")
        .count()
        == 1
    )
    with pytest.raises(PythonException, match="bad.warc.zst at byte 0"):
        read_archives(spark, str(tmp_path), strict=True).count()
