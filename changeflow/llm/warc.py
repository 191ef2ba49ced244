"""Read and write Zstandard-compressed WARC archives, one file per task."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from changeflow.llm.support.frames import join_skewed_groups
from changeflow.llm.warc_format import (
    EMPTY_FRAME,
    ArchiveError,
    compress_records,
    build_page_record,
    read_records,
)
from changeflow.storage import materialize
from changeflow.storage.files import Folder

_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to `.warc.zst` files in a new `output_dir`, with one compression dictionary per file.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    `response` and the rest as `revisit` records that refer to it. Duplicate rows of that page, and pages
    with a null id, are also written as responses. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Other columns are ignored. Empty input creates a directory with no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    payloads_df = pages.select(
        col(id_col).cast("bigint").alias("id"),
        col(url_col).alias("url"),
        payload.alias("payload"),
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = payloads_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = materialize(
        payload_groups.agg(count("*").alias("size"), F.min("id").alias("first")).where(
            "size > 1"
        )
    )
    original_id = when(col("first") < col("id"), col("first")).alias("original")
    records_df = join_skewed_groups(
        payloads_df, duplicates_df, ["content"], "id", "left"
    ).select("id", "url", "payload", original_id)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        frames = compress_records(build_page_record(*row, date) for row in rows)
        for frame_batch in _batch_by_size((frame, len(frame)) for frame in frames):
            yield pa.record_batch({"frames": [b"".join(frame_batch)]})

    # The text writer passes bytes through and commits tasks atomically on any file system that Spark
    # supports. It requires a separator after each row, so use an empty frame, which all readers skip.
    frames_df = records_df.mapInArrow(compress, "frames binary").select(
        col("frames").cast("string")
    )
    frames_df.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep=EMPTY_FRAME.decode("ascii")
    )
    folder = Folder(pages.sparkSession, output_dir)
    for name in (path.rpartition("/")[2] for path in folder.glob("part-*.txt")):
        if folder.size(name):
            folder.move(name, name.removesuffix(".txt") + ".warc.zst")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    *,
    strict: bool = False,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 256 << 20,
) -> DataFrame:
    """Read all `.warc.zst` files under `input_dir`, returning one row per record with its `archive` and byte `offset`.

    Frames, mandatory headers, lengths and SHA-1 payload digests are validated. A record that is invalid or
    exceeds `max_record_bytes` produces a row with only its location and an `error`, or fails the job if
    `strict` is set. Reading resumes at the next frame if it can be located. Revisit records have the size
    and digest of the full payload, but a null `payload`. Empty files and directories produce no rows.

    Spark loads files of up to `max_loaded_bytes`. Larger files are streamed, so Arrow must support their file system.
    """
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.load(input_dir, "binaryFile", **options)
    is_small = col("length") <= max_loaded_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select("path")

    def decode_file(path: str, content: bytes | None) -> Iterator[tuple[dict, int]]:
        with (
            _open_input_stream(path) if content is None else BytesIO(content)
        ) as stream:
            for record in read_records(stream, max_record_bytes):
                if strict and "error" in record:
                    raise ArchiveError(
                        f"{path} at byte {record['offset']}: {record['error']}"
                    )
                yield record | {"archive": path}, 512 + len(
                    record.get("payload") or b""
                )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            for records in _batch_by_size(decode_file(path.as_py(), content.as_py())):
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def _open_input_stream(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    )


def _batch_by_size(sized_items: Iterable[tuple[object, int]]) -> Iterator[list]:
    """Batch items from (item, size) pairs, flushing whenever a batch reaches `_BATCH_BYTES`."""
    batch, total_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_bytes += size
        if total_bytes >= _BATCH_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch
