"""Web archives stored as seekable Zstandard bundles of WARC records.

    archive/bundles/<name>.warc.zst    frames of complete records, followed by the seek table
    archive/index/                     each record's bundle, frame, and offset in that frame

Tasks write uniquely named bundles, which become part of the archive only once the committed index
references them. A lost executor or an aborted job therefore leaves at worst an orphaned file.
Fetching a record decompresses a single frame, and large bundles are read by multiple tasks.

Bundles are opened through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.folder import Folder
from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.seekable_zstd import SeekableReader, SeekableWriter
from tunemill.llm.tasks import map_rows
from tunemill.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    Record,
    parse_records,
    record_id,
    serialize_record,
)
from tunemill.operators.joins import LookupTable
from tunemill.runtime import shuffle_partitions
from tunemill.sources.stored import StoredTable

_INDEX_SCHEMA = "record_id STRING, page_id LONG, bundle STRING, frame LONG, offset LONG, length LONG"
_FRAMES_PER_SPLIT = 64


class WebArchive:
    """A WARC archive in a folder accessible to all executors.

    ``frame_bytes`` and ``bundle_bytes`` are the approximate uncompressed sizes of a frame and a
    bundle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 1 << 30,
    ) -> None:
        self._index = StoredTable(spark, f"{folder}/index")
        bundles_uri = Folder(spark, f"{folder}/bundles").uri()
        self._bundles = _BundleStore(bundles_uri, frame_bytes, bundle_bytes)
        self._tasks = shuffle_partitions(spark)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> int:
        """Overwrite the archive with one record per page and return the record count.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        smallest id is written as a response and the others as revisits. Null HTML is stored as an
        empty payload, and payloads are never truncated. Revisits never refer to a null id, a null
        or empty URL is read back as null, and duplicate rows produce duplicate records. Empty
        input produces an empty archive. Other columns are ignored.
        """
        payload = text_or_empty(html_column).cast("binary")
        captures = pages.select(
            column(id_column).cast("long").alias("page_id"),
            column(url_column).cast("string").alias("url"),
            payload.alias("payload"),
            F.sha2(payload, 256).alias("digest"),
        )
        duplicates = (
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        joined = LookupTable.of(duplicates, ["digest"]).attach_to(
            captures, ["page_id"], "copies"
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        rows = joined.selectExpr(
            f"'{date}'",
            "page_id",
            "url",
            "digest",
            "nullif(first_id, page_id)",
            "payload",
        )
        return self._index.replace(map_rows(rows, self._bundles.write, _INDEX_SCHEMA))

    def index(self) -> DataFrame:
        """Return each ``record_id`` and ``page_id`` with its bundle, frame, offset and length."""
        return self._index.read()

    def records(self) -> DataFrame:
        """Read all records using the bundles' seek tables. The columns match ``Record``."""
        splits = (
            self.index()
            .selectExpr("bundle", f"frame div {_FRAMES_PER_SPLIT}")
            .distinct()
        )
        return map_rows(
            splits.repartition(self._tasks), self._bundles.scan, RECORD_SCHEMA
        )

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Fetch the records whose ``record_id`` is in ``ids``, reading only their frames."""
        locations = self.index().join(
            ids.select("record_id").distinct(), "record_id", "left_semi"
        )
        partitioned = locations.select(
            "bundle", "frame", "offset", "length"
        ).repartition("bundle", "frame")
        sorted_locations = partitioned.sortWithinPartitions("bundle", "frame")
        return map_rows(sorted_locations, self._bundles.fetch, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, content_columns: list[str]) -> DataFrame:
    """Copy ``content_columns`` from each response to its revisits, with its page id as ``refers_to``.

    The columns can be ``payload`` or anything derived from it. ``records`` is scanned three times.
    """
    revisits = records.filter("original IS NOT NULL")
    revisit_counts = revisits.groupBy("original").agg(F.count("*").alias("visits"))
    responses = records.filter("original IS NULL")
    originals = (
        responses.selectExpr(
            "record_id AS original", "page_id AS refers_to", *content_columns
        )
        .join(revisit_counts, "original")
        .dropDuplicates(["original"])
    )
    resolved = LookupTable.of(originals, ["original"]).attach_to(
        revisits.drop(*content_columns), ["record_id"], base_rows="visits"
    )
    return responses.unionByName(resolved.drop("visits"), allowMissingColumns=True)


@dataclass(frozen=True)
class _BundleStore:
    """Executor-side reader and writer for an archive's bundles."""

    uri: str
    frame_bytes: int
    bundle_bytes: int

    def write(self, captures: Iterator[tuple]) -> Iterator[tuple]:
        for first_capture in captures:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            fs, folder = self._location()
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as sink:
                writer = SeekableWriter(sink, self.frame_bytes)
                for capture in chain([first_capture], captures):
                    record, data = _build_record(capture)
                    yield record.record_id, record.page_id, bundle, *writer.add(
                        data
                    ), len(data)
                    if writer.content_bytes >= self.bundle_bytes:
                        break
                writer.finish()

    def scan(self, splits: Iterator[tuple]) -> Iterator[Record]:
        for bundle, split in splits:
            with self._open(bundle) as source:
                reader, first_frame = SeekableReader(source), split * _FRAMES_PER_SPLIT
                for frame in range(len(reader))[
                    first_frame : first_frame + _FRAMES_PER_SPLIT
                ]:
                    yield from parse_records(reader.frame(frame))

    def fetch(self, locations: Iterator[tuple]) -> Iterator[Record]:
        for bundle, bundle_locations in groupby(locations, itemgetter(0)):
            with self._open(bundle) as source:
                reader = SeekableReader(source)
                for frame, frame_locations in groupby(bundle_locations, itemgetter(1)):
                    content = reader.frame(frame)
                    for *_, offset, length in frame_locations:
                        yield from parse_records(content[offset : offset + length])

    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", self.uri), ":/@"))

    def _open(self, bundle: str) -> NativeFile:
        fs, folder = self._location()
        return fs.open_input_file(f"{folder}/{bundle}")


def _build_record(capture: tuple) -> tuple[Record, bytes]:
    date, page_id, url, digest, original_page_id, payload = capture
    record = Record(
        record_id(page_id, digest, date), page_id, url, RESPONSE, None, digest, payload
    )
    if original_page_id is not None:
        original_record_id = record_id(original_page_id, digest, date)
        record = record._replace(
            record_type=REVISIT, original=original_record_id, payload=None
        )
    return record, serialize_record(record, len(payload), date)
