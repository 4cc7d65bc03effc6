"""Versioned tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so an interrupted write destroys the old
table and leaves a partial new one. Here each write goes to its own directory and is committed only
once a small version file references it::

    table/_versions/00000002.json    the live directories, their schema and the commit metadata
    table/v00000001-1f0c3a9e/        superseded; left to the storage retention policy
    table/v00000002-77b2d410/        live

Nothing is ever deleted. A table supports one writer at a time and any number of readers. The
version file of a merge-on-read table also stores its merge rule, so readers only need the path.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.errors import SourceError
from tunemill.folder import Folder
from tunemill.operators.duplicates import first_per_key, last_per_key
from tunemill.operators.joins import prefilter_by_keys
from tunemill.runtime import scratch_folder
from tunemill.sources.tables import get_format_options, get_write_options

log = logging.getLogger(__name__)

_VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")


@dataclass(frozen=True)
class MergeRule:
    """Defines how a merge-on-read table resolves its stored changes into current rows.

    The last row per key by ``order`` is kept, or the first with ``first_wins``. ``totals`` maps the
    columns that are aggregated instead to their SQL aggregates. The result must be the same whether
    rows are merged at once or incrementally. A key is deleted if its row matches ``deleted_if``.
    Reads are filtered by ``shown_if`` and projected with the SQL expressions in ``shown_as``.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    first_wins: bool = False
    totals: Mapping[str, str] = field(default_factory=dict)
    deleted_if: str = "false"
    shown_if: str = "true"
    shown_as: Sequence[str] = ("*",)

    def merged(self, df: DataFrame) -> DataFrame:
        """Merge the changes into one row per key, dropping deleted keys."""
        deduplicate = first_per_key if self.first_wins else last_per_key
        aggregates = {name: F.expr(agg_sql) for name, agg_sql in self.totals.items()}
        deduplicated_df = deduplicate(
            df, self.keys, self.order or self.keys, **aggregates
        )
        return deduplicated_df.filter(f"NOT ({self.deleted_if})")

    def shown(self, merged_df: DataFrame) -> DataFrame:
        """Apply the read filter and projection to rows that are already unique per key."""
        visible_df = merged_df.filter(f"NOT ({self.deleted_if}) AND ({self.shown_if})")
        return visible_df.selectExpr(*self.shown_as)


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a versioned table."""

    number: int
    folders: list[str]
    file_format: str
    schema: dict[str, Any]
    row_count: int
    notes: dict[str, Any]
    merge_rule: dict[str, Any] | None = None


class StoredTable:
    """A file-based table. Readers see the latest committed version, never a partial write."""

    rule: MergeRule | None = None

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._known: TableVersion | None = None

    def __repr__(self) -> str:
        return f"StoredTable({self.path!r})"

    def version(self) -> TableVersion | None:
        """Return the latest version, or None if nothing has been committed yet."""
        if self._known is None or self._versions.has(
            _format_version_file_name(self._known.number + 1)
        ):
            matches = map(_VERSION_FILE_PATTERN.fullmatch, self._versions.names())
            version_numbers = [int(match[1]) for match in matches if match]
            if version_numbers:
                version_json = self._versions.read_text(
                    _format_version_file_name(max(version_numbers))
                )
                self._known = TableVersion(**json.loads(version_json))
        return self._known

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def note(self, key: str, default: Any = None) -> Any:
        """Return the metadata value for ``key`` that was committed with the latest write."""
        version = self.version()
        return version.notes.get(key, default) if version else default

    def live_folders(self) -> list[str]:
        """Return the current data directories, oldest first, for readers outside this library.

        Fails for a merge-on-read table, whose files hold changes. Export ``read()`` instead.
        """
        version = self._require_version()
        if version.merge_rule:
            raise SourceError(
                f"{self.path} is a keyed table, whose files only read() merges."
            )
        return [f"{self.path}/{name}" for name in version.folders]

    def read(self) -> DataFrame:
        """Read the latest version, applying its merge rule if it has one."""
        version = self._require_version()
        df = self._load(version, version.folders)
        if version.merge_rule is None:
            return df
        rule = MergeRule(**version.merge_rule)
        return rule.shown(df if len(version.folders) == 1 else rule.merged(df))

    def read_writes(self, skip: int = 0) -> DataFrame:
        """Read the unmerged rows from the last overwrite on, omitting the first ``skip`` writes."""
        version = self._require_version()
        return self._load(version, version.folders[skip:])

    def replace(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the table's data and schema with ``df`` and return its row count."""
        return self._write(df, None, notes)

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append ``df``, which must match the table's schema, and return its row count."""
        base_version = self.version()
        if base_version:
            expected_schema = StructType.fromJson(base_version.schema).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"Cannot append {df.schema.simpleString()} to {expected_schema}."
                )
        return self._write(df, base_version, notes)

    def _require_version(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise SourceError(f"no finished output in {self.path}")
        return version

    def _load(self, version: TableVersion, dir_names: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        paths = [f"{self.path}/{name}" for name in dir_names]
        return reader.load(
            paths, version.file_format, **get_format_options(version.file_format)
        )

    def _folders_to_fold(self, version_number: int) -> int:
        """Return how many of the newest directories to compact when appending this version."""
        return 0

    def _write(
        self, df: DataFrame, base_version: TableVersion | None, notes: dict[str, Any]
    ) -> int:
        previous_version = self.version()
        version_number = previous_version.number + 1 if previous_version else 1
        output_dir = f"v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        file_format = base_version.file_format if base_version else self.file_format

        observation = Observation()
        output_df = df.observe(observation, F.count("*").alias("rows"))
        existing_dirs = base_version.folders if base_version else []
        retained_count = max(
            len(existing_dirs) - self._folders_to_fold(version_number), 0
        )
        if existing_dirs[retained_count:]:
            output_df = output_df.union(
                self._load(base_version, existing_dirs[retained_count:])
            )
        writer = output_df.write.options(**get_write_options(self.spark, file_format))
        writer.save(f"{self.path}/{output_dir}", file_format)
        row_count = observation.get["rows"]

        version = TableVersion(
            number=version_number,
            folders=[*existing_dirs[:retained_count], output_dir],
            file_format=file_format,
            schema=df.schema.jsonValue(),
            row_count=row_count + (base_version.row_count if base_version else 0),
            notes=notes,
            merge_rule=self.rule and asdict(self.rule),
        )
        self._versions.add_text(
            _format_version_file_name(version_number), json.dumps(asdict(version))
        )
        self._known = version
        log.info(
            "Wrote %d rows to %s as version %d", row_count, self.path, version_number
        )
        return row_count


class CompactingTable(StoredTable):
    """A versioned table that compacts on append to keep the number of live directories small.

    Compaction is tiered: every ``fan_in`` appends are merged into one directory, every ``fan_in``
    of those into one at the next tier, and so on. Both the live directory count and the write
    amplification grow logarithmically with the number of appends.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 16) -> None:
        if fan_in < 2:
            raise ValueError("Folding needs at least two folders.")
        super().__init__(spark, path)
        self._fan_in = fan_in

    def _folders_to_fold(self, version_number: int) -> int:
        tier = 0
        while version_number % self._fan_in ** (tier + 1) == 0:
            tier += 1
        return tier * (self._fan_in - 1)


class MergeOnReadTable(StoredTable):
    """A versioned table with one row per key, which merges changes according to ``rule``.

    Changes are appended, at a cost proportional to their size, and merged at read time. Once more
    than ``max_pending`` change sets have accumulated, the table is compacted, which makes reads
    cheaper without changing their result.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: MergeRule, max_pending: int = 16
    ) -> None:
        super().__init__(spark, path)
        self.rule = rule
        self._max_pending = max_pending

    def merge(self, changes_df: DataFrame, **notes: Any) -> None:
        """Atomically merge ``changes_df``, which must have one row per key."""
        version = self.version()
        if version and len(version.folders) > self._max_pending:
            self.replace(
                self.rule.merged(self.read_writes().unionByName(changes_df)), **notes
            )
        else:
            self.append(changes_df, **notes)

    def read_matching(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the current rows matching the batch on ``join_keys``, a subset of the table's keys.

        The rest of the table is not shuffled, unless the batch is too large to broadcast.
        """
        candidates_df = self.rule.merged(
            prefilter_by_keys(self.read_writes(), batch_df, join_keys)
        )
        return self.rule.shown(
            candidates_df.join(batch_df, list(join_keys), "left_semi")
        )


def create_scratch_table(
    spark: SparkSession, purpose: str, file_format: str = "parquet"
) -> StoredTable:
    """Create a temporary table in shared cluster storage that lasts until the application ends."""
    return StoredTable(spark, scratch_folder(spark, purpose), file_format)


def _format_version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"
