"""Source and target protocols for jobs, and a plain file source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunemill.errors import SourceError
from tunemill.functions.columns import quoted

# Options for a lossless round trip of standard CSV. Spark's defaults would escape with backslashes,
# trim whitespace, rewrite line breaks inside quotes and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

# A multiline CSV file is not splittable, so a single task reads all of it. Writers therefore
# start a new file after this many rows, which is about 35 MB of enriched tracks.
MAX_ROWS_PER_CSV_FILE = 100_000


class Source(Protocol):
    """An input that a job can read rows from."""

    def read(self) -> DataFrame:
        """Read the current rows. Raises if the source is missing or unreadable."""


class Target(Source, Protocol):
    """An output that a job can publish rows to."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the target's data and schema with ``df`` and return its row count."""


@dataclass(frozen=True)
class FileSource:
    """A file, directory or glob in a self-describing format, such as Parquet."""

    spark: SparkSession = field(repr=False)
    path: str
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the files into a DataFrame."""
        return self.spark.read.format(self.file_format).load(self.path)


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the options this library uses to read and write a file format."""
    return _CSV_OPTIONS if file_format == "csv" else {}


def get_write_options(spark: SparkSession, file_format: str) -> dict[str, str]:
    """Return ``get_format_options`` plus a CSV file row limit, unless the session's is lower."""
    options = get_format_options(file_format)
    session_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    if file_format != "csv" or 0 < session_limit < MAX_ROWS_PER_CSV_FILE:
        return options
    return options | {"maxRecordsPerFile": str(MAX_ROWS_PER_CSV_FILE)}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(column.name) if column.name in existing_columns else 'NULL'}"
            f" AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in schema
        )
    )


def open_sources(sources: Mapping[str, tuple[Source, StructType]]) -> list[DataFrame]:
    """Read each named source and enforce its schema, reporting all failures in one error.

    Extra columns are passed through after the declared ones.
    """
    dfs, errors = [], []
    for name, (source, schema) in sources.items():
        try:
            dfs.append(_open(source, schema))
        except (SourceError, PySparkException, Py4JJavaError) as error:
            errors.append(f"{name}: {_summarize_error(error)}")
    if errors:
        raise SourceError("Cannot read " + "; ".join(errors))
    return dfs


def open_source(name: str, source: Source, schema: StructType) -> DataFrame:
    """Read one source and enforce its schema, identifying it by ``name`` on failure."""
    return open_sources({name: (source, schema)})[0]


def _open(source: Source, schema: StructType) -> DataFrame:
    df = source.read()
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SourceError(f"it lacks the columns {', '.join(missing_columns)}")
    extra_fields = [column for column in df.schema if column.name not in schema.names]
    return conform_to_schema(df, StructType([*schema, *extra_fields]))


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
