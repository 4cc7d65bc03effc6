"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tunemill.operators.joins import ROWS_PER_CELL_SETTING
from tunemill.sources.datasets import BATCH_SIZE_SETTING, Dataset
from tunemill.statements import render_statement

# Force a few hundred rows through the large-data code paths: key splitting, many partitions, one
# micro-batch per file and shuffle joins. The time zone has a DST gap at 02:00-03:00 on 2025-03-09.
LARGE_DATA_CONF = {
    ROWS_PER_CELL_SETTING: "12",
    BATCH_SIZE_SETTING: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_parquet_file(
    data_dir: Path | str, dataset: Dataset, rows: Sequence[Mapping[str, Any]]
) -> None:
    """Append a Parquet file to a dataset in ``data_dir``, filling missing columns with nulls."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(dataset.schema))
    # Spark ignores names with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(table, dataset_dir / "_incoming")
    (dataset_dir / "_incoming").rename(
        dataset_dir / f"part-{len(list(dataset_dir.iterdir())):03d}.parquet"
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(_to_tuples(table), key=_sort_key)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: Path | str
) -> None:
    """Assert that the schema and rows match the named reference query, ignoring row order."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected = run_sql(render_statement(query_name), data_dir)
    assert _columns(table) == _columns(
        expected
    ), f"{_columns(table)} != {_columns(expected)}"
    assert_same_rows(_to_tuples(table), _to_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for got, wanted in pairs:
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _approx_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
