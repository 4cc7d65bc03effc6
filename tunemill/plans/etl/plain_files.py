"""Jobs for CSV files whose schema is undeclared or varies between files."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.errors import SettingsError, SourceError
from tunemill.functions.columns import quoted
from tunemill.operators.ordered import OrderedGroups
from tunemill.operators.reshape import create_local_df
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.csv_records import (
    BAD_TYPE,
    INDEX_COLUMN,
    GOOD,
    TRACK_LAYOUT,
    ValidatedDelivery,
    load_records,
)
from tunemill.sources.tables import Target

CASE_SETTING = "spark.sql.caseSensitive"


class CsvLoad(NamedTuple):
    """The source files, the table to overwrite and the target for rejected records."""

    files: CsvFiles
    table: Target
    rejects: Target


def read_track_files(
    files: CsvFiles, output: Target, rejects: Target, *, strict: bool = False
) -> int:
    """Parse track files into typed rows, preserving record order and extra columns.

    Each row has its ``file_name``, its ``record_no`` among that file's valid records, and the track
    columns, which are null if missing from the file. ``extra_names`` lists the file's other columns
    except a leading index column, and ``extra_values`` holds their raw string values.
    """
    known_columns = [INDEX_COLUMN, *TRACK_LAYOUT.headings]
    extras = {
        name: F.filter(
            array_column, lambda _, index: ~F.get("header", index).isin(known_columns)
        )
        for name, array_column in (
            ("extra_names", "header"),
            ("extra_values", "fields"),
        )
    }
    delivery = ValidatedDelivery.of(files.read(), TRACK_LAYOUT, **extras)
    if not delivery.counts[GOOD] + delivery.counts[BAD_TYPE]:
        raise SourceError(f"{files.path} holds no record.")

    valid_df = delivery.good()
    ordered = OrderedGroups.of(
        valid_df.select("file_name", "line_id"), ["file_name"], ["line_id"]
    )
    record_numbers = ordered.running_total(F.lit(1)).selectExpr(
        "line_id", "before AS record_no"
    )
    rows = valid_df.join(record_numbers, "line_id").select(
        "file_name", "record_no", "values.*", *extras
    )
    return delivery.load(rows, output, rejects, strict=strict)


def load_with_inferred_schema(
    loads: Sequence[CsvLoad], *, strict: bool = False
) -> list[int]:
    """Overwrite each table with all records from its files and return the row counts.

    Column names come from the headers, and types are inferred from all values. Every source is
    checked before any table is overwritten. Column names that differ only in case require a
    case-sensitive session.
    """
    layouts = [load.files.inferred_layout() for load in loads]
    for (files, *_), layout in zip(loads, layouts, strict=True):
        name, count = Counter(map(str.lower, layout.headings)).most_common(1)[0]
        if count > 1 and files.spark.conf.get(CASE_SETTING) != "true":
            raise SettingsError(
                f"{files.path} spells {name!r} in {count} ways; set {CASE_SETTING}."
            )
    return [
        load_records(
            files.read(), layout, table, rejects, strict=strict, keep_line_id=False
        )
        for (files, table, rejects), layout in zip(loads, layouts, strict=True)
    ]


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, non-null count, distinct count and total.

    The total is the sum for numeric columns, the number of true values for booleans, and the
    combined length in code points for strings.
    """
    # SQL per data type: a canonical string for distinct counts, then the contribution to the total.
    sql_templates = {
        "string": "{0}, double(length({0})), decimal(0)",
        "boolean": "string({0}), double(int({0})), decimal(0)",
        "double": "string({0} + 0D), {0}, decimal(0)",
        "bigint": "string({0}), 0D, {0}",
    }
    structs = (
        f"struct({index}, {sql_templates[data_type].format(quoted(name))})"
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    struct_type = (
        "STRUCT<place INT, value STRING, amount DOUBLE, exact_amount DECIMAL(19)>"
    )
    stats = (
        df.selectExpr(
            f"inline(array({', '.join(f'CAST({c} AS {struct_type})' for c in structs)}))"
        )
        .groupBy("place", "value")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(c).alias(c) for c in ("amount", "exact_amount")),
        )
        .groupBy("place")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(IF(value IS NULL, 0, n)) AS filled_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                "coalesce(sum(amount), 0) + coalesce(double(sum(exact_amount)), 0) AS total"
            ),
        )
    )
    columns = [(index, *column) for index, column in enumerate(df.dtypes)]
    schema = "place INT, column_name STRING, data_type STRING"
    return (
        create_local_df(df.sparkSession, columns, schema)
        .join(stats, "place")
        .drop("place")
    )
