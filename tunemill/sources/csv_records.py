"""Validation, type casting and schema inference for delivered CSV records.

A delivery is a table of ``line_id``, ``file_name`` and ``line``, with one complete record per row.
Fields are matched to a layout by position. If the delivery also has a ``header`` column, as plain
files do, they are matched by name instead.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.errors import DataQualityError, SourceError
from tunemill.functions.columns import quoted, sql_text
from tunemill.functions.csv_text import UNNAMED_PREFIX, parse_record, try_cast_sql
from tunemill.operators.reshape import evaluate_once, add_missing_keys
from tunemill.runtime import materialize, run_concurrently
from tunemill.sources.datasets import AWARD_FIELDS, TEXT, TRACK_FIELDS
from tunemill.sources.tables import Target

log = logging.getLogger(__name__)

SKIPPED, BAD_SHAPE, BAD_TYPE, GOOD = VERDICTS = (
    "skipped",
    "bad_shape",
    "bad_type",
    "good",
)

# An unnamed first column is a row index, not data.
INDEX_COLUMN = f"{UNNAMED_PREFIX}0"

_KINDS = ("integer", "decimal", "boolean", "text")
_INFERRED_TYPE = """
    CASE WHEN text_count > 0 THEN 'string'
         WHEN boolean_count > 0 THEN IF(integer_count + decimal_count = 0, 'boolean', 'string')
         WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
         ELSE 'double'
    END AS inferred_type"""


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV record: ``unnamed`` ignored leading fields, then the declared fields.

    ``renamed`` maps a field name to its header name where the two differ.
    """

    name: str
    fields: StructType
    unnamed: int = 0
    renamed: Mapping[str, str] = field(default_factory=dict)

    def with_fields(self, ddl: str) -> Self:
        """Return a copy of this layout with fields from a DDL string (``name TYPE, ...``)."""
        return replace(self, fields=StructType.fromDDL(ddl))

    @property
    def field_count(self) -> int:
        """The number of fields in a record, including unnamed ones."""
        return self.unnamed + len(self.fields)

    @property
    def headings(self) -> list[str]:
        """The field names as they appear in the header."""
        return [self.renamed.get(name, name) for name in self.fields.names]

    @property
    def header(self) -> str:
        """The expected header line of each delivered file."""
        return "," * self.unnamed + ",".join(self.headings)


TRACK_LAYOUT = CsvLayout("track", TRACK_FIELDS, unnamed=1)
AWARD_LAYOUT = CsvLayout("award", AWARD_FIELDS)


def validate_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each record, adding ``verdict``, raw ``fields``, typed ``values`` and ``misfits``.

    ``misfits`` is a comma-separated list of the fields that cannot be cast to their declared type.
    """
    has_header = "header" in records.columns
    cast_exprs, cast_error_exprs = [], []
    for index, (column, header_name) in enumerate(
        zip(layout.fields, layout.headings, strict=True)
    ):
        header_index = f"int(array_position(header, {sql_text(header_name)})) - 1"
        raw_value = (
            f"get(fields, {header_index if has_header else layout.unnamed + index})"
        )
        cast_exprs.append(
            f"{try_cast_sql(raw_value, column.dataType.simpleString())} AS {quoted(column.name)}"
        )
        if column.dataType != TEXT:
            cast_failed = (
                f"`values`.{quoted(column.name)} IS NULL AND {raw_value} IS NOT NULL"
            )
            cast_error_exprs.append(f"IF({cast_failed}, {sql_text(column.name)}, NULL)")

    field_count = "array_size(header)" if has_header else layout.field_count
    parsed_df = evaluate_once(records, fields=parse_record("line", field_count))
    typed_df = evaluate_once(
        parsed_df, values=F.expr(f"struct({', '.join(cast_exprs)})")
    )
    verdict = (
        F.when(
            F.col("line") == "" if has_header else _is_blank_or_header(layout), SKIPPED
        )
        .when(F.isnull("fields"), BAD_SHAPE)
        .when(F.col("misfits") != "", BAD_TYPE)
        .otherwise(GOOD)
    )
    checked_df = typed_df.withColumn(
        "misfits", F.concat_ws(",", *map(F.expr, cast_error_exprs))
    )
    return checked_df.withColumn("verdict", verdict)


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid records as typed rows, each with its ``line_id``."""
    return validated_df.filter(F.col("verdict") == GOOD).select("line_id", "values.*")


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw invalid records with their source location and rejection reason."""
    invalid_df = validated_df.filter(F.col("verdict").isin(BAD_SHAPE, BAD_TYPE))
    return invalid_df.select(
        *_location_columns(validated_df), "line", "verdict", "misfits"
    )


@dataclass(frozen=True)
class ValidatedDelivery:
    """A delivery that has been parsed once and materialized, with record counts by verdict."""

    name: str
    records: DataFrame
    counts: Mapping[str, int]

    @classmethod
    def of(cls, records: DataFrame, layout: CsvLayout, **details: Column) -> Self:
        """Validate the records, adding any ``details`` columns derived from ``validate_records``.

        Fails if there are only blank lines and headers, as loading them would wipe the target.
        """
        validated_df = validate_records(records, layout)
        verdict = F.col("verdict")
        observation = Observation()
        projected_df = validated_df.select(
            *_location_columns(validated_df),
            F.when(verdict != GOOD, F.col("line")).alias("line"),
            "verdict",
            "misfits",
            "values",
            *(column.alias(name) for name, column in details.items()),
        )
        count_exprs = (F.count_if(verdict == name).alias(name) for name in VERDICTS)
        materialized_df = materialize(projected_df.observe(observation, *count_exprs))
        if sum(observation.get.values()) == observation.get[SKIPPED]:
            raise SourceError(f"The {layout.name} records are empty.")
        return cls(layout.name, materialized_df, observation.get)

    def good(self) -> DataFrame:
        """Return the materialized records that passed validation."""
        return self.records.filter(F.col("verdict") == GOOD)

    def load(
        self, rows: DataFrame, target: Target, rejects: Target, *, strict: bool
    ) -> int:
        """Overwrite ``target`` with rows built from valid records, ``rejects`` with invalid ones.

        With ``strict``, any invalid record fails the load before the target is modified.
        """
        write_rejects = partial(rejects.replace, bad_records(self.records))
        invalid_count = self.counts[BAD_SHAPE] + self.counts[BAD_TYPE]
        if strict and invalid_count:
            write_rejects()
            first_reject = rejects.read().orderBy("line_id").first()
            raise DataQualityError(
                f"{invalid_count} bad {self.name} records; the first is line"
                f" {getattr(first_reject, 'line_no', first_reject.line_id)} of {first_reject.file_name}"
                f" ({first_reject.verdict}): {first_reject.line!r}"
            )
        _, loaded_count = run_concurrently(
            rows.sparkSession, write_rejects, partial(target.replace, rows)
        )
        log.info(
            "Loaded %d %s records and set %d aside",
            loaded_count,
            self.name,
            invalid_count,
        )
        return loaded_count


def load_records(
    records: DataFrame,
    layout: CsvLayout,
    target: Target,
    rejects: Target,
    *,
    strict: bool = False,
    keep_line_id: bool = True,
) -> int:
    """Validate a delivery, load its valid records as typed rows and return the row count."""
    delivery = ValidatedDelivery.of(records, layout)
    valid_df = (
        select_valid_rows(delivery.records)
        if keep_line_id
        else delivery.good().select("values.*")
    )
    return delivery.load(valid_df, target, rejects, strict=strict)


def infer_types(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type that fits all values of each named field, with counts by type."""
    fields = F.slice(
        parse_record("line", layout.field_count), layout.unnamed + 1, len(layout.fields)
    )
    cells_df = records.filter(~_is_blank_or_header(layout)).select(
        F.posexplode(fields).alias("at", "text")
    )
    counts_df = _count_kinds(cells_df, F.lit(layout.fields.names))
    count_columns = counts_df.columns[1:]
    filled_df = add_missing_keys(
        counts_df, "column_name", layout.fields.names, zero=count_columns
    )
    return filled_df.selectExpr("column_name", _INFERRED_TYPE, *count_columns)


def infer_types_with_headers(records: DataFrame) -> DataFrame:
    """Infer types like ``infer_types``, for every column named in any record's ``header``."""
    fields = parse_record("line", "array_size(header)")
    cells_df = records.filter("line != ''").select(
        "header", F.posexplode(fields).alias("at", "text")
    )
    return _count_kinds(cells_df, F.col("header")).selectExpr("*", _INFERRED_TYPE)


def _count_kinds(cells_df: DataFrame, column_names: Column) -> DataFrame:
    kind_sql = f"""
        CASE WHEN {try_cast_sql("text", "bigint")} IS NOT NULL THEN 'integer'
             WHEN {try_cast_sql("text", "double")} IS NOT NULL THEN 'decimal'
             WHEN {try_cast_sql("text", "boolean")} IS NOT NULL THEN 'boolean'
             WHEN text IS NOT NULL THEN 'text'
        END"""
    return (
        cells_df.withColumn("kind", F.expr(kind_sql))
        .groupBy(F.get(column_names, "at").alias("column_name"))
        .agg(*(F.expr(f"count_if(kind = '{name}') AS {name}_count") for name in _KINDS))
    )


def _location_columns(records: DataFrame) -> list[str]:
    return [
        name for name in ("line_id", "file_name", "line_no") if name in records.columns
    ]


def _is_blank_or_header(layout: CsvLayout) -> Column:
    return F.col("line").isin("", layout.header)
