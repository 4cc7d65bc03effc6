"""Read CSV files as raw records, each paired with the header of its source file.

Spark's CSV reader needs a single task per file when quoted fields may contain line breaks. This
module reads files as splittable text instead, then reassembles the few multiline records.
Validation then sees each record exactly as it was delivered.

A file's header is its first non-empty line. A record is the shortest well-formed sequence of whole
lines with as many fields as the header. A line that starts no such sequence is *malformed*; it is
emitted on its own, and parsing resumes at the next line.
"""

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tunemill.errors import SourceError
from tunemill.functions.csv_text import has_odd_quotes, parse_header, count_delimiters
from tunemill.operators.joins import LookupTable, lookup
from tunemill.operators.ordered import OrderedGroups
from tunemill.runtime import materialize
from tunemill.sources.csv_records import (
    INDEX_COLUMN,
    CsvLayout,
    infer_types_with_headers,
)

log = logging.getLogger(__name__)

_IS_NON_EMPTY_LINE = r"line NOT IN ('', '\r')"


@dataclass(frozen=True)
class CsvFiles:
    """Reader for a CSV file, directory or glob."""

    spark: SparkSession = field(repr=False)
    path: str

    def read(self) -> DataFrame:
        """Return one row per record, malformed line or empty line, with the raw text in ``line``.

        ``file_name`` is the full path and ``line_no`` is the 1-based line number within the file.
        ``line_id`` numbers lines across all files in name order. ``header`` lists the file's column
        names; it is null if the file has no well-formed header, and therefore no records.
        """
        return self._records

    def widen(self, declared: CsvLayout, reserved: Collection[str] = ()) -> CsvLayout:
        """Extend the declared layout with the extra columns common to all files.

        Extra columns get inferred types and sanitized names that avoid ``reserved``. Raises
        ``SourceError`` if a file lacks a declared column, since cleaning would otherwise silently
        drop all its rows.
        """
        common_cols = [
            name for name, in_all_files in self._columns.items() if in_all_files
        ]
        if self._columns and (
            missing_cols := [c for c in declared.headings if c not in common_cols]
        ):
            raise SourceError(
                f"A file in {self.path} lacks the columns {', '.join(missing_cols)}."
            )
        if skipped_cols := self._columns.keys() - {*common_cols, INDEX_COLUMN}:
            log.warning(
                "Left out columns that only some files have: %s", sorted(skipped_cols)
            )

        extra_cols = [
            name
            for name in common_cols
            if name not in (*declared.headings, INDEX_COLUMN)
        ]
        fields, renamed = list(declared.fields), {}
        for column in self._typed(extra_cols):
            name = re.sub(r"[^A-Za-z0-9_]+", "_", column.name)
            while name.lower() in {
                *reserved,
                *(existing.name.lower() for existing in fields),
            }:
                name += f"_{declared.name}"
            fields.append(StructField(name, column.dataType))
            renamed[name] = column.name
        return replace(declared, fields=StructType(fields), renamed=renamed)

    def inferred_layout(self) -> CsvLayout:
        """Infer a layout from all headers, using the narrowest type that fits each column."""
        if not self._types:
            raise SourceError(f"{self.path} holds no record.")
        return CsvLayout("CSV", StructType(self._typed(list(self._columns))))

    def _typed(self, names: list[str]) -> list[StructField]:
        return [
            StructField(n, DataType.fromDDL(self._types.get(n, "double")))
            for n in names
        ]

    @cached_property
    def _types(self) -> dict[str, str]:
        inferred = infer_types_with_headers(self._records)
        return dict(inferred.select("column_name", "inferred_type").collect())

    @cached_property
    def _columns(self) -> dict[str, bool]:
        """Map each column name, in first-seen order, to whether it appears in every header."""
        header_columns = self._files.rows.select(
            "first_line_id", F.posexplode("header").alias("at", "name")
        )
        column_stats = header_columns.groupBy("name").agg(
            F.min(F.struct("first_line_id", "at")).alias("first_use"),
            F.count("*").alias("files"),
            F.count_if(F.col("at") == 0).alias("leads"),
        )
        columns = sorted(column_stats.collect(), key=lambda column: column.first_use)
        header_count = sum(column.leads for column in columns)
        return {column.name: column.files == header_count for column in columns}

    @cached_property
    def _records(self) -> DataFrame:
        offsets = self._splits.select("split", "start", "before")
        lines = lookup(self._scan, offsets, ["split"], ["position"]).selectExpr(
            "before + position - start AS line_id", "file_name", "line"
        )
        with_record_id = lookup(
            lines, _find_multiline_records(lines, self._files), ["line_id"], ["line_id"]
        )
        concat_expr = "array_join(array_sort(collect_list(struct(line_id, line))).line, '\\n') AS line"
        multiline_records = (
            with_record_id.filter("record_id IS NOT NULL")
            .groupBy(F.col("record_id").alias("line_id"), "file_name")
            .agg(F.expr(concat_expr))
        )
        records = (
            with_record_id.filter("record_id IS NULL")
            .select(multiline_records.columns)
            .union(multiline_records)
        )
        return (
            self._files.attach_to(records, ["line_id"], base_rows="lines")
            .filter("header IS NULL OR line_id != header_id")
            .select(
                "line_id",
                "file_name",
                _strip_carriage_return(F.col("line")).alias("line"),
                F.expr("line_id - first_line_id + 1 AS line_no"),
                "header",
            )
        )

    @cached_property
    def _scan(self) -> DataFrame:
        try:
            raw_lines = self.spark.read.text(self.path, lineSep="\n")
        except AnalysisException as error:
            raise SourceError(
                f"{self.path} is absent or unreadable: {error}"
            ) from error
        # Checkpoint because a rescan could split the files differently if the executor count changes.
        return materialize(
            raw_lines.selectExpr(
                "value AS line",
                "_metadata.file_path AS file_name",
                "_metadata.file_block_start",
                "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
                "monotonically_increasing_id() AS position",
            )
        )

    @cached_property
    def _splits(self) -> DataFrame:
        """File splits with their line offsets (``before``), used to number lines without a sort."""
        splits = self._scan.groupBy("file_name", "file_block_start", "split").agg(
            F.count("*").alias("lines"),
            F.min("position").alias("start"),
            F.expr(
                f"min(IF({_IS_NON_EMPTY_LINE}, struct(position, line), NULL)) AS first_filled"
            ),
        )
        ordered = OrderedGroups.of(splits, [], ["file_name", "file_block_start"])
        return materialize(ordered.running_total(F.col("lines")))

    @cached_property
    def _files(self) -> LookupTable:
        first_line_expr = "struct(before + first_filled.position - start AS line_id, first_filled.line)"
        files = self._splits.groupBy("file_name").agg(
            F.min("before").alias("first_line_id"),
            F.sum("lines").alias("lines"),
            F.expr(f"min(IF(first_filled IS NULL, NULL, {first_line_expr})) AS top"),
        )
        with_header = files.withColumn(
            "line", _strip_carriage_return(F.col("top.line"))
        ).withColumns(
            {"header_id": F.col("top.line_id"), "header": parse_header("line")}
        )
        return LookupTable.of(with_header.drop("top", "line"), ["file_name"])


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _find_multiline_records(lines: DataFrame, files: LookupTable) -> DataFrame:
    """Map each ``line_id`` in a multiline record to ``record_id``, the ID of its first line.

    Candidates are *spans* from one line with an odd number of quotes to the next. Validity and
    delimiter counts are computed per line and aggregated per span, so the lines of an invalid
    span are never collected.
    """
    line = F.col("line")
    quoted_lines = lines.filter(line.contains('"')).select(
        "file_name",
        "line_id",
        has_odd_quotes("line").alias("is_odd"),
        F.when(has_odd_quotes("line"), count_delimiters(line)).alias("as_first"),
        count_delimiters(F.concat(F.lit('"'), line)).alias("as_later"),
    )
    stack_expr = """stack(2, before, as_later, is_odd, IF(is_odd, before + 1, 0L), as_first, false)
               AS (span, separators, closes)"""
    is_well_formed = "bool_or(closes) AND count(separators) = count(*)"
    spans = (
        OrderedGroups.of(quoted_lines, ["file_name"], ["line_id"])
        .running_total(F.col("is_odd").cast("int"))
        .selectExpr("file_name", "line_id", stack_expr)
        .filter("span > 0")
        .groupBy("file_name", "span")
        .agg(
            F.min("line_id").alias("record_id"),
            F.max("line_id").alias("last_id"),
            F.expr(f"IF({is_well_formed}, sum(separators) + 1, NULL) AS fields"),
        )
    )
    valid_spans = (
        files.attach_to(spans, ["span"], base_rows="lines")
        .filter("fields = array_size(header)")
        .select("file_name", "span", "record_id", "last_id")
    )

    # A closing line can look like an opening one, so keep every other span in an overlapping chain.
    ranked = OrderedGroups.of(valid_spans, ["file_name"], ["span"]).running_total(
        F.lit(1)
    )
    with_chain_id = ranked.selectExpr(
        "file_name", "span - before AS chain", "record_id", "last_id"
    )
    chains = OrderedGroups.of(with_chain_id, ["file_name", "chain"], ["record_id"])
    records = chains.running_total(F.lit(1)).filter("before % 2 = 0")
    return records.selectExpr(
        "record_id", "explode(sequence(record_id, last_id)) AS line_id"
    )
