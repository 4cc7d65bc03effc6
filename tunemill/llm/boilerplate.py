"""Line-level deduplication based on per-host frequency.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages. The
same line may be content elsewhere, and lines common across the web but rare on each host are kept.

Only line hashes are counted, with map-side partial aggregation. The boilerplate set stays small
even for large hosts: its size is at most the mean number of lines per page divided by the ratio.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.llm.rows import column, row_key
from tunemill.llm.words import WHITE_SPACE, let
from tunemill.operators.joins import LookupTable, lookup
from tunemill.runtime import materialize


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    host_column: str = "host",
    id_column: str = "page_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove boilerplate lines and add ``n_dropped_lines``, keeping all rows and columns.

    A line is removed from all of a host's pages if it appears on strictly more than ``max_ratio``
    of them and on at least ``min_pages``. Text is split on line feeds, and lines are trimmed and
    compared by 64-bit hash. Blank lines are always kept.

    Null text stays null but counts as a page, and long text is never truncated. Pages with a null
    host are unchanged. Duplicate rows count separately, IDs may be null, and empty input produces
    empty output. An existing ``n_dropped_lines`` column is replaced.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    keyed_df = pages.drop("n_dropped_lines").select(
        F.struct("*").alias("row"),
        row_key(id_column, text_column),
        column(host_column).cast("string").alias("host"),
    )
    lines = F.split(F.col("row")[text_column].cast("string"), "\n")
    host_lookup = LookupTable.of(
        _boilerplate_by_host(keyed_df, lines, max_ratio, min_pages), ["host"]
    )

    def filter_lines(all_lines: Column) -> Column:
        content = F.filter(
            all_lines,
            lambda line: ~_sorted_array_contains(
                F.col("boilerplate"), _line_hash(line)
            ),
        )
        return let(
            content,
            lambda content_lines: F.struct(
                F.array_join(content_lines, "\n").alias("text"),
                F.zeroifnull(
                    F.array_size(all_lines) - F.array_size(content_lines)
                ).alias("dropped"),
            ),
        )

    cleaned_df = host_lookup.attach_to(keyed_df, ["row_key"], "pages").withColumn(
        "cut", let(lines, filter_lines)
    )
    updated_row = F.col("row").withField(quoted(text_column), F.col("cut.text"))
    dropped_count = F.col("cut.dropped").cast("long").alias("n_dropped_lines")
    return cleaned_df.withColumn("row", updated_row).select("row.*", dropped_count)


def _boilerplate_by_host(
    pages: DataFrame, lines: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and sorted ``boilerplate`` hashes, if any."""
    page_counts_df = materialize(pages.groupBy("host").agg(F.count("*").alias("pages")))
    hashes = F.array_distinct(F.transform(lines, _line_hash))
    candidates_df = materialize(
        pages.filter("host IS NOT NULL")
        .select("host", F.explode_outer(hashes).alias("line"))
        .filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    boilerplate_df = (
        lookup(candidates_df, page_counts_df, ["host"], ["line"])
        .filter(F.col("count") / F.col("pages") > max_ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )
    return page_counts_df.join(boilerplate_df, "host", "left")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _sorted_array_contains(sorted_array: Column, target: Column) -> Column:
    """Binary search the array to avoid quadratic time on long pages with large boilerplate sets."""
    exponents = F.sequence(
        F.ceil(F.log2(F.array_size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )

    def search(value: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, next_index) <= value, next_index
            ).otherwise(index)

        return F.get(
            sorted_array, F.aggregate(exponents, F.lit(0), advance)
        ).eqNullSafe(value)

    return let(target, search)
