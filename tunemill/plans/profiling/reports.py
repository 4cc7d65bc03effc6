"""Profiling reports for the three sources and the published table.

A profile maps table names to DataFrames. Its ``report`` table holds summary counts in the columns
``section``, ``item`` and ``n``; the other tables hold the supporting detail.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import numeric_columns, quoted, sql_text, text_columns
from tunemill.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tunemill.functions.missing import is_finite_sql
from tunemill.functions.times import (
    local_epoch_seconds,
    parse_local_timestamp,
    parse_partial_date,
    parse_utc_timestamp,
)
from tunemill.operators.correlation import correlation_matrix
from tunemill.operators.distributions import (
    Distribution,
    Series,
    describe_times,
    histogram,
)
from tunemill.operators.duplicates import count_duplicates
from tunemill.operators.frequencies import (
    count_by,
    describe_counts,
    top_per_group,
    value_counts,
)
from tunemill.operators.gaps import (
    column_completeness,
    column_info,
    filter_complete_rows,
    incomplete_rows,
    normalize_nulls,
)
from tunemill.operators.joins import LookupTable
from tunemill.operators.reshape import (
    create_local_df,
    melt,
    sum_counts_by_key,
    union_all,
)
from tunemill.operators.texts import melt_non_missing, split_tokens
from tunemill.plans.etl.enrich import UNKNOWN
from tunemill.runtime import materialize, run_concurrently
from tunemill.sources.datasets import ROW_NO
from tunemill.sources.stored import StoredTable

Profile = dict[str, DataFrame]

CATEGORIES = "categories"
TOP_VALUES = 10
HISTOGRAM_BINS = 30
AWARD_TIMES = ("published_at", "updated_at")
TRACK_LABELS = ("artists", "album_name", "track_name", "track_genre")


def write_profile(profile: Profile, folder: str) -> DataFrame:
    """Write each profile table under its name in ``folder`` and return the stored report."""
    spark = profile["report"].sparkSession
    tables = {name: StoredTable(spark, f"{folder}/{name}") for name in profile}
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in profile.items())
    )
    return tables["report"].read()


def profile_tracks(tracks: DataFrame) -> Profile:
    """Profile the raw tracks: nulls, duplicates, top values, explicit content and outliers.

    One scan computes all value and row counts. The incomplete rows, duplicate rows and
    correlations each need an additional scan.
    """
    data = tracks.drop(ROW_NO)
    text_cols = text_columns(data)
    numeric_cols = numeric_columns(data)
    fingerprinted = normalize_nulls(tracks).select("*", *fingerprint(data.columns))
    all_counts = materialize(
        _count_cells_and_rows(fingerprinted, data.columns, numeric_cols)
    )

    text_counts = all_counts.filter("value IS NOT NULL").select(
        "column_name", "value", "n"
    )
    numeric_counts = all_counts.filter(is_finite_sql("number")).selectExpr(
        "column_name", "number", "n"
    )
    row_counts = all_counts.filter("column_name IS NULL")
    first_row_col = f"first_{ROW_NO}"
    distribution, duplicate_lookup = run_concurrently(
        tracks.sparkSession,
        lambda: Distribution(
            Series(tuple(numeric_cols), numeric_counts.toDF("series", "value", "n"))
        ),
        lambda: LookupTable.of(
            row_counts.filter("n > 1").selectExpr(
                *FINGERPRINT_COLUMNS, "n AS copy_count", first_row_col
            ),
            FINGERPRINT_COLUMNS,
        ),
    )
    duplicate_rows = duplicate_lookup.attach_to(
        fingerprinted, [ROW_NO], base_rows="copy_count"
    ).filter("copy_count > 1")

    sum_exprs = {
        ("rows", "raw"): "IF(column_name IS NULL, n, 0)",
        ("rows", "complete"): "IF(column_name IS NULL, n - missing, 0)",
        ("rows", "distinct"): "IF(column_name IS NULL AND missing = 0, 1, 0)",
        ("rows", "tracks"): "IF(column_name = 'track_id' AND value IS NOT NULL, 1, 0)",
        **{
            ("missing", c): f"IF(column_name = {sql_text(c)}, missing, 0)"
            for c in data.columns
        },
        **{
            (
                "explicit",
                flag,
            ): f"IF(column_name = 'explicit' AND value = '{flag}', n, 0)"
            for flag in ("true", "false")
        },
    }
    sections = [
        _sum_sections(all_counts, sum_exprs),
        _top_value_sections(text_counts, TRACK_LABELS),
        _build_section("outliers", distribution.boxes(), "series", "outlier_count"),
    ]
    return {
        "report": union_all(sections),
        "incomplete_rows": incomplete_rows(tracks),
        "duplicated_rows": duplicate_rows.drop(*FINGERPRINT_COLUMNS),
        "text_summary": describe_counts(text_counts, text_cols),
        "correlations": correlation_matrix(filter_complete_rows(data), numeric_cols),
        **_numeric_tables(distribution),
    }


def award_categories(awards: DataFrame) -> DataFrame:
    """Count complete nominations per ``category``, using the same filter as ``profile_awards``."""
    return count_by(filter_complete_rows(_with_award_times(awards)), "category")


def profile_awards(awards: DataFrame) -> Profile:
    """Profile awards: nulls, duplicates, top categories, nominees and artists, and yearly counts."""
    parsed_awards = _with_award_times(awards)
    complete = filter_complete_rows(parsed_awards)
    text_cols = text_columns(complete)
    counts, year_distribution, time_summary = run_concurrently(
        awards.sparkSession,
        lambda: materialize(value_counts(complete, [*text_cols, "year"])),
        lambda: Distribution(Series.of_columns(complete, ["year"])),
        lambda: describe_times(Series.of_columns(complete, AWARD_TIMES)),
    )
    row_counts = count_duplicates(complete).selectExpr(
        "row_count AS complete", "copied_count AS duplicated"
    )
    sections = [
        _totals_section("rows", awards.selectExpr("count(*) AS raw")),
        _totals_section("rows", row_counts),
        _missing_section(parsed_awards),
        _top_value_sections(counts, ["category", "nominee", "artist"]),
        _value_count_sections(counts, ["year"]),
    ]
    return {
        "report": union_all(sections),
        "text_summary": describe_counts(counts, text_cols),
        "time_summary": time_summary,
        CATEGORIES: counts.filter("column_name = 'category'").selectExpr(
            "value AS category", "n"
        ),
        **_numeric_tables(year_distribution),
    }


def profile_artists(extracts: DataFrame) -> Profile:
    """Profile artists: nulls, duplicates, types, top countries and genres, and career end years."""
    artists = normalize_nulls(extracts.drop(ROW_NO))
    end_year = F.when(
        parse_partial_date("end_date").isNotNull(), F.substring("end_date", 1, 4)
    )
    with_end_year = artists.withColumn("end_year", end_year)
    epoch_seconds = artists.select(
        local_epoch_seconds(parse_partial_date("begin_date")).alias("begin_date"),
        local_epoch_seconds(parse_partial_date("end_date")).alias("end_date"),
        local_epoch_seconds(parse_local_timestamp("timestamp")).alias("timestamp"),
    )
    genres = split_tokens(artists, ["genres"]).selectExpr("'genre'", "token")
    melted = melt_non_missing(with_end_year, with_end_year.columns).union(genres)
    counts, time_summary = run_concurrently(
        extracts.sparkSession,
        lambda: materialize(count_by(melted, "column_name", "value")),
        lambda: describe_times(Series.of_columns(epoch_seconds, epoch_seconds.columns)),
    )
    row_counts = count_duplicates(artists).selectExpr(
        "row_count AS raw", "copied_count AS duplicated"
    )
    sections = [
        _totals_section("rows", row_counts),
        _missing_section(artists),
        _value_count_sections(counts, ["type", "end_year"]),
        _top_value_sections(counts, ["country", "genre"]),
    ]
    return {
        "report": union_all(sections),
        "text_summary": describe_counts(counts, artists.columns),
        "time_summary": time_summary,
    }


def profile_published(published: DataFrame) -> Profile:
    """Profile the published table: shape, non-missing counts, winners and countries.

    One scan computes the completeness of every retained column by country and winner. The report
    sections are aggregated from that result.
    """
    spark = published.sparkSession
    country = F.coalesce("country", F.lit(UNKNOWN)).alias("country")
    completeness = materialize(
        column_completeness(published, country, "winner").drop("char_count")
    )
    # A group's row count is repeated for every column, so take it from just one.
    group_counts = completeness.filter(F.col("column_name") == published.columns[0])
    sum_exprs = {
        ("shape", "rows"): "row_count",
        ("winner", "true"): "IF(winner, row_count, 0)",
        ("winner", "false"): "IF(NOT winner, row_count, 0)",
    }
    column_count_rows = [("shape", "columns", len(published.columns))]
    # An empty table has no groups, but its columns must still be reported.
    column_names = create_local_df(
        spark, [(name,) for name in published.columns], "column_name STRING"
    )
    filled_counts = sum_counts_by_key(
        [column_names, completeness.select("column_name", "filled_count")],
        ["column_name"],
    )
    sections = [
        _sum_sections(group_counts, sum_exprs),
        create_local_df(
            spark, column_count_rows, "section STRING, item STRING, n BIGINT"
        ),
        _build_section("filled", filled_counts, "column_name", "filled_count"),
        _build_section(
            "country",
            count_by(group_counts, "country", weight="row_count"),
            "country",
            "n",
        ),
    ]
    return {"report": union_all(sections)}


def _with_award_times(awards: DataFrame) -> DataFrame:
    return awards.withColumns(
        {name: F.unix_seconds(parse_utc_timestamp(name)) for name in AWARD_TIMES}
    )


def _count_cells_and_rows(
    fingerprinted: DataFrame, columns: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Count values per column, plus whole rows under a null ``column_name``.

    Cells of complete rows are grouped by ``value`` or ``number``, and whole rows by fingerprint.
    ``n`` is the group size, and ``missing`` counts the group's null cells or incomplete rows.
    """
    stack_rows = [f"NULL, NULL, NULL, {', '.join(FINGERPRINT_COLUMNS)}, NOT _complete"]
    for name in columns:
        cell_expr = f"IF(_complete, {quoted(name)}, NULL)"
        value_exprs = (
            f"NULL, double({cell_expr})"
            if name in numeric_cols
            else f"string({cell_expr}), NULL"
        )
        stack_rows.append(
            f"{sql_text(name)}, {value_exprs}, NULL, NULL, {quoted(name)} IS NULL"
        )
    keys = ["column_name", "value", "number", *FINGERPRINT_COLUMNS]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(keys)}, is_missing)"
    is_complete = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return (
        fingerprinted.selectExpr("*", f"{is_complete} AS _complete")
        .selectExpr(ROW_NO, stack_expr)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_missing").alias("missing"),
            F.min(ROW_NO).alias(f"first_{ROW_NO}"),
        )
    )


def _sum_sections(df: DataFrame, sum_exprs: Mapping[tuple[str, str], str]) -> DataFrame:
    """Build one report row per (section, item) key by summing its SQL expression over ``df``."""
    row_exprs = (
        f"struct({sql_text(section)} AS section, {sql_text(item)} AS item,"
        f" coalesce(sum({expr}), 0) AS n)"
        for (section, item), expr in sum_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(row_exprs)}) AS sums").select(
        F.inline("sums")
    )


def _numeric_tables(distribution: Distribution) -> Profile:
    return {
        "numeric_summary": distribution.describe(),
        "histograms": histogram(distribution.series, HISTOGRAM_BINS),
        "boxes": distribution.boxes(),
    }


def _build_section(
    name: str, df: DataFrame, item_col: str, count_col: str
) -> DataFrame:
    return df.select(F.lit(name), item_col, count_col).toDF("section", "item", "n")


def _totals_section(name: str, totals: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into a section with one item per column."""
    return _build_section(
        name, melt(totals, totals.columns, as_type="bigint"), "column_name", "value"
    )


def _missing_section(df: DataFrame) -> DataFrame:
    return _build_section("missing", column_info(df), "column_name", "missing_count")


def _value_count_sections(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one section per column with all its value counts."""
    selected_counts = counts.filter(F.col("column_name").isin(*columns))
    return selected_counts.selectExpr("column_name AS section", "value AS item", "n")


def _top_value_sections(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one section per column with its most frequent values."""
    return top_per_group(
        _value_count_sections(counts, columns), TOP_VALUES, "section", "item"
    ).drop("place")
