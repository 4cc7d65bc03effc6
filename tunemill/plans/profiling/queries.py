"""Profiling queries for a data directory: full profiles and individual statistics.

Null markers and NaN are treated as missing throughout, and duplicate rows are included in counts.
Full profiles also write their detail tables; pass ``folder`` to retain them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.missing import nullify_markers
from tunemill.functions.missing import NULL_MARKERS
from tunemill.functions.times import parse_partial_date, parse_utc_timestamp
from tunemill.operators import (
    correlation,
    dates,
    distributions,
    duplicates,
    frequencies,
    gaps,
    sketches,
    texts,
)
from tunemill.operators.distributions import Distribution, Series
from tunemill.operators.reshape import union_with_label, sum_counts_by_key
from tunemill.plans.profiling import reports
from tunemill.plans.profiling.cohorts import ALL, REPEATED, UNIQUE, popularity_cohorts
from tunemill.plans.profiling.reports import (
    AWARD_TIMES,
    HISTOGRAM_BINS,
    TOP_VALUES,
    TRACK_LABELS,
)
from tunemill.runtime import scratch_folder
from tunemill.sources.datasets import ARTIST_EXTRACTS, AWARDS, MEASURES, ROW_NO, TRACKS
from tunemill.sources.stored import StoredTable

_ARTIST_LISTS = ("genres", "tags")
_ARTIST_DATES = ("begin_date", "end_date")
_COHORT_BINS = 10


def profile_tracks(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Profile the raw tracks: row counts, nulls, top values, explicit share and outliers."""
    return _stored(spark, reports.profile_tracks(TRACKS.read(spark, data_dir)), folder)


def profile_awards(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Profile the awards: row counts, nulls, top categories and names, and rows per year."""
    return _stored(spark, reports.profile_awards(AWARDS.read(spark, data_dir)), folder)


def award_categories(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count complete nominations for every award category, not just the report's top ten.

    The result is written to ``categories`` in ``folder``, the same path ``profile_awards`` uses.
    """
    folder = folder or scratch_folder(spark, "profile")
    output = StoredTable(spark, f"{folder}/{reports.CATEGORIES}")
    output.replace(reports.award_categories(AWARDS.read(spark, data_dir)))
    return output.read()


def profile_artists(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Profile the artist extracts: row counts, nulls, types, countries, genres and end years."""
    return _stored(
        spark, reports.profile_artists(ARTIST_EXTRACTS.read(spark, data_dir)), folder
    )


def head_rows(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` track rows, ordered by ``row_no``."""
    return _tracks(spark, data_dir).orderBy(ROW_NO).limit(rows)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of each source column."""
    return _profile_sources(spark, data_dir, gaps.column_info)


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null marker in each string column.

    A marker can be a valid value, such as the country code ``NA``; these counts show how much
    data is lost by treating it as null.
    """
    return _profile_sources(spark, data_dir, gaps.marker_counts)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track rows with missing values, listing the affected columns in ``missing_columns``.

    Cleaning drops exactly these rows as incomplete.
    """
    return gaps.incomplete_rows(TRACKS.read(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and distinct row count of each source."""
    counts = _profile_sources(
        spark,
        data_dir,
        lambda df: duplicates.count_duplicates(gaps.normalize_nulls(df)),
    )
    return counts.drop("copied_count")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate track rows, with the size and first row of each duplicate group."""
    return duplicates.find_duplicate_rows(_tracks(spark, data_dir), ROW_NO)


def repeat_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows after the first for each track ID, numbered by ``occurrence`` from 2."""
    return duplicates.find_repeat_occurrences(
        _tracks(spark, data_dir), "track_id", ROW_NO
    )


def flag_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each track row shares its track ID or its artists with another row."""
    keys = ["track_id", "artists"]
    return duplicates.flag_repeated(
        _tracks(spark, data_dir).select(ROW_NO, *keys), keys, ROW_NO
    )


def lookup_most_repeated_track(
    spark: SparkSession, data_dir: str, *, track_id: str | None = None
) -> DataFrame:
    """Return all rows for ``track_id``, which defaults to the most frequent track ID."""
    if track_id is None:
        track_id = frequencies.most_frequent(_tracks(spark, data_dir), "track_id")
    # Filter before normalizing null markers so that predicate pushdown can skip row groups.
    matches_id = (F.col("track_id") == track_id) & F.lit(track_id not in NULL_MARKERS)
    return gaps.normalize_nulls(TRACKS.read(spark, data_dir).filter(matches_id))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each descriptive artist column, each with its first row."""
    columns = [
        *_ARTIST_LISTS,
        "begin_area",
        "type",
        "release_groups",
        *_ARTIST_DATES,
        "timestamp",
    ]
    return frequencies.distinct_values(
        ARTIST_EXTRACTS.read(spark, data_dir), columns, ROW_NO
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct complete rows per track ID that cleaning will have to merge."""
    complete = gaps.filter_complete_rows(TRACKS.read(spark, data_dir).drop(ROW_NO))
    return frequencies.count_by(
        duplicates.fingerprint_rows(complete, "track_id").distinct(), "track_id"
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and percentages for the explicit flag, time signature and genre."""
    columns = ["explicit", "time_signature", "track_genre"]
    return frequencies.value_shares(TRACKS.read(spark, data_dir), columns)


def top_k_values(
    spark: SparkSession, data_dir: str, *, k: int = TOP_VALUES
) -> DataFrame:
    """Return the ``k`` most frequent names, titles, genres and countries in the sources."""
    label_columns = {*TRACK_LABELS, "category", "nominee", "artist", "country"}

    def get_top_values(df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name in label_columns]
        return frequencies.top_per_group(frequencies.value_counts(df, columns), k)

    return _profile_sources(spark, data_dir, get_top_values)


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count award rows, career starts and career ends per year, omitting years with no events."""
    artists = ARTIST_EXTRACTS.read(spark, data_dir)
    events = [
        AWARDS.read(spark, data_dir).selectExpr("year", "1 AS award_rows"),
        artists.select(F.year(parse_partial_date("begin_date")), F.lit(1)).toDF(
            "year", "career_starts"
        ),
        artists.select(F.year(parse_partial_date("end_date")), F.lit(1)).toDF(
            "year", "career_ends"
        ),
    ]
    return (
        sum_counts_by_key(events, ["year"]).filter("year IS NOT NULL").orderBy("year")
    )


def describe_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and top value of each string column in the sources."""
    return _profile_sources(spark, data_dir, frequencies.describe_text)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each artist's genre and tag lists into untrimmed tokens with their positions."""
    return texts.split_tokens(
        ARTIST_EXTRACTS.read(spark, data_dir), _ARTIST_LISTS, [ROW_NO]
    )


def top_k_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artist genres and the top ten tags, after trimming whitespace."""
    tokens = texts.split_tokens(
        ARTIST_EXTRACTS.read(spark, data_dir), _ARTIST_LISTS, trim=True
    )
    counts = frequencies.count_by(tokens, "column_name", "token")
    return frequencies.top_per_group(counts, TOP_VALUES, item="token")


def parse_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct award timestamp string with its UTC instant, or null if unparseable."""
    return dates.parse_instants(AWARDS.read(spark, data_dir), AWARD_TIMES)


def parse_datetime_strict(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Flag whether each non-missing artist end date is a valid ``yyyy-MM-dd`` date.

    If ``strict`` is set, the first invalid date fails the job.
    """
    artists = ARTIST_EXTRACTS.read(spark, data_dir)
    return dates.validate_dates(artists, "end_date", ROW_NO, strict=strict)


def parse_free_form_dates(
    spark: SparkSession, data_dir: str, *, day_first: bool = False
) -> DataFrame:
    """Parse artist begin and end dates, including formats that cleaning would set to null.

    Returns one row per non-missing value, with the date, its precision and any ambiguity. A
    string such as ``3/4/1970`` is parsed month first unless ``day_first`` is set.
    """
    artists = ARTIST_EXTRACTS.read(spark, data_dir)
    return dates.recover_dates(artists, _ARTIST_DATES, [ROW_NO], day_first=day_first)


def describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize award publish and update times: count, mean, range and quartiles, to the second."""
    epoch_seconds = AWARDS.read(spark, data_dir).select(
        [F.unix_seconds(parse_utc_timestamp(name)).alias(name) for name in AWARD_TIMES]
    )
    return _rename_series_column(
        distributions.describe_times(Series.of_columns(epoch_seconds, AWARD_TIMES))
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each track measure: count, mean, sample stddev, range and exact quartiles."""
    return _rename_series_column(
        Distribution(_read_measures(spark, data_dir)).describe()
    )


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 through 100 for each track measure."""
    return _rename_series_column(
        Distribution(_read_measures(spark, data_dir)).quantiles(range(101))
    )


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the 1.5 * IQR fences for each track measure."""
    return _rename_series_column(
        Distribution(_read_measures(spark, data_dir)).outlier_counts()
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers counted by ``iqr_outlier_counts``, with row number, track ID and side."""
    tracks = TRACKS.read(spark, data_dir)
    outliers = distributions.find_outliers(tracks, MEASURES, keep=[ROW_NO, "track_id"])
    return outliers.select(ROW_NO, "column_name", "track_id", "value", "side")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot stats for track measures, repeated tracks' popularity and award years."""
    tracks_with_id = TRACKS.read(spark, data_dir).filter(
        nullify_markers("track_id").isNotNull()
    )
    repeated = popularity_cohorts(tracks_with_id, [REPEATED], prefix="popularity_")
    years = AWARDS.read(spark, data_dir).selectExpr("year AS award_year")
    series = (
        _read_measures(spark, data_dir)
        + repeated
        + Series.of_columns(years, years.columns)
    )
    return Distribution(series).boxes()


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each track measure, with 30 equal-width bins from min to max."""
    return _rename_series_column(
        distributions.histogram(_read_measures(spark, data_dir), HISTOGRAM_BINS)
    )


def cohort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin popularity histograms to compare repeated and unique tracks."""
    complete_tracks = gaps.filter_complete_rows(TRACKS.read(spark, data_dir))
    cohorts = popularity_cohorts(complete_tracks, [REPEATED, UNIQUE]).counted()
    return distributions.histogram(cohorts, _COHORT_BINS).withColumnRenamed(
        "series", "cohort"
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 200-point popularity density curves for all, repeated and unique tracks.

    The curves are scaled to overlay ten-bin histograms.
    """
    complete_tracks = gaps.filter_complete_rows(TRACKS.read(spark, data_dir))
    cohorts = popularity_cohorts(complete_tracks, [ALL, REPEATED, UNIQUE])
    return distributions.kernel_density(cohorts, _COHORT_BINS).withColumnRenamed(
        "series", "cohort"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of track measures."""
    return correlation.correlation_matrix(TRACKS.read(spark, data_dir), MEASURES)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each track measure in one pass, with at most 0.1% rank error."""
    return sketches.approx_quantiles(
        TRACKS.read(spark, data_dir), MEASURES, [25, 50, 75]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in one pass, to within a few percent."""
    return _profile_sources(spark, data_dir, sketches.approx_distinct)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists, albums, titles and genres in at least 0.5% of track rows, in one pass.

    These keys would cause join skew. Values with a share as low as 0.25% may be included.
    """
    return sketches.approx_frequent(
        TRACKS.read(spark, data_dir), TRACK_LABELS, min_share=0.005
    )


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.normalize_nulls(TRACKS.read(spark, data_dir))


def _read_measures(spark: SparkSession, data_dir: str) -> Series:
    return Series.of_columns(TRACKS.read(spark, data_dir), MEASURES)


def _rename_series_column(statistics: DataFrame) -> DataFrame:
    return statistics.withColumnRenamed("series", "column_name")


def _profile_sources(
    spark: SparkSession, data_dir: str, profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = {
        dataset.name: profiler(dataset.read(spark, data_dir).drop(ROW_NO))
        for dataset in (TRACKS, AWARDS, ARTIST_EXTRACTS)
    }
    return union_with_label(profiles, "table_name")


def _stored(
    spark: SparkSession, profile: reports.Profile, folder: str | None
) -> DataFrame:
    return reports.write_profile(profile, folder or scratch_folder(spark, "profile"))
