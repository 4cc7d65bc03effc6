"""Award reports by artist, track and country. All inputs are cleaned tables.

The enriched table repeats a track for each of its artist's awards. These reports aggregate each
side by name before joining to avoid double counting and join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.text import strip, stripped_pieces
from tunemill.operators.frequencies import count_by
from tunemill.operators.joins import left_join, lookup
from tunemill.operators.reshape import sum_counts_by_key
from tunemill.operators.texts import strip_columns
from tunemill.plans.etl.enrich import ALWAYS_KEPT, UNKNOWN, match_counts
from tunemill.runtime import materialize

CREDIT_SEPARATOR = ";"
_POPULAR_BANDS = ("high", "very high")
_SUBTOTAL = "ALL"


def award_records(awards: DataFrame) -> DataFrame:
    """Aggregate nominations, wins and year range per ``artist_key`` (an artist or nominee name).

    An award with the same name in both roles counts once.
    """
    artist_key = F.explode(F.array_distinct(F.array(strip("artist"), strip("nominee"))))
    return (
        awards.withColumn("artist_key", artist_key)
        .groupBy("artist_key")
        .agg(
            *_award_counts(),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def build_artist_scorecards(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Return the track count, popular track count and award totals for each track artist."""
    is_popular = F.col("popularity_category").isin(*_POPULAR_BANDS)
    track_counts_df = tracks.groupBy(strip("artists").alias("artist_key")).agg(
        F.count("*").alias("track_count"),
        F.count_if(is_popular).alias("popular_tracks"),
    )
    scorecards_df = track_counts_df.join(award_records(awards), "artist_key", "left")
    return scorecards_df.fillna(0, ["nominations", "wins"])


def bands_by_award_status(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Compute the distribution of tracks across popularity bands for each artist award status."""
    keyed_df = tracks.withColumn("artist_key", strip("artists"))
    status_sql = "CASE WHEN wins > 0 THEN 'winner' WHEN wins = 0 THEN 'nominated' ELSE 'none' END"
    counts_df = (
        count_by(keyed_df, "artist_key", "popularity_category")
        .join(award_records(awards), "artist_key", "left")
        .groupBy(F.expr(status_sql).alias("award_status"), "popularity_category")
        .agg(F.sum("n").alias("track_count"))
    )
    status_total = F.sum("track_count").over(Window.partitionBy("award_status"))
    return counts_df.withColumn("share", F.col("track_count") / status_total)


def count_awards_by_credits(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Count nominations and wins per track across its credited artists, counting each award once.

    Summing per-name totals double counts an award when a track credits both its artist and its
    nominee, so those awards are subtracted once.
    """
    names = F.array_distinct(stripped_pieces("artists", CREDIT_SEPARATOR))
    artists_df = materialize(tracks.select("track_id", names.alias("names")))
    credits_df = artists_df.selectExpr(
        "track_id", "size(names) AS credited", "explode(names) AS name"
    )

    award_totals_df = award_records(awards).selectExpr(
        "artist_key AS name", "artist_key AS required_name", "nominations", "wins"
    )
    corrected_df = materialize(
        award_totals_df.unionByName(_double_count_corrections(awards, credits_df))
    )
    track_awards_df = (
        left_join(credits_df, [corrected_df], ["name"], ["track_id"])
        .selectExpr("track_id", "required_name AS name", "nominations", "wins")
        .join(credits_df, ["track_id", "name"], "left_semi")
    )
    credit_counts_df = artists_df.selectExpr(
        "track_id", "size(names) AS credited_count"
    )
    totals_df = sum_counts_by_key(
        [credit_counts_df, track_awards_df.drop("name")], ["track_id"]
    )
    return totals_df.withColumn("credited_count", F.col("credited_count").cast("int"))


def _double_count_corrections(awards: DataFrame, credits_df: DataFrame) -> DataFrame:
    """Return negative award counts for tracks that credit both ``name`` and ``required_name``.

    Each (artist, nominee) pair uses the name with fewer collaborations as its join key. This avoids
    the fan-out of joining a prolific artist's tracks to all of that artist's nominated works.
    """
    pair_cols = ["artist", "nominee"]
    pairs_df = (
        strip_columns(awards, *pair_cols)
        .filter("artist != nominee")
        .groupBy(pair_cols)
        .agg(*_award_counts())
    )
    pair_names_df = materialize(pairs_df).withColumn(
        "name", F.explode(F.array(*pair_cols))
    )
    collaboration_counts_df = count_by(credits_df.filter("credited > 1"), "name")
    keyed_pairs_df = (
        lookup(pair_names_df, collaboration_counts_df, ["name"], pair_cols)
        .filter("n IS NOT NULL")
        .groupBy(*pairs_df.columns)
        .agg(
            F.min_by("name", F.struct("n", "name")).alias("name"),
            F.count("*").alias("ends"),
        )
    )
    return keyed_pairs_df.filter("ends = 2").selectExpr(
        "name",
        "IF(name = artist, nominee, artist) AS required_name",
        "-nominations AS nominations",
        "-wins AS wins",
    )


def count_awards_by_country_and_decade(
    awards: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count nominations and wins per decade, once for each country matching the artist's name."""
    decade = F.expr("year - pmod(year, 10) AS decade")
    per_artist_df = awards.groupBy(strip("artist").alias("name"), decade).agg(
        *_award_counts()
    )
    countries_df = (
        artists.select(strip("name").alias("name"), "country").dropna().distinct()
    )
    return (
        per_artist_df.join(countries_df, "name", "left")
        .fillna(UNKNOWN, ["country"])
        .groupBy("country", "decade")
        .agg(
            F.sum("nominations").alias("nominations"),
            F.sum("wins").alias("wins"),
            F.count("*").alias("artist_count"),
        )
    )


def enriched_totals(
    tracks: DataFrame, awards: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count enriched rows, tracks and winning tracks by country and type, with subtotals.

    Tracks with the same artist name match the same awards and artist records, so the totals are
    derived from per-name counts without building the enriched table.
    """
    match_counts_df = match_counts(tracks, awards, artists).filter("track_count > 0")
    record_counts_df = count_by(
        artists.withColumn("artists", strip("name")), "artists", *ALWAYS_KEPT
    )
    # A row's winner flag comes from the artist match, or from the nominee match if there is none.
    wins_sql = "IF(by_artist > 0, wins_by_artist, wins_by_nominee)"
    grouping_sets = [
        ["artists", *cols] for cols in (["country", "type"], ["country"], ["type"], [])
    ]
    per_name_df = (
        match_counts_df.join(record_counts_df, "artists", "left")
        .fillna(UNKNOWN, ALWAYS_KEPT)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("sum(rows_by_nominee * coalesce(n, 1)) AS row_count"),
            F.expr("max(track_count) AS track_count"),
            F.expr(f"max(IF({wins_sql} > 0, track_count, 0)) AS winner_tracks"),
        )
    )
    return sum_counts_by_key(
        [per_name_df.drop("artists").fillna(_SUBTOTAL, ALWAYS_KEPT)], ALWAYS_KEPT
    )


def _award_counts() -> list[Column]:
    return [F.count("*").alias("nominations"), F.count_if("winner").alias("wins")]
