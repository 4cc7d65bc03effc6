"""Audits of incoming data: CSV files, crawl runs and corrected award rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import parse_utc_timestamp
from tunemill.operators.gaps import normalize_nulls
from tunemill.runtime import materialize
from tunemill.sources import replies
from tunemill.sources.csv_records import VERDICTS, CsvLayout, validate_records


def verdicts_per_file(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count each file's lines by validation result: skipped, malformed, type mismatch or valid."""
    count_exprs = (
        F.expr(f"count_if(verdict = '{name}') AS {name}_count") for name in VERDICTS
    )
    validated_df = validate_records(records, layout)
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *count_exprs
    )


def reconcile_runs(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count each crawl run's total and successful requests, and listed artists it never fetched."""
    requests_df = materialize(_distinct_requests(pages, lookups))
    per_run_df = requests_df.groupBy("run_id").agg(
        F.expr("count_if(is_page) AS page_count"),
        F.expr("count_if(is_page AND good) AS good_pages"),
        F.expr("count_if(NOT is_page) AS lookup_count"),
        F.expr("count_if(NOT is_page AND good) AS good_lookups"),
        F.expr("min(fetched_at) AS started_at"),
        F.expr("max(fetched_at) AS ended_at"),
    )
    id_counts_df = (
        requests_df.filter("good")
        .select("run_id", "is_page", F.explode("artist_ids").alias("artist_id"))
        .groupBy("run_id", "artist_id")
        .agg(
            F.bool_or("is_page").alias("listed"),
            F.bool_and("is_page").alias("unresolved"),
        )
        .filter("listed AND artist_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("listed_ids"),
            F.count_if("unresolved").alias("unresolved_ids"),
        )
    )
    return per_run_df.join(id_counts_df, "run_id", "left").selectExpr(
        "* EXCEPT (started_at, ended_at, listed_ids, unresolved_ids)",
        "coalesce(listed_ids, 0) AS listed_ids",
        "coalesce(unresolved_ids, 0) AS unresolved_ids",
        "started_at",
        "ended_at",
    )


def find_unfetched_artists(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find IDs for the next crawl: those on a search page with no successful lookup in any run."""
    exploded_df = _distinct_requests(pages, lookups).withColumn(
        "artist_id", F.explode("artist_ids")
    )
    per_artist_df = exploded_df.groupBy("artist_id").agg(
        F.expr("count_if(is_page) AS times_listed"),
        F.expr("min(IF(is_page, fetched_at, NULL)) AS first_listed_at"),
        F.expr("count_if(NOT is_page) AS failed_lookups"),
        F.expr("max(IF(is_page, NULL, fetched_at)) AS last_tried_at"),
        F.expr("bool_or(good AND NOT is_page) AS obtained"),
    )
    needs_fetch = "artist_id IS NOT NULL AND times_listed > 0 AND NOT obtained"
    return per_artist_df.filter(needs_fetch).drop("obtained")


def get_latest_nominations(awards: DataFrame) -> DataFrame:
    """Return the latest ``winner`` value for each nomination and flag conflicting versions.

    Unparseable update timestamps sort earliest. Ties prefer true, then false, then null.
    """
    parsed_df = normalize_nulls(awards).withColumn(
        "updated", parse_utc_timestamp("updated_at")
    )
    return parsed_df.groupBy("year", "category", "nominee", "artist").agg(
        F.expr("max(struct(updated, winner)).winner AS winner"),
        F.expr("max(updated) AS last_updated"),
        F.expr("count(*) AS row_count"),
        F.expr("coalesce(min(winner) != max(winner), false) AS disputed"),
    )


def _distinct_requests(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return deduplicated searches and lookups with the ``artist_ids`` each listed or requested."""
    common_exprs = ("run_id", "fetched_at", f"outcome = '{replies.GOOD}' AS good")
    searches_df = replies.parse_pages(pages).selectExpr(
        *common_exprs,
        "true AS is_page",
        "page_id AS request_id",
        "reply.artists.id AS artist_ids",
    )
    fetches_df = replies.parse_lookups(lookups).selectExpr(
        *common_exprs,
        "false AS is_page",
        "lookup_id AS request_id",
        "array(artist_id) AS artist_ids",
    )
    return searches_df.unionByName(fetches_df).distinct()
