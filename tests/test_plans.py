"""Test physical plan properties that query results alone would not reveal."""

import re

import pytest

from tunemill.registry import QUERIES
from tunemill.sources import csv_records, replies
from tunemill.sources.datasets import ARTIST_DETAILS, TRACK_CSV


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan, name):
    """Return the detail section of each plan operator with the given name."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


def test_track_id_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(
        QUERIES["lookup_most_repeated_track"](spark, sample_dir, track_id="T1")
    )
    assert "EqualTo(track_id,T1)" in operators(plan, "Scan")[0]


def test_all_measures_share_one_column_pruned_scan(spark, sample_dir, plan_of):
    for name in ("correlation_matrix", "approx_quartiles"):
        (scan,) = operators(plan_of(QUERIES[name](spark, sample_dir)), "Scan parquet")
        assert "tempo" in scan and "string" not in scan


def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    for name in ("top_artists_per_genre", "top_k_tokens", "top_k_values"):
        limits = operators(
            plan_of(QUERIES[name](spark, sample_dir)), "WindowGroupLimit"
        )
        assert any("Partial" in limit for limit in limits)


def test_reports_on_cleaned_tracks_do_not_shuffle_track_names(
    spark, sample_dir, plan_of
):
    for name in (
        "artist_scorecard",
        "country_type_totals",
        "value_counts",
        "duplicate_count",
    ):
        exchanges = operators(plan_of(QUERIES[name](spark, sample_dir)), "Exchange")
        assert exchanges and not any("track_name" in exchange for exchange in exchanges)


def test_csv_and_json_are_parsed_once_in_jvm(spark, sample_dir, plan_of):
    validated_df = csv_records.validate_records(
        TRACK_CSV.read(spark, sample_dir), csv_records.TRACK_LAYOUT
    )
    lookups = replies.get_successful_lookups(ARTIST_DETAILS.read(spark, sample_dir))
    dfs_by_parser = {
        "regexp_extract_all(": csv_records.select_valid_rows(validated_df),
        "from_json(": lookups.select(replies.build_flat_artist_columns()),
    }
    for parser, df in dfs_by_parser.items():
        plan = plan_of(df)
        assert plan.count(parser) == 1 and "Python" not in plan
