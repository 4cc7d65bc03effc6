"""Test that sketch estimates match exact results within their error bounds."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from tunemill.operators import sketches
from tunemill.plans.audits.queries import approx_source_overlap
from tunemill.plans.profiling import queries
from tunemill.statements import render_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_result(statement_name, data_dir):
    return run_sql(render_statement(statement_name), data_dir).to_pandas()


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    cells = compute_exact_result("measure_cells", data_dir).dropna(subset="value")
    estimates = collect_sorted_rows(queries.approx_quartiles(spark, data_dir))
    assert len(estimates) == 27
    for name, pct, n, estimate in estimates:
        values = cells.value[cells.series == name]
        assert n == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_distinct_counts_of_small_tables_are_exact(spark, data_dir):
    expected = [
        row[:4]
        for row in collect_sorted_rows(
            run_sql(render_statement("describe_strings"), data_dir)
        )
    ]
    assert (
        collect_sorted_rows(queries.approx_distinct_counts(spark, data_dir)) == expected
    )


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    cells = compute_exact_result("source_cells", data_dir)
    estimates = collect_sorted_rows(queries.approx_frequent_values(spark, data_dir))
    for column in ("artists", "album_name", "track_name", "track_genre"):
        counts = cells.filled_text[cells.column_name == column].value_counts()
        estimates_by_value = {
            value: rest for name, value, *rest in estimates if name == column
        }
        assert set(counts.index[counts >= 0.005 * counts.sum()]) <= set(
            estimates_by_value
        )
        for value, (total, estimate) in estimates_by_value.items():
            assert total == counts.sum()
            assert abs(estimate - counts[value]) <= 0.0025 * total <= counts[value]


def test_overlaps_of_small_tables_are_exact(spark, data_dir):
    keys_by_source = (
        compute_exact_result("name_keys", data_dir)
        .groupby("source")
        .name_key.agg(set)
        .to_dict()
    )
    track_keys = keys_by_source.pop("track")
    expected = [
        (name, len(track_keys), len(keys), len(track_keys & keys))
        for name, keys in keys_by_source.items()
    ]
    assert collect_sorted_rows(approx_source_overlap(spark, data_dir)) == sorted(
        expected
    )


def test_estimates_stay_within_bounds_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, numPartitions=7)
    text_df = df.selectExpr("string(id) AS text")

    (_, n, distinct_count), *_ = collect_sorted_rows(sketches.approx_distinct(text_df))
    assert (n, distinct_count) == (300_000, pytest.approx(300_000, rel=0.03))
    assert (
        collect_sorted_rows(
            sketches.approx_distinct(text_df.union(text_df).repartition(3))
        )[0][2]
        == distinct_count
    )

    overlap = sketches.approx_overlap(
        text_df, {"third": text_df.where("int(text) % 3 = 0")}
    ).first()
    assert overlap.shared_size == pytest.approx(100_000, abs=0.03 * 300_000)

    label_expr = "IF(id % 200 = 0, 'just in', IF(id % 401 = 1, 'just out', string(id)))"
    frequent_df = sketches.approx_frequent(
        df.selectExpr(f"{label_expr} AS text"), ["text"], 0.005
    )
    assert collect_sorted_rows(frequent_df) == [
        ("text", "just in", 300_000, pytest.approx(1500, abs=190))
    ]

    quartiles = collect_sorted_rows(sketches.approx_quantiles(df, ["id"], [25, 50, 75]))
    assert np.allclose(
        [row[3] for row in quartiles], [75_000, 150_000, 225_000], atol=300
    )
