"""Test the models against NumPy reference results and check their holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import award, frame, track
from tests.support import collect_sorted_rows, run_sql
from tunemill.operators.clustering import assign_clusters
from tunemill.plans.models import forecasts, queries, sound
from tunemill.sources.datasets import AUDIO_FEATURES, AWARDS, TRACKS
from tunemill.statements import render_statement

FEATURES = list(AUDIO_FEATURES)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_deduplicated_tracks(data_dir):
    complete_tracks = run_sql(render_statement("complete_tracks"), data_dir).to_pandas()
    finite_tracks = complete_tracks[np.isfinite(complete_tracks[FEATURES]).all(axis=1)]
    return finite_tracks.sort_values("row_no").drop_duplicates("track_id")


def standardize_features(tracks):
    features = tracks[FEATURES]
    return ((features - features.mean()) / features.std(ddof=0)).to_numpy()


def test_principal_components(spark, data_dir):
    eigenvalues, eigenvectors = np.linalg.eigh(
        load_deduplicated_tracks(data_dir)[FEATURES].corr()
    )
    result = queries.audio_principal_components(spark, data_dir).toPandas()
    assert len(result) == 36
    for component, rows in result.groupby("component"):
        vector = eigenvectors[:, -component]
        expected_loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        assert np.allclose(
            rows.set_index("feature").loading[FEATURES], expected_loadings
        )
        assert np.allclose(rows.eigenvalue, eigenvalues[-component])
        assert np.allclose(rows.explained_share, eigenvalues[-component] / 6)


def assert_factors_match_full_matrix(result, tracks):
    blocks = dict(
        zip(
            FEATURES,
            np.nan_to_num(standardize_features(tracks)).T[:, :, None],
            strict=True,
        )
    )
    for column in (tracks.explicit, tracks.track_genre.str.lower()):
        one_hot = pd.get_dummies(column).to_numpy(float)
        blocks[column.name] = (one_hot - one_hot.mean(axis=0)) / np.sqrt(
            one_hot.mean(axis=0)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(np.hstack(list(blocks.values())).T, ddof=0)
    )
    column_attributes = np.repeat(
        list(blocks), [block.shape[1] for block in blocks.values()]
    )
    assert len(result) == 16
    for component, attribute, eigenvalue, contribution in result:
        assert eigenvalue == pytest.approx(eigenvalues[-component])
        expected = (eigenvectors[column_attributes == attribute, -component] ** 2).sum()
        assert contribution == pytest.approx(expected, abs=1e-7)


def test_mixed_factors_match_full_indicator_matrix(spark, data_dir):
    result = collect_sorted_rows(queries.mixed_factor_analysis(spark, data_dir))
    assert_factors_match_full_matrix(result, load_deduplicated_tracks(data_dir))


@pytest.mark.parametrize(
    ("genres", "components"), [("", 0), ("aa", 0), ("ab", 1), ("abcd", 2)]
)
def test_factors_when_only_genre_varies(spark, genres, components):
    tracks = frame(
        spark, TRACKS, [track(i, str(i), track_genre=g) for i, g in enumerate(genres)]
    )
    factors = collect_sorted_rows(sound.track_factors(tracks))
    assert len(factors) == 8 * components
    for _, attribute, *metrics in factors:
        assert metrics == pytest.approx([1, float(attribute == "track_genre")])
    assert sound.audio_components(tracks).isEmpty()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 8:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(60):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_clusters_converge_near_best_of_ten_kmeans_runs(spark, sample_dir):
    tracks = load_deduplicated_tracks(sample_dir)
    clusters = dict(collect_sorted_rows(queries.audio_clusters(spark, sample_dir)))
    assert set(clusters) == set(tracks.track_id)
    assert_near_best_kmeans_cost(
        standardize_features(tracks), tracks.track_id.map(clusters).to_numpy()
    )


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("shrinkage", [1.0, 0.55], ids=["even", "uneven"])
def test_finds_separated_clusters_regardless_of_size(spark, seed, shrinkage):
    rng = np.random.default_rng(seed)
    weights = shrinkage ** np.arange(8)
    centroids = rng.choice(rng.random((8, 6)), 3000, p=weights / weights.sum())
    features_pdf = pd.DataFrame(rng.normal(centroids, 0.05), columns=FEATURES)
    rows = [
        track(i, str(i), **features)
        for i, features in enumerate(features_pdf.to_dict("records"))
    ]
    clusters = dict(
        collect_sorted_rows(sound.cluster_tracks(frame(spark, TRACKS, rows)))
    )
    assert_near_best_kmeans_cost(
        standardize_features(features_pdf),
        np.array([clusters[str(i)] for i in range(3000)]),
    )


def assert_near_best_kmeans_cost(points, labels):
    distances = squared_distances(
        points, [points[labels == k].mean(axis=0) for k in range(8)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    cost = distances[np.arange(len(points)), labels].sum()
    assert cost <= 1.1 * min(kmeans_cost(points, seed) for seed in range(10))


@pytest.mark.parametrize(
    ("points", "copies"), [(0, 0), (1, 0), (1, 300), (3, 300), (8, 300)]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, points, copies):
    tempos = [10.0**power for power in range(points)] + [1.0] * copies
    tracks = frame(
        spark, TRACKS, [track(i, str(i), tempo=t) for i, t in enumerate(tempos)]
    )
    pairs = {
        (tempos[int(track_id)], label)
        for track_id, label in collect_sorted_rows(sound.cluster_tracks(tracks))
    }
    assert sorted(label for _, label in pairs) == list(range(points))


def test_cluster_refinement_does_not_rescan_input_every_iteration(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    # Use a single Gaussian blob so the centroids take dozens of iterations to converge.
    features_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(6000, 6)), columns=FEATURES
    )
    df = spark.createDataFrame(features_pdf.reset_index()).coalesce(2)
    clusters = dict(
        collect_sorted_rows(
            assign_clusters(df.mapInArrow(count_rows, df.schema), FEATURES, 8)
        )
    )
    assert rows_read.value <= 12 * len(features_pdf)
    assert_near_best_kmeans_cost(
        standardize_features(features_pdf), features_pdf.index.map(clusters).to_numpy()
    )


def test_pruning_points_far_from_boundaries_preserves_clusters(spark, monkeypatch):
    features_pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(3000, 6)), columns=FEATURES
    )
    df = spark.createDataFrame(features_pdf.reset_index()).coalesce(2)
    clusters = collect_sorted_rows(assign_clusters(df, FEATURES, 8))
    monkeypatch.setattr("tunemill.operators.clustering._REACH", np.inf)
    assert collect_sorted_rows(assign_clusters(df, FEATURES, 8)) == clusters


def error_ratio(tracks, forecast):
    """Return the ratio of the forecast's holdout error to that of a linear regression baseline."""
    scored = tracks.merge(forecast, on=["track_id", "popularity"], validate="1:1")
    assert len(scored) == len(forecast) == tracks.popularity.between(0, 100).sum()
    assert (scored.held_out == (scored.row_no % 5 == 0)).all()
    assert scored.predicted.between(0, 100).all()
    design_matrix = np.c_[np.ones(len(scored)), scored[FEATURES]]
    is_holdout = scored.held_out
    baseline = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[~is_holdout], scored.popularity[~is_holdout])[0]
    )
    errors = [
        np.linalg.norm((x - scored.popularity)[is_holdout])
        for x in (scored.predicted, baseline)
    ]
    return errors[0] / errors[1]


def test_genre_and_artist_improve_popularity_forecast(spark, sample_dir):
    forecast = queries.predict_popularity(spark, sample_dir).toPandas()
    assert error_ratio(load_deduplicated_tracks(sample_dir), forecast) < 0.95


def test_uninformative_genres_and_artists_do_not_degrade_forecast(spark):
    rng = np.random.default_rng(2)
    rows = [
        track(
            i,
            str(i),
            popularity=int(rng.integers(101)),
            artists=str(rng.integers(400)),
            track_genre=str(rng.integers(100)),
            **dict(zip(FEATURES, rng.random(6), strict=True)),
        )
        for i in range(5000)
    ]
    forecast = forecasts.forecast_popularity(frame(spark, TRACKS, rows)).toPandas()
    assert error_ratio(pd.DataFrame(rows), forecast) <= 1.01


@pytest.mark.usefixtures("as_if_large")
def test_holdout_popularity_does_not_leak_into_predictions(spark, awkward_dir):
    tracks = TRACKS.read(spark, awkward_dir)
    flipped_popularity = F.expr("IF(row_no % 5 = 0, 100 - popularity, popularity)")
    before, after = (
        dict(
            collect_sorted_rows(
                forecasts.forecast_popularity(df).select("track_id", "predicted")
            )
        )
        for df in (tracks, tracks.withColumn("popularity", flipped_popularity))
    )
    assert before and after == pytest.approx(before)


def roc_auc(labels, scores):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_winner_forecast_beats_popularity_baseline_on_holdout_auc(spark, sample_dir):
    tracks = run_sql(render_statement("nulled_tracks"), sample_dir).to_pandas()
    awards = run_sql(render_statement("extract_awards"), sample_dir).to_pandas()
    awards = awards.dropna(subset=["year", "winner"])
    artist_keys = awards.artist.str.lower().str.strip().replace("", None)
    result = queries.predict_award_winners(spark, sample_dir).toPandas()
    labels = result.set_index(["artist_key", "year"]).won
    assert (
        labels.to_dict() == awards.groupby([artist_keys, "year"]).winner.any().to_dict()
    )
    assert (result.held_out == (result.year >= 2020)).all()

    holdout = result[result.held_out]
    popularity = tracks.groupby(
        tracks.artists.str.lower().str.strip()
    ).popularity.mean()
    baseline = holdout.artist_key.map(popularity).fillna(tracks.popularity.mean())
    assert roc_auc(holdout.won, holdout.probability) > roc_auc(holdout.won, baseline)


@pytest.mark.usefixtures("as_if_large")
def test_holdout_winners_do_not_leak_into_predictions(spark, awkward_dir):
    awards = AWARDS.read(spark, awkward_dir)
    tracks = TRACKS.read(spark, awkward_dir)
    flipped_awards = awards.withColumn(
        "winner", F.expr("IF(year >= 2020, NOT winner, winner)")
    )
    before, after = (
        {
            row[:2]: row[-1]
            for row in collect_sorted_rows(forecasts.forecast_winners(df, tracks))
        }
        for df in (awards, flipped_awards)
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize(
    "years", [[2021], [2001, 2002, 2021]], ids=["no past", "only winners"]
)
def test_winner_forecast_handles_empty_or_single_class_training_set(spark, years):
    awards = frame(spark, AWARDS, [award(year, "Ana") for year in years])
    forecast = forecasts.forecast_winners(awards, frame(spark, TRACKS, []))
    scores = [row[-1] for row in collect_sorted_rows(forecast)]
    assert len(scores) == len(years) and all(0 <= score <= 1 for score in scores)
