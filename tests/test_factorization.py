from collections import Counter, defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from footfall.operators.cleaning import valid_ratings
from footfall.plans import recommendation as queries
from footfall.plans.ingest_sql import LOAD_RATINGS_CSV
from footfall.sources.tables import read_table
from tests.support import (
    data_dir,
    rows_of,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def training(spark, folder):
    return rows_of(valid_ratings(read_table(spark, folder, "ratings")).drop("line_no"))


def brute_force_top_k(
    user_factors: dict, business_factors: dict, rated_pairs: set, k: int
) -> list[tuple]:
    rows = []
    for user, vector in user_factors.items():
        scores = [
            (-np.dot(vector, v), b)
            for b, v in business_factors.items()
            if (user, b) not in rated_pairs
        ]
        rows += [
            (user, rank, b, -float(s))
            for rank, (s, b) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def test_als_model_fits_training_ratings(spark, folder, training):
    model = rows_of(queries.als_factor_model(spark, folder))
    counts = Counter(
        key for u, b, _ in training for key in (("user", u), ("business", b))
    )
    assert {(kind, entity_id): n for kind, entity_id, n, _ in model} == counts

    vectors = {(kind, entity_id): factors for kind, entity_id, _, factors in model}
    errors = [
        np.dot(vectors["user", u], vectors["business", b]) - stars
        for u, b, stars in training
    ]
    assert {len(factors) for factors in vectors.values()} == {4}
    assert fmean(np.square(errors)) ** 0.5 <= 0.75 * pstdev(
        stars for *_, stars in training
    )


def test_predictions_beat_mean_baseline_on_held_out_pairs(spark, folder, training):
    users, businesses, stars = zip(*training)
    held_out = {
        row[0]: row[1:] for row in rows_of(read_table(spark, folder, "test_pairs"))
    }
    predictions = {
        row[0]: row[-1] for row in rows_of(queries.predict_als(spark, folder))
    }
    warm_start_lines = {
        n for n, (u, b, _) in held_out.items() if u in users and b in businesses
    }
    assert set(predictions) == warm_start_lines

    scored = [
        (held_out[n][2], pred) for n, pred in predictions.items() if held_out[n][2]
    ]
    mean = fmean(stars)
    assert fmean(abs(s - pred) for s, pred in scored) < fmean(
        abs(s - mean) for s, _ in scored
    )


def test_parameter_search_flags_trial_with_lowest_rmse(spark, folder):
    trials = queries.als_parameter_search(spark, folder).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert len({(trial.n_factors, trial.reg_percent) for trial in trials}) == 6
    assert len({trial.n_scored for trial in trials}) == 1
    assert (
        best.test_rmse == min(trial.test_rmse for trial in trials) < best.baseline_rmse
    )


def test_recommended_businesses_are_rated_above_average(spark, folder, training):
    stars_by_business = defaultdict(list)
    for _, business, stars in training:
        stars_by_business[business].append(stars)
    recommendations = rows_of(queries.als_top_recommendations(spark, folder))
    assert len(recommendations) == 10 * len({user for user, *_ in training})
    assert fmean(fmean(stars_by_business[row[2]]) for row in recommendations) > fmean(
        s for *_, s in training
    )


def test_fold_in_refits_only_users_with_new_ratings(spark, folder, training):
    rows = rows_of(queries.als_fold_in(spark, folder))
    vectors = {(kind, entity_id): factors for kind, entity_id, *_, factors in rows}
    incoming_ratings = rows_of(run_sql(LOAD_RATINGS_CSV, folder))
    new_ratings = [row for row in incoming_ratings if ("business", row[1]) in vectors]
    new_counts = Counter(
        key for u, b, _ in new_ratings for key in (("user", u), ("business", b))
    )
    history = defaultdict(list)
    for user, business, stars in training + new_ratings:
        history[user].append((vectors["business", business], stars))
    assert {entity_id for kind, entity_id in vectors if kind == "user"} == set(history)

    for kind, entity_id, n_new, old_factors, factors in rows:
        assert n_new == new_counts[kind, entity_id]
        if kind == "user" and n_new:
            x, stars = map(np.array, zip(*history[entity_id]))
            ridge_solution = np.linalg.solve(
                x.T @ x + 0.2 * len(x) * np.eye(4), x.T @ stars
            )
            assert factors == pytest.approx(ridge_solution) and (
                old_factors is None
            ) == (len(x) == n_new)
        else:
            assert factors == old_factors
    errors_and_stars = [
        (np.dot(vectors["user", u], v) - s, s) for u in history for v, s in history[u]
    ]
    errors, stars = zip(*errors_and_stars)
    assert fmean(np.square(errors)) ** 0.5 <= 0.75 * pstdev(stars)
