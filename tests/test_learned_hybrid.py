import numpy as np
import pytest

from footfall.operators.learned_hybrid import HybridModel
from footfall.plans import recommendation as queries
from footfall.plans.recommendation_sql import PREDICT_MEAN_FIRST
from tests.support import data_dir, rows_of, run_sql, table


def test_model_beats_business_mean_baseline_on_held_out_pairs(spark):
    input_dir = data_dir("sf0.01")
    stars = dict(rows_of(run_sql("SELECT line_no, stars FROM test_pairs", input_dir)))
    predictions = rows_of(queries.predict_learned_hybrid(spark, input_dir))
    baseline = rows_of(run_sql(PREDICT_MEAN_FIRST, input_dir))

    def rmse(rows: list[tuple]) -> float:
        return (
            np.mean([(row[-1] - stars[row[0]]) ** 2 for row in rows if stars[row[0]]])
            ** 0.5
        )

    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    assert all(1 <= row[-1] <= 5 for row in predictions)
    assert rmse(predictions) < 0.87 * rmse(baseline)


def test_cold_start_business_uses_catalog_stars_and_user_bias(spark):
    """Ratings average half a star below the catalog value, with user biases of +1, 0 and -1."""
    catalog_stars = {f"b{n}": 2.5 + n % 4 / 2 for n in range(400)}
    biases = {"kind": 1, "fair": 0, "harsh": -1}
    ratings = [
        (0, u, b, stars - 0.5 + biases[u])
        for b, stars in catalog_stars.items()
        for u in biases
    ]
    businesses = [
        (0, b, None, None, stars, None)
        for b, stars in (catalog_stars | {"new": 4.0}).items()
    ]
    model = HybridModel.fit(
        table(spark, ratings, "ratings"), table(spark, businesses, "businesses")
    )
    pairs = [
        (0, "kind", "new", 1.0),
        (1, "stranger", "new", None),
        (2, "harsh", "b0", None),
    ]
    pairs += [(3, "stranger", "unheard of", None), (4, None, "new", None)]
    predictions = [
        row[-1] for row in rows_of(model.predict(table(spark, pairs, "ratings")))
    ]
    assert predictions[:3] == pytest.approx([4.5, 3.5, 1.0], abs=0.05)
    assert len(predictions) == 4 and 1 <= predictions[3] <= 5
