import random

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.quality import STATISTICS, QualityModel, compute_document_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, load_sample_rows
from tests.support import data_dir, rows_of, table


def test_predicts_label_of_held_out_sample_documents(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in load_sample_rows("sf0.1", "labels")
    }
    predictions = queries.document_quality(spark, data_dir("sf0.1")).collect()
    assert len(predictions) == len(load_sample_rows("sf0.1", "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_scores_match_gaussian_posterior_when_classes_differ_only_in_variance(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(0, std, (n, len(STATISTICS))) for std, n in [(2, 99), (1, 299)]
    ]
    points = np.vstack(classes)

    def unnormalized_posterior(samples: np.ndarray) -> np.ndarray:
        centered = points - samples.mean(axis=0)
        covariance = np.cov(samples.T, bias=True)
        sq_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            (len(samples) + 1)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = [(n, int(n >= 99), point) for n, point in enumerate(points.tolist())]
    rows = table(spark, rows, "doc_id long, quality int, statistics array<double>")
    scored = QualityModel.fit(rows, to_pooled=0, to_sphere=1e-12).score(rows)
    bad, good = map(unnormalized_posterior, classes)
    assert [score for *_, score in rows_of(scored)] == pytest.approx(
        good / (good + bad), abs=1e-8
    )


def test_shrinkage_regularizes_class_with_fewer_samples_than_features(spark):
    rng = np.random.default_rng(0)
    stds = np.arange(1, len(STATISTICS) + 1)
    classes = [rng.normal(mean, stds, (n, len(stds))) for mean, n in [(1, 3), (0, 60)]]
    points = np.vstack(classes)
    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    pooled_cov = (4 * class_covs[0] + 61 * class_covs[1]) / 65
    variances = points.var(axis=0)

    def unnormalized_posterior(
        samples: np.ndarray, class_cov: np.ndarray
    ) -> np.ndarray:
        centered = points - samples.mean(axis=0)
        shrunk_cov = 0.7 * class_cov + 0.3 * pooled_cov
        covariance = (
            0.8 * shrunk_cov
            + 0.2 * np.diag(variances) * (np.diag(shrunk_cov) / variances).mean()
        )
        sq_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            (len(samples) + 1)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = [(n, int(n >= 3), point) for n, point in enumerate(points.tolist())]
    rows = table(spark, rows, "doc_id long, quality int, statistics array<double>")
    scored = QualityModel.fit(rows, to_pooled=0.3, to_sphere=0.2).score(rows)
    bad, good = map(unnormalized_posterior, classes, class_covs)
    assert [score for *_, score in rows_of(scored)] == pytest.approx(
        good / (good + bad), abs=1e-8
    )


@pytest.mark.parametrize("labels", [[0, 1, 1, None, 7], [1], [None]])
def test_scores_edge_case_rows_regardless_of_labels(spark, labels):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 200_000)] * 2
    rows = [(None, text, labels[n % len(labels)]) for n, text in enumerate(texts)]
    keep = ["text", "quality", "statistics", "score"]
    features = compute_document_statistics(
        documents(spark, rows, "quality int"), keep=keep
    )
    scored = rows_of(QualityModel.fit(features).score(features).select("text", "score"))
    assert len(scored) == len(texts) == 2 * len(set(scored))
    assert all(0 <= score <= 1 for _, score in scored)
    if len(labels) == 1:
        assert [score for _, score in scored] == pytest.approx(
            [21 / 22 if labels[0] else 0.5] * 20
        )


def test_empty_input(spark):
    features = compute_document_statistics(
        documents(spark, [], "quality int"), keep=["quality"]
    )
    assert QualityModel.fit(features).score(features).count() == 0
