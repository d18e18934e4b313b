import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from footfall.llm import queries
from footfall.llm.language_id import K_MEANS_ITERATIONS, LanguageModel
from tests.llm.support import documents, random_text, load_sample_rows
from tests.support import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where the language `mixed` uses two scripts, which one centroid would fit poorly."""
    rng = random.Random(0)
    scripts = [("aa", "plain"), ("bb", "mixed"), ("cc", "mixed")] * 60
    rows = [
        (None, random_text(rng, rng.randint(1, 200), script), lang)
        for script, lang in scripts
    ]
    rows += [
        (1, None, "plain"),
        (2, "123", "digits"),
        (3, "no label", None),
        rows[0],
        rows[0],
    ]
    return LanguageModel.fit(
        documents(spark, rows, "lang string"), sample_per_language=50
    )


def feature(ngram: str) -> int:
    hashed = 1
    for character in ngram:
        hashed = (
            ((hashed ^ hashed >> 15) + ord(character.strip() or "\0"))
            * 0x9E3779B1
            % 2**32
        )
    return hashed >> 16


def reference_ngram_counts(text: str) -> Counter:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(feature(ngram) for ngram in ngrams if ngram != " ")


def l2_normalize(weights: dict[int, float]) -> Counter:
    norm = math.hypot(*weights.values())
    return Counter({ngram: weight / norm for ngram, weight in weights.items()})


def cosine_similarity(first: Counter, second: Counter) -> float:
    return sum(weight * second[ngram] for ngram, weight in first.items())


def reference_centroids(vectors: list[Counter], k: int) -> list[Counter]:
    centroids = vectors[:k]
    for _ in range(K_MEANS_ITERATIONS):
        sums = [Counter() for _ in centroids]
        for vector in vectors:
            sums[
                np.argmax(
                    [cosine_similarity(vector, centroid) for centroid in centroids]
                )
            ].update(vector)
        centroids = [l2_normalize(total) for total in sums if total]
    return centroids


def test_predictions_and_scores_match_reference(spark):
    rng = random.Random(3)
    scripts = [("aa", "plain"), ("bb", "mixed"), ("cc", "mixed")] * 8
    rows = [
        (None, random_text(rng, rng.randint(20, 80), script), lang)
        for script, lang in scripts
    ]
    docs = documents(spark, rows, "lang string")
    doc_freq = Counter(
        ngram for _, text, _ in rows for ngram in reference_ngram_counts(text)
    )

    def vectorize(text: str) -> Counter:
        counts = reference_ngram_counts(text)
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[ngram]))
            for ngram in counts
        }
        return l2_normalize(
            {ngram: (1 + math.log(n)) * idf[ngram] for ngram, n in counts.items()}
        )

    sampled_rows = docs.orderBy(xxhash64("text")).select("text", "lang").collect()
    centroids = [
        (label, centroid)
        for label in ("mixed", "plain")
        for centroid in reference_centroids(
            [vectorize(text) for text, lang in sampled_rows if lang == label], 2
        )
    ]
    texts = [
        f"{random_text(rng, rng.randint(1, 60), script).title()}, 12!"
        for script, _ in scripts
    ]
    model = LanguageModel.fit(docs, centroids_per_language=2)
    predictions = (
        model.predict(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        score, label = max(
            (cosine_similarity(vectorize(text), centroid), label)
            for label, centroid in centroids
        )
        assert (row.lang_pred, row.score) == (label, pytest.approx(score, abs=1e-5))


def test_predicts_language_of_held_out_sample_documents(spark):
    true_langs = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("sf0.01", "documents")
    }
    high_quality_ids = {
        row["doc_id"] for row in load_sample_rows("sf0.01", "labels") if row["quality"]
    }
    predictions = queries.document_languages(spark, data_dir("sf0.01")).collect()
    assert len(predictions) == len(true_langs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert (
        np.mean([row.rejected for row in predictions if row.doc_id in high_quality_ids])
        < 0.01
    )


def test_each_script_gets_its_own_centroid(spark, model):
    assert set(model.languages) == {"mixed", "plain"}
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    rows = [
        (n, random_text(random.Random(n), 150, s).upper())
        for n, s in enumerate(["aa", "bb", "cc"])
    ]
    predictions = model.predict(documents(spark, rows))
    predictions = predictions.selectExpr("lang_pred", "score > 0.85", "rejected")
    assert rows_of(predictions) == [("mixed", True, False)] * 2 + [
        ("plain", True, False)
    ]


def test_rejects_texts_far_from_all_centroids(spark, model):
    texts = [
        "καλημέρα σε όλους τους φίλους " * 20,
        "the quick brown fox jumps " * 20,
        "ka " * 300,
    ]
    predictions = model.predict(documents(spark, enumerate(texts))).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in predictions)


def test_handles_edge_case_rows(spark, model):
    long_text = "1 " * 300_000 + random_text(random.Random(1), 200, "cc")
    rows = [(1, None), (2, ""), (3, " 12 ́ 😀!"), (None, long_text), (None, long_text)]
    predictions = model.predict(documents(spark, rows), keep=["doc_id", "score", "row"])
    assert predictions.columns == [
        "doc_id",
        "score",
        "row",
        "lang_pred",
        "rejected",
        "n_letters",
    ]
    expected = [(n, "und", False, True) for n in (1, 2, 3)] + [
        (None, "mixed", True, False)
    ] * 2
    assert_same_rows(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0", "rejected"), expected
    )
    assert model.predict(documents(spark, [])).count() == 0


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = documents(
        spark, [(1, "same text", "y"), (2, "same text", "x")], "lang string"
    )
    predictions = LanguageModel.fit(docs).predict(docs)
    assert rows_of(predictions.select("lang_pred", "rejected")) == [("x", False)] * 2


def test_model_fit_on_empty_input_does_not_reject_words(spark):
    model = LanguageModel.fit(documents(spark, [], "lang string"))
    assert rows_of(model.predict(documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0, False, 4)
    ]
