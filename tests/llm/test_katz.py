import math
import random
import zlib

import numpy as np
import pytest

from footfall.llm import exchange, katz, katz_training, queries
from footfall.llm.katz import KatzModel
from footfall.llm.katz_shards import good_turing_discounts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, load_sample_texts
from tests.support import assert_same_rows, data_dir, rows_of


def test_sample_documents_match_reference_model(spark):
    texts = load_sample_texts("sf0.001")
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n in texts}
    model = brute_force.KatzBackoff(
        [text for n, text in texts.items() if not held_out[n]], order=3
    )
    counts, expected = model.followers[()], []
    total = counts.total()
    for n, text in texts.items():
        token_counts = [
            counts[token] for token in [*brute_force.words(text), brute_force.END]
        ]
        unigram_score = sum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        n_known = sum(map(bool, token_counts))
        expected.append(
            (
                n,
                held_out[n],
                len(token_counts),
                n_known,
                total,
                unigram_score,
                model.score(text),
            )
        )
    actual = queries.document_likelihoods(spark, data_dir("sf0.001"))
    assert_same_rows(actual.drop("perplexity"), expected)


def test_handles_edge_case_rows_and_skewed_ngrams(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(katz, "REQUESTS_AT_ONCE", 500)
    monkeypatch.setattr(katz_training, "SHORT_CODES", 5)
    monkeypatch.setattr(katz_training, "SHARD_GRAMS", 100)
    monkeypatch.setattr(katz_training, "slot_count", lambda *_: 5)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rng = random.Random(0)
    train_texts = [
        f"{random_text(rng, 6)} the same phrase {random_text(rng, 1)}"
        for _ in range(900)
    ] + EDGE_CASE_TEXTS
    train_texts += ["so so so so so so so so so so"] * 400
    model = KatzModel.train(
        documents(spark, [(None, text) for text in train_texts]), order=4
    )
    model.save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    assert all(len(level.crowded) for level in model.levels)

    reference = brute_force.KatzBackoff(train_texts, order=4)
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[:3],
        "the same unheard phrase",
        "so THE same",
    ]
    texts += [random_text(rng, 60_000)]
    rows = [*enumerate(texts), (None, "so"), (None, "so")]
    expected = [
        (n, len(brute_force.words(t)) + 1, reference.score(t))
        for n, t in enumerate(texts)
    ]
    actual = model.score(documents(spark, rows)).select(
        "doc_id", "n_tokens", "log10_prob"
    )
    assert_same_rows(actual, [*expected, (None, 4, 2 * reference.score("so"))])


def test_reference_probabilities_sum_to_one_per_context():
    rng = random.Random(1)
    model = brute_force.KatzBackoff(
        [random_text(rng, 9) for _ in range(60)] + ["always this"] * 9, order=3
    )
    tokens = [*model.followers[()], "unknown"]
    for context in [
        *list(model.followers)[::25],
        ("always",),
        ("always", "this"),
        ("un", "seen"),
    ]:
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_good_turing_discounts_match_worked_example():
    discounts = good_turing_discounts(np.array([120, 40, 20, 12, 8, 4]))
    assert discounts == pytest.approx([0, 5 / 12, 0.625, 0.75, 5 / 6, 2.5, 0])
    assert good_turing_discounts(np.zeros(6)).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        0,
    ]


def test_empty_input(spark):
    model = KatzModel.train(documents(spark, []), order=2)
    assert (model.n_tokens, model.n_words) == (0, 0)
    assert rows_of(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 1.0)
    ]
    assert model.score_by_word_counts(documents(spark, [])).count() == 0
