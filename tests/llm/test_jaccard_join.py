import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import exchange, jaccard_join, queries, queries_sql
from footfall.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from footfall.llm.part_enum import PartEnum
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, data_dir, rows_of


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def test_sample_documents_match_sql_reference(spark):
    sample_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS))
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)]
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for n_common in [*range(1, 120), 5000]:
        n_different = int(n_common / threshold) - n_common
        elements = rng.integers(-(2**63), 2**63, n_common + n_different)
        for n_only_in_a in {0, n_different // 2}:
            a = elements[: n_common + n_only_in_a]
            b = elements[n_only_in_a:]
            result = PartEnum(threshold).signatures(
                np.append(a, b), np.array([len(a), len(b)])
            )
            assert len(
                np.intersect1d(
                    *(result["signature"][result["set"] == n] for n in (0, 1))
                )
            )


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 1)])
def test_groups_near_threshold_match_brute_force(spark, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 1500)
    monkeypatch.setattr(jaccard_join, "COUNTED_BYTES", 20_000)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rng = random.Random(width)
    passage = random_text(random.Random(9), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "two words too",
    ]
    texts += [f"{passage} {random_text(rng, n)}" for n in range(4, 30)]
    for size in [6, 9, 14, 30, 70, 70, 150, 150, 400]:
        variants = [random_text(rng, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(1, 2 + size // 40)
                )
            )
        texts += rng.sample(variants, 18)
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    expected = [
        (n, *row)
        for n, row in brute_force.jaccard_groups(texts, percent, width).items()
    ]
    actual = near_duplicate_groups(
        documents(spark, texts.items()), percent / 100, width
    )
    assert_same_rows(actual, expected)


def test_handles_ties_long_texts_and_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    rows = [(5, "a b c d e f g h"), (None, "a b c d e f g h i"), (4, "b c d e f g h i")]
    rows += [
        (7, long_text),
        (6, apply_random_edits(rng, long_text, 500)),
        (8, long_text[: len(long_text) * 3 // 4]),
    ]
    rows += [(9, "again"), (9, "again"), (9, "other"), (10, None), (10, None), (11, "")]
    docs = documents(spark, rows)
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    component_ids = [4, 4, 4, 6, 6, 8, 9, 9, 9, 10, 10, 11]
    assert_same_rows(
        groups, [(n, component_id) for (n, _), component_id in zip(rows, component_ids)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[i] for i in (1, 4, 5, 6, 8, 9, 11)]
    )


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison of these 20,000 documents would produce 200 million pairs."""
    text_expr = (
        f"concat('{random_text(random.Random(2), 25)} ', if(id % 3 = 0, 0, id)) AS text"
    )
    groups = near_duplicate_groups(
        spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    )
    assert rows_of(groups.groupBy("component_id").count()) == [(0, 20_000)]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
