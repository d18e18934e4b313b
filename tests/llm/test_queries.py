"""Check that every `documents` query handles edge-case rows and empty tables, using synthetic data."""

import random

import pytest

from footfall.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import table

DOCUMENT_QUERIES = [
    queries.packed_documents,
    queries.document_languages,
    queries.document_likelihoods,
    queries.document_secrets,
    queries.document_piece_ids,
    queries.near_duplicate_documents,
    queries.document_quality,
    queries.repeated_passages,
    queries.mixed_sources,
]


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "empty tables"])
def test_every_query_returns_all_doc_ids(spark, tmp_path, is_empty):
    rng = random.Random(0)
    texts = (
        []
        if is_empty
        else [*EDGE_CASE_TEXTS, *[random_text(rng, 60)] * 3, random_text(rng, 20_000)]
    )
    rows = [
        (n, text, rng.choice(["aa", None]), None, None) for n, text in enumerate(texts)
    ]
    labels = [(n, rng.choice([0, 1, None])) for n in range(len(rows))]
    documents(
        spark, rows + rows[:2], "lang string, source string, n_chars long"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for query in DOCUMENT_QUERIES:
        doc_ids = {row.doc_id for row in query(spark, str(tmp_path)).collect()}
        assert doc_ids == set(range(len(rows))), query.__name__
