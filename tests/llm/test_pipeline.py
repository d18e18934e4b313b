"""Tests for the corpus pipeline. All documents and credentials are synthetic test data."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from tests.llm.support import documents, random_text
from tests.llm.test_packing import encode_token_ids
from tests.support import assert_same_rows, rows_of


def make_corpus(spark, rows):
    rows = [(n, text, lang, None, text and len(text) or None) for n, text, lang in rows]
    return documents(spark, rows, "lang string, source string, n_chars long")


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        n: random_text(rng, rng.randint(2, 400), "aa" if n % 2 else "cc")
        for n in range(60)
    }
    clean_texts |= {61: random_text(rng, 300), 63: random_text(rng, 30_000)}
    prefix, suffix, passage = (random_text(rng, n) for n in (100, 100, 60))
    dirty_texts = {
        101: "καλημέρα σε όλους τους φίλους " * 20,
        103: None,
        105: clean_texts[61],
        107: clean_texts[61].replace(" ", " edit ", 1),
        109: f"{prefix}<{passage}",
        111: f"{passage}>{suffix}",
        113: f" {passage}\n",
        115: f'{random_text(rng, 80)} password = "hunter2!"',
    }
    rows = [(n, text, "aa" if n % 2 else "cc") for n, text in clean_texts.items()]
    rows += [(n, text, None) for n, text in dirty_texts.items()] + rows[:2]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    token_ids_by_doc = defaultdict(bytes)
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += chunk.token_ids
    expected = clean_texts | {109: f"{prefix}<", 111: f">{suffix}"}
    expected[115] = dirty_texts[115].replace("hunter2!", "[SECRET]")
    assert token_ids_by_doc == dict(zip(expected, encode_token_ids(expected.values())))


@pytest.mark.parametrize(
    ("position", "kept"),
    [(0, [2, 3, 4]), (1, [0, 1, 2, 3]), (2, [0, 1, 2]), (3, [0, 1, 2, 3, 4])],
    ids=[name for name, _ in STAGES[:-1]],
)
def test_filter_stage_handles_edge_case_rows(spark, position, kept):
    rng = random.Random(1)
    rows = [(1, None, "aa"), (2, "", None), (None, random_text(rng, 40_000), None)]
    rows += [(3, random_text(rng, 90), "aa")] * 2
    actual = STAGES[position][1](spark, make_corpus(spark, rows), "")
    assert actual.dtypes == make_corpus(spark, []).select(*COLUMNS).dtypes
    assert_same_rows(
        actual, make_corpus(spark, [rows[i] for i in kept]).select(*COLUMNS)
    )


def test_passage_deduplication_does_not_leak_secrets_into_sequences(spark):
    rng = random.Random(2)
    ends_in_name, ends_in_value = (
        random_text(rng, 60) + end for end in (' pwd = "', ' pwd = "é9#same')
    )
    secret_values = ["hunter2!", "Tr0ub4dor&3", "-left-77", "+right+88"]
    shared_passages = [ends_in_name] * 2 + [ends_in_value] * 2
    texts = [
        f'{n} {shared_passages[n]}{value}" own {n}'
        for n, value in enumerate(secret_values)
    ]
    docs = make_corpus(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    for _, stage in STAGES[2:]:
        docs = stage(spark, docs, "")
    expected = encode_token_ids(f'{n}[SECRET]" own {n}' for n in range(4))
    assert rows_of(docs.select("doc_id", "token_ids")) == list(enumerate(expected))


def test_redaction_updates_n_chars(spark):
    actual = corpus_pipeline.hide_secrets(
        spark, make_corpus(spark, [(1, "é " + "ab" * 20, None)]), ""
    )
    assert rows_of(actual.select("text", "n_chars")) == [("é [SECRET]", 10)]


def test_packing_handles_edge_case_rows(spark):
    docs = make_corpus(spark, [(None, None, None), (1, "", None), (1, "", None)])
    actual = corpus_pipeline.pack_sequences(spark, docs, "")
    assert rows_of(actual.select("offset", "token_ids")) == [
        (n, b"\2\0\0\0") for n in range(3)
    ]


def test_empty_input(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
