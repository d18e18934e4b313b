import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from footfall.llm import packing, queries
from footfall.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from footfall.llm.tokenizing import tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows_of, table

WORD_VOCABULARY_PATH = vocabulary_path(queries.WORD_VOCABULARY)


def encode_token_ids(texts, path=WORD_VOCABULARY_PATH) -> list[bytes]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def by(rows, key_col: str, offset_col: str) -> dict[int, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for group in groups.values():
        assert [row[offset_col] for row in group] == [
            0,
            *accumulate(row.length for row in group),
        ][:-1]
    return groups


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  A b ́c'll",
        *[random_text(random.Random(0), 30_000)] * 2,
    ]
    texts += [" ".join(f"a{chr(n)} {chr(n)}b{chr(n)}." for n in range(600))]
    rows = [(None, text) for text in texts]
    actual = tokenize(
        documents(spark, rows), vocabulary_path(name), 2, keep=["text", "token_ids"]
    )
    assert_same_rows(actual, zip(texts, encode_token_ids(texts, vocabulary_path(name))))


def test_packs_each_sample_token_once_with_low_padding(spark):
    texts = load_sample_texts("sf0.01")
    chunks = queries.packed_documents(spark, data_dir("sf0.01")).collect()
    chunks_by_doc = by(chunks, "doc_id", "start")
    for doc_id, ids in zip(texts, encode_token_ids(texts.values())):
        assert sum(chunk.length for chunk in chunks_by_doc[doc_id]) == len(ids) // 4
        for chunk in chunks_by_doc[doc_id]:
            chunk_bytes = ids[4 * chunk.start : 4 * (chunk.start + chunk.length)]
            assert (chunk.ids_crc32, chunk.doc_tokens) == (
                zlib.crc32(chunk_bytes),
                len(ids) // 4,
            )
    sequence_lengths = [
        sum(c.length for c in group)
        for group in by(chunks, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


def test_instruction_examples_respect_all_limits_and_assemble_correctly(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 150)
    rng = random.Random(1)
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=40)
    # The prompts and answers are synthetic test data.
    rows = [
        (n, random_text(rng, rng.randrange(8)), random_text(rng, rng.randrange(25)))
        for n in range(300)
    ]
    rows += [
        (None, None, None),
        (300, "", ""),
        (301, random_text(rng, 900), "long"),
        rows[0],
        rows[0],
    ]
    examples = tokenize(
        documents(spark, rows, "prompt string"),
        WORD_VOCABULARY_PATH,
        2,
        prompt_col="prompt",
    )
    assigned = assign_chunks_to_sequences(
        split_into_chunks(examples, limits, mask_col="loss_mask"), limits
    )
    chunks = assigned.collect()
    answers = encode_token_ids(text for _, text, _ in rows)
    assert sum(chunk.loss_tokens for chunk in chunks) == sum(map(len, answers)) // 4

    chunks_by_sequence = by(chunks, "sequence_id", "offset")
    assembled = assemble_sequences(assigned, limits).collect()
    assert len(assembled) == len(chunks_by_sequence)
    for row in assembled:
        sequence_chunks = chunks_by_sequence[row.sequence_id]
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        assert (
            row.n_tokens <= 100
            and len(row.segment_lengths) <= 3
            and row.loss_tokens <= 40
        )
        assert row.token_ids == b"".join(
            chunk.token_ids for chunk in sequence_chunks
        ).ljust(4 * padded_length, b"\0")
        assert (len(row.loss_mask), sum(row.loss_mask)) == (
            padded_length,
            row.loss_tokens,
        )


def test_pairs_equal_length_chunks_with_complementary_loss_tokens(spark):
    rows = [(50, 45)] * 20 + [(50, 5)] * 20
    chunks = with_conflicting_columns(
        table(spark, rows, "n long, loss_tokens long")
    ).drop("length")
    assigned = assign_chunks_to_sequences(
        chunks.withColumnRenamed("n", "length"), SequenceLimits(100, 8, 50)
    )
    sums = (
        assigned.groupBy("sequence_id")
        .sum("length", "loss_tokens", "offset")
        .drop("sequence_id")
    )
    assert rows_of(sums) == [(100, 50, 50)] * 20
    assert rows_of(assigned.select("row", "`a.b`").distinct()) == [("extra", "extra")]


def test_missing_token_ids_and_empty_input_produce_no_chunks(spark):
    examples = table(spark, [(1, None), (2, b"")], "doc_id long, token_ids binary")
    assert (
        assign_chunks_to_sequences(
            split_into_chunks(examples, SequenceLimits()), SequenceLimits()
        ).count()
        == 0
    )
    assert tokenize(documents(spark, []), WORD_VOCABULARY_PATH, 2).count() == 0


def test_oversized_chunk_raises(spark):
    chunks = table(spark, [(9, None)], "length long, loss_tokens long")
    with pytest.raises(PythonException, match="exceeds the limits"):
        assign_chunks_to_sequences(chunks, SequenceLimits(tokens=8)).collect()


def test_assignment_matches_greedy_dot_product_heuristic(spark):
    rng, capacity = random.Random(0), (100, 5, 43)
    demands = [
        (n, 1, rng.randint(0, min(n, 43))) for n in rng.choices(range(1, 70), k=200)
    ]
    scarcity = [sum(column) / limit for column, limit in zip(zip(*demands), capacity)]

    def weighted_dot_product(n: int) -> float:
        return sum(
            s * d / c * r / c
            for s, d, r, c in zip(scarcity, demands[n], remaining, capacity)
        )

    unassigned = list(range(len(demands)))
    expected = []
    sequence_id = 0
    while unassigned:
        remaining = capacity
        while candidates := [
            n for n in unassigned if all(d <= r for d, r in zip(demands[n], remaining))
        ]:
            unassigned.remove(best := max(candidates, key=weighted_dot_product))
            expected.append((best, sequence_id, capacity[0] - remaining[0]))
            remaining = [
                available - demand
                for available, demand in zip(remaining, demands[best])
            ]
        sequence_id += 1

    rows = [(n, length, loss) for n, (length, _, loss) in enumerate(demands)]
    chunks = table(spark, rows, "n int, length int, loss_tokens int")
    assigned = assign_chunks_to_sequences(chunks, SequenceLimits(*capacity))
    assert_same_rows(assigned.select("n", "sequence_id", "offset"), expected)
