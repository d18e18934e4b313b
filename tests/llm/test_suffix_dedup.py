import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import exchange, queries, suffix_dedup
from footfall.llm.suffix_dedup import remove_repeats
from footfall.llm.suffix_runs import Run, merge
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, load_sample_texts
from tests.support import assert_same_rows, data_dir


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode)), min_size=1))
def test_merging_front_coded_runs_yields_sorted_suffixes_and_lcp_array(suffix_lists):
    runs = [
        Run.of_sorted(suffixes, suffixes, np.zeros((len(suffixes), 3), int))
        for suffixes in map(sorted, suffix_lists)
    ]
    merged = merge([Run.decode(run.encode()) for run in runs])
    expected = sorted(sum(suffix_lists, []))
    assert merged.suffixes == merged.leads == expected
    pairs = zip([b"", *expected], expected)
    assert merged.shared.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_merge_does_not_rescan_known_common_prefix():
    read_offsets = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, offset):
            read_offsets.append(offset)
            return super().__getitem__(offset)

    suffix_lists = [
        [ReadTrackingBytes(b"=" * 150 + bytes([n, run])) for n in range(200)]
        for run in range(8)
    ]
    merge(
        [
            Run.of_sorted(suffixes, suffixes, np.zeros((200, 3), int))
            for suffixes in suffix_lists
        ]
    )
    assert sum(offset < 150 for offset in read_offsets) == 2 * 150 * 7


def test_sample_documents_match_brute_force(spark):
    texts = load_sample_texts("sf0.001")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force.repeats(texts.values(), 200)
        )
    ]
    actual = queries.repeated_passages(spark, data_dir("sf0.001"))
    assert_same_rows(
        actual, [(*fields, digest.hexdigest()) for *fields, digest in expected]
    )


@pytest.mark.parametrize(
    ("length", "fan_out"), [(200, 512), (200, 3), (24, 5), (1, 512)]
)
def test_edge_case_rows_and_frequent_phrases_match_brute_force(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    limits = {"MIN_CROWD": 3, "RUN_SUFFIXES": 400, "FAN_IN": 3, "SCAN_WINDOWS": 1000}
    for name, value in (limits | {"RANGE_BYTES": 9000}).items():
        monkeypatch.setattr(suffix_dedup, name, value)
    rng = random.Random(length)
    at_limit, below_limit, phrase = (
        random_text(rng, 100)[:n] for n in (length, length - 1, length - 5)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        f"<{at_limit}>",
        f"({below_limit})",
        f"[{below_limit}]",
        "ab" * 700,
        "😀" * 70,
    ]
    texts += [
        at_limit[: length // 2],
        at_limit[length // 2 :],
        random_text(rng, 12_000) + at_limit,
    ]
    texts += [
        f"{random_text(rng, 5, 'bb')}{phrase}{random_text(rng, 5, 'cc')}"
        for _ in range(400)
    ]
    texts += ["".join(rng.choices("01", [30, 1], k=900)) for _ in range(5)]
    rows = [
        *enumerate(texts),
        *[(-1, random_text(rng, 60))] * 2,
        (-1, random_text(rng, 60)),
    ]
    rows += [(None, at_limit + "!")]
    reference = brute_force.repeats([text for _, text in rows], length)
    actual = remove_repeats(
        documents(spark, rows).repartition(3), length, keep=["kept", "spans"]
    )
    expected = [
        (doc_id, deduped, "extra", spans)
        for (doc_id, _), (spans, deduped) in zip(rows, reference)
    ]
    assert_same_rows(actual.drop("n_bytes"), expected)


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = documents(spark, [(1, "aé-same-éb"), (2, "cũ-same-èd")])
    actual = remove_repeats(docs, 7, whole_characters=True).select("removed", "kept")
    assert_same_rows(actual, [([(1, 11)], b"ab"), ([(1, 11)], b"cd")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
