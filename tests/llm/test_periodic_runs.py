import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import grammar, periodic_runs, queries
from footfall.llm.grammar import build_re_pair_grammar
from footfall.llm.periodic_runs import find_runs
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, explain_plan


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices(["a", "A", "é", "b"], k=rng.randint(1, 4))
    repeated = make_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    return repeated[rng.randrange(2) :] + make_nested_repeats(rng, rng.randrange(depth))


def fibonacci_word(n: int) -> str:
    shorter, longer = "a", "ab"
    while len(longer) < n:
        shorter, longer = longer, longer + shorter
    return " ".join(longer[:n])


def expected_row(text: str | None, *limits: int) -> tuple:
    *tokens, trailing_whitespace = (
        re.findall(r"(?a)\s*\S+", text or "") + re.findall(r"(?a)\s*\Z", text or "")[:1]
    )
    runs = brute_force.periodic_runs(
        [token.lstrip(" \t\n\v\f\r") for token in tokens], *limits
    )
    return (
        len(tokens),
        runs,
        "".join(brute_force.remove_repeats(tokens, runs)) + trailing_whitespace,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=4
    )
)
def test_all_occurrences_of_a_rule_expand_to_same_ids(sequences):
    ids, expansions = np.concatenate(sequences), {}
    occurrences = build_re_pair_grammar(
        ids, np.array([len(sequence) for sequence in sequences])
    )
    for rule, start, middle, end in zip(*occurrences):
        expansion = ids[start:middle].tolist(), ids[middle:end].tolist()
        assert expansions.setdefault(rule, expansion) == expansion
    assert len(occurrences.rule) == len(ids) - len(sequences)


def test_merges_most_frequent_pair_first_and_needs_few_rules_for_long_run():
    occurrences = build_re_pair_grammar(
        np.array([0, 1, 2, 3, 1, 2, 4, 1, 2, 3]), np.array([10])
    )
    assert occurrences.start[occurrences.rule == 0].tolist() == [1, 4, 7]
    assert (
        build_re_pair_grammar(
            np.tile(np.arange(7), 20_000), np.array([140_000])
        ).rule.max()
        < 70
    )


def test_growing_prefixes_need_few_passes(monkeypatch):
    calls, original_fn = [], grammar._beats_neighbours
    monkeypatch.setattr(
        grammar,
        "_beats_neighbours",
        lambda *args, **kwargs: calls.append(kwargs) or original_fn(*args, **kwargs),
    )
    ids = np.concatenate([np.arange(n) for n in range(1, 501)])
    assert len(build_re_pair_grammar(ids, np.array([len(ids)])).rule) == len(ids) - 1
    assert calls.count({}) < 60


@pytest.mark.parametrize("limits", [(24, 3), (3, 3), (10, 4)])
def test_runs_and_collapsed_texts_match_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "_PERIODS_AT_ONCE", 500)
    rng = random.Random(0)
    word_lists = [make_nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    texts += [
        " ".join(rng.choices("xy", k=400)),
        fibonacci_word(1500),
        random_text(rng, 500),
    ]
    texts += [" ".join(str(n.bit_count() % 2) for n in range(4096))]
    texts += ["z " * 23, "z " * 24, "z " * 24, " z" * 12, *EDGE_CASE_TEXTS]
    expected = [(n, *expected_row(text, *limits)) for n, text in enumerate(texts)]
    assert sum(len(row[2]) for row in expected) > 300
    assert_same_rows(find_runs(documents(spark, enumerate(texts)), *limits), expected)


def test_runs_in_growing_prefixes_match_brute_force(spark):
    prefixes = [" ".join(f"w{i}" for i in range(n)) for n in range(1, 81)]
    text = " ".join(
        [*prefixes, *[prefixes[30]] * 3, *prefixes[70:], *[prefixes[77]] * 4]
    )
    expected = (1, *expected_row(text, 24, 3))
    assert len(expected[2]) == 2
    assert_same_rows(find_runs(documents(spark, [(1, text)])), [expected])


def test_scans_very_long_texts_in_full_without_shuffle(spark):
    prefix = " ".join(f"w{n}" for n in range(200_000))
    docs = documents(spark, [(1, "no " * 500_000), (2, prefix + " and on" * 50_000)])
    expected = [(1, 500_000, [(0, 500_000, 1)], "no ")]
    expected += [(2, 300_000, [(200_000, 100_000, 2)], prefix + " and on")]
    assert_same_rows(find_runs(docs), expected)
    assert "Exchange" not in explain_plan(find_runs(docs))


def test_summary_reports_earliest_run_with_most_repetitions(spark):
    text = "a b " * 12 + "x\n" + "c d e " * 12 + "c y " + "f g h i j k " * 12 + "f g"
    docs = documents(spark, [(1, text), (1, text), (None, None)])
    digests = map(
        brute_force.sha256, ["0,24,2\n25,37,3\n63,74,6\n", "a b x c d e y f g h i j k"]
    )
    empty_summary = (None, 0, *[None] * 4, *[brute_force.sha256("")] * 2)
    expected = [(1, 3, 25, 37, 3, 12_333, *digests)] * 2 + [empty_summary]
    assert_same_rows(queries.summarize_runs(docs), expected)


def test_single_spaces_option_normalizes_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, " a\x1c\xa0b \v\fc\r\n"]
    actual = find_runs(documents(spark, enumerate(texts)), single_spaces=True).select(
        "collapsed"
    )
    assert_same_rows(
        actual, [(" ".join(re.findall(r"(?a)\S+", text or "")),) for text in texts]
    )


def test_handles_empty_input_and_conflicting_column_names(spark):
    assert queries.summarize_runs(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, "x", "old")], "runs string")
    assert_same_rows(find_runs(docs, keep=["runs", "a.b"]), [([], "extra", 1, "x")])
