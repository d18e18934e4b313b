import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from footfall.llm import queries
from footfall.llm.mixing import Mixture, truncate_texts, build_mixed_texts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, rows_of, table


def make_corpus(spark, rows):
    return documents(spark, rows, "source string")


def make_weights(spark, *rows):
    return table(spark, rows, "source string, weight double")


def test_each_source_meets_its_token_target_exactly(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    sources = ["hot"] * 10 + ["😀", "a", None] * 9 + ["～", "B", ""]
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), rng.choice(sources))
        for n in range(3000)
    ]
    rows += [(5000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-1, None, "blank"), (None, random_text(rng, 30_000), "hot")]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plan = {
        row.doc_id: row for row in queries.mixed_sources(spark, str(tmp_path)).collect()
    }

    sizes = Counter()
    sampled_tokens = Counter()
    n_truncated = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = brute_force.mix_targets(sizes, weights, sizes.total())
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )
    assert len(plan) == len(rows)
    for doc_id, text, source in rows:
        _, size, source_size, target, n_sampled = plan[doc_id]
        assert (size, source_size) == (len(brute_force.words(text)), sizes[source])
        assert target == pytest.approx(targets[source], rel=1e-12)
        epochs = round(target) // max(1, source_size)
        assert epochs * size <= n_sampled <= min(3, epochs + 1) * size
        sampled_tokens[source] += n_sampled
        n_truncated[source] += n_sampled % max(1, size) > 0
    assert all(abs(sampled_tokens[source] - targets[source]) <= 0.5 for source in sizes)
    assert max(n_truncated.values()) == 1


def test_sampling_is_uniform_seeded_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, [(n, "one two", "s") for n in range(2000)])

    def sample_ids(df, seed: int) -> set[int]:
        plan = Mixture(df).plan(make_weights(spark, ("s", 1)), total=2000, seed=seed)
        return {row.doc_id for row in plan.filter("taken > 0").collect()}

    sampled_ids = sample_ids(docs, 0)
    assert len(sampled_ids) == 1000 and 450 < sum(n < 1000 for n in sampled_ids) < 550
    assert sample_ids(docs.repartition(5), 0) == sampled_ids
    assert 450 < len(sample_ids(docs, 1) & sampled_ids) < 550


def test_mixture_repeats_full_epochs_and_truncates_one_text(spark):
    docs = make_corpus(
        spark, [(1, " a  b\nc ", "s"), (2, "d", "unwanted"), (3, "e", "unlisted")]
    )
    weights = make_weights(spark, ("s", 1), ("unwanted", 0), ("s", None), ("absent", 5))
    plan = Mixture(docs, keep=["doc_id", "text", "key"]).plan(weights, total=8)
    expected = [(1, " a  b\nc ", 0, 3), (1, " a  b\nc ", 1, 3), (1, " a  b", 2, 2)]
    assert_same_rows(
        build_mixed_texts(plan).select("doc_id", "text", "epoch", "taken"), expected
    )


def test_every_schedule_prefix_matches_target_weights(spark):
    rng = random.Random(0)
    budgets = {"large": 2000, None: 4000, "small": 2000}
    sources = ["large"] * 900 + [None] * 500 + ["small"] * 150
    rows = [
        (n, random_text(rng, rng.randint(0, 10)), source)
        for n, source in enumerate(sources)
    ]
    docs = make_corpus(spark, [*rows, rows[-1], (None, None, None)])
    mixture = Mixture(docs, keep=["doc_id", "source", "text", "offset"])
    schedule = mixture.schedule(make_weights(spark, *budgets.items()), total=8000)
    token_counts, epochs = Counter(), Counter()
    for row in truncate_texts(schedule).orderBy("offset").collect():
        assert row.offset == token_counts.total() and row.epoch >= epochs[row.source]
        assert len(brute_force.words(row.text)) == row.taken > 0
        token_counts[row.source] += row.taken
        epochs[row.source] = row.epoch
        assert all(
            abs(token_counts[s] - token_counts.total() * n / 8000) <= 10
            for s, n in budgets.items()
        )
    assert token_counts == budgets and dict(epochs) == {"large": 0, None: 1, "small": 2}


def test_handles_duplicate_rows_explicit_sizes_and_total_above_epoch_cap(spark):
    rows = [(1, "", None, 10)] * 3 + [(2, "", None, None)]
    docs = documents(spark, rows, "source string, size int")
    mixture = Mixture(docs, size=col("size"), keep=["doc_id", "size"])
    for total, expected in [(25, [0, 5, 10, 10]), (1000, [0, 20, 20, 20])]:
        plan = mixture.plan(make_weights(spark, (None, 2)), total, max_epochs=2)
        assert [row[0] for row in rows_of(plan.select("taken"))] == expected


def test_empty_input(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.mixed_sources(spark, str(tmp_path)).count() == 0
