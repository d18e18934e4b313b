"""Tests that streaming state is bounded where possible and batches are processed incrementally."""

from collections import Counter
from datetime import timedelta
from itertools import combinations

import pandas as pd
import pyarrow as pa

from footfall.plans import sketches, streams, streams_sql
from footfall.streaming import aggregates, pages, pairs, windows
from footfall.streaming.sessions import UserSessions
from tests.odd_rows import NEW_YEAR
from tests.support import assert_same_rows, run_sql, write_tables
from tests.test_streaming import FileFeed, make_arrival


def collect_metrics_per_delivery(
    job, feed: FileFeed, batches: list[list[tuple]]
) -> list[Counter]:
    """Return input, updated state and total state row counts per batch, summed over all stages."""
    running_job = job.start(feed.stream, "100 milliseconds")
    metrics = []
    previous_totals = Counter()
    try:
        for rows in batches:
            feed.deliver(rows)
            running_job.queries[0].processAllAvailable()
            running_job.queries[0].processAllAvailable()
            totals = Counter()
            for progress in (
                p for query in running_job.queries for p in query.recentProgress
            ):
                totals["read"] += progress.numInputRows
                totals["written"] += sum(
                    s.numRowsUpdated for s in progress.stateOperators
                )
            state_ops = (
                s
                for query in running_job.queries
                for s in query.lastProgress.stateOperators
            )
            metrics.append(
                totals
                - previous_totals
                + Counter(held=sum(s.numRowsTotal for s in state_ops))
            )
            previous_totals = totals
    finally:
        running_job.stop()
    return metrics


def test_visit_batch_cost_is_independent_of_history_size(spark, tmp_path):
    def make_visits(users: range) -> list[tuple]:
        return [
            (f"u{n}", b)
            for n in users
            for b in ("mall", f"a{n // 10}", f"b{n // 5}", f"c{n}")
        ]

    job = pairs.FrequentPairs(spark, str(tmp_path / "job"))
    batches = [
        make_visits(range(250)),
        make_visits(range(250, 2500)),
        make_visits(range(2500, 2750)),
    ]
    first, _, last = collect_metrics_per_delivery(
        job, FileFeed(spark, tmp_path / "feed", "visits"), batches
    )
    assert last["held"] > 10 * first["held"]
    assert (last["read"], last["written"]) == (first["read"], first["written"])
    assert_same_rows(job.result(), [(f"a{n}", "mall", 10) for n in range(275)])


def test_large_basket_is_counted_exactly_without_per_pair_state(spark, tmp_path):
    businesses = [f"s{n:04}" for n in range(3000)]
    user_visits = [
        (f"u{n}", business) for n in range(9) for business in businesses[::1000]
    ]
    bot_visits = [("bot", business) for business in businesses]
    job = pairs.FrequentPairs(spark, str(tmp_path / "job"))
    feed = FileFeed(spark, tmp_path / "feed", "visits")
    *_, last = collect_metrics_per_delivery(
        job, feed, [bot_visits[:1500] + user_visits, bot_visits]
    )
    assert last["held"] < 20 * len(businesses)
    assert_same_rows(
        job.result(), [(*pair, 10) for pair in combinations(businesses[::1000], 2)]
    )


def test_batch_recounts_only_affected_pairs_without_per_pair_state(
    spark, tmp_path, monkeypatch
):
    affected_counts = []
    original_affected = pairs._affected

    def spy_affected(visits_df, batch_df):
        affected_df = original_affected(visits_df, batch_df)
        affected_counts.append(affected_df.count())
        return affected_df

    monkeypatch.setattr(pairs, "_affected", spy_affected)
    history = [(f"u{n}", f"s{n // 9}-{k:02}") for n in range(90) for k in range(20)]
    job = pairs.FrequentPairs(spark, str(tmp_path / "job"))
    batches = [history, [("new", "s0-00")], [("new", "s0-01")]]
    *_, last = collect_metrics_per_delivery(
        job, FileFeed(spark, tmp_path / "feed", "visits"), batches
    )
    assert last["held"] == len(history) + 2
    assert affected_counts == [len(history), 10, 20]
    assert_same_rows(job.result(), [("s0-00", "s0-01", 10)])


def test_pairs_are_exact_when_most_baskets_are_long(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(pairs, "LONG_BASKET", 3)
    expected = run_sql(streams_sql.STREAM_FREQUENT_PAIRS, odd_dir)
    assert_same_rows(streams.stream_frequent_pairs(spark, odd_dir), expected)


def test_rating_batch_updates_state_only_for_affected_keys(spark, tmp_path):
    history = [(n, f"u{n}", f"b{n % 500}", 1.0) for n in range(2000)]
    changes = [(5000 + n, f"u{n}", f"b{n}", 5.0) for n in range(20)]
    job = aggregates.LatestRatingMeans(
        spark, str(tmp_path / "job"), expected_ratings=100_000
    )
    _, last = collect_metrics_per_delivery(
        job, FileFeed(spark, tmp_path / "feed", "ratings"), [history, changes]
    )
    assert last["read"] == 40 and last["written"] <= 40 and last["held"] > 800
    assert_same_rows(
        job.result(), [(f"b{n}", 4, 2.0 if n < 20 else 1.0) for n in range(500)]
    )


def test_page_omits_pandas_metadata_and_diff_returns_only_changed_rows():
    pdf = pd.DataFrame({"key_high": [1, 2], "key_low": [1, 2], "name": ["é", "b"]})
    bytes_with_metadata = pa.ipc.serialize_pandas(
        pdf, preserve_index=False
    ).to_pybytes()
    old_page = pages._deserialize_page(bytes_with_metadata)
    assert len(pages._serialize_page(old_page)) < len(bytes_with_metadata)
    new_page = pages._deserialize_page(
        pages._serialize_page(old_page | {"name": ["é", "c"]})
    )
    assert pages._diff_rows(new_page, old_page).values.tolist() == [["c", 1], ["b", -1]]


def test_window_state_is_bounded_and_late_row_rereads_only_its_hour(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    hourly_batches = [
        [make_arrival(n, 3600 * hour + 100 + n, f"u{n}") for n in range(200)]
        for hour in range(4)
    ]
    for rows in [*hourly_batches, [make_arrival(0, 150, "straggler")]]:
        feed.deliver(rows)
    job = windows.DistinctEstimateLog(spark, str(tmp_path / "job"))
    query = job.start(feed.stream, "100 milliseconds")
    query.processAllAvailable()
    query.stop()
    state_sizes = [
        sum(s.numRowsTotal for s in batch.stateOperators)
        for batch in query.recentProgress
    ]
    assert (
        state_sizes[1] == state_sizes[2] == state_sizes[3] < 1.2 * state_sizes[0]
        and state_sizes[4] < 0.2 * state_sizes[0]
    )

    # Deliberately corrupted for the test: reading any later hour would fail.
    for file in (tmp_path / "job" / "archive").glob("v=*[123]/*/*.parquet"):
        file.write_text("unreadable")
    input_dir = write_tables(tmp_path / "all", arrivals=sum(hourly_batches, rows))
    assert_same_rows(job.result(), sketches.window_estimate_backfill(spark, input_dir))


def test_late_arrival_updates_only_affected_window_sketches(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    feed.deliver([make_arrival(n, 10 * n, "regular") for n in range(1000)])
    feed.deliver([make_arrival(1000, 500, "straggler")])
    job = windows.DistinctSketch(spark, str(tmp_path / "job"))
    query = job.start(feed.stream, "100 milliseconds")
    query.processAllAvailable()
    query.stop()
    state_ops = [
        batch.stateOperators[0] for batch in query.recentProgress if batch.numInputRows
    ]
    assert [(s.numRowsUpdated, s.numRowsTotal) for s in state_ops] == [
        (1002, 1002),
        (3, 1002),
    ]
    assert Counter(row.estimation for row in job.result().collect()) == {1: 999, 2: 3}


def test_late_arrivals_extend_and_merge_sessions(spark, tmp_path):
    def to_timestamp(second: float):
        return NEW_YEAR + timedelta(seconds=second)

    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    job = UserSessions(spark, str(tmp_path / "job"))
    for seconds, sessions in [
        ([0, 600, 600, 900.5], [(0, 0, 1), (600, 600, 2), (900.5, 900.5, 1)]),
        ([300, -1], [(-1, 600, 5), (900.5, 900.5, 1)]),
    ]:
        feed.deliver(
            [(0, to_timestamp(9999), to_timestamp(second), "a") for second in seconds]
        )
        expected = [
            ("a", to_timestamp(start), to_timestamp(end), n)
            for start, end, n in sessions
        ]
        assert_same_rows(job.catch_up(feed.stream).result(), expected)
