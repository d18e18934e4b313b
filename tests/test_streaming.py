"""Tests that streaming jobs stay correct across micro-batches, restarts and batch replays."""

import os
import random
import time
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.filesystem import FileSystem
from footfall.operators.sketches.reservoir import Reservoir
from footfall.plans import sketches, sketches_sql, streams, streams_sql
from footfall.session import ROCKSDB_STATE_STORE_PROVIDER
from footfall.sources.schemas import TABLES
from footfall.sources.tables import read_table, read_tables
from footfall.streaming import aggregates, arrivals, membership, pairs, windows
from footfall.streaming.base import ForeachBatchJob
from footfall.streaming.chain import ChainedJob
from footfall.streaming.receiver import ReceiverLog
from footfall.streaming.sessions import UserSessions
from footfall.streaming.sources import to_line_stream, file_stream
from tests.odd_rows import NEW_YEAR
from tests.support import (
    arrow_table,
    assert_same_rows,
    data_dir,
    rows_of,
    run_sql,
    write_tables,
    read_output_lines,
)


class FileFeed:
    """A file stream source for one table that writes one Parquet file per micro-batch."""

    def __init__(self, spark, source_dir, name: str):
        source_dir.mkdir()
        self._folder = source_dir
        self._name = name
        self._clock = int(time.time()) - 1000
        self.stream = file_stream(
            spark, str(source_dir), TABLES[name], files_per_batch=1
        )

    def deliver(self, rows) -> None:
        self._clock += 1
        path = self._folder / f"{self._clock}.parquet"
        pq.write_table(arrow_table(self._name, rows), path)
        os.utime(path, (self._clock, self._clock))


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path):
    """Run a job on half of a table, then on the rest with a simulated crash after every write."""

    def run(make_job, name: str, *args, **kwargs):
        rows = rows_of(pq.read_table(f"{odd_dir}/{name}.parquet"))
        random.Random(0).shuffle(rows)
        if name == "arrivals":
            rows.sort(key=lambda row: (row[1], row[0]))
        feed = FileFeed(spark, tmp_path / "feed", name)

        def start_job():
            job = make_job(spark, str(tmp_path / "job"), *args, **kwargs)
            return job.catch_up(feed.stream)

        feed.deliver(rows[: len(rows) // 2])
        start_job()
        feed.deliver(rows[len(rows) // 2 :])
        n_crashes = 0
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(FileSystem, "rename", crash_after(FileSystem.rename))
            while True:
                try:
                    job = start_job()
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
                    n_crashes += 1
                else:
                    assert n_crashes or not isinstance(
                        job, ForeachBatchJob | ChainedJob
                    )
                    return job

    return run


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise RuntimeError("simulated crash")

    return wrapper


def make_arrival(seq: int, offset_seconds: float, user_id: str | None) -> tuple:
    return seq, NEW_YEAR + timedelta(seconds=offset_seconds), None, user_id


def expected_valid_arrivals(input_dir: str) -> list[tuple]:
    sql = "SELECT received_at, seq, user_id FROM arrivals WHERE user_id <> ''"
    return rows_of(run_sql(sql, input_dir))


def test_false_positive_log(interrupted, odd_dir):
    job = interrupted(membership.FalsePositiveLog, "arrivals")
    expected = rows_of(run_sql(streams_sql.STREAM_BLOOM_FPR_LOG, odd_dir))
    assert expected[-1][1] > 0
    assert_same_rows(job.log.read_all(), expected[:-1])
    assert_same_rows(job.result(), expected)
    assert_same_rows(job.close().close().log.read_all(), expected)
    assert read_output_lines(job.log.path)[:2] == [
        "Time,FPR",
        "2018-12-31 23:59:10,0.0",
    ]


def test_distinct_estimate_log(interrupted, odd_dir):
    job = interrupted(windows.DistinctEstimateLog, "arrivals").close()
    expected = rows_of(run_sql(streams_sql.STREAM_DISTINCT_ESTIMATE_LOG, odd_dir))
    assert_same_rows(job.log.read_all(), expected)
    assert read_output_lines(job.log.path)[0] == "Time,Ground Truth,Estimation"


def test_event_time_windows_route_late_arrivals_to_side_output(interrupted, odd_dir):
    job = interrupted(windows.SenderTimeDistinct, "arrivals")
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_EVENT_TIME_DISTINCT, odd_dir)
    )
    late_sql = "FROM arrivals WHERE user_id <> '' AND received_at > sent_at + INTERVAL 60 SECONDS"
    assert_same_rows(job.late.read_all(), run_sql(late_sql, odd_dir))


def test_each_window_is_logged_only_once(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    for seq, second, user in [
        (1, 1, "a"),
        (2, 2, None),
        (3, 61, "b"),
        (4, 3, "straggler"),
    ]:
        feed.deliver([make_arrival(seq, second, user)])
    job = (
        windows.DistinctEstimateLog(spark, str(tmp_path / "job"))
        .catch_up(feed.stream)
        .close()
    )
    assert [row[1] for row in rows_of(job.log.read_all())] == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert [row[1] for row in rows_of(job.result())] == [2, 2, 2, 0, 0, 0, 1, 1, 1]
    assert job.n_late == 1
    assert [row.user_id for row in job.late.read_all().collect()] == ["straggler"]
    with pytest.raises(RuntimeError, match="closed"):
        job.catch_up(feed.stream)


def test_windows_include_rows_within_allowed_lateness(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    for row in [(1, 1, "a"), (2, 31, "b"), (3, 3, "straggler"), (4, 125, "c")]:
        feed.deliver([make_arrival(*row)])
    job = windows.DistinctEstimateLog(spark, str(tmp_path / "job"), lateness=30)
    log_df = job.catch_up(feed.stream).close().log.read_all()
    assert [row[1] for row in rows_of(log_df)] == [2, 2, 2, 1, 1, 1] + [0] * 6 + [
        1,
        1,
        1,
    ]
    assert job.n_late == 0


def test_out_of_order_files_and_late_row_cause_no_data_loss(spark, odd_dir, tmp_path):
    rows = sorted(
        rows_of(pq.read_table(f"{odd_dir}/arrivals.parquet")), key=lambda row: row[1]
    )
    batches = [rows[200:], rows[:200], [make_arrival(-1, -2 * 86_400, "bot")]]
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    for batch in batches:
        feed.deliver(batch)
    input_dir = write_tables(tmp_path / "all", arrivals=sum(batches, []))

    sketch_job = windows.DistinctSketch(spark, str(tmp_path / "sketch")).catch_up(
        feed.stream
    )
    exact_df = sketches.window_distinct_backfill(spark, input_dir).filter(
        "n_arrivals > 0"
    )
    assert_same_rows(sketch_job.result().drop("estimation"), exact_df.drop("n_users"))
    assert_same_rows(
        sketch_job.result(), streams.stream_distinct_sketch(spark, input_dir)
    )

    job = (
        windows.DistinctEstimateLog(spark, str(tmp_path / "job"))
        .catch_up(feed.stream)
        .close()
    )
    assert_same_rows(job.result(), sketches.window_estimate_backfill(spark, input_dir))
    timestamps = [row[0] for row in rows_of(job.log.read_all())]
    assert len(timestamps) == len(set(timestamps))


def test_reservoir_log(spark, interrupted, odd_dir):
    job = interrupted(arrivals.ReservoirLog, "arrivals")
    valid_arrivals = expected_valid_arrivals(odd_dir)
    numbered_df = spark.range(1, len(valid_arrivals) + 1).toDF("arrival_no")
    slot_by_arrival = {
        n: slot for slot, n in Reservoir().placements(numbered_df).collect()
    }
    reservoir, expected = {}, []
    for n, (_, seq, user) in enumerate(valid_arrivals, start=1):
        reservoir[slot_by_arrival.get(n)] = seq, user
        if n % 100 == 0:
            expected += [(n, slot, *reservoir[slot]) for slot in (0, 20, 40, 60, 80)]
    assert_same_rows(job.result(), expected)
    assert_same_rows(sketches.reservoir_snapshots(spark, odd_dir), expected)
    pivoted_rows = [
        (n, *(row[3] for row in expected if row[0] == n)) for n in (100, 200, 300, 400)
    ]
    assert_same_rows(job.log.read_all(), pivoted_rows)
    assert read_output_lines(job.log.path)[0] == "seqnum,0_id,20_id,40_id,60_id,80_id"


def test_reservoir_slots_are_replaced_at_expected_rate(spark):
    log = rows_of(streams.stream_reservoir_log(spark, data_dir("sf0.01")))
    snapshots = np.array([seq for _, _, seq, _ in log]).reshape(-1, 5)
    n_replacements = sum(
        (before != after).sum() for before, after in pairwise(snapshots)
    )
    expected = sum(5 / k for k in range(2, len(snapshots) + 1))
    assert len(snapshots) == len(expected_valid_arrivals(data_dir("sf0.01"))) // 100
    assert abs(n_replacements - expected) <= 1 + 4 * expected**0.5


def test_arrival_archive(interrupted, odd_dir):
    job = interrupted(arrivals.ArrivalArchive, "arrivals")
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_ARRIVAL_ARCHIVE, odd_dir))


def test_new_users_filter_emits_first_arrival_per_user(interrupted, odd_dir):
    first_arrivals = {
        user: (user, seq, ts)
        for ts, seq, user in reversed(expected_valid_arrivals(odd_dir))
    }
    assert_same_rows(
        interrupted(membership.NewUsersFilter, "arrivals").result(),
        first_arrivals.values(),
    )


def test_new_users_filter_drops_few_new_users_when_full(spark):
    valid_arrivals = expected_valid_arrivals(data_dir("sf0.1"))
    first_arrivals = set(
        {user: (user, seq, ts) for ts, seq, user in reversed(valid_arrivals)}.values()
    )
    emitted = rows_of(streams.stream_new_users_filter(spark, data_dir("sf0.1")))
    assert (
        len(emitted) == len(set(emitted) & first_arrivals) >= 0.99 * len(first_arrivals)
    )


def test_distinct_sketch(interrupted, odd_dir):
    actual = rows_of(interrupted(windows.DistinctSketch, "arrivals").result())
    non_empty_sql = (
        f"FROM ({sketches_sql.WINDOW_DISTINCT_BACKFILL}) WHERE n_arrivals > 0"
    )
    expected = rows_of(run_sql(non_empty_sql, odd_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(approx[2] - exact[2]) <= 0.1 * exact[2] + 3
        for approx, exact in zip(actual, expected)
    )


def test_distinct_count_estimate_is_accurate_for_one_million_users(spark):
    estimate = (
        spark.range(1_000_000).agg(windows.estimate_distinct_count("id")).first()[0]
    )
    assert estimate == pytest.approx(1_000_000, rel=0.07)


def test_heavy_hitters_with_fewer_counters_than_ids(interrupted, odd_dir):
    counts = Counter(user for *_, user in expected_valid_arrivals(odd_dir))
    job = interrupted(arrivals.HeavyHitterUsers, "arrivals", share=0.2, error=0.1)
    ((user, estimate, total),) = rows_of(job.result())
    assert (user, total) == ("bot", counts.total())
    assert counts["bot"] - 0.1 * total <= estimate < counts["bot"]


def test_heavy_hitters_on_sample_data_are_within_error_bounds(spark):
    counts = Counter(user for *_, user in expected_valid_arrivals(data_dir("sf0.1")))
    total = counts.total()
    estimates = dict(
        rows_of(streams.stream_heavy_users(spark, data_dir("sf0.1")).drop("n_total"))
    )
    assert {user for user, n in counts.items() if n >= 0.005 * total} <= set(estimates)
    assert all(counts[user] >= 0.004 * total for user in estimates)
    assert all(abs(counts[user] - n) <= 0.001 * total for user, n in estimates.items())


def test_city_rating_stats(spark, interrupted, odd_dir):
    job = interrupted(
        aggregates.CityRatingStats, "reviews", read_table(spark, odd_dir, "businesses")
    )
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_CITY_STARS, odd_dir))


def test_rating_predictions(spark, interrupted, odd_dir):
    training_dfs = read_tables(spark, odd_dir, "ratings", "businesses")
    job = interrupted(aggregates.RatingPredictionJob, "test_pairs", *training_dfs)
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_RATING_PREDICTIONS, odd_dir)
    )


@pytest.mark.parametrize(
    ("make_job", "name", "sql"),
    [
        (aggregates.TopBusinesses, "reviews", streams_sql.STREAM_TOP_BUSINESSES),
        (
            aggregates.LatestRatingMeans,
            "ratings",
            streams_sql.STREAM_LATEST_RATING_MEANS,
        ),
        (pairs.FrequentPairs, "visits", streams_sql.STREAM_FREQUENT_PAIRS),
        (UserSessions, "arrivals", streams_sql.STREAM_USER_SESSIONS),
    ],
    ids=["top businesses", "latest rating means", "frequent pairs", "sessions"],
)
def test_incremental_aggregates_match_sql(interrupted, odd_dir, make_job, name, sql):
    assert_same_rows(interrupted(make_job, name).result(), run_sql(sql, odd_dir))


def test_supports_rocksdb_state_store(spark, odd_dir, configure):
    configure(
        {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER}
    )
    expected = run_sql(streams_sql.STREAM_BLOOM_FPR_LOG, odd_dir)
    assert_same_rows(streams.stream_bloom_fpr_log(spark, odd_dir), expected)


def test_receiver_converts_raw_lines_to_arrivals_for_downstream_jobs(
    spark, interrupted, odd_dir, tmp_path
):
    class FileReceiverLog(ReceiverLog):
        def catch_up(self, stream):
            return super().catch_up(to_line_stream(stream))

    receiver = interrupted(FileReceiverLog, "arrivals").close().close()
    assert_same_rows(
        receiver.result(), run_sql(streams_sql.STREAM_RECEIVER_LOG, odd_dir)
    )
    arrival_stream = receiver.arrivals()
    assert arrival_stream.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TABLES["arrivals"]
    ]
    archive = arrivals.ArrivalArchive(spark, str(tmp_path / "archive")).catch_up(
        arrival_stream
    )
    expected = [
        (n, ts, user)
        for n, (ts, _, user) in enumerate(expected_valid_arrivals(odd_dir), start=1)
    ]
    assert_same_rows(archive.result().drop("batch_end"), expected)


def test_receiver_logs_idle_intervals_without_new_input(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    job = ReceiverLog(spark, str(tmp_path / "job"), silent_intervals=3)

    def read_log() -> list[tuple]:
        return [
            ((end - NEW_YEAR).seconds, *rest) for end, *rest in rows_of(job.result())
        ]

    feed.deliver([make_arrival(0, 4, "b"), make_arrival(0, 4, "a")])
    job.catch_up(to_line_stream(feed.stream)).pass_time(15).pass_time(16)
    assert read_log() == [(10, 1, "b"), (10, 2, "a"), (20, 2, None)]
    job.pass_time(1000)
    assert read_log()[3:] == [(30, 2, None), (40, 2, None)]
    feed.deliver([make_arrival(0, 50, "c")])
    job.catch_up(to_line_stream(feed.stream))
    assert read_log()[5:] == [(50, 2, None), (60, 3, "c")]


def test_downstream_jobs_log_receiver_idle_intervals(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "arrivals")
    feed.deliver([make_arrival(0, 4, "a")])
    receiver = ReceiverLog(spark, str(tmp_path / "receiver")).catch_up(
        to_line_stream(feed.stream)
    )
    stream = receiver.pass_time(50).arrivals()
    distinct_job = windows.DistinctEstimateLog(
        spark, str(tmp_path / "counts")
    ).catch_up(stream)
    assert [row[1] for row in rows_of(distinct_job.log.read_all())] == [1, 1, 1, 0, 0]
    fpr_job = membership.FalsePositiveLog(spark, str(tmp_path / "rates")).catch_up(
        stream
    )
    assert [row[1] for row in rows_of(fpr_job.log.read_all())] == [0.0] * 5
