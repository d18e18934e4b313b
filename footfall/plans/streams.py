"""Plans that run each streaming job to completion on a table replayed in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from footfall.operators.sketches import ARRIVAL_ORDER
from footfall.sources.tables import read_table, read_tables
from footfall.streaming import aggregates, arrivals, membership, windows
from footfall.streaming.pairs import FrequentPairs
from footfall.streaming.receiver import ReceiverLog
from footfall.streaming.sessions import UserSessions
from footfall.streaming.sources import to_line_stream, replay
from footfall.workspace import new_scratch_path


def stream_receiver_log(
    spark: SparkSession, data_dir: str, silent_intervals: int = 6
) -> DataFrame:
    """Number raw lines in delivery order and emit a row for each idle ten-second interval."""
    job = ReceiverLog(spark, _folder(spark), silent_intervals=silent_intervals)
    return (
        job.catch_up(to_line_stream(_replay_arrivals(spark, data_dir))).close().result()
    )


def stream_bloom_fpr_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the Bloom filter's cumulative false-positive rate every ten seconds."""
    job = membership.FalsePositiveLog(spark, _folder(spark))
    return (
        job.catch_up(_replay_arrivals(spark, data_dir))
        .close()
        .result()
        .toDF("batch_end", "fpr")
    )


def stream_distinct_estimate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the exact distinct user count and its Flajolet-Martin estimate per sliding window."""
    job = windows.DistinctEstimateLog(spark, _folder(spark))
    log = job.catch_up(_replay_arrivals(spark, data_dir)).close().result()
    return log.toDF("window_end", "ground_truth", "estimation")


def stream_reservoir_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log five slots of a uniform reservoir sample after every 100 arrivals."""
    job = arrivals.ReservoirLog(spark, _folder(spark))
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_arrival_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream as CSV and read it back."""
    job = arrivals.ArrivalArchive(spark, _folder(spark))
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_event_time_distinct(
    spark: SparkSession, data_dir: str, lateness: int = 60
) -> DataFrame:
    """Count distinct users by event time, dropping arrivals more than `lateness` seconds late."""
    job = windows.SenderTimeDistinct(spark, _folder(spark), lateness=lateness)
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_distinct_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users per sliding window with a compact sketch."""
    job = windows.DistinctSketch(spark, _folder(spark))
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_new_users_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's first arrival, using a Bloom filter sized for the expected user count.

    False positives may drop a few users.
    """
    job = membership.NewUsersFilter(
        spark, _folder(spark), _count_distinct_users(spark, data_dir)
    )
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter user ids in the stream, such as bots."""
    job = arrivals.HeavyHitterUsers(spark, _folder(spark))
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def stream_city_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each city's mean review stars as reviews arrive."""
    job = aggregates.CityRatingStats(
        spark, _folder(spark), read_table(spark, data_dir, "businesses")
    )
    return job.catch_up(replay(read_table(spark, data_dir, "reviews"))).result()


def stream_top_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Incrementally update each year's `k` most reviewed businesses as reviews arrive."""
    job = aggregates.TopBusinesses(spark, _folder(spark), k)
    return job.catch_up(replay(read_table(spark, data_dir, "reviews"))).result()


def stream_latest_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's mean rating, using each user's latest rating."""
    ratings = read_table(spark, data_dir, "ratings")
    job = aggregates.LatestRatingMeans(
        spark, _folder(spark), expected_ratings=ratings.count()
    )
    return job.catch_up(replay(ratings)).result()


def stream_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for a stream of requests and report the basis of each prediction."""
    static_tables = read_tables(spark, data_dir, "ratings", "businesses")
    job = aggregates.RatingPredictionJob(spark, _folder(spark), *static_tables)
    return job.catch_up(replay(read_table(spark, data_dir, "test_pairs"))).result()


def stream_frequent_pairs(
    spark: SparkSession, data_dir: str, support: int = 10
) -> DataFrame:
    """The frequent pairs of businesses, kept current as baskets grow."""
    job = FrequentPairs(spark, _folder(spark), support)
    return job.catch_up(replay(read_table(spark, data_dir, "visits"))).result()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, pause: int = 300
) -> DataFrame:
    """Sessionize each user's arrivals by event time. Late arrivals may extend or merge sessions."""
    job = UserSessions(
        spark, _folder(spark), pause, _count_distinct_users(spark, data_dir)
    )
    return job.catch_up(_replay_arrivals(spark, data_dir)).result()


def _count_distinct_users(spark: SparkSession, data_dir: str) -> int:
    count_df = read_table(spark, data_dir, "arrivals").agg(
        approx_count_distinct("user_id")
    )
    return count_df.first()[0]


def _replay_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(read_table(spark, data_dir, "arrivals"), ARRIVAL_ORDER)


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
