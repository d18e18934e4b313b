"""Run streaming jobs over a stream of user ids."""

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from footfall.streaming import arrivals, membership, windows
from footfall.streaming.base import StreamJob
from footfall.streaming.receiver import ReceiverLog
from footfall.streaming.sessions import UserSessions
from footfall.streaming.sources import arrival_stream, is_socket, line_stream

KINDS = {
    "receiver": ReceiverLog,
    "bloom": membership.FalsePositiveLog,
    "flajolet-martin": windows.DistinctEstimateLog,
    "reservoir": arrivals.ReservoirLog,
    "archive": arrivals.ArrivalArchive,
    "sender-time": windows.SenderTimeDistinct,
    "distinct-sketch": windows.DistinctSketch,
    "new-users": membership.NewUsersFilter,
    "heavy-users": arrivals.HeavyHitterUsers,
    "sessions": UserSessions,
}
KINDS_WITH_LATENESS = ("flajolet-martin", "sender-time")
STOP_MODES = ("never", "caught-up", "ended")
# Polling interval in seconds, so that running jobs can log pending output while the source is idle.
TICK_SECONDS = 1


def follow(
    spark: SparkSession,
    kind: str,
    source: str,
    folder: str,
    stop: str = "never",
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    interval: str = "10 seconds",
    lateness: int = 60,
    silent_intervals: int = 6,
) -> DataFrame:
    """Run a streaming job on a folder of arrivals, or on socket://HOST:PORT.

    The kinds are receiver, bloom, flajolet-martin, reservoir, archive, sender-time, sessions,
    distinct-sketch, new-users and heavy-users. The job stores its log and state in `folder` and
    resumes from there. `stop` selects the stop mode: `never` runs continuously, `caught-up` stops
    once the available input is processed, and `ended` treats the source as complete and also
    flushes the intervals that are still open.

    Socket lines first go through a receiver, which assigns sequence numbers and logs up to
    `silent_intervals` empty intervals. Exact windows are logged `lateness` seconds after they end;
    the number of arrivals that miss this deadline is reported in a warning.
    """
    if kind not in KINDS or stop not in STOP_MODES:
        raise ValueError(
            f"kind must be one of {list(KINDS)} and stop one of {list(STOP_MODES)}"
        )
    steps = []
    if kind == "receiver" or is_socket(source):
        receiver_folder = folder if kind == "receiver" else f"{folder}/receiver"
        receiver = ReceiverLog(
            spark, receiver_folder, silent_intervals=silent_intervals
        )
        steps.append(
            (receiver, line_stream(spark, source, file_format, files_per_batch))
        )
        stream = receiver.arrivals()
    else:
        stream = arrival_stream(spark, source, file_format, files_per_batch)
    if kind != "receiver":
        options = {"lateness": lateness} if kind in KINDS_WITH_LATENESS else {}
        steps.append((KINDS[kind](spark, folder, **options), stream))

    if stop == "never":
        _run_until_stopped(steps, interval)
    for job, stream in steps:
        if stop != "never":
            job.catch_up(stream)
        if stop == "ended":
            job.close()
    if kind in KINDS_WITH_LATENESS and job.n_late:
        logging.getLogger(__name__).warning(
            "%d arrivals came too late for the log", job.n_late
        )
    return job.result()


def _run_until_stopped(steps: list[tuple[StreamJob, DataFrame]], interval: str) -> None:
    """Run the jobs concurrently until one of them is stopped or fails."""
    with ExitStack() as stack:
        queries = []
        for job, stream in steps:
            queries.append(job.start(stream, interval))
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(TICK_SECONDS) for query in queries):
            for job, _ in steps:
                job.tick()
