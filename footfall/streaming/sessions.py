"""Per-user sessionization by event time (`sent_at`), with support for arbitrarily late arrivals."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros

from footfall.operators.cleaning import filter_valid_arrivals, drop_nulls
from footfall.operators.ranking import latest
from footfall.sources.versioned import UpsertTable
from footfall.streaming.base import ForeachBatchJob
from footfall.streaming.pages import KEY, build_keyed_changelog, get_page_count

_SESSION_KEY = ["user_id", "session_start"]


class UserSessions(ForeachBatchJob):
    """Maintain a table of user sessions, split on inactivity gaps of more than `pause` seconds.

    Sessions are never finalized: a late arrival may start a session, extend one at either end or
    merge two. The state therefore retains all sessions, but not their individual arrivals.
    """

    _uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause: int = 300,
        expected_users: int = 1_000_000,
    ):
        super().__init__(spark, folder)
        schema = "user_id string, session_start timestamp, session_end timestamp, n_arrivals long"
        self._table = UpsertTable(spark, f"{folder}/result", schema, _SESSION_KEY)
        self._pause = pause
        self._expected_users = expected_users

    def result(self) -> DataFrame:
        return self._table.read().where("n_arrivals > 0")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        sent_micros = unix_micros("sent_at")
        gap_micros = self._pause * 1_000_000
        sessions = drop_nulls(filter_valid_arrivals(stream), "sent_at").select(
            "user_id",
            sent_micros.alias("start"),
            sent_micros.alias("end"),
            lit(1).cast("long").alias("n"),
        )
        n_pages = get_page_count(self.spark, self.folder, self._expected_users)
        return build_keyed_changelog(
            sessions,
            ["user_id"],
            sessions.columns,
            partial(_merge_sessions, gap_micros),
            n_pages,
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert changed sessions, with a zero-arrival tombstone for each removed session start."""
        rows = latest(batch, ["user_id", "start"], "change").select(
            "user_id",
            *map(timestamp_micros, ("start", "end")),
            expr("if(change > 0, n, 0)"),
        )
        self._table.upsert(
            rows.toDF(*_SESSION_KEY, "session_end", "n_arrivals"), batch_id
        )


def _merge_sessions(pause: int, sessions: pd.DataFrame) -> pd.DataFrame:
    sessions = sessions.sort_values([*KEY, "start"])
    prev_max_end = sessions.groupby(KEY)["end"].cummax().shift(fill_value=0)
    is_new_session = ~sessions.duplicated(KEY) | (
        sessions["start"] - prev_max_end > pause
    )
    by_session = sessions.groupby(is_new_session.cumsum())
    end = by_session["end"].max().to_numpy()
    n_arrivals = by_session["n"].sum().to_numpy()
    return sessions[is_new_session].assign(end=end, n=n_arrivals)
