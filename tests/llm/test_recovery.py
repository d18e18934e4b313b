"""Check that shuffle output is deterministic across task retries.

After an executor is lost, its tasks are retried and may read their rows in a different order.
Downstream tasks that already finished keep the first attempt's output, while the rest read the
retry's output, so both attempts must emit the same messages. All texts are synthetic test data.
"""

import random
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from footfall.llm import exchange, suffix_dedup
from footfall.llm.exchange import (
    PARCEL,
    Exchange,
    with_deterministic_order,
    to_message_batch,
)
from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.suffix_dedup import remove_repeats
from tests.llm.support import random_text
from tests.support import data_dir, explain_plan, rows_of, table


def shuffle_for_attempt(df: DataFrame, attempt: int) -> DataFrame:
    """Shuffle the rows into a different order for each simulated task attempt."""
    shuffled = df.repartition(1).sortWithinPartitions(
        xxhash64(lit(attempt), *df.columns)
    )
    return shuffled.mapInArrow(lambda batches: batches, df.schema)


def test_forwarded_messages_are_deterministic_across_retries(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    router = Exchange(n_slots=7, per_task=4)

    def send(batches):
        for batch in batches:
            for ids in batch["id"].to_numpy().reshape(-1, 10):
                yield router.send(0, ids % 7, [ids])

    def receive(slot, received):
        yield to_message_batch((slot, *message) for message in received)

    messages = spark.range(0, 300, 1, 1).mapInArrow(send, PARCEL)
    first, second = (
        rows_of(router.deliver(shuffle_for_attempt(messages, n), receive, PARCEL))
        for n in range(2)
    )
    assert first and first == second


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, partial(remove_repeats, length=50)]
)
def test_messages_from_shuffled_input_are_deterministic_across_retries(
    spark, monkeypatch, operator
):
    def intercept(self, messages, *args, **kwargs):
        raise InterruptedError(messages)

    monkeypatch.setattr(Exchange, "deliver", intercept)
    monkeypatch.setattr(
        suffix_dedup, "_choose_ranges", lambda _, anchoring, n: (anchoring, [b"m"])
    )
    rng = random.Random(0)
    passages = [random_text(rng, 50) for _ in range(9)]
    texts = [f"{random_text(rng, 9)} {rng.choice(passages)}" for _ in range(40)]
    docs = table(spark, enumerate(texts), "doc_id long, text string")

    def capture_messages(attempt: int) -> list[tuple]:
        with pytest.raises(InterruptedError) as exc_info:
            operator(shuffle_for_attempt(docs, attempt))
        return rows_of(exc_info.value.args[0])

    first = capture_messages(0)
    second = capture_messages(1)
    assert first and first == second


def test_deterministic_order_sorts_only_shuffled_input(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").filter(
        "doc_id > 0"
    )
    assert "Sort" not in explain_plan(with_deterministic_order(docs))
    assert "Sort" in explain_plan(with_deterministic_order(docs.repartition("source")))
