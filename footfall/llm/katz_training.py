"""Count the n-grams of a corpus and compute their backoff weights.

The highest order is counted from the texts, and each lower order is aggregated from the one above.
The lower order then replies with the counts that the higher order needs for its backoff weights.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, inline

from footfall.llm.arrays import (
    rebatch_columns,
    pack_arrays,
    segment_sums,
    matrix_to_list_array,
)
from footfall.llm.exchange import (
    PARCEL,
    Batches,
    Exchange,
    ReceivedMessages,
    contents,
    with_deterministic_order,
    to_message_batch,
    slot_count,
    materialize_and_clean_shuffle,
)
from footfall.llm.katz_shards import (
    COUNTS,
    END,
    MAX_DISCOUNTED_COUNT,
    REPLIES,
    TEXT_BATCH_BYTES,
    WEIGHTS,
    Codebook,
    NGramLevel,
    Shard,
    aggregate_ngram_counts,
    hash_contexts,
    context_denominators,
    good_turing_discounts,
)
from footfall.llm.rows import WorkerCache, split_batches, total_bytes
from footfall.llm.text import hash_words
from footfall.operators.joins import union_all
from footfall.session import get_parallelism
from footfall.workspace import release

# Target number of input n-grams per shard, and maximum number of shards per task.
SHARD_GRAMS = 600_000
SHARDS_PER_TASK = 2
# Number of passes for the highest order, whose table is by far the largest.
TURNS = 3
# Two samples determine the model's physical layout and never affect its scores. One selects the
# words that get short codes; the other, with SAMPLED_TOKENS tokens per shard, detects hot contexts.
CODE_SAMPLE_BYTES = 128 << 20
SHORT_CODES = 1 << 20
SAMPLED_TOKENS = 512


def train(
    texts: DataFrame, order: int
) -> tuple[WorkerCache[Codebook], list[NGramLevel], list[DataFrame]]:
    """Return the codebook, plus the level and materialized table of each order, starting at 1."""
    spark = texts.sparkSession
    codebook, n_ngrams, hot_contexts = _sample_corpus(texts, order)
    levels: list[NGramLevel] = []
    tables: list[DataFrame] = []
    for n in range(order, 0, -1):
        n_shards = slot_count(spark, n_ngrams, SHARD_GRAMS)
        shards_per_task = min(
            SHARDS_PER_TASK, math.ceil(n_shards / get_parallelism(spark))
        )
        level = NGramLevel(
            n,
            n_shards,
            shards_per_task,
            TURNS if n == order > 1 else 1,
            hot_contexts[n - 1],
        )
        if n == order:
            messages = with_deterministic_order(texts).mapInArrow(
                partial(_count_ngrams, codebook, level), PARCEL
            )
            counts = _count(level, messages)
        else:
            messages = tables[0].mapInArrow(
                partial(_count_lower_order_ngrams, level), PARCEL
            )
            aggregated = _count(level, messages, reply_to=levels[0].to_shards)
            replies = aggregated.filter(col("kind") == REPLIES).drop("tallies")
            tables[0] = _compute_backoff_weights(levels[0], tables[0], level, replies)
            counts = materialize_and_clean_shuffle(
                aggregated.filter(col("kind") == COUNTS)
            )
            release(aggregated)
        levels.insert(0, level)
        tables.insert(0, counts.drop("tallies"))
        n_ngrams = level.sizes.sum()
    levels[0].crowded_weights = _log_backoff_weights(
        levels[0].crowded_freed, levels[0].crowded_totals, 0
    )
    return codebook, levels, tables


def _sample_corpus(
    texts: DataFrame, order: int
) -> tuple[WorkerCache, float, list[np.ndarray]]:
    """Return the codebook, the estimated token count, and the hot contexts of each order.

    A context is hot if it fills a quarter of a shard, so there are at most four per shard.
    """
    spark = texts.sparkSession

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, TEXT_BATCH_BYTES):
            word_hashes, counts = np.unique(
                hash_words(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": word_hashes.view(np.int64), "n": counts})
            yield pa.record_batch({"word": [END], "n": [len(batch)]})

    fraction = min(1.0, CODE_SAMPLE_BYTES / max(1, total_bytes(texts)))
    partial_counts = texts.sample(fraction, seed=0).mapInArrow(
        count_words, "word long, n long"
    )
    word_counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_tokens = max(1, word_counts.agg(F.sum("n")).first()[0] or 0) / fraction
    frequent_words = (
        word_counts.filter("n > 1")
        .orderBy(desc("n"), "word")
        .limit(SHORT_CODES)
        .toArrow()
    )
    codebook = WorkerCache(spark, Codebook, frequent_words["word"].to_numpy().tobytes())
    release(word_counts)

    def extract_context_keys(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ngrams = codebook.get().grams(batch["text"], order)[0]
            for n in range(2, order + 1):
                keys = hash_contexts(ngrams[-n:]).view(np.int64)
                yield pa.record_batch({"n": np.full(len(keys), n), "key": keys})

    n_sampled = SAMPLED_TOKENS * slot_count(spark, n_tokens, SHARD_GRAMS)
    sample = texts.sample(min(1.0, n_sampled / n_tokens), seed=1)
    context_counts = (
        sample.mapInArrow(extract_context_keys, "n long, key long")
        .groupBy("n", "key")
        .count()
    )
    hot_counts = context_counts.filter(col("count") > SAMPLED_TOKENS / 4).toArrow()
    keys = hot_counts["key"].to_numpy()
    orders = hot_counts["n"].to_numpy()
    empty_context = hash_contexts([np.array([END])]).view(np.int64)
    hot_contexts = [empty_context, *(keys[orders == n] for n in range(2, order + 1))]
    return codebook, n_tokens, hot_contexts


def _count_ngrams(
    codebook: WorkerCache, level: NGramLevel, batches: Batches
) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = codebook.get().grams(batch["text"], level.order)[0]
        ngrams, counts = aggregate_ngram_counts(ngrams, np.ones(len(ngrams[0])))[:2]
        placeholder_tags = np.broadcast_to(0, len(counts))
        return level.to_shards.send(
            COUNTS, level.shard_of(ngrams), [placeholder_tags, *ngrams, counts]
        )

    return map(count_batch, split_batches(batches, TEXT_BATCH_BYTES))


def _count_lower_order_ngrams(level: NGramLevel, batches: Batches) -> Batches:
    """Emit partial counts, each tagged with its source shard and position to route the reply."""
    for batch in batches:
        for source_shard, payload in zip(batch["slot"].to_pylist(), batch["payload"]):
            ngrams, counts, _ = Shard.decode(payload.as_py()).shortened()
            tags = source_shard << 32 | np.arange(len(counts))
            yield level.to_shards.send(
                COUNTS, level.shard_of(ngrams), [tags, *ngrams, counts]
            )


def _count(
    level: NGramLevel, messages: DataFrame, reply_to: Exchange | None = None
) -> DataFrame:
    """Materialize a level's shards and any replies, and set the global statistics on `level`."""
    schema = f"{PARCEL}, tallies array<array<long>>"
    aggregated = materialize_and_clean_shuffle(
        level.to_shards.deliver(messages, partial(_build, level, reply_to), schema)
    )
    n_stats = MAX_DISCOUNTED_COUNT + 3
    partial_stats = aggregated.select(explode("tallies").alias("row"))
    sums = [F.sum(col("row")[i + 1]).alias(f"sum_{i}") for i in range(n_stats)]
    group_stats = np.column_stack(
        partial_stats.groupBy(col("row")[0]).agg(*sums).toArrow().columns
    )
    stats = np.zeros((level.n_shards + len(level.crowded), n_stats), np.int64)
    stats[group_stats[:, 0]] = group_stats[:, 1:]

    shard_stats = stats[: level.n_shards]
    hot_stats = stats[level.n_shards :]
    level.sizes, level.masses = shard_stats[:, 0], shard_stats[:, 1]
    level.taken = good_turing_discounts(shard_stats[:, 2:].sum(axis=0))
    level.crowded_totals = context_denominators(
        hot_stats[:, 1], hot_stats[:, 2:-1].sum(axis=1)
    )
    level.crowded_freed = hot_stats[:, 2:] @ level.taken[1:] + (
        level.crowded_totals - hot_stats[:, 1]
    )
    return aggregated


def _build(
    level: NGramLevel, reply_to: Exchange | None, slot: int, received: ReceivedMessages
) -> Batches:
    """Aggregate a shard, and reply to each sender with the counts and denominators of its n-grams.

    Every sender emits the frequent n-grams, so messages are merged in batches to bound memory use.
    """
    columns, requests = [], []
    for tags, *incoming in rebatch_columns(
        (contents(payload) for _, payload in received), 2 * SHARD_GRAMS
    ):
        *ngrams, counts = map(np.append, columns, incoming) if columns else incoming
        ngrams, counts, inverse = aggregate_ngram_counts(ngrams, counts)
        columns = [*ngrams, counts]
        if reply_to:
            requests.append(
                (tags, inverse[len(inverse) - len(tags) :].astype(np.int32))
            )
    del incoming, columns
    shard, sort_order = Shard.of(ngrams, counts)
    del ngrams

    hot_indices = level.crowded_no(shard.keys)
    hot_group_ids = np.where(hot_indices < 0, -1, level.n_shards + hot_indices)
    shard_group_ids = np.full_like(hot_indices, slot)
    stats = matrix_to_list_array(
        np.vstack([shard.tallies(shard_group_ids), shard.tallies(hot_group_ids)])
    )
    stats = pa.ListArray.from_arrays([0, len(stats)], stats)
    yield to_message_batch([(slot, COUNTS, shard.encode())]).append_column(
        "tallies", stats
    )
    if reply_to is None:
        return
    totals = np.empty_like(counts)
    totals[sort_order] = np.repeat(shard.totals, shard.fanouts)
    for tags, inverse in requests:
        reply_columns = [tags & 0xFFFFFFFF, counts[inverse], totals[inverse]]
        replies = reply_to.send(REPLIES, tags >> 32, reply_columns)
        yield replies.append_column("tallies", pa.nulls(len(replies), stats.type))


def _compute_backoff_weights(
    level: NGramLevel, counts: DataFrame, lower: NGramLevel, replies: DataFrame
) -> DataFrame:
    """Return the level's table with backoff weights added. Set hot context weights on `level`."""
    compute_weights = partial(_compute_shard_weights, level, lower)
    schema = f"{PARCEL}, crowded array<struct<no: long, covered: double>>"
    weights = union_all(
        materialize_and_clean_shuffle(
            level.to_shards.deliver(
                replies, compute_weights, schema, only=slots, waiting=counts
            )
        )
        for slots in level.turns(level.to_shards)
    )
    hot_coverage = (
        weights.select(inline("crowded")).groupBy("no").sum("covered").toArrow()
    )
    covered = np.bincount(
        hot_coverage[0].to_numpy(), hot_coverage[1].to_numpy(), len(level.crowded)
    )
    level.crowded_weights = _log_backoff_weights(
        level.crowded_freed, level.crowded_totals, covered
    )
    return counts.unionByName(weights.drop("crowded"))


def _compute_shard_weights(
    level: NGramLevel, lower: NGramLevel, slot: int, received: ReceivedMessages
) -> Batches:
    shard = Shard.decode(next(received)[1])
    ngrams, _, inverse = shard.shortened()
    counts, totals = np.zeros((2, len(ngrams[0])), np.int64)
    for positions, *reply_columns in (contents(payload) for _, payload in received):
        counts[positions], totals[positions] = reply_columns
    totals = lower.with_crowded(hash_contexts(ngrams), totals, lower.crowded_totals)
    covered = segment_sums(
        ((counts - lower.freed(counts)) / totals)[inverse], shard.fanouts
    )

    pseudocounts = shard.totals - segment_sums(shard.counts, shard.fanouts)
    reserved_counts = (
        segment_sums(level.freed(shard.counts), shard.fanouts) + pseudocounts
    )
    weights = to_message_batch(
        [
            (
                slot,
                WEIGHTS,
                pack_arrays(
                    _log_backoff_weights(reserved_counts, shard.totals, covered)
                ),
            )
        ]
    )
    hot_indices = level.crowded_no(shard.keys)
    hot_coverage = pa.StructArray.from_arrays(
        [hot_indices[hot_indices >= 0], covered[hot_indices >= 0]], ["no", "covered"]
    )
    yield weights.append_column(
        "crowded", pa.ListArray.from_arrays([0, len(hot_coverage)], hot_coverage)
    )


def _log_backoff_weights(
    reserved_counts: np.ndarray, totals: np.ndarray, covered: np.ndarray | int
) -> np.ndarray:
    """Return log10 of the probability mass reserved for unseen words over their lower-order mass."""
    return np.log10(reserved_counts / totals / (1 - covered))
