"""Distributed training and scoring of a word n-gram language model with Katz backoff.

    P(w | h) = discounted count(h, w) / count(h)    if w was seen after h,
             = weight(h) * P(w | h without its first word)    otherwise.

Counts use Good-Turing discounting, and weight(h) redistributes the discounted probability mass to
unseen words, so each context's distribution sums to 1. The mass discounted from unigrams is
assigned to the unknown word. The model is not pruned.

Each order is stored as a table of shards, partitioned by context. Scoring looks up every token in
the highest order first; on a miss, it applies a backoff weight and tries the next lower order.
Words are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, nullif

from footfall.llm import katz_training
from footfall.llm.arrays import rebatch_columns, segment_sums, unpack_arrays
from footfall.llm.exchange import (
    PARCEL,
    Batches,
    Exchange,
    ReceivedMessages,
    contents,
    with_deterministic_order,
    materialize_and_clean_shuffle,
)
from footfall.llm.katz_shards import (
    BEGIN,
    COUNTS,
    END,
    REQUESTS,
    TEXT_BATCH_BYTES,
    WEIGHTS,
    Codebook,
    NGramLevel,
    Shard,
    hash_contexts,
)
from footfall.llm.rows import (
    NULL_ID,
    WorkerCache,
    coerce_bytes,
    coerce_id,
    split_batches,
)
from footfall.llm.sums import (
    PartialSums,
    send_sums,
    sum_by_id,
    create_reducer_exchange,
    totals,
)
from footfall.operators.joins import union_all

# Number of lookup requests scored per batch, and number of result batches combined before sending.
REQUESTS_AT_ONCE = 200_000
_ANSWERS_AT_ONCE = 12
_FIGURES = "n_tokens long, n_known long, log10_prob double"

# Maps a shard and its backoff weights to log10 scores for its n-grams, and a function that returns
# log10 scores for unseen n-grams by context key.
ScoringFunction = Callable[
    [Shard, np.ndarray], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
]


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. `tables[n - 1]` stores the n-gram counts and weights."""

    codebook: WorkerCache[Codebook]
    levels: list[NGramLevel]
    tables: list[DataFrame]

    @classmethod
    def train(
        cls, docs_df: DataFrame, order: int = 3, text_col: str = "text"
    ) -> "KatzModel":
        """Train a model by counting all n-grams of up to `order` words.

        Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is
        appended. A null text is treated as empty and yields only the end token. Duplicate rows are
        counted each time, and other columns are ignored. With empty input, every token is unknown
        and has probability 1.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        return cls(
            *katz_training.train(
                docs_df.select(coerce_bytes(text_col).alias("text")), order
            )
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory so that it outlives the Spark application."""
        for level, table_df in zip(self.levels, self.tables):
            table_df.write.parquet(f"{path}/grams/order={level.order}")
        metadata = {
            "levels": map(asdict, self.levels),
            "codebook": [{"words": self.codebook.content}],
        }
        for name, rows in metadata.items():
            metadata_df = self.tables[0].sparkSession.createDataFrame(
                pa.Table.from_pylist(list(rows))
            )
            metadata_df.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        codebook_bytes = bytes(spark.read.parquet(f"{path}/codebook").first().words)
        levels_pdf = (
            spark.read.parquet(f"{path}/levels").toArrow().sort_by("order").to_pandas()
        )
        levels = [NGramLevel(**row) for row in levels_pdf.to_dict("records")]
        tables = [
            spark.read.parquet(f"{path}/grams/order={level.order}") for level in levels
        ]
        return cls(WorkerCache(spark, Codebook, codebook_bytes), levels, tables)

    @property
    def n_tokens(self) -> int:
        """Number of tokens in the training data."""
        return int(self.levels[0].masses.sum())

    @property
    def n_words(self) -> int:
        """Number of distinct tokens in the training data."""
        return int(self.levels[0].sizes.sum())

    def score(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `n_tokens`, `n_known`, `log10_prob` and `perplexity` for each integer id.

        `n_known` counts in-vocabulary tokens. Texts are never truncated, and null texts are scored
        as empty. Rows with the same id, including null, are treated as sentences of one document
        and aggregated into one row. Other columns are ignored, and empty input produces no rows.
        """
        steps = [
            (level, partial(_katz_log_probs, level)) for level in reversed(self.levels)
        ]
        return self._evaluate(
            _select_texts(docs_df, id_col, text_col), steps, [], id_col
        )

    def score_by_word_counts(
        self,
        docs_df: DataFrame,
        added: float = 1.0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Like `score`, but use a unigram baseline with additive smoothing (pseudocount `added`).

        Every task gets the counts of words with short codes; only other words need a shard lookup.
        """
        total = self.n_tokens + added * (self.n_words + 1)
        short_code_counts = (
            self.tables[0].mapInArrow(_list_short_codes, "code long, n long").toArrow()
        )
        counts = np.bincount(
            short_code_counts["code"].to_numpy(),
            short_code_counts["n"].to_numpy(),
            END + 1,
        )
        cached_counts = WorkerCache(
            docs_df.sparkSession, np.frombuffer, counts.astype(float).tobytes()
        )
        texts_df = _select_texts(docs_df, id_col, text_col)
        score_locally = partial(
            _score_from_known_counts, self.codebook, cached_counts, added, total
        )
        send_results = partial(_send_sums_and_back_off, self.levels[0], self._adders)
        results_df = materialize_and_clean_shuffle(
            texts_df.mapInArrow(
                lambda batches: send_results(score_locally(batches)), PARCEL
            )
        )
        steps = [(self.levels[0], partial(_additive_log_probs, added, total))]
        return self._evaluate(texts_df, steps, [results_df], id_col)

    @property
    def _adders(self) -> Exchange:
        return create_reducer_exchange(self.levels[-1].n_shards)

    def _evaluate(
        self,
        texts_df: DataFrame,
        steps: list[tuple[NGramLevel, ScoringFunction]],
        answers: list[DataFrame],
        id_col: str,
    ) -> DataFrame:
        """Run the scoring `steps` on all tokens, or only those left unresolved by `answers`."""
        reducer_exchange = self._adders
        for (level, scoring_fn), (lower_level, _) in pairwise([*steps, (None, None)]):
            look_up = partial(
                level.to_copies.deliver,
                receive=partial(_score_requests, level.order, scoring_fn),
                schema=PARCEL,
                waiting=_replicate_shards(self.tables[level.order - 1], level.copies),
                finish=partial(_send_sums_and_back_off, lower_level, reducer_exchange),
            )
            result_dfs = []
            for slot_range in level.turns(level.to_copies):
                if answers:
                    requests_df = answers[-1].where(col("kind") == REQUESTS)
                else:
                    requests_df = texts_df.mapInArrow(
                        partial(_send_ngram_requests, self.codebook, level, slot_range),
                        PARCEL,
                    )
                result_dfs.append(
                    materialize_and_clean_shuffle(look_up(requests_df, only=slot_range))
                )
            answers.append(union_all(result_dfs))

        return totals(reducer_exchange, union_all(answers), _FIGURES).select(
            nullif("id", lit(NULL_ID)).alias(id_col),
            "n_tokens",
            "n_known",
            "log10_prob",
            expr("pow(10, -log10_prob / n_tokens) AS perplexity"),
        )


def _select_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return with_deterministic_order(
        docs_df.select(
            coerce_id(id_col).alias("id"), coerce_bytes(text_col).alias("text")
        )
    )


def _replicate_shards(table_df: DataFrame, copies: np.ndarray) -> DataFrame:
    """Replicate each shard's rows to every slot that serves lookups for that shard."""
    shards = np.repeat(np.arange(len(copies), dtype=np.int32), copies)
    replica_slots = pa.table(
        {"slot": shards, "task": np.arange(len(shards), dtype=np.int32)}
    )
    replicated_df = table_df.join(
        broadcast(table_df.sparkSession.createDataFrame(replica_slots)), "slot"
    )
    return replicated_df.select(col("task").alias("slot"), "kind", "payload")


def _send_ngram_requests(
    codebook: WorkerCache, level: NGramLevel, turn: range, batches: Batches
) -> Batches:
    """Send lookup requests for the n-grams whose shards overlap the slot range `turn`."""
    is_active_shard = (level.first_slots[1:] > turn.start) & (
        level.first_slots[:-1] < turn.stop
    )
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        ngrams, n_tokens = codebook.get().grams(batch["text"], level.order)
        shards = level.shard_of(ngrams)
        active_indices = np.flatnonzero(is_active_shard[shards])
        requests = [
            column[active_indices]
            for column in (np.repeat(batch["id"].to_numpy(), n_tokens), *ngrams)
        ]
        yield level.to_copies.send(
            REQUESTS, level.slot_of(shards[active_indices], requests[0]), requests
        )


def _katz_log_probs(
    level: NGramLevel, shard: Shard, weights: np.ndarray
) -> tuple[np.ndarray, Callable]:
    context_totals = level.with_crowded(shard.keys, shard.totals, level.crowded_totals)
    log_probs = np.log10(
        (shard.counts - level.freed(shard.counts))
        / np.repeat(context_totals, shard.fanouts)
    )
    weights = np.append(weights, 0)

    def get_backoff_weights(keys: np.ndarray) -> np.ndarray:
        return level.with_crowded(
            keys, weights[shard.find_contexts(keys)], level.crowded_weights
        )

    return log_probs, get_backoff_weights


def _additive_log_probs(
    added: float, total: float, shard: Shard, weights: np.ndarray
) -> tuple[np.ndarray, Callable]:
    return np.log10((shard.counts + added) / total), lambda keys: np.log10(
        added / total
    )


def _score_requests(
    order: int, valuation: ScoringFunction, slot: int, received: ReceivedMessages
) -> Iterator[tuple[PartialSums, list[np.ndarray]]]:
    """Score a slot's requests, yielding partial sums by id and the requests that were not found."""
    model_payloads: dict[int, bytes] = {}

    def iter_requests() -> Iterator[list[np.ndarray]]:
        for kind, payload in received:
            if kind == REQUESTS:
                yield contents(payload)
            else:
                model_payloads[kind] = payload

    shard = None
    for ids, *ngrams in rebatch_columns(iter_requests(), REQUESTS_AT_ONCE):
        if shard is None:
            shard = (
                Shard.decode(model_payloads[COUNTS])
                if COUNTS in model_payloads
                else Shard.empty(order)
            )
            default_weights = [np.zeros(len(shard.fanouts))]
            weights = (
                unpack_arrays(model_payloads[WEIGHTS])
                if WEIGHTS in model_payloads
                else default_weights
            )
            seen_log_probs, score_unseen = valuation(shard, weights[0].view(float))
            seen_log_probs = np.append(seen_log_probs, 0)
        keys = hash_contexts(ngrams)
        positions = shard.find(keys, ngrams[-1])
        scores, missing = seen_log_probs[positions], np.flatnonzero(positions < 0)
        scores[missing] = score_unseen(keys[missing])
        sums = sum_by_id([ids, (positions >= 0) | (order == 1), positions >= 0, scores])
        yield sums, [column[missing] for column in (ids, *ngrams[1:])]


def _list_short_codes(batches: Batches) -> Batches:
    for batch in batches:
        for shard in map(Shard.decode, batch["payload"].to_pylist()):
            word_counts = pa.record_batch({"code": shard.words, "n": shard.counts})
            yield word_counts.filter(Codebook.is_short(shard.words))


def _score_from_known_counts(
    codebook: WorkerCache,
    known: WorkerCache,
    added: float,
    total: float,
    batches: Batches,
) -> Iterator[tuple[PartialSums, list[np.ndarray]]]:
    """Like `_score_requests`, but score tokens locally using the `known` counts indexed by code."""
    counts = known.get()
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        (codes,), n_tokens = codebook.get().grams(batch["text"], 1)
        token_counts = counts[
            np.where(codes.view(np.uint64) < len(counts), codes, BEGIN)
        ]
        n_known = segment_sums((token_counts > 0).astype(np.int64), n_tokens)
        scores = segment_sums(
            np.log10((token_counts + added) / total) * (token_counts > 0), n_tokens
        )
        ids = np.array(batch["id"])
        missing = [np.repeat(ids, n_tokens - n_known), codes[token_counts == 0]]
        yield [ids, n_known, n_known, scores], missing


def _send_sums_and_back_off(
    lower: NGramLevel | None, adders: Exchange, answers: Iterator[tuple]
) -> Batches:
    """Send a task's partial sums to the reducers and its lookup misses to the `lower` order."""
    for chunk in iter(lambda: list(islice(answers, _ANSWERS_AT_ONCE)), []):
        sums, missing = zip(*chunk)
        yield send_sums(adders, sum_by_id(*sums))
        for ids, *ngrams in (
            rebatch_columns(missing, 2 * REQUESTS_AT_ONCE) if lower else ()
        ):
            slots = lower.slot_of(lower.shard_of(ngrams), ids)
            yield lower.to_copies.send(REQUESTS, slots, [ids, *ngrams])
