"""Incremental mining of frequent business pairs from a stream of visits.

Almost all pairs in a basket never become frequent, and pairs far outnumber visits, so no per-pair
state is kept. The state store only deduplicates visits, and new visits are appended to a log.

A pair's support can change only if a user in the batch has visited both of its businesses. The
exact overlap search therefore runs on the logged visits to those users' businesses, and the pairs
it finds are upserted into the result. Each batch scans the full log but searches only that subset.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.baskets import BUSINESS_PAIR
from footfall.operators.cleaning import USER_BUSINESS_KEY, filter_valid_visits
from footfall.operators.joins import SideTable
from footfall.operators.overlap import Sets, order_pair_keys
from footfall.streaming.chain import ChainedJob, Stage
from footfall.workspace import materialize

# The overlap search defers baskets with more than this many businesses where possible.
LONG_BASKET = 256
# A batch with at least this fraction of all visits affects too many businesses for pruning to help.
LARGE_BATCH = 1 / 8

_VISIT = "user_id string, business_id string"
_PAIR = "business_id_1 string, business_id_2 string, support long"


class FrequentPairs(ChainedJob):
    """Maintain the pairs of businesses that have at least `min_support` visitors in common."""

    def __init__(self, spark: SparkSession, folder: str, min_support: int = 10):
        def deduplicate_visits(stream: DataFrame) -> DataFrame:
            return (
                filter_valid_visits(stream).select(*USER_BUSINESS_KEY).dropDuplicates()
            )

        def select_user_ids(visits: DataFrame) -> DataFrame:
            return visits.select("user_id")

        def recount_pairs(batch: DataFrame) -> DataFrame:
            visits = _affected(log_stage.output.read_all(), batch).select(
                "business_id", "user_id"
            )
            visitor_sets = Sets(visits.toDF("key", "member"), popular=LONG_BASKET)
            pairs = visitor_sets.pairs_sharing(min_support).withColumnRenamed(
                "n_shared", "support"
            )
            return order_pair_keys(pairs, *BUSINESS_PAIR, "support")

        log_stage = Stage(
            spark, f"{folder}/log", _VISIT, deduplicate_visits, lambda batch: batch
        )
        pairs_stage = Stage(
            spark,
            f"{folder}/pairs",
            _PAIR,
            select_user_ids,
            recount_pairs,
            BUSINESS_PAIR,
        )
        super().__init__(spark, folder, [log_stage, pairs_stage])


def _affected(visits: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the `visits` to businesses ever visited by a user in `batch`.

    For a large batch, skip the filtering and return all `visits`.
    """
    if batch.count() >= LARGE_BATCH * visits.count():
        return visits
    baskets = SideTable.of(batch.distinct()).attach(visits, "user_id", "left_semi")
    businesses = SideTable.of(baskets.select("business_id").distinct())
    return materialize(businesses.attach(visits, "business_id", "left_semi"))
