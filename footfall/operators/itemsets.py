"""Frequent itemset mining and association rules.

The input is a `Sets` family in vertical format, mapping each item (key) to the baskets (members)
that contain it. Full baskets are never collected, so very large baskets are safe.

Frequent pairs come from the overlap search. Every larger itemset belongs to the *branch*
(conditional database) of its least frequent item: that item's baskets, projected onto the items it
forms frequent pairs with, with identical projections (*tails*) merged. A common item pairs with few
items that are even more common, and a rare item has few baskets, so branches are small and can be
mined in parallel. A branch that is too large for one task is split on its next item.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from footfall.functions.hashing import utf8_byte_sum
from footfall.operators import overlap
from footfall.operators.branches import Branch, SearchResult
from footfall.operators.codes import Codes
from footfall.operators.joins import (
    lookup_join,
    repartition_for_compute,
    tiled_join,
    union_all,
)
from footfall.operators.overlap import KEY_COLUMNS, Sets
from footfall.workspace import materialize

# Maximum number of items, summed over all tails, in a branch mined by a single task.
MAX_BRANCH_ITEMS = 100_000

_BRANCH = ["prefix", "min_support"]
_OUTPUT_BATCH_ROWS = 10_000

BranchSearch = Callable[[Branch], Iterator[SearchResult]]


def frequent_itemsets(
    items: Sets, min_support: int | Callable[[Column], Column]
) -> DataFrame:
    """Return every itemset, as sorted `items`, whose `support` is at least `min_support` baskets.

    `min_support` may be a function of the item, provided items that share a basket get the same
    threshold.
    """
    itemsets = _mine_itemsets(items, min_support, Branch.frequent_sets)
    return _select_sorted_items(itemsets.filter("support >= min_support"), "support")


def count_candidate_itemsets(items: Sets, min_support: int) -> DataFrame:
    """Return all candidate itemsets, frequent or not, with their `support`.

    Candidates are all single items, the frequent pairs, and each larger itemset that occurs in a
    basket and is the union of two frequent itemsets differing only in their most frequent item.
    """
    return _select_sorted_items(
        _mine_itemsets(items, min_support, Branch.counted_sets), "support"
    )


def closed_itemsets(items: Sets, min_support: int) -> DataFrame:
    """Return the frequent itemsets that have no superset of equal support.

    `is_maximal` marks those with no frequent superset. Each branch emits only its locally closed
    itemsets. If items outside the branch extend such an itemset, the last of them does so within
    another branch's prefix, so a single aggregation detects it.
    """
    itemsets = _mine_itemsets(items, min_support, Branch.closed_sets)
    itemsets = materialize(itemsets.filter("support IS NULL OR support >= min_support"))
    subsets = itemsets.withColumn(
        "item", explode(F.slice("items", 1, "n_fixed"))
    ).select(array_remove("items", col("item")), lit(None), "support")
    support_rows = itemsets.select("items", "support", "extended").union(subsets)
    return (
        _select_sorted_items(support_rows, "support", "extended")
        .groupBy("items")
        .agg(F.max("support").alias("support"), F.max("extended").alias("extended"))
        .filter("extended < support")
        .select("items", "support", (col("extended") == 0).alias("is_maximal"))
    )


def find_chunk_candidates(items: Sets, min_support: int, chunks: int) -> DataFrame:
    """Run the first pass of SON (Savasere, Omiecinski and Navathe 1995) on string ids.

    Baskets are partitioned into `chunks` by the byte sum of their ids. Returns the itemsets
    (`items`) that reach a chunk's proportional share of `min_support`, and the number of chunks in
    which they do (`n_chunks`).
    """
    items, item_codes, basket_codes = items.coded()
    candidates = _mine_chunk_candidates(items, basket_codes, min_support, chunks)
    return item_codes.decode_lists(candidates, "items")


def _mine_chunk_candidates(
    items: Sets, basket_codes: Codes, min_support: int, chunks: int
) -> DataFrame:
    chunk = (utf8_byte_sum(col("name")) % chunks).alias("chunk")
    basket_ids = (
        items.rows.select("member").distinct().withColumn("name", col("member"))
    )
    baskets = materialize(
        basket_codes.decode(basket_ids, "name").select("member", chunk)
    )
    chunk_sizes = dict(baskets.groupBy("chunk").count().collect())
    n_baskets = max(sum(chunk_sizes.values()), 1)
    thresholds = [
        max(1, -(-min_support * chunk_sizes.get(c, 0) // n_baskets))
        for c in range(chunks)
    ]

    # Tagging each item with its chunk keeps the chunks disjoint, so a single run mines them all.
    def chunk_min_support(tagged_item: Column) -> Column:
        return get(lit(thresholds), pmod(tagged_item, lit(chunks)).cast("int"))

    def strip_chunk_tag(tagged_item: Column) -> Column:
        return call_function(
            "div", tagged_item - pmod(tagged_item, lit(chunks)), lit(chunks)
        )

    tagged_item = (col("key") * chunks + col("chunk")).alias("key")
    tagged_rows = materialize(
        items.rows.join(baskets, "member").select(tagged_item, "member")
    )
    local_itemsets = frequent_itemsets(Sets(tagged_rows), chunk_min_support)
    return local_itemsets.groupBy(
        transform("items", strip_chunk_tag).alias("items")
    ).agg(count("*").cast("int").alias("n_chunks"))


def count_support(items: Sets, candidates: DataFrame) -> DataFrame:
    """Count the `support` of each distinct itemset in `candidates`, omitting those with none.

    The `items` arrays must not contain duplicates.
    """
    numbered = _assign_itemset_ids(candidates)
    counts = (
        _find_containing_baskets(items, numbered)
        .groupBy("id")
        .agg(count("*").alias("support"))
    )
    return numbered.join(counts, "id").select("items", "support")


def two_pass_itemsets(
    items: Sets, min_support: int, chunks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate itemsets (`items`), and the frequent ones with their `support`.

    With one chunk, candidates come from `count_candidate_itemsets`. With more they come from SON,
    whose lower per-chunk threshold can add exponentially many candidates. The frequent itemsets are
    the same either way.
    """
    is_frequent = col("support") >= min_support
    if chunks == 1:
        counts = materialize(count_candidate_itemsets(items, min_support))
        return counts.select("items"), counts.filter(is_frequent)
    items, item_codes, basket_codes = items.coded()
    candidates = materialize(
        _mine_chunk_candidates(items, basket_codes, min_support, chunks).select("items")
    )
    frequent = item_codes.decode_lists(
        count_support(items, candidates).filter(is_frequent), "items"
    )
    return item_codes.decode_lists(candidates, "items"), materialize(frequent)


def derive_association_rules(
    frequent: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Derive association rules from an itemset (`antecedent`) to a single item (`consequent`)."""
    frequent = materialize(frequent)
    singletons = frequent.filter(size("items") == 1).select(col("items")[0], "support")
    confidence = col("support") / col("rest_support")
    return (
        _leave_one_out(frequent)
        .join(frequent.toDF("rest", "rest_support"), "rest")
        .filter(confidence >= min_confidence)
        .join(singletons.toDF("item", "item_support"), "item")
        .select(
            col("rest").alias("antecedent"),
            col("item").alias("consequent"),
            "support",
            confidence.alias("confidence"),
            (confidence * n_baskets / col("item_support")).alias("lift"),
        )
    )


def apply_association_rules(items: Sets, rules: DataFrame) -> DataFrame:
    """For each basket (`member`), return the predicted items (`key`) that it does not yet contain.

    Each row has the number of matching rules (`n_rules`) and their highest `confidence`.
    """
    rules = materialize(
        rules.withColumnsRenamed({"antecedent": "items", "consequent": "key"})
    )
    antecedents = _assign_itemset_ids(rules)
    consequents = rules.join(antecedents, "items").select("id", "key", "confidence")
    return (
        lookup_join(_find_containing_baskets(items, antecedents), consequents, "id")
        .groupBy("member", "key")
        .agg(count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
        .join(items.rows, ["member", "key"], "left_anti")
    )


def _select_sorted_items(itemsets: DataFrame, *metric_cols: str) -> DataFrame:
    return itemsets.select(sort_array("items").alias("items"), *metric_cols)


def _assign_itemset_ids(itemsets: DataFrame) -> DataFrame:
    distinct_itemsets = itemsets.select("items").distinct()
    return materialize(
        distinct_itemsets.withColumn("id", monotonically_increasing_id())
    )


def _find_containing_baskets(items: Sets, numbered: DataFrame) -> DataFrame:
    """Pair each itemset `id` with every basket (`member`) that contains all of its `items`.

    Only the baskets of an itemset's least frequent item are checked for the remaining items.
    """
    items = Sets(materialize(items.rows))
    exploded = numbered.select("id", explode("items").alias("key"))
    rarest_items = materialize(
        lookup_join(exploded, items.sizes, "key", "left")
        .groupBy("id")
        .agg(
            F.min(struct(zeroifnull("size").alias("size"), "key"))["key"].alias("key"),
            (count("*") - 1).alias("n_others"),
        )
    )
    candidates = tiled_join(rarest_items, items.rows, ["key"], "id", "member").drop(
        "key"
    )
    full_matches = (
        candidates.filter("n_others > 0")
        .join(exploded.join(rarest_items, ["id", "key"], "left_anti"), "id")
        .join(items.rows, ["key", "member"], "left_semi")
        .groupBy("id", "n_others", "member")
        .count()
        .filter(col("count") == col("n_others"))
    )
    return (
        candidates.filter("n_others = 0")
        .unionByName(full_matches.drop("count"))
        .drop("n_others")
    )


def _leave_one_out(frequent: DataFrame) -> DataFrame:
    """Return every split of an itemset of two or more items into one `item` and the `rest`."""
    exploded = frequent.filter(size("items") > 1).withColumn("item", explode("items"))
    return exploded.select(
        "item", array_remove("items", col("item")).alias("rest"), "support"
    )


def _mine_itemsets(
    items: Sets, min_support: int | Callable[[Column], Column], search: BranchSearch
) -> DataFrame:
    """Return the itemsets counted outside the branches and those `search` finds within them.

    Items are ordered least frequent first. Each row has `support`, `min_support`, the highest
    support of any known extension (`extended`), and the number of leading items that were fixed
    rather than chosen by `search` (`n_fixed`).
    """
    if not callable(min_support) and min_support < 1:
        raise ValueError("min_support must be at least 1")
    min_support_for = (
        min_support if callable(min_support) else lambda item: lit(min_support)
    )

    pairs = materialize(items.pairs_sharing(min_support_for(col("key"))))
    base_itemsets = [
        _finalize_itemsets(
            items.sizes.select(array("key"), "size", min_support_for(col("key")))
        ),
        _finalize_itemsets(
            pairs.select(
                array("key_a", "key_b"), "n_shared", min_support_for(col("key_a"))
            )
        ),
    ]
    tail_entry = struct(col("size_b").alias("size"), col("key_b").alias("item"))
    tails = (
        _find_pair_baskets(items, pairs)
        .groupBy("key_a", "member")
        .agg(sort_array(collect_list(tail_entry)).alias("tail"), lit(1).alias("weight"))
        .withColumns(
            {"prefix": array("key_a"), "min_support": min_support_for(col("key_a"))}
        )
    )
    return union_all([*base_itemsets, *_mine_branches(tails, search)])


def _find_pair_baskets(items: Sets, pairs: DataFrame) -> DataFrame:
    """The stored frequent pairs, as `key_a, key_b, size_b`, with each basket that holds both.

    As baskets accrue, popular items gain both baskets and frequent partners. Their pairs are
    therefore read off the baskets, since intersecting each of them would cost the product.
    """
    is_long = col("size_a") > overlap.MEMBERS_PER_PAGE
    short_pairs, long_pairs = (
        pairs.filter(cond).select(*KEY_COLUMNS, "size_b")
        for cond in (~is_long, is_long)
    )
    pair_baskets = items.common_members(short_pairs)
    return (
        pair_baskets
        if long_pairs.isEmpty()
        else pair_baskets.unionByName(items.common_members_of_long(long_pairs))
    )


def _finalize_itemsets(counts: DataFrame) -> DataFrame:
    itemsets = counts.toDF("items", "support", "min_support")
    return itemsets.withColumns({"extended": lit(0), "n_fixed": size("items")})


def _mine_branches(tails: DataFrame, search: BranchSearch) -> Iterator[DataFrame]:
    """Yield DataFrames of the itemsets made of a branch's prefix and two or more tail items."""
    while True:
        tails = tails.filter(size("tail") > 1).groupBy(*_BRANCH, "tail")
        tails = materialize(tails.agg(F.sum("weight").alias("weight")))
        oversized = (
            tails.groupBy("prefix")
            .agg(F.sum(size("tail")).alias("n_items"))
            .filter(col("n_items") > MAX_BRANCH_ITEMS)
        )
        if oversized.isEmpty():
            yield _mine_in_tasks(tails, search)
            return
        yield _mine_in_tasks(
            lookup_join(tails, oversized, "prefix", "left_anti"), search
        )
        itemsets, tails = _split_branches(
            lookup_join(tails, oversized, "prefix", "left_semi")
        )
        yield itemsets


def _split_branches(tails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend the prefix with each tail item; return the itemsets counted and the new tails."""
    sub_branches = tails.select("*", posexplode("tail")).select(
        array_append("prefix", col("col.item")).alias("prefix"),
        "min_support",
        F.slice("tail", col("pos") + 2, size("tail")).alias("tail"),
        "weight",
    )
    sub_branches = sub_branches.groupBy(*_BRANCH, "tail").agg(
        F.sum("weight").alias("weight")
    )
    sub_branches = materialize(
        sub_branches.withColumn("id", monotonically_increasing_id())
    )
    tail_items = sub_branches.select(*_BRANCH, "id", "weight", inline("tail"))
    counts = materialize(
        tail_items.groupBy(*_BRANCH, "item").agg(F.sum("weight").alias("support"))
    )
    pruned_tails = (
        tail_items.join(
            counts.filter("support >= min_support"), ["prefix", "item"], "left_semi"
        )
        .groupBy(*_BRANCH, "id", "weight")
        .agg(sort_array(collect_list(struct("size", "item"))).alias("tail"))
    )
    itemset = array_append("prefix", col("item"))
    return (
        _finalize_itemsets(counts.select(itemset, "support", "min_support")),
        pruned_tails,
    )


def _mine_in_tasks(tails: DataFrame, search: BranchSearch) -> DataFrame:
    """Collect each branch into one row and mine it. Branches must be small enough for one task."""
    collected_tails = collect_list(struct("tail", "weight")).alias("tails")
    branches = (
        repartition_for_compute(tails, "prefix").groupBy(*_BRANCH).agg(collected_tails)
    )
    metric_fields = "support long, extended long, min_support long, n_fixed int"
    schema = f"items {tails.schema['prefix'].dataType.simpleString()}, {metric_fields}"
    return branches.mapInArrow(partial(_mine_batches, search), schema)


def _mine_batches(
    search: BranchSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    metric_fields = dict.fromkeys(["support", "extended", "min_support"], pa.int64())
    for batch in batches:
        schema = pa.schema(
            {"items": batch["prefix"].type, **metric_fields, "n_fixed": pa.int32()}
        )
        results = (
            (prefix + items, support, extended, min_support, len(prefix))
            for prefix, min_support, tails in zip(*batch.to_pydict().values())
            for items, support, extended in search(Branch(tails, min_support))
        )
        while rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)
