"""Exact Jaccard similarity: pair scoring, nearest neighbour search and clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.operators.graph.components import connected_components
from footfall.operators.joins import (
    symmetrize_pairs,
    lookup_join,
    repartition_for_compute,
    suffix_columns,
    tiled_join,
    union_all,
)
from footfall.operators.overlap import (
    KEY_COLUMNS,
    SIZE_COLUMNS,
    Sets,
    group_by_pair,
    order_pair_keys,
    jaccard,
)
from footfall.operators.ranking import (
    groups_fit_in_task,
    add_group_row_number,
    top_k_per_group,
)
from footfall.operators.tails import with_tails
from footfall.session import run_concurrently
from footfall.workspace import materialize

# A member is rare if it appears in at most this many sets.
RARE_MEMBER_THRESHOLD = 48
# The neighbour search scans the posting lists of popular members in geometrically growing pages.
FIRST_PAGE_SIZE = 24
PAGE_GROWTH_FACTOR = 32


def compute_pair_similarities(sets: Sets, pairs: DataFrame) -> DataFrame:
    """Compute `n_shared`, `n_either` and `similarity` per distinct pair, including unknown keys."""
    pairs = materialize(pairs.select(*KEY_COLUMNS).distinct())
    overlaps = sets.overlaps(pairs).select(*KEY_COLUMNS, "n_shared")
    n_shared = zeroifnull("n_shared")
    return sets.with_sizes(pairs.join(overlaps, KEY_COLUMNS, "left")).select(
        *KEY_COLUMNS,
        n_shared.alias("n_shared"),
        (col("size_a") + col("size_b") - n_shared).alias("n_either"),
        jaccard(n_shared).alias("similarity"),
    )


def cluster_similar_sets(sets: Sets, threshold: float = 0.5) -> DataFrame:
    """Cluster similar sets transitively, returning `vertex` (the key), `component` and `n_members`.

    Identical sets are linked to one representative instead of to each other, so the cost is linear
    in the number of duplicates.
    """
    rows = materialize(sets.rows)
    fingerprints = _compute_fingerprints(rows)
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("original")
    )
    duplicates = lookup_join(fingerprints, representatives, "fingerprint").filter(
        col("key") != col("original")
    )
    duplicates = materialize(duplicates.select("original", "key"))

    distinct_sets = Sets(rows.join(duplicates, "key", "left_anti"))
    edges = (
        distinct_sets.similar_pairs(threshold).select(*KEY_COLUMNS).union(duplicates)
    )
    return connected_components(materialize(edges.toDF("src", "dst")))


def nearest_neighbours(sets: Sets, k: int = 5) -> DataFrame:
    """Return each `key_a`'s top `k` overlapping sets `key_b` by `similarity`, ranked in `place`.

    This is a top-k similarity join (Xiao et al. 2009) with a rising threshold per set (`bar`): its
    `k`-th best neighbour so far. Overlaps on rare members are counted directly and give the initial
    thresholds. Popular members go into an inverted index, with the most promising sets first in
    each posting list, and every set scans those lists a page at a time. It verifies only candidates
    that could beat its threshold, and stops scanning a list once no remaining entry can. A popular
    member therefore costs about as much as a rare one.
    """
    sets, codes, _ = sets.coded()
    rows = with_tails(sets).withColumn("n_before", col("size") - col("n_tail"))
    popular_rows = rows.filter(col("popularity") > RARE_MEMBER_THRESHOLD)
    tasks = [
        lambda: materialize(_count_rare_overlaps(rows, popular_rows)),
        lambda: _build_inverted_index(popular_rows, k),
    ]
    rare_overlaps, inverted_index = run_concurrently(rows.sparkSession, tasks)
    neighbours = _top_k_neighbours(_score_pairs(rare_overlaps), k)
    unverified = _with_thresholds(
        rare_overlaps.filter("n_possible > n_shared"), neighbours, k
    )
    unverified = [
        unverified.filter(_beats_threshold(jaccard(col("n_possible")))).select(
            *KEY_COLUMNS
        )
    ]

    probes = suffix_columns(
        popular_rows.select("member", "key", "size", "n_tail"), "a", keep=["member"]
    )
    offset, page_end = 0, FIRST_PAGE_SIZE
    while True:
        next_entries = _with_thresholds(
            probes.join(inverted_index.filter(f"place = {offset + 1}"), "member"),
            neighbours,
            k,
        )
        next_entries = next_entries.filter(
            _beats_threshold(expr("n_tail_a / (size_a + n_before_b)"))
        )
        probes = materialize(
            next_entries.select("member", "key_a", "size_a", "n_tail_a", "bar")
        )
        if probes.isEmpty() and not unverified:
            return codes.decode(neighbours, *KEY_COLUMNS)
        page = inverted_index.filter(col("place").between(offset + 1, page_end))
        matches = tiled_join(probes, page, ["member"], *KEY_COLUMNS).filter(
            "key_a != key_b"
        )
        matches = matches.filter(
            _beats_threshold(jaccard(least("n_tail_a", "n_tail_b")))
        )
        candidates = order_pair_keys(
            union_all([matches.select(*KEY_COLUMNS), *unverified]), *KEY_COLUMNS
        ).distinct()
        scored = symmetrize_pairs(
            _score_pairs(sets.overlaps(candidates)), *KEY_COLUMNS
        ).union(neighbours.drop("place"))
        neighbours = _top_k_neighbours(
            scored.groupBy(*KEY_COLUMNS).agg(F.max("similarity").alias("similarity")), k
        )
        offset = page_end
        page_end = page_end * PAGE_GROWTH_FACTOR
        unverified = []


def _count_rare_overlaps(rows: DataFrame, popular_rows: DataFrame) -> DataFrame:
    """Count the rare members each pair shares (`n_shared`), with pairs in both directions.

    `n_possible` is an upper bound on the pair's total overlap, including popular members.
    """
    rare_rows = rows.filter(col("popularity") <= RARE_MEMBER_THRESHOLD).select(
        "member", "key", "size"
    )
    rare_rows = lookup_join(
        rare_rows, popular_rows.groupBy("key").count(), "key", "left"
    ).fillna(0, ["count"])
    left, right = (
        suffix_columns(
            repartition_for_compute(rare_rows, "member"), side, keep=["member"]
        )
        for side in "ab"
    )
    matches = left.join(right, "member").filter("key_a != key_b")
    return (
        group_by_pair(
            matches.withColumn("n_unseen", least("count_a", "count_b")),
            *SIZE_COLUMNS,
            "n_unseen",
        )
        .agg(count("*").alias("n_shared"))
        .select(
            *KEY_COLUMNS,
            *SIZE_COLUMNS,
            "n_shared",
            expr("n_shared + n_unseen AS n_possible"),
        )
    )


def _build_inverted_index(rows: DataFrame, k: int) -> DataFrame:
    """Build each member's posting list of sets, ranked in `place` by prefix length (`n_before`)."""
    # Among sets with the same tail, the smallest are nearest. Keep k + 1 to allow for a self-match.
    postings = top_k_per_group(rows, ["member", "tail"], ["size", "key"], k + 1).drop(
        "place"
    )
    fits_in_task = groups_fit_in_task(rows, ["member"])
    inverted_index = materialize(
        add_group_row_number(
            postings, ["member"], ["n_before", "key"], "place", None, fits_in_task
        )
    )
    return suffix_columns(inverted_index, "b", keep=["member", "place"])


def _score_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(*KEY_COLUMNS, jaccard(col("n_shared")).alias("similarity"))


def _top_k_neighbours(scored: DataFrame, k: int) -> DataFrame:
    return materialize(
        top_k_per_group(scored, ["key_a"], [desc("similarity"), "key_b"], k)
    )


def _with_thresholds(df: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Add each `key_a`'s threshold as `bar`, which is null until it has `k` neighbours."""
    threshold = _neighbour_sort_key(col("similarity")).alias("bar")
    thresholds = neighbours.filter(col("place") == k).select("key_a", threshold)
    return df.drop("bar").join(thresholds, "key_a", "left")


def _neighbour_sort_key(similarity: Column) -> Column:
    """Return a sort key that orders neighbours nearest first, breaking ties by `key_b`."""
    return struct((-similarity).alias("distance"), col("key_b").alias("key"))


def _beats_threshold(similarity: Column) -> Column:
    return isnull("bar") | (_neighbour_sort_key(similarity) < col("bar"))


def _compute_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprint each set by its size and a 128-bit hash, to detect duplicates."""
    hashes = [bit_xor(xxhash64(lit(salt), "member")) for salt in (1, 2)]
    return rows.groupBy("key").agg(array(count("*"), *hashes).alias("fingerprint"))
