"""Exact set overlaps, used for itemsets, similarity, correlation and the user graph.

A collection of sets is a table with one row per `key` and `member`. A set may be of any size, and
a member may appear in any number of sets.

A self-join on `member` produces every pair of keys that share it, which is quadratic for a popular
member. However, two sets that share t members still share one after each defers its t - 1 most
popular members (prefix filtering: Chaudhuri, Ganti and Kaushik 2006). Deferred members are
therefore excluded from the self-join and looked up afterwards, only for pairs that can still
qualify. Each row also carries a small bitmap of its whole set, which prunes most other pairs
inside the join, before they are shuffled (Sandes, Teodoro and Melo 2020).
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.operators import joins
from footfall.operators.cleaning import drop_nulls
from footfall.operators.codes import Codes
from footfall.operators.joins import (
    SideTable,
    lookup_join,
    repartition_for_compute,
    suffix_columns,
    tiled_join,
)
from footfall.workspace import materialize

# A member is popular if it appears in more sets than this.
POPULARITY_THRESHOLD = 512
# Maximum number of members a set defers from the self-join. Deferring fewer is always safe.
MAX_DEFERRED_MEMBERS = 32
# Sets are intersected in pages of about this many members.
MEMBERS_PER_PAGE = 256
# Maximum size of a set processed by a single task.
MAX_TASK_MEMBERS = 50_000

KEY_COLUMNS = ["key_a", "key_b"]
SIZE_COLUMNS = ["size_a", "size_b"]

_BITMAP_COLUMNS = ["bitmap0", "bitmap1", "bitmap2", "bitmap3"]
_PAIR_COLUMNS = [*KEY_COLUMNS, *SIZE_COLUMNS, "need_a"]
_SMALLER_FIRST = "size_a < size_b OR size_a = size_b AND key_a < key_b"

# Named expressions over `value_a` and `value_b`, to be summed over a pair's common members.
SumExpressions = Mapping[str, Column]


def jaccard(n_shared: Column) -> Column:
    """Return the Jaccard similarity of sets of `size_a` and `size_b`, or null if both are empty."""
    return try_divide(n_shared, col("size_a") + col("size_b") - n_shared)


def order_pair_keys(
    pairs: DataFrame, min_key_col: str, max_key_col: str, *columns: Column | str
) -> DataFrame:
    """Select the smaller key as `min_key_col` and the larger as `max_key_col`, plus `columns`."""
    return pairs.select(
        least(*KEY_COLUMNS).alias(min_key_col),
        greatest(*KEY_COLUMNS).alias(max_key_col),
        *columns,
    )


def group_by_pair(matches: DataFrame, *extra_cols: str) -> GroupedData:
    """Group the output of a member join by pair and by `extra_cols`, which are constant per pair.

    A task rarely sees the same pair twice, so map-side aggregation would only widen the rows and
    cause spills. Rows are shuffled unaggregated and partitioned by set, which compresses well.
    Matches for a large set are salted across several tasks.
    """
    salt = pmod(xxhash64("key_b"), ceil(col("size_a") / MEMBERS_PER_PAGE))
    repartitioned = repartition_for_compute(
        matches.withColumn("lane", salt), "key_a", "lane"
    )
    return repartitioned.groupBy(*KEY_COLUMNS, "lane", *extra_cols)


class Sets:
    """A collection of sets stored as non-null rows of `key`, `member` and optionally `value`.

    Searches return each pair once, with the smaller set first, as `key_a, key_b, size_a, size_b`
    and `n_shared`. `popular` overrides `POPULARITY_THRESHOLD` for this instance.
    """

    def __init__(
        self, rows: DataFrame, has_repeats: bool = False, popular: int | None = None
    ):
        self._popular = popular or POPULARITY_THRESHOLD
        self._given = rows
        self.rows = rows.distinct() if has_repeats else rows

    @classmethod
    def of(cls, df: DataFrame, key_col: str, member_col: str) -> "Sets":
        """Build one set of distinct `member_col` values for each value of `key_col`."""
        rows = (
            drop_nulls(df, key_col, member_col)
            .select(key_col, member_col)
            .toDF("key", "member")
        )
        return cls(rows, has_repeats=True)

    def coded(self) -> tuple["Sets", Codes, Codes]:
        """Return the sets with their string IDs encoded, plus the key and member encodings."""
        key_codes, member_codes = Codes.of_columns(self._given, "key", "member")
        if key_codes.table is None and member_codes.table is None:
            return self, key_codes, member_codes
        rows = Codes.encode_source(self._given, member=member_codes, key=key_codes)
        rows = rows if self.rows is self._given else rows.distinct()
        return Sets(materialize(rows), popular=self._popular), key_codes, member_codes

    @property
    def sizes(self) -> DataFrame:
        return self.rows.groupBy("key").agg(count("*").alias("size"))

    @property
    def popularity(self) -> DataFrame:
        """The number of sets that contain each member."""
        return self.rows.groupBy("member").agg(count("*").alias("popularity"))

    def hot(self, column: str, min_rows: int) -> SideTable:
        """Return the `key` or `member` values whose estimated `n_rows` exceeds `min_rows`.

        Estimates come from a sample and only affect how work is partitioned. They cover values
        above the lower of the popularity threshold and `MEMBERS_PER_PAGE`.
        """
        hot_values = self._hot.rows.filter(
            isnotnull(column) & (col("n_rows") > min_rows)
        )
        return replace(self._hot, rows=hot_values.select(column, "n_rows"))

    def touching_pairs(self) -> DataFrame:
        """Return all pairs with a common member. Output size is quadratic in member popularity."""
        matches = self._join_on_member(
            _side(self._ranked, "a"), _side(self._ranked, "b")
        )
        pairs = group_by_pair(matches.filter(_SMALLER_FIRST), *SIZE_COLUMNS)
        return pairs.agg(*_build_sum_aggregates(_build_sum_terms(None))).drop("lane")

    def pairs_sharing(
        self, min_shared: int | Column, sums: SumExpressions | None = None
    ) -> DataFrame:
        """Return all pairs with at least `min_shared` common members, along with their `sums`.

        `min_shared` may be a column expression, provided overlapping sets get the same value.
        """
        rows = _filter_by_min_overlap(self._ranked, lit(min_shared))
        return self._search(rows, rows, expr(_SMALLER_FIRST), _meets_min_overlap, sums)

    def similar_pairs(self, threshold: float, min_size: int = 1) -> DataFrame:
        """Return pairs with Jaccard `similarity` >= `threshold` and both sizes >= `min_size`."""
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

        def filter_by_overlap_ratio(ratio: float) -> DataFrame:
            rows = self._ranked.filter(col("size") >= min_size)
            return _filter_by_min_overlap(
                rows, ceil(col("size") * (ratio * (1 - 1e-12)))
            )

        def meets_threshold(n_shared: Column) -> Column:
            return jaccard(least(n_shared, col("size_a"))) >= threshold

        # The smaller set in a similar pair must share a larger fraction of its members.
        smaller = filter_by_overlap_ratio(2 * threshold / (1 + threshold))
        larger = filter_by_overlap_ratio(threshold)
        size_filter = expr(_SMALLER_FIRST) & meets_threshold(col("size_a"))
        pairs = self._search(smaller, larger, size_filter, meets_threshold)
        return pairs.withColumn("similarity", jaccard(col("n_shared")))

    def partners_of(
        self, keys: DataFrame, sums: SumExpressions | None = None
    ) -> DataFrame:
        """Pair each of the distinct `keys`, as `key_a`, with all sets sharing >= `need` members."""
        left = _filter_by_min_overlap(
            lookup_join(self._ranked, keys, "key"), col("need")
        )
        right = _filter_by_min_overlap(
            self._ranked, lit(keys.agg(F.min("need")).first()[0] or 1)
        )
        return self._search(
            left, right, expr("key_a != key_b"), _meets_min_overlap, sums
        )

    def with_sizes(self, pairs: DataFrame) -> DataFrame:
        """Add `size_a` and `size_b` to pairs of keys. An unknown key has size 0."""
        sizes = self.pages.groupBy("key").agg(F.sum("length").alias("size"))
        for side in "ab":
            pairs = lookup_join(
                pairs, suffix_columns(sizes, side), f"key_{side}", "left"
            )
        return pairs.fillna(0, SIZE_COLUMNS)

    def common_members(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair and common `member`. Cost scales with the first set's size.

        Each page of the first set is joined only to the pages of the second that could contain its
        members. If there are several, the page is exploded so that no member is shuffled twice.
        """
        value_exprs = [
            f"element_at(value_{side}, int(array_position(member_{side}, member))) AS value_{side}"
            for side in "ab"
            if "value" in self.rows.columns
        ]
        return (
            self._probes(pairs)
            .join(suffix_columns(self.pages, "b"), ["key_b", "page_b"])
            .withColumn("member", explode(array_intersect("member_b", "member_a")))
            .selectExpr(*pairs.columns, "member", *value_exprs)
        )

    def common_members_of_long(self, pairs: DataFrame) -> DataFrame:
        """Like `common_members`, for materialized pairs of different sets where the second is large.

        A large set appears in many pairs, and replicating it to each costs the pair count times
        the set size. Joining on `member` instead has a cost that depends on neither. Popular
        members would produce too many matches, so only those are looked up pair by pair.
        """
        popular = self.hot("member", self._popular)
        rows_a, rows_b = (self.rows_of(pairs.select(key)) for key in KEY_COLUMNS)
        left, right = (
            repartition_for_compute(
                _side(popular.attach(rows, "member", "left_anti"), side), "member"
            )
            for rows, side in ((rows_a, "a"), (rows_b, "b"))
        )
        value_cols = ["value_a", "value_b"] if "value" in self.rows.columns else []
        common = (
            left.join(right, "member").filter("key_a != key_b").join(pairs, KEY_COLUMNS)
        )
        common = common.select(*pairs.columns, "member", *value_cols)
        if popular.is_empty():
            return common
        popular_rows = popular.attach(self.rows, "member", "left_semi").select(
            *self.rows.columns
        )
        popular_subsets = Sets(materialize(popular_rows))
        keys_with_popular = SideTable.of(
            popular_subsets.rows.select(col("key").alias("key_a")).distinct()
        )
        return common.unionByName(
            popular_subsets.common_members(
                keys_with_popular.attach(pairs, "key_a", "left_semi")
            )
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column DataFrame `keys`."""
        return SideTable.of(keys.toDF("key").distinct()).attach(
            self.rows, "key", "left_semi"
        )

    def overlaps(
        self, pairs: DataFrame, sums: SumExpressions | None = None
    ) -> DataFrame:
        """Compute both sizes, `n_shared` and `sums` for the distinct `pairs` that overlap."""

        def swap_if_a_larger(prefix: str) -> dict[str, Column]:
            return {
                f"{prefix}_a": expr(f"if(size_a > size_b, {prefix}_b, {prefix}_a)"),
                f"{prefix}_b": expr(f"if(size_a > size_b, {prefix}_a, {prefix}_b)"),
            }

        smaller_first = self.with_sizes(pairs.select(*KEY_COLUMNS)).withColumns(
            swap_if_a_larger("key")
        )
        common = self.common_members(smaller_first)
        restored = common.withColumns(
            swap_if_a_larger("key") | (swap_if_a_larger("value") if sums else {})
        )
        return restored.groupBy(*KEY_COLUMNS, *SIZE_COLUMNS).agg(
            *_build_sum_aggregates(_build_sum_terms(sums))
        )

    @cached_property
    def pages(self) -> DataFrame:
        """Arrays of members and values per `key` and hash-assigned `page`, with their `length`."""
        return self._paged(self._given)

    def pages_marked(self, max_size: int, members: DataFrame) -> DataFrame:
        """Return `pages` with an `is_asked` array flagging the entries in the distinct `members`.

        `is_short` is true if the page contains an entire set of at most `max_size` members.
        """
        flagged = lookup_join(
            self._given, members.withColumn("is_asked", lit(True)), "member", "left"
        )
        pages = self._paged(flagged.select(*self.rows.columns, "is_asked"))
        is_short = (col("n_pages") == 1) & (col("length") <= max_size)
        return (
            self._with_page_count(pages, "key")
            .withColumn("is_short", is_short)
            .drop("n_pages")
        )

    def _paged(self, rows: DataFrame) -> DataFrame:
        fields = rows.columns[1:]
        page = pmod(xxhash64("member"), "n_pages").alias("page")
        paged = self._with_page_count(rows, "key").select(*rows.columns, page)
        if self.rows is self._given:
            # With no duplicates to drop, map-side aggregation would only wrap rows in arrays.
            paged = paged.repartition("key", "page")
        return materialize(
            paged.groupBy("key", "page")
            .agg(collect_set(struct(*fields)).alias("entries"))
            .selectExpr(
                "key",
                "page",
                "size(entries) AS length",
                *(f"entries.{f}" for f in fields),
            )
        )

    def _probes(self, pairs: DataFrame) -> DataFrame:
        """Add the first set's entries as arrays to each pair, along with the `page_b` to probe."""
        array_cols = [f"{name}_a" for name in self.rows.columns[1:]]
        pages_sql = "if(n_pages = 1, array(0L), transform(member_a, m -> pmod(xxhash64(m), n_pages)))"
        singletons_sql = ", ".join(f"array({name}[i]) AS {name}" for name in array_cols)
        probes_sql = (
            "if(array_min(pages) = array_max(pages),"
            f" array(struct(pages[0] AS page_b, {', '.join(array_cols)})),"
            f" transform(pages, (p, i) -> struct(p AS page_b, {singletons_sql})))"
        )
        return (
            repartition_for_compute(self._with_page_count(pairs, "key_b"), *KEY_COLUMNS)
            .join(suffix_columns(self.pages, "a"), "key_a")
            .withColumn("pages", expr(pages_sql))
            .select(*pairs.columns, inline(expr(probes_sql)))
        )

    def _with_page_count(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Add `n_pages`, rounded up to a power of two so that the pages of large sets align."""
        n_pages = F.pow(2, zeroifnull(ceil(log2(col("n_rows") / MEMBERS_PER_PAGE))))
        with_counts = self.hot("key", MEMBERS_PER_PAGE).attach(
            rows.withColumn("key", col(key_col)), "key"
        )
        return with_counts.select(*rows.columns, n_pages.cast("long").alias("n_pages"))

    @cached_property
    def _hot(self) -> SideTable:
        counts = (
            self._given.sample(joins.SAMPLE, seed=0)
            .groupingSets([["key"], ["member"]], "key", "member")
            .agg((count("*") / joins.SAMPLE).alias("n_rows"))
        )
        return SideTable.of(
            counts.filter(col("n_rows") > min(self._popular, MEMBERS_PER_PAGE))
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        """The materialized rows with the columns added by `_rank`."""
        oversized_keys = self.hot("key", MAX_TASK_MEMBERS)
        oversized_rows = oversized_keys.attach(self.rows, "key", "left_semi")
        oversized_counts = SideTable.of(
            oversized_rows.groupBy("key").agg(count("*").alias("huge_size"))
        )
        rows = self.rows
        if rows is not self._given and oversized_keys.is_empty():
            # Repartition by key so that deduplication and ranking share one shuffle.
            rows = self._given.repartition("key").distinct()
        rows = self.hot("member", self._popular).attach(rows, "member")
        ranked = materialize(_rank(oversized_counts.attach(rows, "key")))
        # Reuse the materialized copy so that later steps do not rescan the source.
        self.rows = self._given = ranked.select(*self.rows.columns)
        return ranked

    def _join_on_member(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join `key_a` rows to `key_b` rows on `member`. Both sides must come from these sets."""
        no_hot_members = self.hot("member", joins.TILE_ROWS).is_empty()
        return tiled_join(left, right, ["member"], *KEY_COLUMNS, no_hot_members)

    def _search(
        self,
        left: DataFrame,
        right: DataFrame,
        pair_filter: Column,
        meets_threshold: Callable[[Column], Column],
        sums: SumExpressions | None = None,
    ) -> DataFrame:
        """Return left-right pairs that pass `pair_filter` and whose overlap `meets_threshold`."""
        terms = _build_sum_terms(sums)
        left_prefix = left.filter("NOT is_held")
        right_prefix = right.filter("NOT is_held")
        matches = (
            self._join_on_member(_side(left_prefix, "a"), _side(right_prefix, "b"))
            .filter(
                pair_filter
                & meets_threshold(_overlap_upper_bound("size", _BITMAP_COLUMNS))
            )
            .withColumn(
                "most_popular", _overlap_upper_bound("n_popular", ["popular_bitmap"])
            )
            .withColumn("is_popular", isnotnull("place_a"))
        )
        max_deferred = least(
            col("most_popular") - count_if("is_popular"), lit(MAX_DEFERRED_MEMBERS)
        )
        pairs = (
            group_by_pair(matches, *SIZE_COLUMNS, "need_a", "most_popular")
            .agg(*_build_sum_aggregates(terms), max_deferred.alias("most_unseen"))
            .drop("lane", "most_popular")
            .filter(meets_threshold(col("n_shared") + col("most_unseen")))
        )
        if not self.hot("member", self._popular).is_empty():
            pairs = _add_deferred_members(materialize(pairs), left, right, terms)
        return pairs.filter(meets_threshold(col("n_shared"))).select(
            *KEY_COLUMNS, *SIZE_COLUMNS, *terms
        )


def _rank(rows: DataFrame) -> DataFrame:
    """Add each set's `size`, `n_popular` and bitmaps, and each popular member's rank as `place`.

    Expects `n_rows` on popular members and `huge_size` on sets too large for one task. Oversized
    sets are salted and ranked in parts, so they get no bitmaps and defer no members.
    """
    salt = pmod(xxhash64("member"), ceil(col("huge_size") / MAX_TASK_MEMBERS))
    popularity_window = Window.partitionBy("key", "part").orderBy(
        desc("n_rows"), "member"
    )
    set_window = popularity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fits_in_task = isnull("huge_size")
    rank = when(fits_in_task, row_number().over(popularity_window)).otherwise(
        MAX_DEFERRED_MEMBERS + 1
    )
    popular_bit = expr("if(n_rows IS NULL, 0, shiftleft(1L, bit % 64))")
    stat_exprs = {
        "size": coalesce("huge_size", count("*").over(set_window)),
        "n_popular": when(fits_in_task, count("n_rows").over(set_window)),
        "popular_bitmap": when(fits_in_task, bit_or(popular_bit).over(set_window)),
        "place": when(isnotnull("n_rows"), rank),
    }
    for word_index, bitmap_col in enumerate(_BITMAP_COLUMNS):
        member_bit = expr(f"if(bit div 64 = {word_index}, shiftleft(1L, bit % 64), 0)")
        stat_exprs[bitmap_col] = when(fits_in_task, bit_or(member_bit).over(set_window))
    bit_index = pmod(xxhash64("member"), lit(64 * len(_BITMAP_COLUMNS))).cast("int")
    ranked = rows.withColumns({"part": salt, "bit": bit_index}).withColumns(stat_exprs)
    return ranked.drop("n_rows", "huge_size", "part", "bit")


def _filter_by_min_overlap(ranked: DataFrame, min_overlap: Column) -> DataFrame:
    """Keep sets with at least `min_overlap` members and flag deferred members with `is_held`."""
    is_deferred = isnotnull("place") & (
        col("place") <= least(min_overlap - 1, lit(MAX_DEFERRED_MEMBERS))
    )
    return ranked.filter(col("size") >= min_overlap).withColumns(
        {"need": min_overlap, "is_held": is_deferred}
    )


def _overlap_upper_bound(size_col: str, bitmap_cols: list[str]) -> Column:
    """Return an upper bound on overlap: each bit set on only one side implies an unshared member."""

    def bound_for_side(side: str, other_side: str) -> Column:
        unshared_bits_sql = " + ".join(
            f"bit_count({word}_{side} & ~{word}_{other_side})" for word in bitmap_cols
        )
        return col(f"{size_col}_{side}") - zeroifnull(expr(unshared_bits_sql))

    return least(bound_for_side("a", "b"), bound_for_side("b", "a"))


def _meets_min_overlap(n_shared: Column) -> Column:
    return n_shared >= col("need_a")


def _add_deferred_members(
    pairs: DataFrame, left: DataFrame, right: DataFrame, terms: SumExpressions
) -> DataFrame:
    """Update the totals of `pairs` with the common members either set deferred from the join."""

    def select_popular(rows: DataFrame, side: str) -> DataFrame:
        columns = [name for name in ("key", "member", "value") if name in rows.columns]
        return _side(rows.filter(isnotnull("place")).select(*columns), side)

    complete_pairs = pairs.filter("most_unseen = 0").select(*_PAIR_COLUMNS, *terms)
    pending_pairs = pairs.filter("most_unseen > 0").select(*_PAIR_COLUMNS, *terms)
    deferred_by_a = pending_pairs.join(
        select_popular(left.filter("is_held"), "a"), "key_a"
    )
    deferred_by_a = deferred_by_a.join(select_popular(right, "b"), ["key_b", "member"])
    deferred_by_b_only = pending_pairs.join(
        select_popular(right.filter("is_held"), "b"), "key_b"
    )
    deferred_by_b_only = deferred_by_b_only.join(
        select_popular(left.filter("NOT is_held"), "a"), ["key_a", "member"]
    )
    deferred_matches = deferred_by_a.unionByName(deferred_by_b_only).select(
        *_PAIR_COLUMNS, *terms.values()
    )
    totals = [F.sum(name).alias(name) for name in terms]
    return complete_pairs.union(
        pending_pairs.union(deferred_matches).groupBy(*_PAIR_COLUMNS).agg(*totals)
    )


def _side(rows: DataFrame, side: str) -> DataFrame:
    return suffix_columns(rows, side, keep=["member"])


def _build_sum_terms(sums: SumExpressions | None) -> SumExpressions:
    return {"n_shared": lit(1), **(sums or {})}


def _build_sum_aggregates(terms: SumExpressions) -> list[Column]:
    return [F.sum(term).alias(name) for name, term in terms.items()]
