"""Cut large components connected through a single hub vertex, such as a bot linked to every user.

Removing the *hub* splits such a component into *branches*. They affect each other only through the
component size, of which every score is a linear function. All branches are therefore cut
speculatively in parallel, each using an estimate of the size at its step. The trial cuts are then
sorted, and running sums give the actual sizes. Cuts are committed up to the first wrong estimate,
and the remaining sizes become the next round's estimates. A star of any size takes two rounds to
lose seven eighths of its leaves.

The cut order can also depend on the size. It is evaluated at the current size and at that size
minus the component's `reach`; as far as the two orders agree, they hold for all sizes in between.
With a reach of 0 they always agree, which guarantees termination. The estimates and the reach
never affect the result.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    every,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.graph.cutting.branches import (
    LOSS_COLUMNS,
    trial_schema,
    try_branches,
)
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    CUT_COLUMNS,
    LINK_COLUMNS,
    PieceLimits,
    append_priority_keys,
    empty_cuts,
)
from footfall.operators.graph.cutting.tiny import MAX_LINKS_PER_GROUP
from footfall.operators.joins import lookup_join, repartition_for_compute
from footfall.operators.ranking import add_group_row_number
from footfall.session import run_concurrently, get_parallelism
from footfall.workspace import (
    materialize,
    materialize_step,
    release,
    new_scratch_path,
    scratch_scope,
)

# A branch gets its own task and path table if its vertex count times its edge count exceeds this.
BRANCH_TABLE_WORK = 30_000
# The reach grows by this factor when exhausted, and shrinks by it when the two orders disagree.
REACH_FACTOR = 4

_OF_PIECE = ("gates", "n_members", "n_links")
_STATE = (*LINK_COLUMNS, "branch", "group", "hub_degree", "reach", "guess")


def cut_around_hubs(
    links: DataFrame, limits: PieceLimits
) -> tuple[DataFrame, DataFrame]:
    """Cut components until they fit `limits`; return the cuts and the resulting parts' edges.

    A component with a branch that exceeds the limits is returned uncut.
    """
    spark = links.sparkSession
    branch_edges = materialize_step(spark, partial(_split_into_branches, links, limits))
    if branch_edges.filter("fits").isEmpty():
        return empty_cuts(links), links

    paths = new_scratch_path(spark, "cuts"), new_scratch_path(spark, "parts")
    within_limits = limits.hold(col("n_members"), col("n_links"))
    state = materialize(branch_edges.filter("fits").select(*_STATE))
    while not state.isEmpty():
        with scratch_scope(spark) as retain:
            cuts, updated_edges = _cut_once(state)
            is_finished = col("is_off") | within_limits
            writes = [
                partial(df.write.mode("append").parquet, path)
                for df, path in zip(
                    (
                        cuts.select(*CUT_COLUMNS),
                        updated_edges.filter(is_finished).select(*LINK_COLUMNS),
                    ),
                    paths,
                )
            ]
            run_concurrently(spark, writes)
            previous_state, state = state, retain(
                updated_edges.filter(~is_finished).select(*_STATE)
            )
        release(previous_state)
    cuts, parts = map(spark.read.parquet, paths)
    return cuts, parts.union(branch_edges.filter("NOT fits").select(*LINK_COLUMNS))


def _split_into_branches(links: DataFrame, limits: PieceLimits) -> DataFrame:
    """Key each component by its highest-degree vertex (the hub) and assign its edges to branches.

    `fits` is true if all of the component's branches are within `limits`.
    """
    hub_candidate = greatest(
        *(expr(f"struct(degree_{end} AS hub_degree, {end} AS hub)") for end in ENDS)
    )
    hubs = (
        links.groupBy("piece")
        .agg(F.max(hub_candidate).alias("top"))
        .select("piece", "top.*")
    )
    key_columns = {"piece": col("hub"), "vertex": expr("if(src = hub, dst, src)")}
    links = materialize(lookup_join(links, hubs, "piece").withColumns(key_columns))

    branch_vertices = Graph(links.filter("hub NOT IN (src, dst)")).vertices
    branch_vertices = branch_vertices.selectExpr(
        "vertex", "component", "n_members AS n_apart"
    )
    links = links.join(branch_vertices, "vertex", "left")
    links = materialize(links.withColumn("branch", coalesce("component", "vertex")))
    branches = links.groupBy("piece", "branch").agg(
        expr("1 + coalesce(max(n_apart), 1) AS n"), count("*").alias("m")
    )
    n_vertices = col("n")
    n_edges = col("m")
    branch_hash = xxhash64("branch")
    fits = every((n_vertices <= limits.vertices) & (n_edges <= limits.links)).alias(
        "fits"
    )
    n_groups = max(
        2 * get_parallelism(links.sparkSession),
        math.ceil(links.count() / MAX_LINKS_PER_GROUP),
    )
    group_key = when(
        1.0 * n_vertices * n_edges > BRANCH_TABLE_WORK, branch_hash
    ).otherwise(pmod(branch_hash, n_groups))
    links = lookup_join(
        links, branches.select("branch", group_key.alias("group")), "branch"
    )
    return lookup_join(links, branches.groupBy("piece").agg(fits), "piece").withColumns(
        {"reach": _longest_reach(col("n_members")), "guess": col("n_members")}
    )


def _cut_once(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one round's cuts and the updated edges; `is_off` marks edges detached from the hub."""
    groups = repartition_for_compute(links, "group").groupBy("group")
    trials = materialize(groups.applyInArrow(try_branches, trial_schema(links)))
    cuts = materialize(_order_trial_cuts(trials.filter(isnotnull("turn"))))
    remaining = materialize(_get_remaining_pieces(cuts))
    cuts = cuts.join(remaining.select("piece", "stop"), "piece", "left").withColumns(
        {
            "is_made": col("place") > zeroifnull("stop"),
            "gates": append_priority_keys(col("cut_gates")),
        }
    )
    committed_cuts = cuts.filter("is_made")

    latest_keys = committed_cuts.groupBy("piece").agg(F.max("gates").alias("passed"))
    remaining = remaining.join(latest_keys, "piece", "left").withColumn(
        "gates", coalesce("passed", "gates")
    )
    splits = committed_cuts.filter("lost_members > 0").selectExpr(
        "branch",
        "turn AS left_at",
        "struct(gates, lost_members AS n_members, lost_links - 1 AS n_links) AS split",
    )
    links = (
        trials.drop(*_OF_PIECE, "reach")
        .join(cuts.select(*ENDS, "is_made", "size"), ENDS, "left")
        .join(splits, ["branch", "left_at"], "left")
        .filter("split IS NULL OR part IS NOT NULL")
    )
    updated_edges = lookup_join(links, remaining, "piece", "left").withColumns(
        {
            **{name: coalesce(f"split.{name}", name) for name in _OF_PIECE},
            "is_off": isnotnull("split"),
            "piece": expr("if(split IS NULL, piece, part)"),
            "alive": expr("alive AND is_made IS NOT TRUE"),
            "guess": coalesce("size", "n_members"),
        }
    )
    return _with_delta_columns(committed_cuts), materialize(
        updated_edges.select(*_STATE, "is_off")
    )


def _order_trial_cuts(cuts: DataFrame) -> DataFrame:
    """Rank the trial cuts in reverse (`place`, `low_place`) and add component totals before each.

    The trials leave only the hub, so the totals are the sum of this and all later cuts' losses.
    """

    def rank_descending(
        df: DataFrame, sort_col: str, rank_col: str, running_totals: dict[str, str]
    ) -> DataFrame:
        return add_group_row_number(
            df, ["piece"], [desc(sort_col), desc("turn")], rank_col, running_totals
        )

    ranking_jobs = [
        partial(
            rank_descending,
            cuts,
            "high",
            "place",
            {n.removeprefix("lost_"): n for n in LOSS_COLUMNS},
        ),
        partial(
            rank_descending,
            cuts.select("piece", *ENDS, "low", "turn"),
            "low",
            "low_place",
            {},
        ),
    ]
    high_ranked, low_ranked = run_concurrently(cuts.sparkSession, ranking_jobs)
    return high_ranked.join(low_ranked.select(*ENDS, "low_place"), ENDS).withColumn(
        "size", col("members") + 1
    )


def _get_remaining_pieces(cuts: DataFrame) -> DataFrame:
    """Return each component's state before its first unconfirmed cut, whose rank is `stop`."""
    size, reach = col("size"), col("reach")
    next_reach = (
        when(size < col("n_members") - reach, REACH_FACTOR * (col("n_members") - size))
        .when(size != col("tried_size"), reach)
        .when(expr("NOT is_sure OR place != low_place"), floor(reach / REACH_FACTOR))
    )
    remaining_state = struct(
        col("place").alias("stop"),
        size.alias("n_members"),
        col("links").alias("n_links"),
        least(next_reach, _longest_reach(size)).alias("reach"),
        "gates",
    )
    unconfirmed_cuts = cuts.filter(next_reach.isNotNull()).groupBy("piece")
    return unconfirmed_cuts.agg(F.max(remaining_state).alias("rest")).select(
        "piece", "rest.*"
    )


def _with_delta_columns(cuts: DataFrame) -> DataFrame:
    end_degrees = expr("branch_degrees + lost_spokes * spokes")
    edge_count_product = expr("(lost_links - 1) * (links - lost_links)")
    degree_sum_product = expr("lost_degrees * (hub_degree + degrees - lost_degrees)")
    return cuts.withColumns(
        {
            "added_pieces": (col("lost_members") > 0).cast("long"),
            "added_inner_links": -col("n_between"),
            "added_degree_squares": -2 * degree_sum_product,
            "added_remaining_pairs": 2 * (1 + end_degrees)
            - 8 * (col("links") + edge_count_product),
        }
    )


def _longest_reach(size: Column) -> Column:
    return size - ceil(size / 8)
