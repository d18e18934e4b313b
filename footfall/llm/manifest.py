"""A Merkle manifest of a dataset: a root that commits to every row, and per-row inclusion proofs.

Each source has its own tree with one leaf per row, and the roots of those trees are the leaves of a
top-level tree. Every node is labelled with the half-open interval of leaf ranks that it covers,
[`first`, `end`). A leaf's ancestors are the nodes whose intervals contain its own, so a single range
join on level and bucket finds them all. Under each ancestor, the siblings are the children to the
left or right of the leaf's interval.

All digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated
digests.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from footfall.llm.rows import pack_row_struct, column, unpack_row_struct
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.ranking import latest, add_row_number
from footfall.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum nodes per block. One shuffle builds all levels of a block, and the leaves of a block share
# the upper part of their proofs.
BLOCK_NODES = 100
# Maximum leaves per range join bucket, so that no ancestor becomes a hot key.
BUCKET_LEAVES = 1 << 15

_TABLES = ("leaves", "nodes", "subroots", "top_nodes")
_LABEL = ["tree", "first", "end"]


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or as `-` if it is null."""
    texts = [field.cast("string") for field in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(text, lit("-")) for text in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a `leaf` digest and `proof`. Any other leaf gives a different root."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["left"], digest, step["right"]), 256)

    return aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """The materialized per-source trees (`leaves`, `nodes`) and the tree over their `subroots`."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    top_nodes: DataFrame
    arity: int
    fields: Sequence[str] = FIELDS

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        arity: int = 3,
        fields: Sequence[str] = FIELDS,
        id_col: str = "doc_id",
        source_col: str = "source",
        keep: Sequence[str] = ("doc_id",),
    ) -> Self:
        """Build a manifest over the `fields` of every row, which are read once and in full.

        Leaves are sorted by id and sources in byte order, both with nulls first. Ties on id are
        broken by digest, and duplicate rows get separate leaves. Until a tree has a single root,
        each group of `arity` consecutive nodes gets a parent, including a final partial group. Null
        and empty values hash differently. Other columns are ignored. Empty input has no root and no
        proofs.
        """
        if arity < 2:
            raise ValueError("arity must be at least 2")
        hashed = pack_row_struct(
            docs,
            keep,
            origin=struct(column(source_col).alias("source")),
            id=column(id_col),
            digest=leaf_digest([column(name) for name in fields]),
        )
        return cls._over(hashed, arity, fields)

    @classmethod
    def _over(cls, hashed: DataFrame, arity: int, fields: Sequence[str]) -> Self:
        """Build the trees from a DataFrame with columns `row, origin, id, digest`."""
        # A unique tiebreaker lets the sort split otherwise identical rows across partitions.
        hashed = materialize(hashed.withColumn("row_no", monotonically_increasing_id()))
        ranked = add_row_number(hashed, ["origin", "id", "digest", "row_no"], "rank")
        sources = ranked.groupBy("origin").agg(
            F.min("rank").alias("tree"), count("*").alias("n_leaves")
        )
        sources = materialize(sources)
        leaves = _to_leaf_nodes(
            lookup_join(ranked, sources, "origin"), col("rank") - col("tree"), "row"
        )
        nodes = _build_internal_nodes(leaves, arity)

        source_roots = _roots(leaves, nodes).join(
            sources.select("tree", "origin.source"), "tree"
        )
        source_roots = add_row_number(
            source_roots.withColumnRenamed("tree", "subtree"), ["subtree"], "rank"
        )
        source_roots = source_roots.withColumns(
            {"tree": lit(0), "n_leaves": lit(sources.count())}
        )
        subroots = _to_leaf_nodes(source_roots, col("rank") - 1, "subtree", "source")
        return cls(
            leaves,
            nodes,
            subroots,
            _build_internal_nodes(subroots, arity),
            arity,
            fields,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        summary = spark.read.json(
            f"{path}/summary", "arity int, fields array<string>"
        ).first()
        return cls(*tables, summary["arity"], summary["fields"] or FIELDS)

    def save(self, path: str) -> None:
        """Write the tables under `path`, followed by a `summary` containing the root."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        summary = (
            lit(self.arity).alias("arity"),
            lit(list(self.fields)).alias("fields"),
            lit(self.root).cast("string").alias("root"),
        )
        self.leaves.sparkSession.range(1).select(*summary).write.json(f"{path}/summary")

    @property
    def root(self) -> str | None:
        root_row = _roots(self.subroots, self.top_nodes).first()
        return root_row and root_row["digest"]

    def leads_to(self, root: str | None) -> bool:
        """Return whether the stored leaves are exactly those that a trusted `root` commits to.

        Only the leaf digests and their order are used. Labels and internal nodes are recomputed.
        """
        hashed = self.leaves.selectExpr(
            "row", "struct(tree source) origin", "first id", "digest"
        )
        return self._over(hashed, self.arity, self.fields).root == root

    def audit(self, docs: DataFrame) -> DataFrame:
        """Reconcile a copy of the dataset with the leaves, keyed by the `keep` columns.

        Returns one row per key, including null keys, with row counts that include duplicates:
        `n_listed` in the manifest, `n_found` in the copy, and `n_intact` in both with equal fields.
        `status` is `intact` if all three are equal, `missing` or `added` if one side has no rows,
        and `changed` otherwise. Either side may be empty. Only digests are shuffled, and new
        columns overwrite `keep` columns of the same name.
        """
        digest = leaf_digest([column(name) for name in self.fields])
        actual = pack_row_struct(
            docs, self.leaves.schema["row"].dataType.names, digest=digest
        )
        return _compare_digests(self.leaves, actual)

    def with_sources(self, other: Self) -> Self:
        """Return a new manifest with the sources of `other` upserted into this one.

        The result equals a full rebuild, but no text is read and no per-source tree is rebuilt.
        Intervals are relative to their tree, so they stay valid. Either side may be empty.
        """
        source_roots = self._beside(other, "subroots").select(
            "source", "side", "subtree", "digest"
        )
        source_roots = materialize(
            add_row_number(latest(source_roots, ["source"], "side"), ["source"], "rank")
        )
        tree_ranks = source_roots.selectExpr("side", "subtree AS tree", "rank")
        rank = col("rank")

        def remap_tree_ids(name: str) -> DataFrame:
            rows = lookup_join(self._beside(other, name), tree_ranks, ["side", "tree"])
            return materialize(rows.withColumn("tree", rank).drop("side", "rank"))

        top_tree_columns = {
            "subtree": rank,
            "tree": lit(0),
            "n_leaves": lit(source_roots.count()),
        }
        subroots = _to_leaf_nodes(
            source_roots.withColumns(top_tree_columns), rank - 1, "subtree", "source"
        )
        tables = (
            remap_tree_ids("leaves"),
            remap_tree_ids("nodes"),
            subroots,
            _build_internal_nodes(subroots, self.arity),
        )
        return type(self)(*tables, self.arity, self.fields)

    def changes(self, newer: Self) -> DataFrame:
        """Diff against a `newer` manifest, returning the `audit` rows that are not intact.

        No text is read. Sources with equal subroots are skipped and excluded from all counts.
        """
        grouped_roots = self._beside(newer, "subroots").groupBy("source", "digest")
        changed_trees = grouped_roots.agg(
            F.max(struct("side", "subtree")).alias("top"), count("*").alias("n")
        )
        changed_trees = changed_trees.filter("n = 1").selectExpr(
            "top.side", "top.subtree AS tree"
        )
        leaves = lookup_join(
            self._beside(newer, "leaves"), changed_trees, ["side", "tree"], "left_semi"
        )
        diff = _compare_digests(leaves.filter("side = 0"), leaves.filter("side = 1"))
        return diff.filter("status != 'intact'")

    def _beside(self, other: Self, name: str) -> DataFrame:
        """Union the named table of both manifests, with `side` 0 for `self` and 1 for `other`."""
        if (self.arity, list(self.fields)) != (other.arity, list(other.fields)):
            raise ValueError("the manifests differ in arity or fields")
        tables = (getattr(manifest, name) for manifest in (self, other))
        return union_all(
            rows.withColumn("side", lit(side)) for side, rows in enumerate(tables)
        )

    def proofs(self) -> DataFrame:
        """Return each row's `keep` columns with its `leaf`, `subroot`, `root` and `proof`.

        A proof lists the `left` and `right` sibling digests at each level, from the leaf up.
        New columns overwrite `keep` columns of the same name.
        """
        n_lower_levels = _levels_per_block(self.arity)
        block_roots = self.nodes.filter(col("level") == n_lower_levels)
        lower_steps = self._steps(
            self.leaves, self.nodes, range(1, n_lower_levels + 1), "low"
        )
        upper_steps = self._steps(
            block_roots,
            self.nodes,
            _levels(self.leaves, self.arity)[n_lower_levels:],
            "high",
        )
        top_steps = self._steps(
            self.subroots, self.top_nodes, _levels(self.subroots, self.arity), "top"
        )
        sources = self.subroots.join(top_steps, ["tree", "first"], "left")
        sources = sources.select("subtree", "digest", "top").toDF(
            "tree", "subroot", "top"
        )

        leaves_with_steps = (
            self.leaves.join(lower_steps, ["tree", "first"], "left")
            .withColumn(
                "first", col("first") - col("first") % self.arity**n_lower_levels
            )
            .join(upper_steps, ["tree", "first"], "left")
        )
        rows = lookup_join(leaves_with_steps, sources, "tree").select(
            "row",
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            flatten(array_compact(array("low", "high", "top"))).alias("proof"),
        )
        return unpack_row_struct(rows)

    def _steps(
        self, descendants: DataFrame, nodes: DataFrame, levels: range, name: str
    ) -> DataFrame:
        """Return each descendant's proof steps (siblings) at `levels`, keyed by `tree, first`."""
        level = col("level")
        bucket_width = least(F.pow(lit(self.arity), level), lit(BUCKET_LEAVES)).cast(
            "long"
        )

        def to_bucket(rank: Column) -> Column:
            return call_function("div", rank, bucket_width)

        first, end = col("first"), col("end")
        ancestors = nodes.filter(level.between(levels.start, levels.stop - 1)).select(
            "tree",
            "level",
            explode(sequence(to_bucket(first), to_bucket(end - 1))).alias("bucket"),
            struct("first", "end", "children").alias("ancestor"),
        )
        probe_level = explode(lit(list(levels)).cast("array<int>")).alias("level")
        probes = descendants.select(*_LABEL, probe_level).withColumn(
            "bucket", to_bucket(first)
        )
        left = F.filter("ancestor.children", lambda child: child["end"] <= first)[
            "digest"
        ]
        right = F.filter("ancestor.children", lambda child: child["first"] >= end)[
            "digest"
        ]
        step = struct(left.alias("left"), right.alias("right")).alias("step")
        return (
            probes.join(ancestors, ["tree", "level", "bucket"])
            .filter((col("ancestor.first") <= first) & (end <= col("ancestor.end")))
            .groupBy("tree", "first")
            .agg(sort_array(collect_list(struct(level, step)))["step"].alias(name))
        )


def _compare_digests(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute the audit result from the `row` and `digest` columns of both sides."""
    expected = expected.selectExpr("row", "digest", "1 AS n_listed", "0 AS n_found")
    combined = expected.union(actual.selectExpr("row", "digest", "0", "1"))
    sums = [F.sum(name).alias(name) for name in ("n_listed", "n_found")]
    digest_counts = combined.groupBy("row", "digest").agg(*sums)
    n_intact = F.sum(least("n_listed", "n_found")).alias("n_intact")
    status = (
        when(col("n_found") == 0, "missing")
        .when(col("n_listed") == 0, "added")
        .when(col("n_intact") == greatest("n_listed", "n_found"), "intact")
        .otherwise("changed")
    )
    return unpack_row_struct(
        digest_counts.groupBy("row").agg(*sums, n_intact).withColumn("status", status)
    )


def _to_leaf_nodes(rows: DataFrame, rank: Column, *extra_cols: str) -> DataFrame:
    """Materialize the rows as leaves, each covering the interval [rank, rank + 1) of its tree."""
    interval = rank.alias("first"), (rank + 1).alias("end")
    return materialize(
        rows.select("tree", *interval, "n_leaves", "digest", *extra_cols)
    )


def _levels(leaves: DataFrame, arity: int) -> range:
    """Return the levels above the leaves in the tallest tree, always including level 1."""
    n_leaves = leaves.agg(F.max("n_leaves")).first()[0] or 0
    height = 1
    while arity**height < n_leaves:
        height += 1
    return range(1, height + 1)


def _levels_per_block(arity: int) -> int:
    return max(1, int(math.log(BLOCK_NODES, arity)))


def _build_internal_nodes(leaves: DataFrame, arity: int) -> DataFrame:
    """Build all internal nodes, with their `level` and the labels of their `children`."""
    levels = _levels(leaves, arity)
    levels_per_block = _levels_per_block(arity)
    tiers, nodes = [], leaves
    for start in range(0, len(levels), levels_per_block):
        block_levels = levels[start : start + levels_per_block]
        block = expr(f"first div {arity ** block_levels[-1]}").alias("block")
        nodes = nodes.select(*_LABEL, "n_leaves", "digest", block).repartition(
            "tree", "block"
        )
        nodes_by_level = [
            nodes := _build_parent_level(nodes, level, arity) for level in block_levels
        ]
        tiers.append(materialize(union_all(nodes_by_level).drop("block")))
        nodes = tiers[-1].filter(col("level") == block_levels[-1])
    return union_all(tiers)


def _build_parent_level(nodes: DataFrame, level: int, arity: int) -> DataFrame:
    """Build the next level of trees that have no root yet. No shuffle is needed within a block."""
    children = sort_array(collect_list(struct("first", "end", "digest"))).alias(
        "children"
    )
    return (
        nodes.groupBy(
            "tree", "block", "n_leaves", expr(f"first div {arity**level} AS run")
        )
        .agg(F.min("first").alias("first"), F.max("end").alias("end"), children)
        .filter(col("children")[0]["end"] - col("first") < col("n_leaves"))
        .withColumn("digest", sha2(concat_ws("", "children.digest"), 256))
        .withColumn("level", lit(level))
        .drop("run")
    )


def _roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `tree` and `digest` of each root, i.e. each node that covers its whole tree."""
    is_root = col("end") - col("first") == col("n_leaves")
    return union_all(
        rows.filter(is_root).select("tree", "digest") for rows in (leaves, nodes)
    )
