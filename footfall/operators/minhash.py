"""MinHash signatures (Broder 1997) and banded locality-sensitive hashing."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.operators.codes import Codes
from footfall.operators.joins import SideTable, lookup_join, suffix_columns, tiled_join
from footfall.operators.overlap import (
    KEY_COLUMNS,
    SIZE_COLUMNS,
    Sets,
    order_pair_keys,
    jaccard,
)
from footfall.workspace import materialize

# When more sets than this share a signature, only one representative is banded.
MAX_BANDED_COPIES = 32
# A member is hot if it appears in more sets than this. Also bounds the size of an LSH forest leaf.
MAX_LEAF_SETS = 256
# Maximum relative recall loss from splitting oversized buckets, compared with plain banding.
SPLITTING_LOSS = 0.005


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with `bands * rows` hashes. Sets that match on a full band become candidates."""

    bands: int = 50
    rows: int = 3
    seed: int = 553

    def signatures(self, sets: Sets) -> DataFrame:
        """Return each `key` with its `size` and `signature` (the minimum per hash function)."""
        return (
            self._hashed(sets)
            .groupBy("key")
            .agg(count("*").alias("size"), self._minima("{}"))
        )

    def buckets(self, sets: Sets) -> DataFrame:
        """Return the LSH buckets: groups of two or more `keys` with identical values in a `band`."""
        return (
            self._banded(self.signatures(sets))
            .groupBy(*self._bucket)
            .agg(sort_array(collect_list("key")).alias("keys"))
            .filter(size("keys") > 1)
            .select("band", "keys")
        )

    def bucket_members(self, sets: Sets) -> DataFrame:
        """Return `buckets` as one row per `key`, with the bucket's smallest key and `size`."""
        banded = self._banded(materialize(self.signatures(sets)))
        bucket_stats = banded.groupBy(*self._bucket).agg(
            F.min("key").alias("smallest"), count("*").alias("size")
        )
        members = lookup_join(banded, bucket_stats.filter("size > 1"), self._bucket)
        return members.select("band", "smallest", "key", "size")

    def candidates(self, sets: Sets) -> DataFrame:
        """Return candidate pairs `key_a < key_b` with `n_bands`, their number of shared buckets."""
        fingerprint = struct(*(xxhash64(lit(salt), "signature") for salt in (1, 2)))
        signatures = materialize(
            self.signatures(sets).withColumn("fingerprint", fingerprint)
        )
        duplicate_groups = SideTable.of(
            signatures.groupBy("fingerprint")
            .agg(F.min("key").alias("original"), count("*").alias("n_copies"))
            .filter(col("n_copies") > MAX_BANDED_COPIES)
        )
        if duplicate_groups.is_empty():
            return self._bucket_mates(signatures)

        representative = coalesce("original", "key").alias("original")
        copies = duplicate_groups.attach(signatures, "fingerprint").select(
            "key", representative
        )
        representative_keys = copies.filter(col("key") == col("original")).select("key")
        cross_pairs = self._bucket_mates(
            signatures.join(representative_keys, "key", "left_semi")
        )
        self_pairs = representative_keys.select("key", "key", lit(self.bands))
        return _expand_duplicate_pairs(cross_pairs.union(self_pairs), copies)

    def similar_pairs(self, sets: Sets, threshold: float = 0.5) -> DataFrame:
        """Return the `forest` pairs whose exact Jaccard `similarity` is at least `threshold`.

        The forest alone would miss pairs whose similarity comes largely from hot members. Both
        sets in such a pair have a high share of hot members, so those sets also get an exact search.
        """
        signatures = self._marked_signatures(sets)
        overlaps = sets.overlaps(
            _find_bucket_pairs(self._leaves(signatures), ["leaf"], small_buckets=True)
        )
        scored = overlaps.select(
            *KEY_COLUMNS, jaccard(col("n_shared")).alias("similarity")
        )
        lsh_pairs = scored.filter(col("similarity") >= threshold)
        hot_sets = signatures.filter(col("hot_share") > self._safe_hot_share(threshold))
        if hot_sets.isEmpty():
            return lsh_pairs
        exact_pairs = Sets(sets.rows.join(hot_sets, "key", "left_semi")).similar_pairs(
            threshold
        )
        return lsh_pairs.union(
            order_pair_keys(exact_pairs, *KEY_COLUMNS, "similarity")
        ).distinct()

    def forest(self, sets: Sets) -> DataFrame:
        """Build an LSH forest (Bawa, Condie and Ganesan 2005) with one `leaf` per `key` and tree.

        Each tree starts from one band. A bucket can only be oversized if all its hashes come from
        hot members. Such buckets are split on subsequent hashes, up to the first non-hot one.
        """
        return self._leaves(self._marked_signatures(sets))

    def chance_found(self, similarity: Column) -> Column:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def recall_by_tenth(self, sets: Sets) -> DataFrame:
        """Count overlapping pairs and expected and actual candidates per 0.1-wide similarity bin.

        There are far fewer candidates than pairs, so they are aggregated separately rather than
        joined to the pairs.
        """
        rows = materialize(sets.rows)
        sets = Sets(materialize(Codes(rows, "key").encode(rows, "key")))
        similarity_bin = expr(
            "int(10 * n_shared div (size_a + size_b - n_shared)) AS tenth"
        )
        probability = self.chance_found(jaccard(col("n_shared")))
        agg_exprs = count("*").alias("n_pairs"), F.sum(probability).alias(
            "expected_found"
        )
        exact_counts = sets.touching_pairs().groupBy(similarity_bin).agg(*agg_exprs)
        candidates = sets.overlaps(materialize(self.candidates(sets)))
        candidate_counts = candidates.groupBy(similarity_bin).agg(
            count("*").alias("n_found")
        )
        return exact_counts.join(candidate_counts, "tenth", "left").fillna(
            0, ["n_found"]
        )

    @property
    def _bucket(self) -> list[str]:
        return ["band", *(f"value_{row}" for row in range(self.rows))]

    def _banded(self, signatures: DataFrame, *extra_cols: str) -> DataFrame:
        band = explode(sequence(lit(0), lit(self.bands - 1))).alias("band")
        values = [
            col("signature")[col("band") * self.rows + row] for row in range(self.rows)
        ]
        banded = signatures.select("key", "signature", band).select(
            "key", *extra_cols, "band", *values
        )
        return banded.toDF("key", *extra_cols, *self._bucket)

    def _bucket_mates(self, signatures: DataFrame) -> DataFrame:
        return _find_bucket_pairs(self._banded(signatures), self._bucket)

    def _hashed(self, sets: Sets) -> DataFrame:
        members = sets.pages.select("key", explode("member").alias("member"))
        return members.withColumn("hash", xxhash64(lit(self.seed), "member"))

    def _minima(self, form: str) -> Column:
        """Build the signature aggregate, wrapping each hash in the SQL template `form` first."""
        hashes = (
            form.format(f"xxhash64({i}, hash)") for i in range(self.bands * self.rows)
        )
        return expr(f"array({', '.join(f'min({h})' for h in hashes)})").alias(
            "signature"
        )

    def _marked_signatures(self, sets: Sets) -> DataFrame:
        """Materialize each set's `hot_share` and signature, where odd values flag hot members."""
        members = self._hashed(sets)
        hot_members = SideTable.of(
            members.groupBy("member").count().filter(col("count") > MAX_LEAF_SETS)
        )
        flagged = hot_members.attach(members, "member").withColumn(
            "hot", isnotnull("count").cast("long")
        )
        agg_exprs = avg("hot").alias("hot_share"), self._minima("({} & -2) | hot")
        return materialize(flagged.groupBy("key").agg(*agg_exprs))

    def _leaves(self, signatures: DataFrame) -> DataFrame:
        """Assign each set to one leaf per tree, excluding sets whose hashes are all hot."""
        value_cols = self._bucket[1:]
        doubled_signature = concat("signature", "signature")
        start = col("band") * self.rows + 1
        path = F.slice(doubled_signature, start, self.bands * self.rows)
        depth = array_position(transform(path, lambda value: value % 2), 0).cast("int")
        is_hot_bucket = expr(f"({' & '.join(value_cols)} & 1) = 1")
        leaf = when(is_hot_bucket, xxhash64("band", F.slice(path, 1, depth)))
        eligible = signatures.filter(exists("signature", lambda value: value % 2 == 0))
        leaf = leaf.otherwise(xxhash64(*self._bucket)).alias("leaf")
        return self._banded(eligible, "signature").select("key", leaf)

    def _safe_hot_share(self, threshold: float) -> float:
        """Return the maximum share of common hot members in a pair's union within `SPLITTING_LOSS`.

        If all of a band's hashes come from those members, the pair stays in the same leaf only if
        the next hash from any other member is also shared.
        """
        hot_shares = np.linspace(0, threshold, 100, endpoint=False)
        split_probs = hot_shares**self.rows * (1 - threshold) / (1 - hot_shares)
        recalls = 1 - (1 - threshold**self.rows + split_probs) ** self.bands
        return float(hot_shares[recalls >= (1 - SPLITTING_LOSS) * recalls[0]][-1])


def _find_bucket_pairs(
    bucketed: DataFrame, bucket_cols: list[str], small_buckets: bool = False
) -> DataFrame:
    """Return pairs `key_a < key_b` that share a bucket, with the shared count as `n_bands`."""
    left, right = (suffix_columns(bucketed, side, keep=bucket_cols) for side in "ab")
    matches = tiled_join(left, right, bucket_cols, *KEY_COLUMNS, small_buckets).filter(
        "key_a < key_b"
    )
    return matches.groupBy(*KEY_COLUMNS).agg(count("*").cast("int").alias("n_bands"))


def _expand_duplicate_pairs(pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    pairs = materialize(pairs.toDF("original_a", "original_b", "n_bands"))
    expanded_a = tiled_join(
        pairs, suffix_columns(copies, "a"), ["original_a"], "original_b", "key_a"
    )
    expanded = tiled_join(
        materialize(expanded_a),
        suffix_columns(copies, "b"),
        ["original_b"],
        *KEY_COLUMNS,
    )
    dedup_filter = (col("original_a") != col("original_b")) | (
        col("key_a") < col("key_b")
    )
    ordered = expanded.filter(dedup_filter).select(
        least(*KEY_COLUMNS), greatest(*KEY_COLUMNS), "n_bands"
    )
    return ordered.toDF(*KEY_COLUMNS, "n_bands")
