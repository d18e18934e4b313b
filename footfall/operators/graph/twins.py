"""Detection of twin vertices, which have identical neighbours apart from each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from footfall.operators.graph.components import ENDS
from footfall.operators.joins import symmetrize_pairs, lookup_join
from footfall.workspace import materialize


def find_twin_classes(
    edges: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Return each `vertex` with its class's smallest id (`twin`), size (`copies`) and `are_linked`.

    Twins in a class are either all adjacent or all non-adjacent, so vertices are compared by both
    their open and closed neighbourhoods. These sets are never collected: each is represented by a
    128-bit fingerprint that is partially aggregated before the shuffle. If `attributes` is given
    (one row per `vertex`), twins must also match on its other columns.
    """

    def salted_hashes(vertex_col: str) -> list[Column]:
        return [xxhash64(lit(salt), vertex_col) for salt in (1, 2)]

    arcs = symmetrize_pairs(edges.select(*ENDS), *ENDS).toDF("vertex", "next")
    open_hashes = [bit_xor(hash_col) for hash_col in salted_hashes("next")]
    closed_hashes = [
        open_hash.bitwiseXOR(self_hash)
        for open_hash, self_hash in zip(open_hashes, salted_hashes("vertex"))
    ]
    fingerprint_pair = array(
        *(array(count("*"), *hashes) for hashes in (open_hashes, closed_hashes))
    ).alias("both")
    fingerprints = arcs.groupBy("vertex").agg(fingerprint_pair)
    fingerprints = fingerprints.select(
        "vertex", posexplode("both").alias("with_self", "fingerprint")
    )
    fingerprints = materialize(
        fingerprints if attributes is None else fingerprints.join(attributes, "vertex")
    )

    class_key = fingerprints.columns[1:]
    classes = fingerprints.groupBy(*class_key).agg(
        count("*").alias("copies"), F.min("vertex").alias("twin")
    )
    largest_class = F.max(
        struct("copies", "twin", (col("with_self") == 1).alias("are_linked"))
    )
    assignments = (
        lookup_join(fingerprints, classes, class_key)
        .groupBy("vertex")
        .agg(largest_class.alias("class"))
    )
    return assignments.select(
        "vertex", "class.twin", "class.copies", "class.are_linked"
    )
