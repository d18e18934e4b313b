"""Set suffixes (tails) for top-k searches, with members ordered from rarest to most popular.

Two sets are compared at their rarest shared member: the rest of their intersection lies in their
*tails*, the suffixes starting at that member. Sets with identical tails are therefore
interchangeable at that member, and a search needs only the first few of them, however popular the
member is.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from footfall.operators.joins import lookup_join
from footfall.operators.overlap import Sets
from footfall.operators.ranking import groups_fit_in_task, add_group_row_number
from footfall.workspace import materialize


def with_tails(sets: Sets) -> DataFrame:
    """Materialize `key, size, member, popularity` with the tail length `n_tail` and hash `tail`."""
    rows = sets.rows.select("key", "member")
    hashed = lookup_join(rows, sets.popularity, "member")
    hashed = materialize(
        hashed.withColumn("hash", xxhash64("member").cast("decimal(20, 0)"))
    )
    order_by = [desc("popularity"), "member"]
    fits_in_task = groups_fit_in_task(hashed, ["key"])
    tails = add_group_row_number(
        hashed, ["key"], order_by, "n_tail", {"tail": "hash"}, fits_in_task
    )
    with_sizes = lookup_join(tails, Sets(hashed).sizes, "key")
    return materialize(
        with_sizes.select("key", "size", "member", "popularity", "n_tail", "tail")
    )
