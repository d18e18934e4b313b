"""Reservoir sampling (Algorithm R, Vitter 1985) without a sequential pass over the arrivals.

The random draw for arrival n is a hash of the seed and n. Each arrival's slot, if any, can
therefore be computed independently, and each slot holds the latest arrival assigned to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from footfall.operators.joins import explode_range
from footfall.operators.ranking import latest, add_row_number
from footfall.operators.sketches import ARRIVAL_ORDER

# Slots included in the reservoir log.
LOGGED_SLOTS = (0, 20, 40, 60, 80)


def assign_arrival_numbers(arrivals: DataFrame, offset: int = 0) -> DataFrame:
    """Return `arrival_no, seq, user_id`, numbered in arrival order starting at `offset + 1`."""
    numbered = add_row_number(
        arrivals.select(*ARRIVAL_ORDER, "user_id"), ARRIVAL_ORDER, "arrival_no"
    )
    return numbered.select(
        (col("arrival_no") + offset).alias("arrival_no"), "seq", "user_id"
    )


@dataclass(frozen=True)
class Reservoir:
    """A uniform sample of `size` arrivals, deterministic for a given `seed`."""

    size: int = 100
    seed: int = 553

    def placements(self, numbered_arrivals: DataFrame) -> DataFrame:
        """Return the arrivals that are assigned a `slot`: about `size * ln(n / size)` out of n."""
        n = col("arrival_no")
        slot = when(n <= self.size, n - 1).otherwise(
            pmod(xxhash64(lit(self.seed), n), n)
        )
        return numbered_arrivals.filter(slot < self.size).select(
            slot.cast("int").alias("slot"), "*"
        )

    def contents(self, placements: DataFrame) -> DataFrame:
        """Return the final sample: the latest of the `placements` for each slot."""
        return latest(placements, ["slot"], "arrival_no")

    def snapshots(
        self,
        placements: DataFrame,
        slots: Sequence[int],
        interval: int,
        first_seqnum: int,
        last_seqnum: int,
    ) -> DataFrame:
        """Return the contents of `slots` at each multiple of `interval` in the `seqnum` range."""
        replaced_at = lead("arrival_no").over(
            Window.partitionBy("slot").orderBy("arrival_no")
        )
        valid_from = greatest("arrival_no", lit(first_seqnum))
        validity_ranges = placements.filter(col("slot").isin(*slots)).withColumns(
            {
                "from": valid_from + pmod(-valid_from, lit(interval)),
                "to": coalesce(replaced_at - 1, lit(last_seqnum)),
            }
        )
        snapshot_rows = explode_range(
            validity_ranges, col("from"), col("to"), interval, "seqnum"
        )
        return snapshot_rows.select("seqnum", "slot", "seq", "user_id")
