"""Cut medium-sized pieces, each within a single task using an in-memory path table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.operators.graph.cutting.ledger import (
    CutTracker,
    split_cuts_and_parts,
    outcome_schema,
)
from footfall.operators.graph.cutting.pieces import PieceLimits
from footfall.operators.graph.path_table import PathTable
from footfall.operators.graph.traversal import sort_edges
from footfall.operators.joins import repartition_for_compute
from footfall.workspace import materialize


def cut_with_tables(
    links: DataFrame, limits: PieceLimits
) -> tuple[DataFrame, DataFrame]:
    """Cut pieces until they are within `limits`. Return the cuts and the resulting pieces' edges."""

    def cut_piece(piece: pa.Table) -> pa.Table:
        piece = sort_edges(piece)
        tracker = CutTracker(piece, limits)
        table = PathTable(*tracker.parts.ends)
        while len(candidates := np.flatnonzero(tracker.is_open)):
            index, score = table.cut_top(candidates)
            tracker.record(candidates[index], score)
        return tracker.outcome(piece)

    outcome = (
        repartition_for_compute(links, "piece")
        .groupBy("piece")
        .applyInArrow(cut_piece, outcome_schema(links))
    )
    return split_cuts_and_parts(materialize(outcome))
