"""Heavy hitters using a fixed number of counters (Misra and Gries 1982; Agarwal et al. 2012)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from footfall.operators.ranking import top_k


def merge_counters(counts: DataFrame, n_counters: int) -> DataFrame:
    """Merge rows of `user_id, count` into at most `n_counters` counters.

    Every count is decremented by the largest evicted count. After any number of merges, a counter
    underestimates the id's true count by at most `total / (n_counters + 1)`.
    """
    merged = counts.groupBy("user_id").agg(F.sum("count").alias("count"))
    top_counts = top_k(merged, [desc("count"), "user_id"], n_counters + 1)
    evicted_count = when(col("place") > n_counters, col("count")).otherwise(0)
    decremented = col("count") - F.max(evicted_count).over(Window.partitionBy())
    return top_counts.select("user_id", decremented.alias("count")).filter(
        col("count") > 0
    )
