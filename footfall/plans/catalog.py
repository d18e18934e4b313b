"""Look up and run the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    graph,
    ingest,
    itemsets,
    recommendation,
    reviews,
    similarity,
    sketches,
    streams,
)

QUERY_MODULES = (
    reviews,
    ingest,
    itemsets,
    similarity,
    recommendation,
    graph,
    sketches,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every query module, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a predefined query on a directory of Parquet tables and write its result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    queries[name](spark, data_dir).write.parquet(output_path)
