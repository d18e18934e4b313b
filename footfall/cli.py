"""Command-line interface: `python -m footfall JOB ARGUMENTS`.

Arguments are derived from each job's function signature: required parameters become positional
arguments, and those with defaults become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.jobs import graph, ingest, itemsets, ratings, refresh, reviews, streams
from footfall.plans.catalog import run_query
from footfall.session import build_session

JOBS: dict[str, Callable] = {
    "review-summary": reviews.review_summary,
    "partition-loads": reviews.partition_loads,
    "stored-profile": reviews.stored_profile,
    "city-stars": reviews.city_stars,
    "load-reviews": ingest.load_reviews,
    "load-ratings": ingest.load_ratings,
    "load-visits": ingest.load_visits,
    "merge-catalog": ingest.merge_catalog,
    "merge-ratings": ingest.merge_ratings,
    "merge-review-stats": ingest.merge_review_stats,
    "frequent-sets": itemsets.frequent_sets,
    "active-user-sets": itemsets.active_user_sets,
    "recommend-by-rules": itemsets.recommend_by_rules,
    "similar-businesses": ratings.similar_businesses,
    "refresh-similar": refresh.refresh_similar,
    "predict": ratings.predict,
    "predict-learned": ratings.predict_learned,
    "backtest": ratings.backtest,
    "fold-in": refresh.fold_in_ratings,
    "betweenness": graph.betweenness,
    "communities": graph.communities,
    "blocks": graph.blocks,
    "markets": graph.markets,
    "follow": streams.follow,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "footfall", description="Mine reviews, ratings and visits."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    JOBS[arguments.pop("command")](spark or build_session(), **arguments)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(option, nargs="+", default=parameter.default)
    else:
        help_text = "default: %(default)s"
        parser.add_argument(
            option, type=parameter.annotation, default=parameter.default, help=help_text
        )
