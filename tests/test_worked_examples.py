"""Query tests on small inputs with hand-computed expected results."""

import math
from collections import Counter
from datetime import UTC, datetime

import pytest

from footfall.plans import graph, itemsets, recommendation, reviews, similarity
from tests import odd_rows
from tests.support import assert_same_rows, rows_of, write_tables

BASKETS = ["abc", "abc", "ab", "a", "cd"]


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    visits = [
        (f"u{n}", business) for n, basket in enumerate(BASKETS) for business in basket
    ]
    city_by_business = {"a": "Ash", "b": "Ash", "c": "Ash", "d": "Elm"}
    listings = [
        (n, b, None, city, None, None)
        for n, (b, city) in enumerate(city_by_business.items())
    ]
    return write_tables(
        tmp_path_factory.mktemp("shops"), visits=visits, businesses=listings
    )


@pytest.fixture(scope="module")
def two_triangles(tmp_path_factory):
    """Write a user graph with triangles a-b-c (Ash) and d-e-f (Elm), joined by bridge edge c-d."""
    city_by_edge = dict(zip("ab ac bc cd de df ef".split(), ["Ash"] * 4 + ["Elm"] * 3))
    city_by_business = {
        f"{edge}{n}": city for edge, city in city_by_edge.items() for n in range(7)
    }
    visits = [
        (user, business) for business in city_by_business for user in business[:2]
    ]
    listings = [
        (n, b, None, city, None, None)
        for n, (b, city) in enumerate(city_by_business.items())
    ]
    return write_tables(
        tmp_path_factory.mktemp("triangles"), visits=visits, businesses=listings
    )


def test_closed_itemsets(spark, shops):
    expected = [("a", 4, False), ("ab", 3, False), ("abc", 2, True), ("c", 3, False)]
    actual = itemsets.closed_itemsets(spark, shops, support=2)
    assert_same_rows(actual, [(list(items), *metrics) for items, *metrics in expected])


def test_association_rules(spark, shops):
    expected = [("a", "b", 3, 0.75, 1.25), ("b", "a", 3, 1, 1.25)]
    expected += [("ac", "b", 2, 1, 5 / 3), ("bc", "a", 2, 1, 1.25)]
    actual = itemsets.association_rules(spark, shops, support=2, confidence=0.75)
    assert_same_rows(actual, [(list(items), *metrics) for items, *metrics in expected])


def test_top_pairs_by_city(spark, shops):
    actual = itemsets.top_pairs_by_city(spark, shops, k=2)
    assert_same_rows(actual, [("Ash", 1, "a", "b", 3), ("Ash", 2, "a", "c", 2)])


def test_basket_pages(spark, shops):
    pages_df = itemsets.visit_basket_pages(spark, shops, page_size=3).filter(
        "basket_id IN ('a', 'u0')"
    )
    expected = [
        ("business", "a", 1, ["u0", "u1", "u2"], 4),
        ("business", "a", 2, ["u3"], 4),
    ]
    assert_same_rows(pages_df, [*expected, ("user", "u0", 1, list("abc"), 3)])


def test_user_betweenness(spark, two_triangles):
    expected = [(user, 3, 6.0) if user in "cd" else (user, 2, 0.0) for user in "abcdef"]
    assert_same_rows(graph.user_betweenness(spark, two_triangles), expected)


def test_city_modularity(spark, two_triangles):
    expected = [(city, 3, 3, 7, 3 / 7 - 1 / 4) for city in ("Ash", "Elm")]
    assert_same_rows(graph.city_modularity(spark, two_triangles), expected)


def test_neighbour_recommendations(spark, tmp_path):
    """Across users x, y and z, business t has correlation 1 with a, 0.5 with b and -1 with c."""
    stars_by_user = {
        "x": "t1 a1 b1 c3",
        "y": "t2 a2 b3 c2",
        "z": "t3 a3 b2 c1",
        "new": "a5 b2 c1",
    }
    ratings = [
        (user, b, float(n))
        for user, text in stars_by_user.items()
        for b, n in text.split()
    ]
    input_dir = write_tables(
        tmp_path, ratings=[(n, *rating) for n, rating in enumerate(ratings)]
    )
    actual = recommendation.neighbour_recommendations(spark, input_dir)
    assert_same_rows(actual, [("new", 1, "t", (1 * 5 + 0.5 * 2) / 1.5)])


def test_partition_load_report_counts_each_line_once_per_layout(spark, tmp_path):
    input_dir = write_tables(tmp_path, review_lines=[(n, "{}") for n in range(100)])
    report_df = reviews.partition_load_report(spark, input_dir, n_partitions=3)
    totals_df = report_df.groupBy("layout", "n_partition").agg({"n_items": "sum"})
    assert_same_rows(totals_df, [("customized", 3, 100), ("default", 16, 100)])


def test_reviews_are_stored_as_one_file_per_year(spark, odd_dir):
    timestamps = [row[-1] for row in odd_rows.generate_tables()["reviews"]]
    counts = Counter(str(ts.year) if ts else "unknown" for ts in timestamps)
    actual = rows_of(reviews.stored_partition_profile(spark, odd_dir))
    expected = [
        (year, n, n * len(counts) / len(timestamps), n) for year, n in counts.items()
    ]
    assert_same_rows([(*row[:3], sum(row[5])) for row in actual], expected)
    assert all(0 <= partition < row[3] for row in actual for partition in row[4])


def test_lsh_bucket_members_match_exploded_buckets(spark, odd_dir):
    buckets = rows_of(similarity.lsh_buckets(spark, odd_dir))
    expected = [(band, ids[0], member, n) for band, ids, n in buckets for member in ids]
    assert expected
    assert_same_rows(similarity.lsh_bucket_members(spark, odd_dir), expected)


def parse_ratings(text: str) -> list[tuple]:
    """Parse tokens such as `xa5` (user x, business a, 5 stars) into rating rows."""
    return [
        (n, user, business, float(stars))
        for n, (user, business, stars) in enumerate(text.split())
    ]


@pytest.fixture(scope="module")
def few_ratings(tmp_path_factory):
    """Write ratings with means a=3, b=2, x=1.5, y=2.5 and z=5. Only a and c are in the catalog."""
    return write_tables(
        tmp_path_factory.mktemp("few"),
        ratings=parse_ratings("xa1 xb2 ya3 yb2 za5"),
        test_pairs=parse_ratings("zb4 zb1 na4 xc5 nd2") + [(9, "x", "a", None)],
        businesses=[(0, "a", None, None, 5.0, 10), (1, "c", None, None, 2.0, 5)],
    )


def test_neighbourhoods_break_ties_by_id_and_keep_negative_weights(spark, tmp_path):
    """Business a has correlation 1 with b, 0.5 with c and -1 with d."""
    ratings = parse_ratings("xa1 ya2 za3 xb1 yb2 zb3 xc1 yc3 zc2 xd3 yd2 zd1")
    actual = recommendation.business_neighbourhoods(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    top_neighbours = {"a": "b1 c.5", "b": "a1 c.5", "c": "a.5 b.5", "d": "c-.5 a-1"}
    expected = [
        (business, rank, entry[0], float(entry[1:]), 3)
        for business, entries in top_neighbours.items()
        for rank, entry in enumerate(entries.split(), start=1)
    ]
    assert_same_rows(actual, expected)


def test_baseline_rmse_by_segment(spark, few_ratings):
    """The predictions are 2, 2, 3, 2 and 4, so the absolute errors are 2, 1, 1, 3 and 2."""
    expected = [("warm", 2, 2.5**0.5), ("cold_user", 1, 1.0), ("cold_business", 1, 3.0)]
    expected += [("cold_both", 1, 2.0), ("all", 5, (19 / 5) ** 0.5)]
    assert_same_rows(
        recommendation.baseline_rmse_by_segment(spark, few_ratings), expected
    )


def test_predictor_leaderboard(spark, few_ratings):
    """Pair (z, b) has no correlated neighbours: user CF predicts 4, item CF 4.5, the hybrids 5."""
    squared_errors = {
        "catalog_first": 4 + 1 + 1 + 9 + 4,
        "mean_first": 4 + 1 + 1 + 9 + 4,
        "user_cf": 0 + 9 + 0 + 1 + 4,
        "item_cf": 0.25 + 12.25 + 0 + 1 + 4,
        "hybrid_blend": 1 + 16 + 1 + 9 + 4,
        "hybrid_switch": 1 + 16 + 1 + 9 + 4,
    }
    ranked = zip(squared_errors.items(), (3, 4, 1, 2, 5, 6))
    expected = [
        (f"predict_{name}", 5, (total / 5) ** 0.5, rank)
        for (name, total), rank in ranked
    ]
    assert_same_rows(recommendation.predictor_leaderboard(spark, few_ratings), expected)


def test_pair_context(spark, few_ratings):
    actual = recommendation.pair_context(spark, few_ratings).filter(
        "line_no BETWEEN 1 AND 3"
    )
    expected = [(1, "z", "b", 5.0, 2.0, None, True, True)]
    expected += [(2, "n", "a", None, 3.0, 5.0, False, True)]
    assert_same_rows(actual, [*expected, (3, "x", "c", 1.5, None, 2.0, True, False)])


def test_ranking_quality(spark, tmp_path):
    """User z likes c and unseen item q. The neighbour model recommends c; popularity, b and c."""
    ratings = parse_ratings("xa1 ya2 za5 xc1 yc2 ub3 vb3 wb3")
    input_dir = write_tables(
        tmp_path, ratings=ratings, test_pairs=parse_ratings("zc4 zq5 zb3 xa5")
    )
    rank2_discount = 1 / math.log2(3)
    expected = [("neighbours", 1, 1, 0.2, 0.5, 1 / (1 + rank2_discount))]
    expected += [("popular", 1, 1, 0.2, 0.5, rank2_discount / (1 + rank2_discount))]
    assert_same_rows(
        recommendation.recommendation_ranking_quality(spark, input_dir), expected
    )


def make_dated_reviews(**ratings_by_year: str) -> list[tuple]:
    rows = [
        (*row[1:], int(year[1:]))
        for year, text in ratings_by_year.items()
        for row in parse_ratings(text)
    ]
    return [
        (n, *row, datetime(year, 1, 1, tzinfo=UTC))
        for n, (*row, year) in enumerate(rows)
    ]


def test_user_review_stats(spark, tmp_path):
    rows = make_dated_reviews(y2018="xa1 xa2", y2019="xb3") + [
        (7, "y", *[None] * 3),
        (8, None, "a", 5.0, None),
    ]
    actual = reviews.user_review_stats(spark, write_tables(tmp_path, reviews=rows))
    assert_same_rows(actual, [("x", 3, 2, 2, 2.0), ("y", 1, 0, 0, None)])


def test_backtest_trains_on_prior_years_only(spark, tmp_path):
    """Only x's latest review of a counts, so in 2017 corr(a, b) = 1 and (z, b) has zero error."""
    rows = make_dated_reviews(
        y2016="xa5 xa1 xb1 ya2 yb3 za4", y2017="zb4 nc2", y2019="nb5"
    )
    input_dir = write_tables(
        tmp_path, reviews=[*rows, (99, "x", "a", None, rows[0][-1])]
    )
    expected = [
        (2017, "business_mean", 6, 2, 1, 2.0),
        (2017, "item_cf", 6, 2, 1, 2**0.5),
    ]
    expected += [
        (2019, "business_mean", 8, 1, 1, 5 - 8 / 3),
        (2019, "item_cf", 8, 1, 1, 0.5),
    ]
    assert_same_rows(recommendation.rating_backtest(spark, input_dir), expected)


def test_sequences_order_by_first_review_and_ignore_timestamp_ties(spark, tmp_path):
    rows = make_dated_reviews(
        y2010="xa1 ya1 za1 zb1", y2011="xb1 yb1", y2012="xc1 yc1 zc1 xa1 wa1"
    )
    actual = itemsets.frequent_review_sequences(
        spark, write_tables(tmp_path, reviews=rows), 2
    )
    expected = [("ab", 2, 2 / 4), ("ac", 3, 3 / 4), ("bc", 3, 1.0), ("abc", 2, 1.0)]
    assert_same_rows(
        actual, [(list(ids), len(ids), *metrics) for ids, *metrics in expected]
    )


def test_friend_suggestions(spark, two_triangles):
    actual = graph.friend_suggestions(spark, two_triangles, k=1)
    expected = [
        (user, 1, candidate, 1, 1 / math.log(3))
        for user, candidate in zip("abcdef", "ddeacc")
    ]
    assert_same_rows(actual, expected)
