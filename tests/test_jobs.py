"""End-to-end job tests, from input files to output files. The malformed lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from footfall import cli
from footfall.filesystem import FileSystem
from footfall.jobs import ingest, refresh, reviews
from tests.support import (
    assert_same_rows,
    explain_plan,
    rows_of,
    table,
    read_output_lines,
)

REVIEWS = [
    json.dumps(dict(zip(("user_id", "business_id", "stars", "date"), review)))
    for review in [
        ("u1", "b1", 5, "2018-01-01 00:00:00"),
        ("u1", "b2", 2, "2018-12-31 23:59:59"),
        ("u2", "b1", 5, "2017-12-31 23:59:59"),
        ("u2", "b3", 4, "2019-01-01 00:00:00"),
        ("u3", "b4", 1, "2018-06-01 12:00:00"),
        ("u3", "b9", 3, "2016-01-01 12:00:00"),
    ]
] + ["", '{"user_id": "u1", "busi', '{"user_id": "u1"}']
CITIES = {"b1": "Ash", "b2": "Ash", "b3": 'Birch, "East"', "b4": ""}
BASKETS = {"u1": "10 2 7", "u2": "10 2 7", "u3": "10 2", "u4": "2 9 9", "u5": "7"}
STARS = {
    "u1": "a5 b3 c4 e2",
    "u2": "a4 b2 c5 d4",
    "u3": "a1 b5 c2 d2",
    "u4": "a3 b3 d5",
}


@pytest.fixture
def file_of(tmp_path):
    def write_file(name: str, lines: list[str], line_sep: str = "\n") -> str:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(line_sep.join(lines).encode())
        return str(path)

    return write_file


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def visits(file_of):
    rows = [
        f"{user},{business}"
        for user, text in BASKETS.items()
        for business in text.split()
    ]
    return file_of(
        "visits.csv", ["user_id,business_id", *rows, "user_id,business_id"], "\r\n"
    )


@pytest.fixture
def two_triangles(file_of):
    edges = "ab ac bc cd de df ef".split()
    rows = [f"{user},{edge}{n}" for edge in edges for user in edge for n in range(7)]
    return file_of("visits.csv", ["user_id,business_id", *rows])


def test_review_summary(run, file_of, out):
    run("review-summary", file_of("reviews.json", REVIEWS), out, "--k", 2)
    assert [json.loads(line) for line in read_output_lines(out)] == [
        {
            "n_review": 6,
            "n_review_2018": 3,
            "n_user": 3,
            "top2_user": [{"id": "u1", "n": 2}, {"id": "u2", "n": 2}],
            "n_business": 5,
            "top2_business": [{"id": "b1", "n": 2}, {"id": "b2", "n": 1}],
        }
    ]


def test_partition_loads(run, file_of, out):
    run("partition-loads", file_of("reviews.json", REVIEWS), out, "--n-partitions", 3)
    (layouts,) = map(json.loads, read_output_lines(out))
    assert layouts["customized"] == {"n_partition": 3, "n_items": [3, 3, 3]}
    assert sorted(layouts["default"]["n_items"]) == [0] * 7 + [1] * 9


def test_stored_profile_reports_input_partitions(
    spark, file_of, out, tmp_path, configure
):
    configure(
        {
            f"spark.sql.files.{key}": "1000"
            for key in ("maxPartitionBytes", "openCostInBytes")
        }
    )
    file_of("export/large.json", ["x" * 2499] + ["y" * 9] * 100)
    file_of("export/small.json", ["z"])
    profile = reviews.stored_profile(spark, str(tmp_path / "export"), str(out)).drop(
        "file"
    )
    expected = [(101, [0, 2, 3], [1, 51, 49], 101 / 51, 5), (1, [4], [1], 1 / 51, 5)]
    assert_same_rows(profile, expected)
    assert read_output_lines(out) == ['{"n_partition":5,"n_items":[1,0,51,49,1]}']


def test_existing_output_is_not_overwritten(run, file_of, out):
    existing_file = file_of("out/notes.txt", ["keep me"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("partition-loads", existing_file, out)
    assert (out / "notes.txt").read_text() == "keep me"


def test_city_stars(run, file_of, out, tmp_path):
    businesses = [
        json.dumps({"business_id": key, "city": city}) for key, city in CITIES.items()
    ]
    inputs = file_of("reviews.json", REVIEWS), file_of("businesses.json", businesses)
    run("city-stars", *inputs, out, tmp_path / "top", "--k", 1)
    assert read_output_lines(out) == [
        "city,stars",
        "Ash,4.0",
        '"Birch, ""East""",4.0',
        '"",1.0',
    ]
    assert read_output_lines(tmp_path / "top") == [
        '{"city":"Ash","stars":4.0,"place":1}'
    ]


def test_frequent_business_itemsets_in_two_passes(run, visits, out):
    run("frequent-sets", 1, 2, visits, out, "--chunks", 2)
    assert read_output_lines(out) == [
        "Candidates:",
        *["('10')", "('2')", "('7')", "('9')"],
        *["('10', '2')", "('10', '7')", "('2', '7')", "('2', '9')", "('10', '2', '7')"],
        "",
        "Frequent Itemsets:",
        *["('10')", "('2')", "('7')"],
        *["('10', '2')", "('10', '7')", "('2', '7')", "('10', '2', '7')"],
    ]


def test_candidates_include_infrequent_itemsets(run, file_of, out):
    rows = [
        f"u{n},{item}"
        for n, items in enumerate("abc ab ac bc d".split())
        for item in items
    ]
    visits = file_of("visits.csv", ["who,where", *rows])
    run("frequent-sets", 1, 2, visits, out, "--headers=who,where")
    singletons = ["('a')", "('b')", "('c')"]
    pairs = ["('a', 'b')", "('a', 'c')", "('b', 'c')"]
    candidates = [*singletons, "('d')", *pairs, "('a', 'b', 'c')"]
    frequent = ["Frequent Itemsets:", *singletons, *pairs]
    assert read_output_lines(out) == ["Candidates:", *candidates, "", *frequent]


def test_duplicate_visits_count_towards_active_user_threshold(run, visits, out):
    run("active-user-sets", 2, 3, visits, out)
    candidates = ["('10')", "('2')", "('7')", "('9')"]
    assert read_output_lines(out) == [
        "Candidates:",
        *candidates,
        "",
        "Frequent Itemsets:",
        "('2')",
    ]


def test_report_without_frequent_itemsets_keeps_section_headers(run, visits, out):
    run("frequent-sets", 2, 6, visits, out)
    candidates = [f"('{user}')" for user in BASKETS]
    assert read_output_lines(out) == [
        "Candidates:",
        *candidates,
        "",
        "Frequent Itemsets:",
    ]


def test_association_rule_recommendations(run, visits, out):
    run("recommend-by-rules", 2, 0.6, visits, out)
    expected = [("u3", "7", 2, 2 / 3), ("u4", "10", 1, 0.75)]
    expected += [("u5", "10", 1, 2 / 3), ("u5", "2", 1, 2 / 3)]
    assert_same_rows(pq.read_table(out), expected)


def test_similar_businesses(run, visits, out):
    run("similar-businesses", visits, out)
    assert read_output_lines(out) == [
        "business_id_1,business_id_2,similarity",
        "10,2,0.75",
        "10,7,0.5",
    ]


@pytest.mark.parametrize(
    ("case", "listed", "expected"),
    [
        (2, "d", [3.5, 4.0]),
        (3, "d", [3.666667, 3.25]),
        (4, "y", [4.089041, 4.0]),
        (5, "d", [4.031583, 4.0]),
        (6, "d", [4.44, 4.0]),
        (7, "d", [3.941781, 4.0]),
    ],
)
def test_predictions_match_worked_example(run, file_of, out, case, listed, expected):
    ratings = [
        f"{user},{b},{stars}"
        for user, text in STARS.items()
        for b, stars in text.split()
    ]
    catalog = [
        json.dumps({"business_id": business, "stars": stars, "review_count": count})
        for business, stars, count in [
            (listed, 1.0, 1),
            (listed, 3.5, 10),
            ("z", 2.0, 40),
        ]
    ]
    run(
        "predict",
        file_of("train.csv", ["user_id, business_id, stars", *ratings]),
        file_of("catalog.json", catalog),
        file_of("test.csv", ["user_id,business_id", "u9,a", "u1,d"]),
        case,
        out,
    )
    header, *rows = (line.rsplit(",", 1) for line in read_output_lines(out))
    assert header == ["user_id,business_id", "prediction"]
    assert [pair for pair, _ in rows] == ["u1,d", "u9,a"]
    assert [float(stars) for _, stars in rows] == pytest.approx(expected, abs=1e-6)


def test_betweenness(run, two_triangles, out):
    run("betweenness", two_triangles, out)
    scores = zip("cd ac bc de df ab ef".split(), (9.0, 4.0, 4.0, 4.0, 4.0, 1.0, 1.0))
    assert read_output_lines(out) == [
        f"{tuple(edge)}, {score}" for edge, score in scores
    ]


def test_communities(run, two_triangles, out):
    run("communities", two_triangles, out)
    assert read_output_lines(out) == ["'a', 'b', 'c'", "'d', 'e', 'f'"]


def test_blocks(run, two_triangles, out):
    run("blocks", two_triangles, out)
    members, bridges, cut_users = (
        rows_of(pq.read_table(out / name))
        for name in ("members", "bridges", "cut_users")
    )
    assert ["".join(map(str, row)) for row in members] == [
        *("aba330a", "abb330a", "abc333c"),
        *("cdc212c", "cdd212d"),
        *("ded333d", "dee330e", "def330e"),
    ]
    assert (bridges, cut_users) == ([("c", "d", 3, 3)], [("c", 2, 2), ("d", 2, 2)])


def test_markets_reads_files_with_different_headers(run, file_of, tmp_path, out):
    file_of("in/one.csv", ["who,where", "a,a", "a,p", "who,where", "b,a", "b,p", "b,q"])
    file_of("in/two.csv", ["visitor,shop", "c,q", "c,r", "d,q", "d,r", "d,r"])
    run("markets", tmp_path / "in", out)
    members = {"user": zip("abcd", "aacc"), "business": zip("apqr", "aacc")}
    modularity = 8 / 9 - (5 * 4 + 4 * 5) / 81
    expected = [
        (kind, *member, 2, 2, modularity)
        for kind in members
        for member in members[kind]
    ]
    assert_same_rows(pq.read_table(out), expected)


def test_follow_streams_csv_files(run, file_of, out, tmp_path):
    rows = ["seq,received_at,sent_at,user_id", "1,2020-01-01 00:00:01.000000,,a"]
    file_of("feed/first.csv", rows)
    run(
        "follow",
        "flajolet-martin",
        tmp_path / "feed",
        out,
        "--stop=ended",
        "--file-format=csv",
    )
    logged = [
        line.rsplit(",", 1)[0]
        for line in read_output_lines(out / "log")
        if "Time" not in line
    ]
    assert logged == [f"2020-01-01 00:00:{second},1" for second in (10, 20, 30)]


def test_runs_query_by_name(run, odd_dir, out):
    run("query", "top_businesses_by_reviews", odd_dir, out)
    assert rows_of(pq.read_table(out))[0][:2] == (1, "mall")


def test_load_ratings_skips_custom_header(run, file_of, out, tmp_path):
    export = file_of("ratings.csv", ["who,where,5", "a,b,4", "who,where,5"], "\r\n")
    run(
        "load-ratings", export, out, tmp_path / "quarantine", "--headers", "who,where,5"
    )
    assert rows_of(pq.read_table(out).drop("v")) == [("a", "b", 4.0)]


def test_load_reviews_is_idempotent_and_quarantines_invalid_lines(
    spark, file_of, tmp_path
):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for name in ("reviews.json", "the same again.json"):
        assert ingest.load_reviews(spark, file_of(name, REVIEWS), *paths).count() == 6
    assert (
        ingest.load_reviews(spark, file_of("more.json", REVIEWS[:2]), *paths).count()
        == 8
    )
    rejected = ingest.get_quarantine_table(spark, paths[1]).read_all().drop("export_id")
    assert_same_rows(rejected, zip(REVIEWS[6:], ["blank", "malformed", "missing_id"]))


def test_load_visits_is_idempotent(run, visits, out):
    for _ in range(2):
        run("load-visits", visits, out, "--headers", "user_id,business_id", "u5,7")
    assert pq.read_table(out / "visits").num_rows == 11


def test_merge_ratings_keeps_latest_record_and_is_idempotent(spark, file_of, tmp_path):
    file_of(
        "export/1.csv", ["user_id,business_id,stars", "u,a,1", "u,b,1", "u,b,2"], "\r\n"
    )
    file_of(
        "export/2.csv",
        ["user_id,business_id,stars", "u,a,3", "u,b,NaN"] + ["v,a,5"] * 50,
    )
    paths = [str(tmp_path / name) for name in ("export", "table", "quarantine")]
    for _ in range(2):
        merged = ingest.merge_ratings(spark, *paths).drop("previous_stars")
        ratings = [("u", "a", 3.0), ("u", "b", 2.0), ("v", "a", 5.0)]
        assert_same_rows(merged, [(*rating, "inserted") for rating in ratings])
    assert ingest.get_quarantine_table(spark, paths[2]).read_all().count() == 1


@pytest.mark.parametrize(
    ("merge", "line"),
    [
        (ingest.merge_ratings, "u,b,%d"),
        (ingest.merge_catalog, '{"business_id":"b","stars":%d}'),
    ],
    ids=["ratings", "catalog"],
)
def test_replayed_export_does_not_overwrite_newer_reordered_export(
    spark, file_of, out, merge, line
):
    first = file_of("first", [line % 1, line % 2])
    second = file_of("second", [line % 2, line % 1])
    for export in (first, second, first):
        merged = merge(spark, export, str(out / "table"), str(out / "quarantine"))
    assert rows_of(merged.select("stars")) == [(1.0,)]


def test_export_id_uses_raw_lines_and_json_is_parsed_once(
    spark, file_of, out, monkeypatch
):
    plans = []
    export_id = ingest.export_id
    write_parquet = DataFrameWriter.parquet

    def capture_plan(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(explain_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        ingest, "export_id", capture_plan(export_id, lambda lines: lines)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        capture_plan(write_parquet, lambda writer: writer._df),
    )
    ingest.load_reviews(
        spark, file_of("reviews.json", REVIEWS), str(out / "a"), str(out / "b")
    )
    assert ["from_json" in plan for plan in plans] == [False, True, False, False]


def test_refresh_similar_tracks_changes_and_recovers_from_failure(
    spark, file_of, out, monkeypatch
):
    first = file_of(
        "first.csv", [f"{pair},3" for pair in "u,a u,b v,c v,d w,e".split()]
    )
    second = file_of("second.csv", [f"{pair},3" for pair in "x,a y,a w,f".split()])
    initial_rows = rows_of(refresh.refresh_similar(spark, first, str(out)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", fail_before_publish(str(out / "pairs")))
        refresh.refresh_similar(spark, second, str(out))
    assert (
        rows_of(refresh.SimilarityIndex(spark, str(out)).table.read()) == initial_rows
    )

    expected = [("a", "b", 1, 1 / 3, "dropped"), ("c", "d", 1, 1, "kept")]
    expected += [("e", "f", 0, 1, "added")]
    for export in (second, first, second):
        assert_same_rows(refresh.refresh_similar(spark, export, str(out)), expected)


def test_fold_in_ratings_is_idempotent(spark, file_of, out):
    first = file_of("first.csv", ["u,a,5", "u,b,1"])
    second = file_of("second.csv", ["v,a,4", "v,z,1"])
    results = [
        rows_of(refresh.fold_in_ratings(spark, f, str(out)))
        for f in (first, second) * 2
    ]
    assert [row[1:3] for row in results[1]] == [("a", 1), ("b", 0), ("u", 0), ("v", 1)]
    assert results[1] == results[2] == results[3]


def fail_before_publish(path: str):
    rename = FileSystem.rename

    def failing_rename(fs, source: str, target: str) -> None:
        if target.startswith(path):
            raise InterruptedError
        rename(fs, source, target)

    return failing_rename


def test_interrupted_merge_leaves_catalog_unchanged(
    spark, file_of, tmp_path, monkeypatch
):
    export = file_of("export.json", ['{"business_id": "b", "city": "Birch"}'])
    paths = str(tmp_path / "listings"), str(tmp_path / "quarantine")
    catalog = ingest.Catalog(spark, paths[0])
    catalog.create(table(spark, [(1, "b", "Bakery", "Ash", 4.0, 9)], "businesses"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", fail_before_publish(paths[0]))
        ingest.merge_catalog(spark, export, *paths)
    assert_same_rows(catalog.table.read(), [("b", "Bakery", "Ash", 4.0, 9, "inserted")])
    merged = ingest.merge_catalog(spark, export, *paths)
    assert_same_rows(merged, [("b", None, "Birch", None, None, "replaced")])


def test_merge_review_stats_ignores_replay_of_earlier_export(spark, file_of, tmp_path):
    first = file_of("first.json", REVIEWS[:1])
    second = file_of("second.json", REVIEWS[1:3])
    for export in (first, second, first):
        stats = ingest.merge_review_stats(spark, export, str(tmp_path / "stats"))
    assert_same_rows(stats, [("b1", 2, 1, 5.0), ("b2", 1, 1, 2.0)])
