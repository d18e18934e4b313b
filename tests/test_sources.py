import ast

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from footfall.functions.text import format_plain_decimal, format_quoted_tuple
from footfall.operators.cleaning import get_latest_listings
from footfall.sources import files
from footfall.sources.tables import export_csv, read_table
from footfall.sources.versioned import UpsertTable
from tests.odd_rows import EDGE_CASE_IDS
from tests.support import assert_same_rows, table


def test_csv_round_trip_preserves_values(spark, odd_dir):
    csv_path = export_csv(spark, odd_dir, "ratings")
    actual = files.read_ratings(spark, csv_path, multi_line=True, numbered=True)
    assert_same_rows(actual, read_table(spark, odd_dir, "ratings"))


def test_catalog_with_partial_line_numbers_preserves_values(spark, tmp_path):
    lines = [
        '{"line_no": 7, "business_id": "a", "stars": 1}',
        '{"business_id": "b", "stars": 2}',
    ]
    (tmp_path / "catalog.json").write_text("\n".join(lines))
    listings_df = get_latest_listings(files.read_catalog(spark, str(tmp_path)), "stars")
    assert_same_rows(listings_df, [("a", 1.0), ("b", 2.0)])
    with pytest.raises(SparkRuntimeException, match="no line_no"):
        files.read_catalog(spark, str(tmp_path), numbered=True).collect()


def test_custom_headers_are_dropped_at_any_position(spark, tmp_path):
    (tmp_path / "mixed.csv").write_text(
        "user,a,1\nuser,item,rating\nwho,where\nb,item,2"
    )
    for reader in (files.read_visits, files.read_ratings):
        df = reader(spark, str(tmp_path), headers=["user,item,rating", "who,where"])
        assert_same_rows(
            df.select("user_id", "business_id"), [("user", "a"), ("b", "item")]
        )


def test_any_headers_treats_first_line_of_each_file_as_header(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "a.csv").write_text(
        "who,where,how\nu,item,1\nwho,where,how\nv,b,2\nv,b,2"
    )
    (tmp_path / "b.csv").write_text("u,item\nw,c,3")
    for reader in (files.read_visits, files.read_ratings):
        df = reader(spark, str(tmp_path), headers=files.ANY_HEADERS)
        expected = [("u", "item"), ("v", "b"), ("v", "b"), ("w", "c")]
        assert_same_rows(df.select("user_id", "business_id"), expected)


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, numbers in {
        "a": range(50),
        "b": range(50, 2000),
        "c": range(2000, 2100),
    }.items():
        (tmp_path / name).write_text("\n".join(map(str, numbers)))
    lines = files.read_numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [int(line.raw_line) for line in lines] == list(range(2100))
    assert len({line.line_no for line in lines}) == 2100


def test_upserts_survive_compaction_and_ignore_replayed_versions(spark, tmp_path):
    schema = "key long, value long"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    for version in range(5):
        changes = {version % 3: version or None, 10 + version: 0}
        upsert_table.upsert(table(spark, changes.items(), schema), version)
        upsert_table.upsert(table(spark, [(99, 99)], schema), version)
        expected |= changes
        assert_same_rows(upsert_table.read(), expected.items())
    assert_same_rows(upsert_table.read(0), [(0, None), (10, 0)])


def test_key_lookup_prunes_unrelated_files(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), "key long, value long", ["key"])
    upsert_table.upsert(spark.range(10_000).selectExpr("id AS key", "-id AS value"), 0)
    data_files = tmp_path.rglob("*.parquet")
    unrelated_files = [
        file for file in data_files if 7 not in pq.read_table(file)["key"].to_pylist()
    ]
    # Deliberately corrupted for the test: reading any of these files would fail.
    for file in unrelated_files:
        file.write_text("unreadable")
    assert len(unrelated_files) > 3
    assert_same_rows(
        upsert_table.read(among=table(spark, [(7,)], "key long")), [(7, -7)]
    )


def test_quoted_tuple_is_single_line_and_round_trips(spark):
    line = spark.range(1).select(format_quoted_tuple(lit(EDGE_CASE_IDS))).first()[0]
    assert len(line.splitlines()) == 1
    assert ast.literal_eval(line) == tuple(EDGE_CASE_IDS)


@pytest.mark.parametrize("number", [4.0, 2.5, 1e7, 123456789.125, 0.0005])
def test_plain_decimal_avoids_scientific_notation(spark, number):
    assert spark.range(1).select(format_plain_decimal(lit(number))).first()[0] == repr(
        number
    )
