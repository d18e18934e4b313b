"""Tests for encoding rating IDs as codes without shuffling the original ID strings."""

import pytest
from pyspark.sql.functions import length, xxhash64

from footfall.operators import codes
from tests.odd_rows import EDGE_CASE_IDS
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("hashed", [xxhash64, length])
def test_encode_source_matches_encode_with_and_without_hash_collisions(
    spark, monkeypatch, hashed
):
    monkeypatch.setattr(codes, "_hash", hashed)
    ids = [*EDGE_CASE_IDS, "ab", "ba", "", None]
    pairs = [(user, business) for user in ids for business in ("a", "bb", None)]
    df = table(spark, pairs * 2, "user_id string, business_id string")
    encoder = codes.PairCodes(df)
    assert_same_rows(encoder.encode_source(df), encoder.encode(df).toArrow())
