from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import exchange, text
from footfall.llm.arrays import (
    first_occurrence_indices,
    pack_arrays,
    slice_by_weight,
    argsort_hashes,
    unpack_arrays,
)
from footfall.llm.exchange import (
    PARCEL,
    Exchange,
    contents,
    replicate_into_tiles,
    map_tiles,
)
from tests.llm import brute_force
from tests.support import rows_of

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
NUMBERS = (
    st.integers(-(2**63), 2**63 - 1) | st.integers(2**24 - 3, 2**24) | st.integers(0, 9)
)


@deterministic_settings
@given(st.lists(st.lists(NUMBERS)))
def test_pack_arrays_round_trip(lists):
    packed = pack_arrays(*(np.array(numbers, np.int64) for numbers in lists))
    assert [array.tolist() for array in unpack_arrays(packed)] == lists


@deterministic_settings
@given(st.lists(NUMBERS))
def test_sorts_keys_that_differ_only_in_low_bits(numbers):
    keys = np.array(numbers, np.int64).view(np.uint64)
    assert argsort_hashes(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    assert first_occurrence_indices(keys).tolist() == [
        numbers.index(number) for number in numbers
    ]


@deterministic_settings
@given(st.lists(st.integers(1, 30)), st.integers(1, 40))
def test_slice_by_weight_covers_all_items_within_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from([*"aA\0É \t\x1c\xa0", "aaaaaaa"])).map("".join))
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = text.hash_words(pa.array(["cut off", *texts])[1:])
    words = [brute_force.words(doc) for doc in texts]
    assert counts.tolist() == [len(doc_words) for doc_words in words]
    words = sum(words, [])
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


def test_word_cache_encodes_correctly_with_small_capacity(monkeypatch):
    monkeypatch.setattr(text, "CACHED_WORDS", 8)
    monkeypatch.setattr(text, "CACHED_IDS", 90)
    cache = text.WordCache(lambda word: np.array(list(word), np.uint32).tobytes())
    for i in range(20):
        texts = [" ".join(str(n * i % 37) for n in range(30)), "", "long" * i]
        ids, counts = cache.encode(text.Words.between_spaces(pa.array(texts)))
        expected = [doc.replace(" ", "") for doc in texts]
        assert bytes(ids.tolist()).decode() == "".join(expected)
        assert counts.tolist() == [len(doc) for doc in expected]


def test_exchange_routes_items_to_slots_with_bounded_fan_out(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    shuffle = Exchange(n_slots=50, per_task=10)

    def send(batches):
        for batch in batches:
            yield shuffle.send(0, batch["id"].to_numpy() % 50, [batch["id"].to_numpy()])

    def receive(slot, messages):
        for _, payload in messages:
            (ids,) = contents(payload)
            yield pa.record_batch({"id": ids, "slot": np.full_like(ids, slot)})

    sent_df = spark.range(0, 1000, 1, 2).mapInArrow(send, PARCEL)
    assert sent_df.count() == 2 * 4
    actual = shuffle.deliver(sent_df, receive, "id long, slot long", only=range(7, 49))
    assert rows_of(actual) == [(n, n % 50) for n in range(1000) if 7 <= n % 50 < 49]


def test_tiling_emits_each_hot_key_pair_once_with_bounded_tile_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(90).selectExpr("id", "if(id < 60, 0, id div 2) AS key")

    def generate_pairs(batch, bounds):
        ids = batch["id"].to_pylist()
        for start, middle, end in bounds.tolist():
            pairs = [
                (a, b, end - start) for a in ids[start:middle] for b in ids[middle:end]
            ]
            yield pa.record_batch(list(zip(*pairs)), ["a", "b", "size"])

    tiles = replicate_into_tiles(df, df, lit(1), 10)
    actual = rows_of(map_tiles(tiles, generate_pairs, "a long, b long, size long"))
    assert len(actual) == 60**2 + 15 * 4 == len(Counter(row[:2] for row in actual))
    assert max(size for *_, size in actual) < 40
