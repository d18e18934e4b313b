"""Bloom filters (Bloom 1970) backed by DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    explode,
    lead,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.functions.hashing import (
    COEFFICIENTS,
    Coefficients,
    affine_hashes,
    utf8_mod,
)
from footfall.functions.times import interval_end
from footfall.operators.cleaning import drop_nulls
from footfall.operators.joins import lookup_join
from footfall.operators.sketches import ARRIVAL_ORDER
from footfall.operators.sketches.distinct import SlidingWindows


def get_first_arrivals(
    arrivals: DataFrame, key: str = "user_id", **aggregates: Column
) -> DataFrame:
    """Return the `received_at` and `seq` of each key's first arrival, plus any `aggregates`."""
    first_arrival = F.min(struct(*ARRIVAL_ORDER)).alias("first")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        arrivals.groupBy(key)
        .agg(first_arrival, *agg_exprs)
        .select(key, "first.*", *aggregates)
    )


@dataclass(frozen=True)
class FixedBloomFilter:
    """A Bloom filter of `n_bits` bits in which an id, read as an integer x, sets bits `a*x + b`.

    The filter's full history fits in one small table: the first arrival to set each bit. An arrival
    is reported as new if and only if it appears in that table, so a stream does not have to be
    replayed sequentially.
    """

    n_bits: int = 69_997
    coefficients: Coefficients = COEFFICIENTS

    def first_setters(self, arrivals: DataFrame) -> DataFrame:
        """Return the `received_at` and `seq` of the first arrival to set each `bit_no`."""
        residues = arrivals.withColumn("residue", utf8_mod(col("user_id"), self.n_bits))
        bit_positions = array(
            *affine_hashes(col("residue"), self.n_bits, self.coefficients)
        )
        bit_setters = get_first_arrivals(residues, "residue")
        bit_setters = bit_setters.withColumn(
            "bit_no", explode(bit_positions.cast("array<int>"))
        )
        return get_first_arrivals(bit_setters, "bit_no")

    def verdicts(self, arrivals: DataFrame) -> DataFrame:
        """Add `maybe_seen` (the lookup result before insertion) and `really_seen` (ground truth)."""
        first_arrivals = get_first_arrivals(arrivals)
        bit_setters = self.first_setters(first_arrivals).select("seq").distinct()
        return (
            arrivals.join(
                first_arrivals.select("seq", lit(False).alias("really_seen")),
                "seq",
                "left",
            )
            .join(bit_setters.withColumn("maybe_seen", lit(False)), "seq", "left")
            .fillna(True, ["maybe_seen", "really_seen"])
        )


def tallies(ids: DataFrame, bit_setters: DataFrame, interval_seconds: int) -> DataFrame:
    """Return partial counts of new ids (`n_new`) and true negatives (`n_told`) by `window_end`.

    `ids` holds `is_new` and the timestamps of each id's first and last arrival. `bit_setters` holds
    the bits set by the new ids.
    """

    def to_count_rows(
        df: DataFrame, time_col: str, n_new: int, n_true_negatives: int
    ) -> DataFrame:
        counts = df.select(
            interval_end(col(time_col), interval_seconds),
            lit(n_new),
            lit(n_true_negatives),
        )
        return counts.toDF("window_end", "n_new", "n_told")

    return (
        to_count_rows(ids.filter("is_new"), "received_at", 1, 0)
        .union(
            to_count_rows(
                bit_setters.select(*ARRIVAL_ORDER).distinct(), "received_at", 0, 1
            )
        )
        .union(to_count_rows(ids, "last_received_at", 0, 0))
    )


def compute_cumulative_fpr(counts: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute running totals, `fpr` and `is_last` for every interval that the `tallies` span."""
    interval_totals = (
        counts.groupBy("window_end").sum("n_new", "n_told").toDF(*counts.columns)
    )
    # The unpartitioned window sees only one row per non-empty interval; gaps are filled afterwards.
    time_window = Window.orderBy("window_end")
    n_new = F.sum("n_new").over(time_window)
    n_true_negatives = F.sum("n_told").over(time_window)
    is_last = lead("window_end").over(time_window).isNull()
    metrics = {
        "n_new": n_new,
        "n_told": n_true_negatives,
        "fpr": (n_new - n_true_negatives) / n_new,
    }
    cumulative = interval_totals.withColumns(metrics | {"is_last": is_last})
    return SlidingWindows(interval_seconds, interval_seconds).fill_gaps(
        cumulative, repeat=True
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter sized to its key count, stored as a table of 64-bit words: `word_no, word`.

    All bits of a key fall in one word (Putze, Sanders and Singler 2007), so a probe is a single
    join and the filter never has to fit on one machine. The false positive rate is about 0.5%.
    """

    words: DataFrame
    n_words: int

    KEYS_PER_WORD = 4
    BITS_PER_KEY = 6

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BlockedBloomFilter":
        df = drop_nulls(df, key)
        n_words = df.agg(approx_count_distinct(key)).first()[0] // cls.KEYS_PER_WORD + 1
        word_no, mask = cls._address(key, n_words)
        return cls(df.groupBy(word_no).agg(bit_or(mask).alias("word")), n_words)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the boolean `output_col`, which is false if the key is definitely not in the filter."""
        word_no, mask = self._address(key, self.n_words)
        joined = lookup_join(df.select("*", word_no), self.words, "word_no", "left")
        might_contain = zeroifnull("word").bitwiseAND(mask) == mask
        return joined.select(*df.columns, might_contain.alias(output_col))

    @classmethod
    def _address(cls, key: str, n_words: int) -> tuple[Column, Column]:
        mask = lit(0).cast("long")
        for i in range(cls.BITS_PER_KEY):
            bit = (
                shiftrightunsigned(xxhash64(lit(1), key), 6 * i)
                .bitwiseAND(63)
                .cast("int")
            )
            mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
        return pmod(xxhash64(key), lit(n_words)).alias("word_no"), mask
