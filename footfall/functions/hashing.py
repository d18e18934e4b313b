"""Column expressions for hashing ids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    floor,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)

Coefficients = Sequence[tuple[int, int]]

# Coefficients a and b of the 15 hash functions a*x + b that the stream logs are defined with.
MULTIPLIERS = (
    13177,
    13669,
    14851,
    16267,
    13577,
    16369,
    15467,
    13007,
    15263,
    12211,
    13597,
    12073,
    12641,
    12457,
    12703,
)
OFFSETS = (
    12011,
    13121,
    12641,
    10709,
    11813,
    15227,
    16979,
    14149,
    11393,
    13477,
    13457,
    17509,
    15427,
    11471,
    13649,
)
COEFFICIENTS: Coefficients = tuple(zip(MULTIPLIERS, OFFSETS, strict=True))


def utf8_mod(text: Column, modulus: int) -> Column:
    """Return the UTF-8 bytes of `text` as a big-endian integer of any length, modulo `modulus`."""
    if not 0 < modulus <= 2**31:
        raise ValueError("modulus must be between 1 and 2**31")
    return aggregate(
        _utf8_to_uint_chunks(text, 4),
        lit(0).cast("long"),
        lambda acc, chunk: (shiftleft(acc, 32) + chunk) % modulus,
    )


def utf8_byte_sum(text: Column) -> Column:
    """Return the sum of the unsigned UTF-8 bytes of `text`."""
    return aggregate(
        _utf8_to_uint_chunks(text, 1), lit(0).cast("long"), lambda acc, x: acc + x
    )


def affine_hashes(x: Column, modulus: int, coefficients: Coefficients) -> list[Column]:
    """Return `(a*x + b) mod modulus` for each pair of coefficients."""
    return [(x * a + b) % modulus for a, b in coefficients]


def lowest_set_bit(value: Column) -> Column:
    """Return 2 to the power of the number of trailing zero bits, or 0 if `value` is 0."""
    return value.bitwiseAND(-value)


def unit_hash(seed: int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def _utf8_to_uint_chunks(text: Column, width: int) -> Column:
    """Left-pad the bytes of `text` with zeros and split them into `width`-byte unsigned ints."""
    n_chunks = (floor(octet_length(text) / width) + 1).cast("int")
    hex_digits = lpad(F.hex(text), n_chunks * 2 * width, lit("0"))
    chunks = regexp_extract_all(hex_digits, lit(f".{{{2 * width}}}"), lit(0))
    return transform(chunks, lambda chunk: conv(chunk, 16, 10).cast("long"))
