"""Strict parsing of JSON objects.

Spark's JSON reader is lenient: it ignores text after the object, coerces numbers to strings, and
accepts single quotes. These expressions parse every field as a VARIANT and validate its JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_with_sentinel(line: Column, field_names: Iterable[str]) -> Column:
    """Parse `[line, sentinel]` as a JSON array, forcing the parser to consume the entire line.

    The sentinel contains the line's hash, so the input cannot forge it.
    See `is_single_json_object`.
    """
    schema = StructType(
        [StructField(name, VariantType()) for name in (*field_names, _SENTINEL_FIELD)]
    )
    sentinel = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), xxhash64(line).cast("string"), lit("}")
    )
    json_array = concat(lit("["), line, lit(","), sentinel, lit("]"))
    return from_json(json_array, ArrayType(schema), _STRICT_JSON_OPTIONS)


def is_single_json_object(line: Column, parsed: Column) -> Column:
    """Check that `line` is exactly one JSON object, given its `parse_with_sentinel` result."""
    sentinel_matches = get(parsed, 1)[_SENTINEL_FIELD].try_cast("long") == xxhash64(
        line
    )
    return coalesce(get(parsed, 0).isNotNull() & sentinel_matches, lit(False))


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to `data_type`, returning null if its JSON type does not match.

    Strings require a JSON string, longs an integer that fits in 64 bits, doubles any number, and
    timestamps a valid UTC time formatted like `2018-03-09 17:05:00`.
    """
    variant_type = schema_of_variant(value)
    match data_type:
        case StringType():
            return when(variant_type == "STRING", value.cast("string"))
        case LongType():
            return when(variant_type == "BIGINT", value.try_cast("long"))
        case DoubleType():
            return when(
                variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
            )
        case TimestampType():
            text = cast_variant_strict(value, StringType())
            return when(
                text.rlike(_TIME_PATTERN), concat(text, lit("Z")).try_cast(data_type)
            )
    raise TypeError(f"JSON fields cannot be read as {data_type.simpleString()}")
