"""Strict JSON object parsing on top of Spark's permissive parser.

Input is valid if it is exactly one UTF-8 JSON object. For duplicate keys, the last value is used.
A type mismatch invalidates only the affected field.

Spark stops parsing after the first JSON value and ignores trailing content. Potentially malformed
input is therefore parsed as the first element of a two-element array that ends with a sentinel. If
the input is truncated or has trailing content, the sentinel is not at its expected position.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_contains_key,
    octet_length,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
    VariantType,
)

# Randomized so that input cannot spoof the sentinel or the wrapper array.
_SENTINEL_KEY = f"_end_{secrets.token_hex(8)}"
_ITEMS_KEY = f"_items_{secrets.token_hex(8)}"
_ERROR_FIELD = "_parse_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

# Maps Spark variant type name prefixes to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into the struct `output_col`, which is null if and only if `text` is invalid.

    Double fields accept only JSON numbers. String fields hold strings, or the compact JSON of any
    other value. Variant fields accept any value and distinguish a missing key from a JSON null.
    """
    _allow_duplicate_keys(df)
    text = text.cast("string")
    fast_parsed = from_json(
        when(col("_plain"), text), _with_error_field(schema), _STRICT_JSON_OPTIONS
    )

    def reparse_if_needed(parsed: Column) -> Column:
        is_valid = parsed.isNotNull() & parsed[_ERROR_FIELD].isNull()
        return when(is_valid, parsed).otherwise(_parse_fallback(text, schema))

    # A generator blocks predicate pushdown, which would duplicate the parsing in every filter.
    value = explode(transform(array(fast_parsed), reparse_if_needed))
    parsed_df = df.withColumn("_plain", _is_flat_object(text)).select(
        *df.columns, value.alias(output_col)
    )
    return parsed_df.withColumn(output_col, col(output_col).dropFields(_ERROR_FIELD))


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each valid JSON object into one row per top-level `key` and variant `value`."""
    _allow_duplicate_keys(df)
    parsed = try_parse_json(_wrap_with_sentinel(text.cast("string")))
    items = parsed.try_cast("array<map<string,variant>>")
    has_sentinel = (size("_items") == 2) & map_contains_key(
        get("_items", 1), _SENTINEL_KEY
    )
    fields = explode(when(has_sentinel, get("_items", 0)))
    return df.withColumn("_items", items).select(*df.columns, fields)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def as_number(value: Column) -> Column:
    """Cast a numeric variant to double. Quoted numbers and booleans return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    # For variants, this is only available as a session config, which Spark reads at execution time.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_flat_object(text: Column) -> Column:
    """Check that `text` is UTF-8 and ends with its only closing brace, ruling out trailing data."""
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return text.endswith("}") & ~prefix.contains("}") & is_valid_utf8(text)


def _parse_fallback(text: Column, schema: StructType) -> Column:
    """Parse the rare inputs that are nested, malformed or have type mismatches (slow path)."""
    numeric_fields = {field.name for field in schema if field.dataType == DoubleType()}
    lenient_fields = [
        StructField(f.name, VariantType()) if f.name in numeric_fields else f
        for f in schema
    ]
    wrapper_schema = StructType().add(
        _ITEMS_KEY, ArrayType(StructType(lenient_fields).add(_SENTINEL_KEY, "string"))
    )
    wrapped_json = concat(
        lit(f'{{"{_ITEMS_KEY}":'), _wrap_with_sentinel(text), lit("}")
    )

    def unwrap(parsed: Column) -> Column:
        body = get(parsed[_ITEMS_KEY], 0)
        sentinel = get(parsed[_ITEMS_KEY], 1)[_SENTINEL_KEY]
        is_valid = (
            parsed[_ERROR_FIELD].isNull()
            & (size(parsed[_ITEMS_KEY]) == 2)
            & sentinel.isNotNull()
        )
        fields = [
            (as_number(body[n]) if n in numeric_fields else body[n]).alias(n)
            for n in schema.names
        ]
        return when(
            is_valid & body.isNotNull(),
            struct(*fields, parsed[_ERROR_FIELD].alias(_ERROR_FIELD)),
        )

    return _once(
        from_json(
            wrapped_json, _with_error_field(wrapper_schema), _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return when(
        is_valid_utf8(text), concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"."}}]'))
    )


def _with_error_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_ERROR_FIELD, "string")


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]
