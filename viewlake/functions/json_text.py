"""Strict validation, parsing and comparison of JSON strings.

Spark's JSON functions parse the first value and ignore trailing content. To verify that a string
is exactly one value, the validators parse `[<text>,<sentinel>]` and check that the second element
is the sentinel. The sentinel contains the hash of the input, so the input cannot spoof it.

The validators and `decode` work at any size. Comparing values and inspecting unknown fields need a
variant, which Spark limits to 128 MiB and 1000 nesting levels; beyond those limits they raise an
error that identifies the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    greatest,
    lit,
    ltrim,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    rlike,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_SCHEMA = "struct<_seal bigint>"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Tokenizes compact JSON into strings, numbers and the text between them.
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|-?\d[\d.E-]*+|[^"\d-]++'
# Matches Spark's serialization of a number originally written with an exponent.
_FLOAT_PATTERN = r"^-?\d+\.(0|\d+E-?\d+)$"

# Splits JSON after each brace outside a string literal.
_NEXT_BRACE_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^"{{}}]++)*+[{{}}]'
_MAX_NESTING_DEPTH = 1000


def decode(text: Column | str, schema: str) -> Column:
    """Parse JSON with an explicit schema: unknown fields are dropped, mistyped ones become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _wrap_with_sentinel(
    text: Column | str, prefix: str = "", suffix: str = ""
) -> Column:
    sentinel = xxhash64(text).cast("string")
    return concat(lit("["), text, lit("," + prefix), sentinel, lit(suffix + "]"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def is_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""

    def check_object(pair: Column) -> Column:
        return (
            get(pair, 1)["_seal"].eqNullSafe(xxhash64(text)) & get(pair, 0).isNotNull()
        )

    return evaluate_once(
        decode(
            _wrap_with_sentinel(text, '{"_seal":', "}"), f"array<{_SENTINEL_SCHEMA}>"
        ),
        check_object,
    )


def is_record_array(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON array of zero or more objects. Never returns null."""

    def check_records(pair: Column) -> Column:
        has_sentinel = get(get(pair, 1), 0)["_seal"].eqNullSafe(xxhash64(text))
        records = get(pair, 0)
        return (
            has_sentinel
            & records.isNotNull()
            & forall(records, lambda x: x.isNotNull())
        )

    return evaluate_once(
        decode(
            _wrap_with_sentinel(text, '[{"_seal":', "}]"),
            f"array<array<{_SENTINEL_SCHEMA}>>",
        ),
        check_records,
    )


def is_valid_json(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON value of any type. Never returns null."""
    sentinel = get(decode(_wrap_with_sentinel(text), "array<string>"), 1)
    return sentinel.eqNullSafe(xxhash64(text).cast("string"))


def is_array(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON array of any element type. Never returns null."""
    is_any_array = rlike(text, lit(r"^\s*\[")) & is_valid_json(text)
    # Check the common case, an array of objects, first because it materializes no values.
    return is_record_array(text) | is_any_array


def try_parse_value(text: Column | str) -> Column:
    """Parse the text as a variant; null if it isn't one JSON value or exceeds variant limits."""

    def unwrap(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "bigint") == xxhash64(text)
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(try_parse_json(_wrap_with_sentinel(text)), unwrap)


def parse_value(text: Column | str, label: Column | None = None) -> Column:
    """Parse the text as a variant; null unless it is exactly one complete JSON value.

    A value that exceeds the variant size or depth limit raises an error. The message includes
    `label`, which defaults to the start of the text.
    """
    label = substring(text, 1, 80) if label is None else label
    error = raise_error(concat(lit("JSON too large or too deep to decode: "), label))
    return coalesce(
        try_parse_value(text),
        when(is_valid_json(text) | _exceeds_max_depth(text), error),
    )


def _exceeds_max_depth(text: Column | str) -> Column:
    """Check whether the brackets are balanced but nested too deeply for Spark's parser."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc.depth + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(depth, acc.deepest).alias("deepest")
        )

    return aggregate(
        split(
            regexp_replace(text, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++|"(?s).*', ""), ""
        ),
        struct(lit(0).alias("depth"), lit(0).alias("deepest")),
        track_depth,
        lambda acc: (acc.depth == 0) & (acc.deepest >= _MAX_NESTING_DEPTH),
    )


def split_json_array(text: Column | str) -> Column:
    """Split a JSON array of objects into one string per record, preserving the original text."""

    def track_boundaries(acc: Column, chunk: Column) -> Column:
        depth = acc.depth + when(chunk.endswith("{"), 1).otherwise(-1)
        position = acc.seen + 1
        ends = when(depth == 0, array_append(acc.ends, position)).otherwise(acc.ends)
        return struct(depth.alias("depth"), position.alias("seen"), ends.alias("ends"))

    def assemble_records(chunks: Column) -> Column:
        def split_at_boundaries(ends: Column) -> Column:
            def extract_record(end: Column, index: Column) -> Column:
                record_chunks = F.slice(chunks, ends[index] + 1, end - ends[index])
                return ltrim(array_join(record_chunks, ""), lit("[, \t\r\n"))

            return transform(F.slice(ends, 2, size(ends)), extract_record)

        initial = expr(
            "struct(0 AS depth, 0 AS seen, CAST(array(0) AS array<int>) AS ends)"
        )
        return aggregate(
            chunks, initial, track_boundaries, lambda acc: split_at_boundaries(acc.ends)
        )

    return evaluate_once(
        regexp_extract_all(text, lit(_NEXT_BRACE_PATTERN), 0), assemble_records
    )


def to_json_array(json_strings: Column) -> Column:
    """Concatenate JSON strings into a single JSON array string."""
    return concat(lit("["), array_join(json_strings, ","), lit("]"))


def as_number(value: Column | str) -> Column:
    """Cast a numeric variant to double. Other values, including numeric strings, become null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def object_fingerprint(text: Column | str, label: Column | None = None) -> Column:
    """Return the SHA-256 digest of a canonicalized JSON object, or null for any other text.

    Key order, whitespace, escapes and number formatting don't affect the digest. Array order,
    unknown fields and null versus absent do. `label` identifies the input in `parse_value` errors.
    """

    def canonicalize(compact_json: Column) -> Column:
        return when(compact_json.startswith("{"), _normalize_floats(compact_json))

    return unhex(
        sha2(evaluate_once(to_json(parse_value(text, label)), canonicalize), 256)
    )


def _normalize_floats(compact_json: Column) -> Column:
    """Rewrite floating-point numbers as plain decimals, so that 1e2 equals 100."""

    def normalize_token(token: Column) -> Column:
        decimal = token.try_cast("decimal(38,19)")
        is_lossless = token.rlike(_FLOAT_PATTERN) & (
            decimal.cast("double") == token.try_cast("double")
        )
        return when(is_lossless, to_json(decimal.cast("variant"))).otherwise(token)

    tokens = regexp_extract_all(compact_json, lit(_TOKEN_PATTERN), 0)
    may_have_floats = compact_json.contains("E") | (
        compact_json.contains(".0") & compact_json.rlike(r"\.0[,\]}]")
    )
    return when(
        may_have_floats, array_join(transform(tokens, normalize_token), "")
    ).otherwise(compact_json)
