"""Strict JSON object parsing that distinguishes strings from other value types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from scoreloom.schema import to_ddl

_SENTINEL_KEY = "_seal"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches Spark's string representation of a member that is neither a string nor an integer.
_OTHER_JSON_TYPE_PATTERN = r'\A(?:true\z|false\z|[\[{"]|-?[0-9]++[.eE])'


def parse_object(body: Column, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys of a JSON body, for use with the other functions in this module.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array and followed by a
    sentinel holding its hash. The sentinel is the second element only if the body is exactly one JSON value.
    """
    wrapped_json = concat(
        lit("["), body, lit(f',{{"{_SENTINEL_KEY}":'), _hash(body), lit("}]")
    )
    return from_json(
        wrapped_json,
        f"array<struct<{to_ddl(dict.fromkeys([*keys, _SENTINEL_KEY], 'string'))}>>",
        _STRICT_JSON,
    )


def is_single_json_object(body: Column, parsed: Column) -> Column:
    """Check whether the body is exactly one well-formed JSON object. Never returns null."""
    return (
        get(parsed, 1)[_SENTINEL_KEY].eqNullSafe(_hash(body))
        & get(parsed, 0).isNotNull()
    )


def get_member(parsed: Column, key: str) -> Column:
    """Return a string member's value or any other member's JSON text; null if the member is missing or null."""
    return get(parsed, 0)[key]


def get_member_text(body: Column, parsed: Column, key: str) -> Column:
    """Return a string or integer member as a string, or null for any other type.

    Type inference is slow, so it runs only on the rare values that could represent another JSON type.
    """
    text = get_member(parsed, key)
    is_string = (
        schema_of_variant(from_json(body, to_ddl({key: "variant"}))[key]) == "STRING"
    )
    return when(text.rlike(_OTHER_JSON_TYPE_PATTERN), when(is_string, text)).otherwise(
        text
    )


def _hash(body: Column) -> Column:
    return xxhash64(body).cast("string")
