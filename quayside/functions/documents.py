"""Functions for extracting values from JSON documents in variant columns. Keys are case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from quayside.functions.json_escapes import (
    stands_for_number,
    unescaped,
    unescaped_string,
)

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "OBJECT",
    "[": "ARRAY",
    '"': "STRING",
    "t": "BOOLEAN",
    "f": "BOOLEAN",
    "n": "NULL",
}


def to_json_text(document: Column) -> Column:
    """Serialize the document as compact JSON."""
    return unescaped(to_json(document))


def json_type(json_text: Column) -> Column:
    """Return the type of a compact JSON value: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL."""
    type_map = create_map(
        *[lit(part) for pair in _TYPE_BY_FIRST_CHARACTER.items() for part in pair]
    )
    return coalesce(try_element_at(type_map, substring(json_text, 1, 1)), lit("NUMBER"))


def is_object(document: Column) -> Column:
    """Check whether the document is a JSON object. Only objects can be cast to a struct."""
    return try_variant_get(document, "$", "struct<any_key: variant>").isNotNull()


def extract_text(document: Column, path: str) -> Column:
    """Extract the value at a dotted path as text: strings as is, other types as compact JSON.

    Returns null if the path is missing, traverses a non-object or points to a JSON null.
    """
    text = try_variant_get(document, f"$.{path}", "string")
    return when(
        _extract_json_text(document, path).startswith('"'), unescaped_string(text)
    ).otherwise(unescaped(text))


def extract_string(document: Column, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON string, otherwise null."""
    text = try_variant_get(document, f"$.{path}", "string")
    return when(
        _extract_json_text(document, path).startswith('"') & ~stands_for_number(text),
        unescaped_string(text),
    )


def extract_integer(document: Column, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON integer that fits in a ``bigint``, otherwise null."""
    number = try_variant_get(document, f"$.{path}", "bigint")
    is_integer = (
        schema_of_variant(try_variant_get(document, f"$.{path}", "variant")) == "BIGINT"
    )
    return when(number.isNotNull() & is_integer, number)


def extract_array(document: Column, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON array, otherwise null."""
    return try_variant_get(document, f"$.{path}", "array<variant>")


def _extract_json_text(document: Column, path: str) -> Column:
    return to_json(try_variant_get(document, f"$.{path}", "variant"))
