"""String helpers for names, emails and strict type parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, trim, when

# Accepted formats for each type. Spark's built-in casts would also accept ' 7', '1e3' or '2024-1'.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to handle dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def try_parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0])
    return when(is_full_match(text, pattern), value) if pattern else value


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def lacks_at_sign(value: Column) -> Column:
    """Check whether the value, cast to a string, contains no ``@``. Returns null for null input."""
    return ~value.cast("string").contains("@")


def is_invalid_email(email: Column) -> Column:
    """Check whether an email is null or contains no ``@``. Never returns null."""
    return email.isNull() | lacks_at_sign(email)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))


def email_key(email: Column) -> Column:
    """Return the normalized email for use as a match key, or null if it contains no ``@``."""
    return when(email.contains("@"), normalize_email(email))
