"""Regex-based normalization and parsing of logged SQL statements."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Possessive quantifiers prevent stack overflows in the JVM regex engine, regardless of statement length.
_STRING_LITERAL = r"'[^']*+'(?:'[^']*+')*+"
_IRREGULAR_WHITESPACE = r"[ \t\r\n]{2,}+|[\t\r\n]"
_NUMBER = r"(?<![a-z0-9_])[0-9]++(?![a-z0-9_])"
_PLACEHOLDER_CHAIN = r"\?(?:(?:\.|, ?+)\?)++"

_TARGET_TABLE_PATTERN = (
    r"\A(?:insert into|create table|create or replace table) ([^ ]++)"
)
_SOURCE_TABLE_PATTERN = r"(?<= )(?:from|join|clone)(?= ([^ ]++))"

_LITERAL_OR_COMMENT = rf"(?s)(?=('?))(?:{_STRING_LITERAL}|--[^\n]*+|/\*.*?\*/)"
_FROM_WITHOUT_TABLE = r"\b(?:extract|substring|trim|overlay) ?\([^()]*?\bfrom\b|\bis (?:not )?distinct from\b"
_NO_KEYWORD = r"(?!(?:from|into|join|lateral|select|values)\b)"
_TABLE_NAME_PATTERN = (
    _NO_KEYWORD
    + r'((?:[\p{L}_][\p{L}0-9_$]*+|"[^"]++")(?:\.++(?:[\p{L}0-9_$]++|"[^"]++"))*+)'
)
_MODIFIED_TABLE_PATTERN = (
    r"\A(?:insert (?:overwrite )?(?:into )?(?:table )?|(?:copy|merge) into |update |delete from |truncate (?:table )?"
    rf"|create (?:or replace )?(?:temp |temporary |transient )?table )(?:if (?:not )?exists )?+{_TABLE_NAME_PATTERN}"
)
_INPUT_TABLE_PATTERN = rf"\b(?:from|join|clone|using) {_TABLE_NAME_PATTERN}(?! ?\()"


def normalize_statement(statement: Column) -> Column:
    """Lowercase the statement's ASCII letters, and collapse and trim its whitespace."""
    is_ascii = length(statement) == octet_length(statement)
    ascii_lowercased = translate(statement, ascii_uppercase, ascii_lowercase)
    lowercased = when(is_ascii, lower(statement)).otherwise(ascii_lowercased)
    return trim(regexp_replace(lowercased, _IRREGULAR_WHITESPACE, " "))


def fingerprint_statement(statement: Column) -> Column:
    """Normalize the statement and replace each literal or list of literals with a single ``?``."""
    normalized_sql = normalize_statement(
        regexp_replace(statement, _STRING_LITERAL, "?")
    )
    return regexp_replace(
        regexp_replace(normalized_sql, _NUMBER, "?"), _PLACEHOLDER_CHAIN, "?"
    )


def may_write_table(statement: Column) -> Column:
    """Check for a leading INSERT or CREATE, as a cheap prefilter that avoids parsing most statements."""
    return statement.rlike(r"(?i)\A[ \t\r\n]*+(?:insert|create)")


def extract_target_table(normalized_sql: Column) -> Column:
    """Extract the target table from :func:`normalize_statement` output, or return null if there is none."""
    return nullif(regexp_extract(normalized_sql, _TARGET_TABLE_PATTERN, 1), lit(""))


def extract_source_tables(normalized_sql: Column) -> Column:
    """Extract the tables in FROM, JOIN and CLONE clauses from :func:`normalize_statement` output."""
    return regexp_extract_all(normalized_sql, lit(_SOURCE_TABLE_PATTERN), 1)


def sanitize_statement(statement: Column) -> Column:
    """Apply :func:`normalize_statement`, also stripping comments and any ``from`` inside an expression.

    Each string literal is reduced to a single quote character.
    """
    normalized_sql = normalize_statement(
        regexp_replace(statement, _LITERAL_OR_COMMENT, " $1 ")
    )
    return regexp_replace(normalized_sql, _FROM_WITHOUT_TABLE, "")


def extract_modified_table(sanitized_sql: Column) -> Column:
    """Extract the created or modified table from :func:`sanitize_statement` output, or return null if there is none."""
    return nullif(regexp_extract(sanitized_sql, _MODIFIED_TABLE_PATTERN, 1), lit(""))


def extract_input_tables(sanitized_sql: Column) -> Column:
    """Extract the distinct input tables from :func:`sanitize_statement` output, excluding stages and functions."""
    return array_distinct(
        regexp_extract_all(
            regexp_replace(sanitized_sql, _MODIFIED_TABLE_PATTERN, ""),
            lit(_INPUT_TABLE_PATTERN),
            1,
        )
    )
