"""Remove lines that recur across documents, even when their variable fields differ. Runs entirely in the JVM.

Lines are parsed like log messages, using a fixed-depth parse tree: the token count selects the first branch and
each leading token the next, down to a leaf. Within a leaf, a field shared by many lines is constant and any other
is variable. A line's template consists of its leaf and its constant fields. Templates are derived from aggregate
counts instead of a sequential scan, so the result doesn't depend on row order and a large leaf doesn't have to be
processed by a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.evaluation import with_pushdown_barrier, let
from quayside.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    shuffle_join,
    join_document_findings,
    working_steps,
)
from quayside.llm.text import has_words, split_into_lines, split_into_words
from quayside.workspace import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for detecting recurring templates."""

    #: Lines share a leaf if they have the same token count and this many leading tokens match.
    leading_tokens: int = 2
    #: A field is normally one token. A line with more tokens than this is split evenly into this many fields.
    max_fields: int = 16
    #: Minimum percentage of a line's fields that must be constant.
    constant_percent: int = 70
    #: Minimum number of documents a template must appear in to count as recurring.
    min_documents: int = 5
    #: Tokens containing any of these characters are masked up front: numbers, dates, ids, email addresses and URLs.
    variable_characters: str = "0123456789@/"


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    With ``keep_first``, each template's lines are retained in the document with the smallest id, so heavily
    duplicated text isn't lost entirely. The remaining lines keep their content and order. Blank lines are
    preserved, and a line containing only variable tokens, such as a row of numbers, must match exactly.

    A null text stays null and has zero lines. Duplicate rows count as one document; rows with the same id
    but different texts count separately. Null ids sort last, and the text hash breaks ties.
    """

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "text": _remove_flagged_lines(finding),
            "n_lines": when(col("text") != "", size(split_into_lines("text")))
            .otherwise(0)
            .cast("bigint"),
            "n_dropped_lines": coalesce(array_size(finding["line_nos"]), lit(0)).cast(
                "bigint"
            ),
        }

    return join_document_findings(
        docs, _find_lines_to_drop(docs, tree, keep_first), build_output_columns
    )


def strip_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Like :func:`drop_template_lines`, but add no columns and drop documents that lose all their words."""
    return join_document_findings(
        docs,
        _find_lines_to_drop(docs, tree, keep_first),
        lambda finding: {"text": _remove_flagged_lines(finding)},
        where=lambda finding: finding.isNull()
        | has_words(_remove_flagged_lines(finding)),
    )


def _find_lines_to_drop(
    docs: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return the ``line_nos`` to drop for each affected document. Only line hashes are shuffled, not the text."""
    with working_steps(docs.sparkSession) as persist_result:
        lines = _prune_small_leaves(materialize(_parse_lines(docs, tree)), tree)
        line_templates = materialize(_extract_templates(lines, tree))
        lines_to_drop = shuffle_join(
            line_templates, _find_recurring_templates(line_templates, tree), "template"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.where(
                _document_sort_key() != col("first_document")
            )
        return persist_result(
            lines_to_drop.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_set("line_no").alias("line_nos")
            )
        )


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the zero-based ``line_no``, ``leaf`` and hashed ``fields`` of each non-blank line."""
    keyed_docs = docs.select(*document_key(), "text").withColumn(
        "text_hash", with_pushdown_barrier("text_hash")
    )
    lines = keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        posexplode(split_into_lines("text")).alias("line_no", "line"),
    )
    tokenized = lines.where(has_words(col("line"))).withColumn(
        "tokens", split_into_words(_mask_variable_tokens(col("line"), tree))
    )

    n_tokens = "bigint(size(tokens))"
    n_fields = f"least(size(tokens), {tree.max_fields})"
    field_bounds = [
        f"int({index} * {n_tokens} div {n_fields})"
        for index in range(tree.max_fields + 1)
    ]
    field_hashes = ", ".join(
        f"hash(slice(tokens, {start} + 1, {end} - {start}))"
        for start, end in pairwise(field_bounds)
    )
    leaf_expr = f"xxhash64({n_tokens}, slice(tokens, 1, {tree.leading_tokens})) AS leaf"
    return tokenized.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        leaf_expr,
        f"slice(array({field_hashes}), 1, {n_fields}) AS fields",
    )


def _mask_variable_tokens(line: Column, tree: TemplateTreeConfig) -> Column:
    """Replace each variable token with a wildcard, unless every token in the line is variable."""
    variable_chars = re.escape(tree.variable_characters)
    has_mixed_tokens = line.rlike(f"[{variable_chars}]") & line.rlike(
        rf"(?<!\S)[^\s{variable_chars}]++(?!\S)"
    )
    masked_line = regexp_replace(
        line, rf"(?<!\S)[^\s{variable_chars}]*+[{variable_chars}]\S*", WILDCARD
    )
    return (
        when(has_mixed_tokens, masked_line).otherwise(line) if variable_chars else line
    )


def _prune_small_leaves(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Filter out lines whose leaf is too small to contain a recurring template. This excludes most prose."""
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .where(col("count") >= tree.min_documents)
        .select("leaf")
    )
    return materialize(shuffle_join(lines, frequent_leaves, "leaf", "left_semi"))


def _extract_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` of each line that has enough constant fields.

    A field's support is the number of lines in the leaf that have it at the same position. A line's reference
    support is its Nth highest, where N is the required number of constant fields. A field is variable if its
    support is below half the reference, so a frequent variable value doesn't split a template.
    """
    fields = lines.select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        "leaf",
        size("fields").alias("n_fields"),
        posexplode("fields"),
    )
    fields = fields.select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        "n_fields",
        xxhash64("leaf", "pos", "col").alias("field"),
    )
    support_counts = fields.groupBy("field").agg(count("*").alias("support"))
    frequent_fields = shuffle_join(
        fields,
        materialize(support_counts.where(col("support") >= tree.min_documents)),
        "field",
    )

    by_line = frequent_fields.groupBy(*DOCUMENT_KEY_COLUMNS, "line_no", "n_fields")
    ranked = by_line.agg(
        sort_array(collect_set(struct("support", "field")), asc=False).alias("shared")
    )
    min_constant_fields = ceil(col("n_fields") * tree.constant_percent / 100).cast(
        "int"
    )
    reference_support = get("shared", min_constant_fields - 1)["support"]
    constant_fields = F.filter(
        "shared", lambda field: 2 * field["support"] >= reference_support
    )["field"]
    eligible_lines = ranked.where(size("shared") >= min_constant_fields)
    return eligible_lines.select(
        *DOCUMENT_KEY_COLUMNS, "line_no", xxhash64(constant_fields).alias("template")
    )


def _find_recurring_templates(
    line_templates: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return each recurring ``template`` and its ``first_document``."""
    by_template = (
        line_templates.select("template", *DOCUMENT_KEY_COLUMNS)
        .distinct()
        .groupBy("template")
    )
    template_counts = by_template.agg(
        count("*").alias("n_documents"),
        F.min(_document_sort_key()).alias("first_document"),
    )
    return template_counts.where(col("n_documents") >= tree.min_documents).drop(
        "n_documents"
    )


def _document_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)


def _remove_flagged_lines(finding: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), size(lines) - 1), finding["line_nos"])
        return array_join(
            transform(line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    return when(finding.isNull(), col("text")).otherwise(
        let(split_into_lines("text"), join_remaining_lines)
    )
