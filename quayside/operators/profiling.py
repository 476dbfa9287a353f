"""Data profiling for tables and JSON documents, used to write validation rules and detect drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from quayside.functions.documents import to_json_text, json_type
from quayside.functions.evaluation import let
from quayside.functions.json_escapes import unescaped_members
from quayside.functions.sketches import distinct_estimate, distinct_sketch
from quayside.functions.text import named


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan, returning one row per column.

    Reports row, null, empty and space-padded counts, maximum length and approximate distinct count.
    """

    def profile_column(name: str, data_type: str) -> Column:
        value = named(name)
        empty_count = padded_count = max_length = lit(None)
        if data_type == "string":
            empty_count = count_if(value == "")
            padded_count = count_if(value.startswith(" ") | value.endswith(" "))
            max_length = F.max(length(value))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            empty_count.cast("bigint").alias("empty_count"),
            padded_count.cast("bigint").alias("padded_count"),
            max_length.cast("int").alias("max_length"),
            distinct_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    profiles_df = df.agg(
        array(*[profile_column(*column) for column in df.dtypes]).alias("profiles")
    )
    return profiles_df.select(lit(table_name).alias("table_name"), inline("profiles"))


def profile_json_paths(
    df: DataFrame, document_col: str, timestamp_col: str
) -> DataFrame:
    """Return occurrence counts and first- and last-seen times for each JSON path and type.

    Each document is traversed breadth-first in a single expression, so one pass handles any nesting depth,
    and only each task's distinct paths are shuffled.
    """

    def flag_duplicates(sorted_values: Column) -> Column:
        return transform(
            sorted_values,
            lambda value, i: value.withField(
                "is_repeat", value == get(sorted_values, i - 1)
            ),
        )

    occurrences_df = df.select(
        timestamp_col,
        inline(
            let(
                sort_array(_extract_paths_and_types(col(document_col))), flag_duplicates
            )
        ),
    )
    return occurrences_df.groupBy("json_path", "json_type").agg(
        count("*").alias("occurrences"),
        (count("*") - count_if("is_repeat")).alias("records"),
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    )


def _extract_paths_and_types(document: Column) -> Column:
    """Return the ``json_path`` and ``json_type`` of every value in a document."""

    def visit_level(state: Column, _: Column) -> Column:
        def build_next_state(expanded_nodes: Column) -> Column:
            visited = concat(state["visited"], expanded_nodes["described"])
            return struct(
                visited.alias("visited"),
                flatten(expanded_nodes["children"]).alias("waiting"),
            )

        frontier = state["waiting"]
        return when(size(frontier) == 0, state).otherwise(
            let(transform(frontier, _expand_node), build_next_state)
        )

    empty_paths = array().cast("array<struct<json_path: string, json_type: string>>")
    initial_state = struct(
        empty_paths.alias("visited"),
        array(_make_node(lit("$"), document)).alias("waiting"),
    )
    depth_bound = regexp_count(to_json(document), lit(r"[\[{]"))
    return aggregate(sequence(lit(0), depth_bound), initial_state, visit_level)[
        "visited"
    ]


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _expand_node(node: Column) -> Column:
    """Return a struct of the node's path and type (``described``) and its child nodes (``children``)."""
    path, value = node["path"], node["value"]

    def make_expanded_node(node_type: Column, children: Column) -> Column:
        path_and_type = struct(path.alias("json_path"), node_type.alias("json_type"))
        return struct(path_and_type.alias("described"), children.alias("children"))

    def expand_by_type(contents: Column) -> Column:
        members = contents["members"]
        elements = contents["elements"]
        object_children = transform(
            unescaped_members(members),
            lambda member: _make_node(
                concat_ws(".", path, member["key"]), member["value"]
            ),
        )
        array_children = transform(
            elements, lambda element: _make_node(concat(path, lit("[]")), element)
        )
        return (
            when(
                members.isNotNull(), make_expanded_node(lit("OBJECT"), object_children)
            )
            .when(
                elements.isNotNull(), make_expanded_node(lit("ARRAY"), array_children)
            )
            .otherwise(make_expanded_node(json_type(to_json_text(value)), array()))
        )

    members = value.try_cast("map<string, variant>")
    elements = value.try_cast("array<variant>")
    return let(
        struct(members.alias("members"), elements.alias("elements")), expand_by_type
    )
