"""DataFrames built from in-memory values. They are evaluated in the JVM without starting a Python worker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from row dictionaries and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).where("false").select(*columns)
