"""Small DataFrames built from literals. Unlike ``createDataFrame``, these need no Python worker."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from JSON-serializable dictionaries. Missing keys become null."""
    rows_array = F.from_json(F.lit(json.dumps(rows)), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(F.inline(rows_array))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
