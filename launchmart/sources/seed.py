"""The vehicle-classification seed and the review worksheet as headed CSV.

Names and notes contain commas, quotes and apostrophes, so both directions
set ``quote`` and ``escape`` to the double quote (a quote inside a field is
doubled). Empty strings are written quoted (``""``) and read back as empty strings;
nulls are written as empty unquoted fields and read back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEED_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.StringType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("launch_count", T.IntegerType()),
        T.StructField("leo_capacity", T.DoubleType()),
        T.StructField("apogee", T.DoubleType()),
        T.StructField("is_placeholder", T.BooleanType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

# White space around names is part of them, so neither reading nor writing trims it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field is replaced by the parser's null marker and
# a quoted empty field by the empty string. Spark nulls only values equal to
# ``nullValue``; setting it to a control character that never occurs in the
# data keeps quoted empty strings as "" while unquoted empty fields stay null.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


def load_seed(spark: SparkSession, path: str, schema: T.StructType = SEED_SCHEMA) -> DataFrame:
    """Read a headed seed CSV with declared types (``config_id`` stays text)."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def export_worksheet(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files at ``path`` for human review.

    A sorted ``df`` is range-partitioned, so the part files follow its order.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_worksheet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a worksheet back: empty strings stay empty, empty unquoted fields are null."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
