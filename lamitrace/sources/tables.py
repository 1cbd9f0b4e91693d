"""Reading the four ERP extracts from Parquet.

Each reader checks the declared columns and types against the file footer (no
row is read for that) and selects the declared columns in declared order, so
later column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lamitrace.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it under another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType and not _compatible(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    # Timestamps written without a time zone carry the same instants for our use.
    return isinstance(expected, T.TimestampType) and isinstance(actual, T.TimestampNTZType)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract and validate it against its declared schema.

    The footer is checked on every read, since a path may hold another file by then.
    """
    df = check_schema(spark.read.parquet(path), TABLE_SCHEMAS[name], f"{name} at {path}")
    expected = TABLE_SCHEMAS[name]
    casts = [
        df[f.name].cast(f.dataType).alias(f.name) if df.schema[f.name].dataType != f.dataType else df[f.name]
        for f in expected.fields
    ]
    return df.select(*casts)


def read_optional_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like read_table, but a missing path gives an empty table of the declared schema."""
    try:
        return read_table(spark, path, name)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], TABLE_SCHEMAS[name])
        raise


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "movements"), "movements")


def load_prepack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-packing notifications; a missing file acts as an empty table."""
    return read_optional_table(spark, table_path(data_dir, "prepack"), "prepack")


def load_product_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "product_header"), "product_header")


def load_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "bom"), "bom")
