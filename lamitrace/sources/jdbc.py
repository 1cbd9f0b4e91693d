"""Reading the ERP tables from a relational source over JDBC.

Tables are read as parallel ranges of their key, each one query. The ranges are measured in
rows, not in key values, so gaps in the keys leave none empty. Constant filters run inside
the source. Master data is snapshotted whole and then restricted with a semi-join on the
canonical product key, because join keys are never pushed into a JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamitrace.schemas import BOM_SCHEMA, MOVEMENTS_SCHEMA, PREPACK_SCHEMA, PRODUCT_HEADER_SCHEMA, TABLE_SCHEMAS
from lamitrace.sources.tables import SchemaMismatch

# The column that splits each table into ranges.
RANGE_KEYS = {"movements": "ID", "prepack": "ORDEN", "product_header": "MATERIAL", "bom": "MATERIAL"}

# Source types whose values each declared type takes without loss. Databases name numbers differently.
WHOLE = (T.ByteType, T.ShortType, T.IntegerType)
ACCEPTED = {
    T.StringType: (T.StringType, T.CharType, T.VarcharType),
    T.LongType: (*WHOLE, T.LongType),
    T.IntegerType: WHOLE,
    T.DoubleType: (*WHOLE, T.FloatType, T.DoubleType, T.DecimalType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def _accepts(declared: T.DataType, found: T.DataType) -> bool:
    digits = {T.LongType: 18, T.IntegerType: 9}.get(type(declared), 0)
    whole_decimal = isinstance(found, T.DecimalType) and found.scale == 0 and found.precision <= digits
    return whole_decimal or isinstance(found, ACCEPTED[type(declared)])


def _select_declared(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Declared columns under declared types; source column names may differ in case."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    problems = [f"missing column {f.name}" for f in schema.fields if f.name.lower() not in by_lower]
    for f in schema.fields:
        found = by_lower.get(f.name.lower())
        if found and not _accepts(f.dataType, found.dataType):
            problems.append(f"column {f.name} is {found.dataType.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[F.col(by_lower[f.name.lower()].name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              properties: dict[str, str] | None = None, where: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetchsize: int = 100_000, predicates: list[str] | None = None) -> DataFrame:
    """Read ``table`` (or the filtered subquery) with the declared columns.

    With ``predicates``, such as those of ``key_ranges``, each is one parallel query.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range
    queries in parallel; rows outside the bounds still land in the first or last
    range, so bounds only shape the split. ``where`` is a constant filter written
    in the source's SQL and runs inside the source.
    """
    # Spark prunes and quotes the columns it needs in the queries it sends.
    source = f"(SELECT * FROM {table} WHERE {where}) src" if where else table
    options = {**(properties or {}), "fetchsize": str(fetchsize)}
    if predicates:
        return _select_declared(spark.read.jdbc(url, source, predicates=predicates, properties=options), schema, table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).options(**options)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return _select_declared(reader.load(), schema, table)


def read_movements_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """The full 21-column movements table; pass partition_column='ID' with bounds to read in parallel."""
    return read_jdbc(spark, url, table, MOVEMENTS_SCHEMA, **kwargs)


def read_prepack_jdbc(spark: SparkSession, url: str, table: str, model: str = "PREEMPQ", **kwargs) -> DataFrame:
    """Pre-packing notifications, the model filter pushed into the source."""
    return read_jdbc(spark, url, table, PREPACK_SCHEMA, where=f"CLV_MODEL = '{model}'", **kwargs)


def read_product_header_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    return read_jdbc(spark, url, table, PRODUCT_HEADER_SCHEMA, **kwargs)


def read_bom_jdbc(spark: SparkSession, url: str, table: str, category: str = "K", **kwargs) -> DataFrame:
    """BOM rows of one item category (stock items by default), the filter pushed into the source."""
    return read_jdbc(spark, url, table, BOM_SCHEMA, where=f"TIPO_POSICION = '{category}'", **kwargs)


def key_ranges(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None,
               rows_per_query: int = 5_000_000, min_queries: int = 8) -> list[str]:
    """Conditions on key that together select each row of table once, about equally many rows each.

    Each bound is asked of the source: the key so many rows behind the last bound, by
    the source's own order of texts. With an index on the key the source reads each
    entry once. Null keys belong to the first range. Rows of one key stay together, so a
    range is larger where a key has more rows than asked for. A small table gives one range.
    """
    def ask(query: str) -> list:
        return spark.read.format("jdbc").options(url=url, **(properties or {})).option("query", query).load().collect()

    step = min(rows_per_query, -(-int(ask(f"SELECT COUNT(*) AS N FROM {table}")[0][0]) // min_queries))
    bounds: list[str] = []
    while step:
        behind = f"{key} > {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
        found = ask(f"SELECT {key} AS K FROM {table} WHERE {behind} ORDER BY {key} OFFSET {step} ROWS FETCH NEXT 1 ROWS ONLY")
        if not found:
            break
        value = found[0][0]
        bounds.append("'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value))
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *between, f"{key} >= {bounds[-1]}"]


def read_source(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                rows_per_query: int = 5_000_000) -> DataFrame:
    """One of the four tables by its name, read as parallel ranges of its key."""
    ranges = key_ranges(spark, url, name, RANGE_KEYS[name], properties, rows_per_query)
    return read_jdbc(spark, url, name, TABLE_SCHEMAS[name], properties, predicates=ranges)
