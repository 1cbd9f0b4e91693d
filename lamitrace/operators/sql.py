"""SQL access to the cleaned movements.

The cleaned movements are registered as a temporary view so analysts can query
them with Spark SQL; the plan is the same Catalyst plan the DataFrame API gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVEMENTS_VIEW = "movimientos_limpios"

# Amount per material and month over every movement, largest first. Null
# materials and months form their own groups; an all-null sum stays null.
MATERIAL_MONTHLY_AMOUNT = """
SELECT MATERIAL, MES AS mes, SUM(ABS(IMPORTE_N)) AS importe
FROM {view}
GROUP BY MATERIAL, MES
ORDER BY importe DESC NULLS LAST, MATERIAL, mes
"""

# Default ad-hoc question: movements, gross quantity and amount per year and class.
YEARLY_CLASS_TOTALS = """
SELECT ANIO, CLASE_MOV, COUNT(*) AS movimientos,
       SUM(ABS(CANTIDAD_N)) AS cantidad, SUM(ABS(IMPORTE_N)) AS importe
FROM {view}
GROUP BY ANIO, CLASE_MOV
ORDER BY ANIO NULLS LAST, CLASE_MOV NULLS LAST
"""


def register_movements_view(mov: DataFrame, name: str = MOVEMENTS_VIEW) -> str:
    """Expose cleaned movements as a temporary view; returns its name."""
    mov.createOrReplaceTempView(name)
    return name


def run_sql(spark: SparkSession, mov: DataFrame, query: str, name: str = MOVEMENTS_VIEW) -> DataFrame:
    """Run ``query`` with ``{view}`` standing for the cleaned movements view."""
    view = register_movements_view(mov, name)
    return spark.sql(query.replace("{view}", view))


def material_monthly_amount(spark: SparkSession, mov: DataFrame) -> DataFrame:
    return run_sql(spark, mov, MATERIAL_MONTHLY_AMOUNT)


def adhoc_sql(spark: SparkSession, mov: DataFrame, query: str = YEARLY_CLASS_TOTALS) -> DataFrame:
    return run_sql(spark, mov, query)
