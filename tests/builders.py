"""Small hand-built extracts for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from lamitrace.schemas import BOM_SCHEMA, MOVEMENTS_SCHEMA, PREPACK_SCHEMA, PRODUCT_HEADER_SCHEMA

# (ID, ORDEN, MATERIAL, TEXTO_MATE, ALMACEN, LOTE, CLASE_MOV, CANTIDAD, IMPORTE, REGISTRADO_EL)
GOLDEN_MOVEMENTS = [
    (1, "", "M1", "PU Y3", "IM02", "L1", "101", "100", "1,000.00", "20240102"),
    (2, "1", "M1", "PU Y3", "PP04", "L1", "261", "10.5-", "1,050.00-", "20240110"),
    (3, "0001", "M3", "VIDRIO", "PP04", "L9", "261", "4-", "400-", "20240109"),
    (4, "2", "M2", "MODMED", "IM01", "L1", "261", "2-", "200-", "20240215"),
    (5, "3", "M4", "PVB", "PP04", "L1", "261", "3-", "300-", "20240301"),
    (6, "4", "M5", "pu y3 b", "PP04", "L2", "261", "5-", "500-", "20240305"),
    (7, "5", "M2", "MODMED", "PP04", "L2", "261", "1-", "100-", "20240306"),
    (8, "1", "M1", "PU Y3", "PP04", "L1", "262", "1", "100", "20240111"),
    (9, "", "M1", "PU Y3", "IM01", "L1", "201", "7-", "700-", "20240120"),
    (10, "2", "M3", "VIDRIO", "PT01", "L9", "261", "abc", "50-", "00000000"),
    (11, "6", "M1", "PU Y3", "PT01", "L3", "311", "9", "900", "20240401"),
    (12, "4", "M3", "VIDRIO", "PP04", "L9", "261", "6-", "600-", "20240305"),
    (13, "7", "M2", "MODMED", "PP04", "L2", "261", "1.5-", "150-", "20240307"),
]


def movements(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw movements from (ID, ORDEN, MATERIAL, TEXTO_MATE, ALMACEN, LOTE, CLASE_MOV,
    CANTIDAD, IMPORTE, REGISTRADO_EL) tuples; other columns get plain values."""
    full = []
    for rid, orden, material, texto, almacen, lote, clase, cantidad, importe, fecha in rows:
        full.append((rid, "300", f"49{rid:08d}", "0001", fecha, "080000", fecha, "MB1A", material, texto,
                     almacen, lote, orden, clase, "USER1", cantidad, "M2", importe, "COP", "P100",
                     datetime.datetime(2024, 6, 1, 8, 0, 0)))
    return spark.createDataFrame(full, MOVEMENTS_SCHEMA)


def golden_movements(spark: SparkSession) -> DataFrame:
    return movements(spark, GOLDEN_MOVEMENTS)


def prepack(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Notifications from (ORDEN, ZFER, DATE_NOTIF, ANULADO[, CLV_MODEL]) tuples."""
    full = []
    for r in rows:
        orden, zfer, when, anulado = r[:4]
        model = r[4] if len(r) > 4 else "PREEMPQ"
        full.append((orden, model, f"PRODUCTO {zfer}", when, anulado, zfer))
    return spark.createDataFrame(full, PREPACK_SCHEMA)


def golden_prepack(spark: SparkSession) -> DataFrame:
    d = datetime.datetime
    return prepack(spark, [
        ("1", "701", d(2024, 1, 15), ""),
        ("1", "700", d(2024, 2, 1), ""),
        ("2", "702", d(2024, 3, 1), "X"),
        ("4", "", d(2024, 3, 10), ""),
    ])


def headers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_HEADER_SCHEMA)


def golden_headers(spark: SparkSession) -> DataFrame:
    return headers(spark, [
        ("700", "F1", "LAMINADO 700"),
        ("0702", "F2", "LAMINADO 702"),
        ("702", "F3", "LAMINADO 702"),
        ("702", "F3", "LAMINADO 702"),
    ])


def stack(product: str, layers: str) -> list[tuple]:
    """BOM rows at positions 10, 20, ... from 'SL PU:Z_Y3_A PC'; a bare type has a null class."""
    thickness = {"SL": 10.0, "PC": 3.0, "PU": 0.38}
    rows = []
    for i, token in enumerate(layers.split(), start=1):
        tipo, _, clase = token.partition(":")
        rows.append((product, i * 10, tipo, thickness.get(tipo, 1.0), "F1", 1.0, clase or None, "K"))
    return rows


def bom(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BOM_SCHEMA)


GOLDEN_STACKS = {
    "700": "SL PU:Z_PVB_A SL PU:Z_Y3_A PU:Z_Y3_A PU:Z_PUMED_A PC SL",
    "702": "SL PU PC PU:Z_Y3_A PC",
    "703": "SL PU:ZAY3BC PU:Z_PUMED_A PU:Z_Y3_A PC",
    "704": "SL PC",
    "705": "PC PU:Z_Y3_A SL",
    "706": "SL PU:Z_Y3_A",
}


def golden_bom(spark: SparkSession) -> DataFrame:
    rows = [r for product, layers in GOLDEN_STACKS.items() for r in stack(product, layers)]
    return bom(spark, rows)
