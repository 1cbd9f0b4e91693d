"""Cleaning of raw movements (one narrow projection, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.functions import is_blank, pad_order, parse_entry_date, parse_erp_number
from lamitrace.schemas import MOVEMENTS_SCHEMA, NORMALIZED_COLUMNS
from lamitrace.sources.tables import check_schema


def normalize_movements(raw: DataFrame) -> DataFrame:
    """Raw movements plus readable values; one output row per input row.

    ORDEN is replaced by its padded key (null counts as blank). CANTIDAD_N and
    IMPORTE_N are the signed numbers read from CANTIDAD and IMPORTE, FECHA the
    entry date read from REGISTRADO_EL, ANIO its year and MES its month (first
    day). Unreadable text gives null; every other raw column passes unchanged.
    Repeated rows are kept.
    """
    raw = check_schema(raw, MOVEMENTS_SCHEMA, "movements")
    fecha = parse_entry_date("REGISTRADO_EL")
    out = raw.withColumns({
        "ORDEN": pad_order("ORDEN"),
        "CANTIDAD_N": parse_erp_number("CANTIDAD"),
        "IMPORTE_N": parse_erp_number("IMPORTE"),
        "FECHA": fecha,
    }).withColumns({
        "ANIO": F.year("FECHA"),
        "MES": F.trunc("FECHA", "month"),
    })
    return out.select(*NORMALIZED_COLUMNS)


def parse_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose quantity, amount or entry date text is present but unreadable.

    A field that is null or blank counts as missing, not bad. Returns ID, the
    three raw texts and one flag per field; only rows with a true flag.
    """
    raw = check_schema(raw, MOVEMENTS_SCHEMA, "movements")
    flagged = raw.select(
        "ID", "CANTIDAD", "IMPORTE", "REGISTRADO_EL",
        (~is_blank("CANTIDAD") & parse_erp_number("CANTIDAD").isNull()).alias("bad_cantidad"),
        (~is_blank("IMPORTE") & parse_erp_number("IMPORTE").isNull()).alias("bad_importe"),
        (~is_blank("REGISTRADO_EL") & parse_entry_date("REGISTRADO_EL").isNull()).alias("bad_fecha"),
    )
    return flagged.where(F.col("bad_cantidad") | F.col("bad_importe") | F.col("bad_fecha"))
