"""Declared schemas of the four ERP extracts and of the cleaned movements."""

from __future__ import annotations

from pyspark.sql import types as T

MOVEMENT_COLUMNS = [
    "ID", "MANDT", "DOC_MATERIAL", "POSICION", "REGISTRADO_EL", "HORA", "FECHA_CONTA",
    "OPERACION", "MATERIAL", "TEXTO_MATE", "ALMACEN", "LOTE", "ORDEN", "CLASE_MOV",
    "USUARIO", "CANTIDAD", "UNIDAD", "IMPORTE", "MONEDA", "CENTRO", "ProcessDate",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVEMENTS_SCHEMA = _struct(
    [("ID", T.LongType())]
    + [(c, T.StringType()) for c in MOVEMENT_COLUMNS[1:-1]]
    + [("ProcessDate", T.TimestampType())]
)

PREPACK_SCHEMA = _struct([
    ("ORDEN", T.StringType()),
    ("CLV_MODEL", T.StringType()),
    ("TXT_MATERIAL", T.StringType()),
    ("DATE_NOTIF", T.TimestampType()),
    ("ANULADO", T.StringType()),
    ("ZFER", T.StringType()),
])

PRODUCT_HEADER_SCHEMA = _struct([
    ("MATERIAL", T.StringType()),
    ("ZFOR", T.StringType()),
    ("TEXTO_BREVE_MATERIAL", T.StringType()),
])

BOM_SCHEMA = _struct([
    ("MATERIAL", T.StringType()),
    ("POSICION", T.IntegerType()),
    ("TIPO", T.StringType()),
    ("ESPESOR", T.DoubleType()),
    ("CLAVE_FORMULA", T.StringType()),
    ("CANTIDAD", T.DoubleType()),
    ("CLASE", T.StringType()),
    ("TIPO_POSICION", T.StringType()),
])

# Columns the cleaning step adds to the raw movement columns.
NORMALIZED_EXTRA = _struct([
    ("CANTIDAD_N", T.DoubleType()),
    ("IMPORTE_N", T.DoubleType()),
    ("FECHA", T.DateType()),
    ("ANIO", T.IntegerType()),
    ("MES", T.DateType()),
])

NORMALIZED_SCHEMA = T.StructType(MOVEMENTS_SCHEMA.fields + NORMALIZED_EXTRA.fields)
NORMALIZED_COLUMNS = [f.name for f in NORMALIZED_SCHEMA.fields]

TABLE_SCHEMAS = {
    "movements": MOVEMENTS_SCHEMA,
    "prepack": PREPACK_SCHEMA,
    "product_header": PRODUCT_HEADER_SCHEMA,
    "bom": BOM_SCHEMA,
}
