"""The queries restated in DuckDB SQL over the raw tables.

Each constant is a self-contained statement over views named ``movements``,
``prepack``, ``product_header`` and ``bom`` holding the raw extracts. They are
written from the rules the operators document, independently of the Spark
code, and the tests compare both results.
"""

from __future__ import annotations

from lamitrace.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _strip(expr: str) -> str:
    return f"trim({expr}, '{_WS}')"


def _number(expr: str) -> str:
    s = _strip(expr)
    body = f"replace(rtrim({s}, '-'), ',', '')"
    value = f"CASE WHEN regexp_full_match({body}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({body} AS DOUBLE) END"
    return f"CASE WHEN ends_with({s}, '-') THEN -({value}) ELSE {value} END"


def _order(expr: str) -> str:
    s = _strip(f"coalesce({expr}, '')")
    return f"CASE WHEN length({s}) >= 12 THEN {s} ELSE lpad({s}, 12, '0') END"


def _product_key(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN CAST(CAST({s} AS HUGEINT) AS VARCHAR) END"


_FECHA = ("CASE WHEN regexp_full_match(REGISTRADO_EL, '[0-9]{8}') "
          "THEN CAST(try_strptime(REGISTRADO_EL, '%Y%m%d') AS DATE) END")

MOV = f"""mov AS (
  SELECT ID, MANDT, DOC_MATERIAL, POSICION, REGISTRADO_EL, HORA, FECHA_CONTA, OPERACION, MATERIAL,
         TEXTO_MATE, ALMACEN, LOTE, {_order('ORDEN')} AS ORDEN, CLASE_MOV, USUARIO, CANTIDAD, UNIDAD,
         IMPORTE, MONEDA, CENTRO, ProcessDate,
         {_number('CANTIDAD')} AS CANTIDAD_N, {_number('IMPORTE')} AS IMPORTE_N,
         {_FECHA} AS FECHA,
         CAST(year({_FECHA}) AS INTEGER) AS ANIO,
         CAST(date_trunc('month', {_FECHA}) AS DATE) AS MES,
         coalesce(contains(lower(TEXTO_MATE), 'y3'), false) AS y3,
         coalesce(contains(lower(TEXTO_MATE), 'modmed'), false) AS modmed,
         coalesce(CLASE_MOV IN ('261', '201'), false) AS issue,
         coalesce(CLASE_MOV IN ('261', '201') AND ALMACEN IN ('IM01', 'PP04'), false) AS prod
  FROM movements)"""

NORMALIZED_COLUMNS = (
    "ID, MANDT, DOC_MATERIAL, POSICION, REGISTRADO_EL, HORA, FECHA_CONTA, OPERACION, MATERIAL, TEXTO_MATE, "
    "ALMACEN, LOTE, ORDEN, CLASE_MOV, USUARIO, CANTIDAD, UNIDAD, IMPORTE, MONEDA, CENTRO, ProcessDate, "
    "CANTIDAD_N, IMPORTE_N, FECHA, ANIO, MES"
)

ORIGIN = """seeds AS (SELECT DISTINCT LOTE FROM mov WHERE ALMACEN = 'IM02' AND y3),
origin AS (
  SELECT m.*, CASE WHEN m.y3 THEN 'DIRECTO' ELSE 'MODMED_LOTE_Y3' END AS tipo_y3
  FROM mov m
  WHERE m.prod AND (m.y3 OR EXISTS (SELECT 1 FROM seeds s WHERE s.LOTE IS NOT DISTINCT FROM m.LOTE)))"""

CONSUMPTION = """cseeds AS (SELECT DISTINCT LOTE FROM mov WHERE prod AND y3),
consumption AS (
  SELECT m.*, m.y3 AS es_directo,
         m.modmed AND EXISTS (SELECT 1 FROM cseeds s WHERE s.LOTE IS NOT DISTINCT FROM m.LOTE) AS es_indirecto
  FROM mov m WHERE m.prod),
cons AS (SELECT * FROM consumption WHERE es_directo OR es_indirecto)"""

STATUS = f"""pre AS (SELECT {_order('ORDEN')} AS ORDEN, ZFER, DATE_NOTIF FROM prepack WHERE CLV_MODEL = 'PREEMPQ'),
status AS (SELECT DISTINCT ORDEN FROM pre)"""

PRODUCT_MAP = f"""pmap AS (
  SELECT ORDEN, ZFER FROM (
    SELECT ORDEN, {_strip('ZFER')} AS ZFER,
           row_number() OVER (PARTITION BY ORDEN ORDER BY DATE_NOTIF DESC NULLS LAST,
                                                   {_strip('ZFER')} ASC NULLS LAST) AS rn
    FROM pre) WHERE rn = 1)"""

DETAIL = """detail AS (
  SELECT ORDEN, MATERIAL, TEXTO_MATE, UNIDAD,
         coalesce(sum(abs(CANTIDAD_N)), 0) AS m2_consumidos,
         coalesce(sum(abs(IMPORTE_N)), 0) AS importe_COP,
         count(DISTINCT LOTE) AS lotes_usados, count(*) AS movimientos,
         min(FECHA) AS primera_fecha, max(FECHA) AS ultima_fecha,
         bool_or(y3) OR MATERIAL IN (SELECT MATERIAL FROM cons WHERE es_indirecto AND MATERIAL IS NOT NULL)
           AS es_y3
  FROM mov
  WHERE issue AND ORDEN IN (SELECT ORDEN FROM cons)
    AND MATERIAL IS NOT NULL AND TEXTO_MATE IS NOT NULL AND UNIDAD IS NOT NULL
  GROUP BY ORDEN, MATERIAL, TEXTO_MATE, UNIDAD)"""

SUMMARY = """summary AS (
  SELECT d.ORDEN, min(primera_fecha) AS fecha_orden, count(*) AS n_materiales,
         coalesce(string_agg(CASE WHEN es_y3 THEN TEXTO_MATE END, ' | ' ORDER BY CASE WHEN es_y3 THEN TEXTO_MATE END), '')
           AS materiales_y3,
         coalesce(string_agg(CASE WHEN NOT es_y3 THEN TEXTO_MATE END, ' | '
                             ORDER BY CASE WHEN NOT es_y3 THEN TEXTO_MATE END), '') AS otros_materiales,
         sum(importe_COP) AS importe_total_COP,
         coalesce(sum(CASE WHEN es_y3 THEN m2_consumidos END), 0) AS m2_y3,
         sum(m2_consumidos) AS m2_total,
         CASE WHEN d.ORDEN IN (SELECT ORDEN FROM status) THEN 'PREEMPAQUE' ELSE 'PENDIENTE' END
           AS ESTADO_PREEMPAQUE
  FROM detail d GROUP BY d.ORDEN)"""

RECIPES = """recipes AS (
  SELECT ORDEN, string_agg(DISTINCT TEXTO_MATE, ' + ' ORDER BY TEXTO_MATE) AS receta
  FROM detail GROUP BY ORDEN)"""

FAMILY_PRODUCTS = f"""fam_products AS (
  SELECT {_product_key('ZFER')} AS ZFER, count(DISTINCT ORDEN) AS ordenes
  FROM pmap WHERE ORDEN IN (SELECT ORDEN FROM origin) AND {_product_key('ZFER')} IS NOT NULL
  GROUP BY 1),
fam_headers AS (
  SELECT DISTINCT {_product_key('MATERIAL')} AS MATERIAL, ZFOR, TEXTO_BREVE_MATERIAL
  FROM product_header WHERE {_product_key('MATERIAL')} IN (SELECT ZFER FROM fam_products)),
fam_bom AS (
  SELECT DISTINCT {_product_key('MATERIAL')} AS MATERIAL, POSICION, TIPO, ESPESOR, CLAVE_FORMULA, CANTIDAD, CLASE
  FROM bom WHERE TIPO_POSICION = 'K' AND {_product_key('MATERIAL')} IN (SELECT ZFER FROM fam_products))"""

ORDER_PRODUCTS = f"""ocons AS (
  SELECT ORDEN, coalesce(sum(abs(CANTIDAD_N)), 0) AS m2_y3, coalesce(sum(abs(IMPORTE_N)), 0) AS importe_COP,
         count(DISTINCT LOTE) AS N_LOTES,
         coalesce(string_agg(DISTINCT LOTE, ' | ' ORDER BY LOTE), '') AS LOTES, min(FECHA) AS fecha_orden
  FROM origin GROUP BY ORDEN),
oprod AS (
  SELECT c.ORDEN, c.LOTES, {_product_key('p.ZFER')} AS ZFER, h.TEXTO_BREVE_MATERIAL AS TEXTO_ZFER, h.ZFOR,
         CASE WHEN p.ORDEN IS NOT NULL THEN 'PREEMPAQUE' ELSE 'PENDIENTE' END AS ESTADO_PREEMPAQUE,
         c.fecha_orden, c.m2_y3, c.importe_COP, c.N_LOTES
  FROM ocons c LEFT JOIN pmap p ON p.ORDEN = c.ORDEN
  LEFT JOIN fam_headers h ON h.MATERIAL = {_product_key('p.ZFER')})"""


def _thickness(expr: str) -> str:
    return f"CAST({expr} AS VARCHAR)"


LAYERS = f"""lrows AS (
  SELECT *, min(CASE WHEN TIPO = 'PC' THEN POSICION END) OVER (PARTITION BY MATERIAL) AS PC_pos
  FROM fam_bom WHERE POSICION IS NOT NULL),
lrows2 AS (
  SELECT *, max(CASE WHEN TIPO = 'SL' AND POSICION < PC_pos THEN POSICION END)
              OVER (PARTITION BY MATERIAL) AS ultimo_SL_pos
  FROM lrows),
between_rows AS (
  SELECT *, CASE WHEN starts_with(CLASE, 'Z_Y3_') THEN 'Y3'
                 WHEN starts_with(CLASE, 'Z_PUMED_') THEN 'MODMED' ELSE 'OTRO' END AS cls
  FROM lrows2 WHERE POSICION > ultimo_SL_pos AND POSICION < PC_pos),
between_txt AS (
  SELECT *, 'P' || POSICION || ':' || coalesce(TIPO, '?') || '/' || coalesce({_thickness('ESPESOR')}, '?')
            || '(' || cls || ')' AS t
  FROM between_rows),
layers AS (
  SELECT MATERIAL AS ZFER_MATERIAL, CAST(any_value(ultimo_SL_pos) AS INTEGER) AS ultimo_SL_pos,
         CAST(any_value(PC_pos) AS INTEGER) AS PC_pos,
         string_agg(t, ' | ' ORDER BY POSICION, t) AS capas_entre,
         concat_ws('+', CASE WHEN count_if(cls = 'Y3') > 0 THEN 'Y3x' || count_if(cls = 'Y3') END,
                        CASE WHEN count_if(cls = 'MODMED') > 0 THEN 'MODMEDx' || count_if(cls = 'MODMED') END,
                        CASE WHEN count_if(cls = 'OTRO') > 0 THEN 'OTROSx' || count_if(cls = 'OTRO') END)
           AS composicion,
         count(*) AS n_capas_entre, count_if(cls = 'Y3') AS n_y3, count_if(cls = 'MODMED') AS n_modmed,
         count_if(cls = 'OTRO') AS n_otros_pvpb,
         coalesce(string_agg(DISTINCT CLASE, ' | ' ORDER BY CLASE), '') AS clases_entre
  FROM between_txt GROUP BY MATERIAL),
pcomp AS (
  SELECT l.ZFER_MATERIAL, h.TEXTO_BREVE_MATERIAL, h.ZFOR, l.ultimo_SL_pos, l.PC_pos, l.n_capas_entre, l.n_y3,
         l.n_modmed, l.n_otros_pvpb, l.composicion, l.capas_entre, l.clases_entre
  FROM layers l LEFT JOIN fam_headers h ON h.MATERIAL = l.ZFER_MATERIAL),
ocomp AS (
  SELECT o.ORDEN, o.ZFER, o.TEXTO_ZFER, p.composicion, p.n_y3, p.n_modmed, o.ESTADO_PREEMPAQUE, o.fecha_orden,
         o.m2_y3, o.importe_COP, o.LOTES, o.N_LOTES
  FROM oprod o LEFT JOIN pcomp p ON p.ZFER_MATERIAL = o.ZFER)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


NORMALIZE_MOVEMENTS = _with(MOV) + f"SELECT {NORMALIZED_COLUMNS} FROM mov"

TRACE_ORIGIN = _with(MOV, ORIGIN) + f"SELECT {NORMALIZED_COLUMNS}, tipo_y3 FROM origin"

TRACE_CONSUMPTION = _with(MOV, CONSUMPTION) + f"SELECT {NORMALIZED_COLUMNS}, es_directo, es_indirecto FROM cons"

TRACE_ANY = _with(MOV, "aseeds AS (SELECT DISTINCT LOTE FROM mov WHERE y3)") + (
    f"SELECT {NORMALIZED_COLUMNS} FROM mov m "
    "WHERE EXISTS (SELECT 1 FROM aseeds s WHERE s.LOTE IS NOT DISTINCT FROM m.LOTE)")

FAMILY_SEED_LOTS = _with(MOV) + "SELECT LOTE, count(*) AS filas_im02 FROM mov WHERE ALMACEN = 'IM02' AND y3 GROUP BY LOTE"

FAMILY_ORDERS = _with(MOV, ORIGIN) + """SELECT ORDEN, count(*) AS movimientos,
  bool_or(tipo_y3 = 'DIRECTO') AS directo, bool_or(tipo_y3 = 'MODMED_LOTE_Y3') AS indirecto
FROM origin GROUP BY ORDEN"""

LOT_SUMMARY = _with(MOV, ORIGIN) + """SELECT LOTE, MATERIAL, TEXTO_MATE, tipo_y3,
  min(FECHA) AS primera_orden, max(FECHA) AS ultima_orden, CAST(max(FECHA) - min(FECHA) AS INTEGER) AS dias_en_uso,
  count(DISTINCT ORDEN) AS ordenes, count(*) AS movimientos,
  coalesce(sum(abs(CANTIDAD_N)), 0) AS m2_consumidos, coalesce(sum(abs(IMPORTE_N)), 0) AS importe_COP
FROM origin WHERE LOTE IS NOT NULL AND MATERIAL IS NOT NULL AND TEXTO_MATE IS NOT NULL
GROUP BY LOTE, MATERIAL, TEXTO_MATE, tipo_y3
ORDER BY ordenes DESC"""

LOT_ORDERS = _with(MOV, ORIGIN, STATUS) + """SELECT LOTE, TEXTO_MATE, ORDEN, ALMACEN,
  CASE WHEN ORDEN IN (SELECT ORDEN FROM status) THEN 'PREEMPAQUE' ELSE 'PENDIENTE' END AS ESTADO_PREEMPAQUE,
  min(FECHA) AS fecha_orden, coalesce(sum(abs(CANTIDAD_N)), 0) AS m2_y3
FROM origin WHERE LOTE IS NOT NULL AND TEXTO_MATE IS NOT NULL AND ALMACEN IS NOT NULL
GROUP BY LOTE, TEXTO_MATE, ORDEN, ALMACEN
ORDER BY LOTE, ORDEN"""

_COMPANIONS = """companions AS (
  SELECT MATERIAL, TEXTO_MATE, count(DISTINCT ORDEN) AS ordenes_con_y3,
         coalesce(sum(abs(CANTIDAD_N)), 0) AS m2_total, coalesce(sum(abs(IMPORTE_N)), 0) AS importe_COP,
         count(*) AS movimientos
  FROM mov WHERE issue AND NOT y3 AND ORDEN IN (SELECT ORDEN FROM origin)
    AND MATERIAL IS NOT NULL AND TEXTO_MATE IS NOT NULL
  GROUP BY MATERIAL, TEXTO_MATE)"""

COMPANION_MATERIALS = _with(MOV, ORIGIN, _COMPANIONS) + "SELECT * FROM companions ORDER BY ordenes_con_y3 DESC"

COMPANION_TOP10 = _with(MOV, ORIGIN, _COMPANIONS) + """SELECT CAST(row_number() OVER (
    ORDER BY ordenes_con_y3 DESC, MATERIAL, TEXTO_MATE) AS INTEGER) AS rank, MATERIAL, TEXTO_MATE, ordenes_con_y3
FROM companions ORDER BY rank LIMIT 10"""

LOT_KPIS = _with(MOV, ORIGIN, """lots AS (
  SELECT LOTE, MATERIAL, TEXTO_MATE, tipo_y3, count(DISTINCT ORDEN) AS ordenes FROM origin
  WHERE LOTE IS NOT NULL AND MATERIAL IS NOT NULL AND TEXTO_MATE IS NOT NULL GROUP BY ALL)""") + """SELECT
  (SELECT count(*) FROM seeds) AS lotes_semilla,
  (SELECT count(*) FROM mov WHERE prod AND y3) AS movimientos_directos,
  (SELECT count(*) FROM mov m WHERE prod AND EXISTS (SELECT 1 FROM seeds s WHERE s.LOTE IS NOT DISTINCT FROM m.LOTE))
    AS movimientos_indirectos,
  (SELECT count(DISTINCT LOTE) FROM origin) AS lotes_distintos,
  (SELECT count(DISTINCT ORDEN) FROM origin) AS ordenes,
  (SELECT count(*) FROM origin) AS movimientos,
  (SELECT count(*) FROM lots) AS filas_lotes,
  (SELECT count(*) FROM lots WHERE ordenes = 1) AS lotes_una_orden,
  (SELECT count(*) FROM lots WHERE ordenes > 10) AS lotes_mas_10_ordenes,
  (SELECT max(ordenes) FROM lots) AS max_ordenes_lote"""

PREPACK_STATUS = _with(STATUS) + "SELECT ORDEN, 'PREEMPAQUE' AS ESTADO_PREEMPAQUE FROM status"

ORDER_PRODUCT_MAP = _with(STATUS, PRODUCT_MAP) + "SELECT ORDEN, ZFER FROM pmap"

ORDER_MATERIAL_DETAIL = _with(MOV, CONSUMPTION, DETAIL) + "SELECT * FROM detail ORDER BY ORDEN, MATERIAL"

ORDER_SUMMARY = _with(MOV, CONSUMPTION, DETAIL, STATUS, SUMMARY) + (
    "SELECT * FROM summary ORDER BY fecha_orden DESC NULLS LAST")

ORDER_RECIPES = _with(MOV, CONSUMPTION, DETAIL, RECIPES) + "SELECT * FROM recipes"

RECIPE_FREQUENCY = _with(MOV, CONSUMPTION, DETAIL, RECIPES) + (
    "SELECT receta, count(*) AS veces_usada FROM recipes GROUP BY receta ORDER BY veces_usada DESC")

RECIPE_TOP10 = _with(MOV, CONSUMPTION, DETAIL, RECIPES) + """SELECT
  CAST(row_number() OVER (ORDER BY count(*) DESC, receta) AS INTEGER) AS rank, receta, count(*) AS veces_usada
FROM recipes GROUP BY receta ORDER BY rank LIMIT 10"""

ORDER_KPIS = _with(MOV, CONSUMPTION, DETAIL) + """SELECT
  (SELECT count(DISTINCT ORDEN) FROM cons WHERE es_directo) AS ordenes_directas,
  (SELECT count(DISTINCT ORDEN) FROM cons WHERE es_indirecto) AS ordenes_indirectas,
  (SELECT count(DISTINCT ORDEN) FROM cons) AS ordenes_total,
  (SELECT count(*) FROM detail) AS filas_detalle,
  (SELECT count(DISTINCT ORDEN) FROM detail) AS filas_resumen"""

_BOM_BASE = (MOV, ORIGIN, STATUS, PRODUCT_MAP, FAMILY_PRODUCTS)

ORDER_CONSUMPTION = _with(MOV, ORIGIN, STATUS, PRODUCT_MAP, FAMILY_PRODUCTS, ORDER_PRODUCTS) + (
    "SELECT ORDEN, m2_y3, importe_COP, N_LOTES, LOTES, fecha_orden FROM ocons")

FAMILY_PRODUCTS_Q = _with(*_BOM_BASE) + "SELECT ZFER, ordenes FROM fam_products"

FAMILY_PRODUCT_HEADERS = _with(*_BOM_BASE) + "SELECT * FROM fam_headers"

FAMILY_PRODUCT_BOM = _with(*_BOM_BASE) + "SELECT * FROM fam_bom"

ORDER_PRODUCTS_Q = _with(*_BOM_BASE, ORDER_PRODUCTS) + "SELECT * FROM oprod ORDER BY ORDEN"

PRODUCT_BOM = _with(*_BOM_BASE) + """SELECT b.MATERIAL AS ZFER_MATERIAL, h.TEXTO_BREVE_MATERIAL, h.ZFOR, b.POSICION,
  b.TIPO, b.CLASE, b.ESPESOR, b.CLAVE_FORMULA, b.CANTIDAD
FROM fam_bom b LEFT JOIN fam_headers h ON h.MATERIAL = b.MATERIAL
ORDER BY ZFER_MATERIAL, POSICION NULLS LAST"""

_BOM_SUMMARY = """bsum AS (
  SELECT MATERIAL, count(POSICION) AS n_capas,
         coalesce(string_agg(DISTINCT TIPO, ' | ' ORDER BY TIPO), '') AS tipos_capa,
         coalesce(string_agg(DISTINCT CLASE, ' | ' ORDER BY CLASE), '') AS clases,
         array_to_string(list_transform(list_sort(list(DISTINCT ESPESOR) FILTER (WHERE ESPESOR IS NOT NULL)),
                                         lambda x: CAST(x AS VARCHAR)), ' | ') AS espesores,
         coalesce(string_agg(DISTINCT CLAVE_FORMULA, ' | ' ORDER BY CLAVE_FORMULA), '') AS formulas
  FROM fam_bom GROUP BY MATERIAL)"""

BOM_SUMMARY = _with(*_BOM_BASE, _BOM_SUMMARY) + "SELECT * FROM bsum"

ORDER_BOM = _with(*_BOM_BASE, ORDER_PRODUCTS, _BOM_SUMMARY) + """SELECT o.ORDEN, o.ZFER, o.ZFOR,
  o.ESTADO_PREEMPAQUE, o.fecha_orden, o.m2_y3, s.n_capas, s.tipos_capa, s.clases, s.espesores, s.formulas
FROM oprod o LEFT JOIN bsum s ON s.MATERIAL = o.ZFER ORDER BY o.ORDEN"""

LAYER_COMPOSITION = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + (
    "SELECT ZFER_MATERIAL, ultimo_SL_pos, PC_pos, capas_entre, composicion, n_capas_entre, n_y3, n_modmed, "
    "n_otros_pvpb, clases_entre FROM layers")

PRODUCT_COMPOSITION = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + "SELECT * FROM pcomp ORDER BY composicion"

ORDER_COMPOSITION = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + (
    "SELECT * FROM ocomp ORDER BY composicion NULLS LAST, ORDEN")

COMPOSITION_ROLLUP = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + """SELECT composicion,
  count(DISTINCT ZFER) AS zfer, count(DISTINCT ORDEN) AS ordenes,
  min(fecha_orden) AS primera_fecha, max(fecha_orden) AS ultima_fecha
FROM ocomp WHERE composicion IS NOT NULL GROUP BY composicion ORDER BY ordenes DESC"""

COMPOSITION_COUNTS = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + (
    "SELECT composicion, count(*) AS productos FROM pcomp GROUP BY composicion ORDER BY productos DESC")

FILTER_COMPOSITIONS = _with(*_BOM_BASE, ORDER_PRODUCTS, LAYERS) + """SELECT ZFER_MATERIAL, TEXTO_BREVE_MATERIAL,
  ZFOR, ultimo_SL_pos, PC_pos, n_y3, n_modmed, composicion, capas_entre FROM pcomp ORDER BY composicion"""

BOM_COVERAGE_KPIS = _with(*_BOM_BASE, ORDER_PRODUCTS, _BOM_SUMMARY, LAYERS) + f"""SELECT
  (SELECT count(*) FROM seeds) AS lotes_semilla,
  (SELECT count(DISTINCT ORDEN) FROM origin) AS ordenes_familia,
  (SELECT count(*) FROM origin) AS movimientos_familia,
  (SELECT count(*) FROM pre) AS registros_preempaque,
  (SELECT count(DISTINCT ORDEN) FROM pre) AS ordenes_preempaque,
  (SELECT count(DISTINCT {_strip('ZFER')}) FROM pre) AS zfer_preempaque,
  (SELECT count(*) FROM pmap WHERE ORDEN IN (SELECT ORDEN FROM origin)) AS ordenes_familia_con_zfer,
  (SELECT count(*) FROM fam_products) AS zfer_familia,
  (SELECT count(ZFOR) FROM fam_headers) AS headers_con_zfor,
  (SELECT count(*) FROM (SELECT MATERIAL FROM fam_headers GROUP BY MATERIAL HAVING count(*) > 1))
    AS productos_multi_header,
  (SELECT count(*) FROM fam_bom) AS componentes_bom,
  (SELECT count(*) FROM oprod) AS filas_ordenes_zfer,
  (SELECT count(*) FROM oprod WHERE ESTADO_PREEMPAQUE = 'PENDIENTE') AS ordenes_sin_zfer,
  (SELECT count(*) FROM oprod o LEFT JOIN bsum s ON s.MATERIAL = o.ZFER) AS filas_receta_orden,
  (SELECT count(*) FROM ocomp) AS filas_ordenes_composicion,
  (SELECT count(*) FROM layers) AS zfer_con_composicion,
  (SELECT count(DISTINCT composicion) FROM layers) AS composiciones_distintas"""

PRODUCT_HEADER_CONFLICTS = f"""WITH h AS (
  SELECT {_product_key('MATERIAL')} AS MATERIAL, ZFOR, TEXTO_BREVE_MATERIAL FROM product_header)
SELECT MATERIAL, count(DISTINCT (ZFOR, TEXTO_BREVE_MATERIAL)) AS n_headers, count(*) AS n_filas,
  coalesce(string_agg(DISTINCT ZFOR, ' | ' ORDER BY ZFOR), '') AS zfor_valores
FROM h WHERE MATERIAL IS NOT NULL GROUP BY MATERIAL
HAVING count(DISTINCT (ZFOR, TEXTO_BREVE_MATERIAL)) > 1 ORDER BY MATERIAL"""

MATERIAL_MONTHLY_AMOUNT = _with(MOV) + """SELECT MATERIAL, MES AS mes, sum(abs(IMPORTE_N)) AS importe
FROM mov GROUP BY MATERIAL, MES ORDER BY importe DESC NULLS LAST"""

CLASS_COMPARISON = _with(MOV) + """SELECT CLASE_MOV, count(*) AS movimientos,
  coalesce(sum(abs(CANTIDAD_N)), 0) AS cantidad, coalesce(sum(abs(IMPORTE_N)), 0) AS importe
FROM mov WHERE issue GROUP BY CLASE_MOV ORDER BY CLASE_MOV"""

TOP_MATERIALS = _with(MOV) + """SELECT CAST(row_number() OVER (ORDER BY cantidad DESC, MATERIAL) AS INTEGER) AS rank,
  MATERIAL, cantidad, importe, movimientos FROM (
  SELECT MATERIAL, coalesce(sum(abs(CANTIDAD_N)), 0) AS cantidad, coalesce(sum(abs(IMPORTE_N)), 0) AS importe,
         count(*) AS movimientos
  FROM mov WHERE issue AND MATERIAL IS NOT NULL GROUP BY MATERIAL)
ORDER BY rank LIMIT 20"""

CONSUMPTION_TREND_DAILY = _with(MOV) + """SELECT FECHA, CLASE_MOV, count(*) AS movimientos,
  coalesce(sum(abs(CANTIDAD_N)), 0) AS cantidad, coalesce(sum(abs(IMPORTE_N)), 0) AS importe
FROM mov WHERE issue AND FECHA IS NOT NULL GROUP BY FECHA, CLASE_MOV ORDER BY FECHA, CLASE_MOV"""

CONSUMPTION_TREND_MONTHLY = _with(MOV) + """SELECT MES, CLASE_MOV, count(*) AS movimientos,
  coalesce(sum(abs(CANTIDAD_N)), 0) AS cantidad, coalesce(sum(abs(IMPORTE_N)), 0) AS importe
FROM mov WHERE issue AND MES IS NOT NULL GROUP BY MES, CLASE_MOV ORDER BY MES, CLASE_MOV"""

MOVEMENTS_PARSE_REJECTS = f"""WITH r AS (
  SELECT ID, CANTIDAD, IMPORTE, REGISTRADO_EL,
    coalesce({_strip('CANTIDAD')} <> '', false) AND ({_number('CANTIDAD')}) IS NULL AS bad_cantidad,
    coalesce({_strip('IMPORTE')} <> '', false) AND ({_number('IMPORTE')}) IS NULL AS bad_importe,
    coalesce({_strip('REGISTRADO_EL')} <> '', false) AND ({_FECHA}) IS NULL AS bad_fecha
  FROM movements)
SELECT * FROM r WHERE bad_cantidad OR bad_importe OR bad_fecha"""

_EXPLORE_ROWS = """filtered AS (
  SELECT * FROM mov WHERE coalesce(CLASE_MOV IN ('261', '201'), false) AND ANIO IS NOT NULL)"""

EXPLORE_MOVEMENTS = _with(MOV, _EXPLORE_ROWS) + """SELECT grupo, movimientos, round_even(m2, 4) AS m2,
  round_even(gcop, 4) AS gcop, ordenes, lotes, (SELECT count(*) FROM filtered) AS filas_filtradas
FROM (
  SELECT TEXTO_MATE AS grupo, count(*) AS movimientos, coalesce(sum(abs(CANTIDAD_N)), 0) AS m2,
         coalesce(sum(abs(IMPORTE_N)), 0) / 1e9 AS gcop, count(DISTINCT ORDEN) AS ordenes,
         count(DISTINCT LOTE) AS lotes
  FROM filtered WHERE TEXTO_MATE IS NOT NULL GROUP BY TEXTO_MATE
  ORDER BY m2 DESC, grupo LIMIT 20)
ORDER BY m2 DESC, grupo"""

_ANY = """aseeds AS (SELECT DISTINCT LOTE FROM mov WHERE y3),
anyrows AS (SELECT * FROM mov m WHERE EXISTS (SELECT 1 FROM aseeds s WHERE s.LOTE IS NOT DISTINCT FROM m.LOTE))"""

EXPLORE_FAMILY = _with(MOV, _ANY, """ffiltered AS (
  SELECT * FROM anyrows WHERE coalesce(ALMACEN = 'PP04', false) AND ANIO IS NOT NULL)""") + """SELECT grupo,
  movimientos, round_even(m2, 4) AS m2, round_even(gcop, 4) AS gcop, ordenes,
  (SELECT count(*) FROM ffiltered) AS filas_filtradas
FROM (
  SELECT LOTE AS grupo, count(*) AS movimientos, coalesce(sum(abs(CANTIDAD_N)), 0) AS m2,
         coalesce(sum(abs(IMPORTE_N)), 0) / 1e9 AS gcop, count(DISTINCT ORDEN) AS ordenes
  FROM ffiltered WHERE LOTE IS NOT NULL GROUP BY LOTE
  ORDER BY m2 DESC, grupo LIMIT 20)
ORDER BY m2 DESC, grupo"""

MONTHLY_PIVOT = _with(MOV, """ym AS (SELECT * FROM mov WHERE y3 AND FECHA IS NOT NULL),
months AS (SELECT DISTINCT MES FROM ym ORDER BY MES DESC LIMIT 24),
texts AS (SELECT DISTINCT TEXTO_MATE FROM ym WHERE TEXTO_MATE IS NOT NULL)""") + """SELECT m.MES, t.TEXTO_MATE,
  coalesce((SELECT sum(abs(CANTIDAD_N)) FROM ym WHERE ym.MES = m.MES AND ym.TEXTO_MATE = t.TEXTO_MATE), 0) AS m2
FROM months m, texts t ORDER BY m.MES, t.TEXTO_MATE"""

LOT_AUDIT_ALL = _with(MOV, """lots AS (
  SELECT DISTINCT LOTE FROM mov WHERE LOTE IS NOT NULL AND trim(LOTE, '{ws}') <> '' AND issue),
recv AS (
  SELECT LOTE, TEXTO_MATE, count(*) AS n, bool_or(y3) AS y3 FROM mov WHERE ALMACEN = 'IM02' GROUP BY ALL),
evidence AS (
  SELECT LOTE, bool_or(y3) AS es_lote_y3,
         arg_min(TEXTO_MATE, (-n, TEXTO_MATE)) FILTER (WHERE TEXTO_MATE IS NOT NULL) AS descripcion_im02
  FROM recv GROUP BY LOTE),
cons AS (
  SELECT LOTE, coalesce(string_agg(DISTINCT TEXTO_MATE, ' | ' ORDER BY TEXTO_MATE), '') AS materiales,
         count(*) AS movimientos, count(DISTINCT ORDEN) AS ordenes,
         coalesce(sum(abs(CANTIDAD_N)), 0) AS m2, coalesce(sum(abs(IMPORTE_N)), 0) AS importe
  FROM mov WHERE issue GROUP BY LOTE),
wh AS (
  SELECT LOTE, string_agg(ALMACEN || ':' || n, ' | ' ORDER BY ALMACEN) AS almacenes
  FROM (SELECT LOTE, ALMACEN, count(*) AS n FROM mov WHERE issue AND ALMACEN IS NOT NULL GROUP BY ALL)
  GROUP BY LOTE)""".replace("{ws}", _WS)) + """SELECT l.LOTE, coalesce(e.es_lote_y3, false) AS es_lote_y3,
  e.descripcion_im02, c.materiales, c.movimientos, c.ordenes, c.m2, c.importe,
  coalesce(w.almacenes, '') AS almacenes
FROM lots l JOIN cons c ON c.LOTE = l.LOTE LEFT JOIN evidence e ON e.LOTE = l.LOTE
LEFT JOIN wh w ON w.LOTE = l.LOTE ORDER BY l.LOTE"""

PROFILE_MOVEMENTS = _with(MOV) + """SELECT columna, tipo, filas, nulos,
  (SELECT min(FECHA) FROM mov) AS fecha_min, (SELECT max(FECHA) FROM mov) AS fecha_max
FROM (
  SELECT c.columna, c.tipo, (SELECT count(*) FROM mov) AS filas, c.nulos FROM (
    VALUES
""" + ",\n".join(
    f"      ('{c}', '{t}', (SELECT count(*) FROM mov WHERE {c} IS NULL))"
    for c, t in [
        ("ID", "bigint"), ("MANDT", "string"), ("DOC_MATERIAL", "string"), ("POSICION", "string"),
        ("REGISTRADO_EL", "string"), ("HORA", "string"), ("FECHA_CONTA", "string"), ("OPERACION", "string"),
        ("MATERIAL", "string"), ("TEXTO_MATE", "string"), ("ALMACEN", "string"), ("LOTE", "string"),
        ("ORDEN", "string"), ("CLASE_MOV", "string"), ("USUARIO", "string"), ("CANTIDAD", "string"),
        ("UNIDAD", "string"), ("IMPORTE", "string"), ("MONEDA", "string"), ("CENTRO", "string"),
        ("ProcessDate", "timestamp"), ("CANTIDAD_N", "double"), ("IMPORTE_N", "double"), ("FECHA", "date"),
        ("ANIO", "int"), ("MES", "date"),
    ]
) + """
  ) AS c(columna, tipo, nulos))"""

PREPACK_SNAPSHOT = f"""SELECT {_order('ORDEN')} AS ORDEN, CLV_MODEL, TXT_MATERIAL, DATE_NOTIF, ANULADO, ZFER
FROM prepack WHERE CLV_MODEL = 'PREEMPQ' ORDER BY DATE_NOTIF DESC NULLS LAST"""

LOT_RECEIPT_GAPS = _with(MOV, f"""lots AS (SELECT * FROM mov WHERE LOTE IS NOT NULL AND {_strip('LOTE')} <> ''),
receipts AS (SELECT LOTE, min(FECHA) AS primera_recepcion FROM lots WHERE ALMACEN = 'IM02' AND y3 GROUP BY LOTE),
issues AS (
  SELECT l.LOTE, min(l.FECHA) AS primera_salida, count_if(l.FECHA < r.primera_recepcion) AS salidas_antes
  FROM lots l JOIN receipts r ON r.LOTE = l.LOTE WHERE l.prod GROUP BY l.LOTE)""") + """SELECT r.LOTE,
  r.primera_recepcion, i.primera_salida,
  CAST(i.primera_salida - r.primera_recepcion AS INTEGER) AS dias_hasta_salida,
  coalesce(i.salidas_antes, 0) AS salidas_antes
FROM receipts r LEFT JOIN issues i ON i.LOTE = r.LOTE
ORDER BY dias_hasta_salida NULLS LAST, r.LOTE"""

ORDER_UNIT_MIX = _with(MOV, ORIGIN, """per_unit AS (
  SELECT ORDEN, UNIDAD, coalesce(sum(abs(CANTIDAD_N)), 0) AS cantidad FROM origin
  WHERE UNIDAD IS NOT NULL GROUP BY ORDEN, UNIDAD)""") + """SELECT ORDEN, count(*) AS n_unidades,
  string_agg(UNIDAD, ' | ' ORDER BY UNIDAD) AS unidades,
  string_agg(UNIDAD || ':' || format('{:,.3f}', cantidad), ' | ' ORDER BY UNIDAD) AS cantidad_por_unidad
FROM per_unit GROUP BY ORDEN HAVING count(*) > 1 ORDER BY ORDEN"""

# Query name -> statement, for the queries whose result SQL can state fully.
# Jobs that write a table and return it read back share the statement of
# the table they return.
BY_QUERY = {
    "normalize_movements": NORMALIZE_MOVEMENTS,
    "trace_origin": TRACE_ORIGIN,
    "trace_consumption": TRACE_CONSUMPTION,
    "trace_any": TRACE_ANY,
    "family_seed_lots": FAMILY_SEED_LOTS,
    "family_orders": FAMILY_ORDERS,
    "lot_summary": LOT_SUMMARY,
    "lot_orders": LOT_ORDERS,
    "companion_materials": COMPANION_MATERIALS,
    "companion_top10": COMPANION_TOP10,
    "lot_kpis": LOT_KPIS,
    "prepack_status": PREPACK_STATUS,
    "order_product_map": ORDER_PRODUCT_MAP,
    "order_material_detail": ORDER_MATERIAL_DETAIL,
    "order_summary": ORDER_SUMMARY,
    "order_recipes": ORDER_RECIPES,
    "recipe_frequency": RECIPE_FREQUENCY,
    "recipe_top10": RECIPE_TOP10,
    "order_kpis": ORDER_KPIS,
    "order_consumption": ORDER_CONSUMPTION,
    "family_products": FAMILY_PRODUCTS_Q,
    "family_product_headers": FAMILY_PRODUCT_HEADERS,
    "family_product_bom": FAMILY_PRODUCT_BOM,
    "order_products": ORDER_PRODUCTS_Q,
    "product_bom": PRODUCT_BOM,
    "bom_summary": BOM_SUMMARY,
    "order_bom": ORDER_BOM,
    "layer_composition": LAYER_COMPOSITION,
    "product_composition": PRODUCT_COMPOSITION,
    "order_composition": ORDER_COMPOSITION,
    "composition_rollup": COMPOSITION_ROLLUP,
    "composition_counts": COMPOSITION_COUNTS,
    "filter_compositions": FILTER_COMPOSITIONS,
    "bom_coverage_kpis": BOM_COVERAGE_KPIS,
    "product_header_conflicts": PRODUCT_HEADER_CONFLICTS,
    "material_monthly_amount": MATERIAL_MONTHLY_AMOUNT,
    "class_comparison": CLASS_COMPARISON,
    "top_materials": TOP_MATERIALS,
    "consumption_trend_daily": CONSUMPTION_TREND_DAILY,
    "consumption_trend_monthly": CONSUMPTION_TREND_MONTHLY,
    "movements_parse_rejects": MOVEMENTS_PARSE_REJECTS,
    "explore_movements": EXPLORE_MOVEMENTS,
    "explore_family": EXPLORE_FAMILY,
    "monthly_pivot": MONTHLY_PIVOT,
    "lot_audit_all": LOT_AUDIT_ALL,
    "profile_movements": PROFILE_MOVEMENTS,
    "lot_report": LOT_SUMMARY,
    "order_report": ORDER_SUMMARY,
    "bom_report": ORDER_COMPOSITION,
    "normalized_movements_store": NORMALIZE_MOVEMENTS,
    "movements_stream_normalize": NORMALIZE_MOVEMENTS,
    "material_monthly_amount_stream": MATERIAL_MONTHLY_AMOUNT,
    "trace_origin_stream": TRACE_ORIGIN,
    "prepack_snapshot_load": PREPACK_SNAPSHOT,
    "lot_receipt_gaps": LOT_RECEIPT_GAPS,
    "order_unit_mix": ORDER_UNIT_MIX,
}
