"""Hand-worked cases: the three lineage rules, lot, order and BOM reports."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from lamitrace.config import Family
from lamitrace.operators import bom as B
from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators import orders as O
from lamitrace.operators import products as P
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.prepack import order_product_map, prepack_status
from lamitrace.plans import reports as R
from tests import builders


def _mov(spark):
    return normalize_movements(builders.golden_movements(spark))


def _ids(df):
    return sorted(r["ID"] for r in df.select("ID").collect())


def test_three_lineage_rules_differ(spark):
    mov = _mov(spark)
    assert _ids(L.trace_origin(mov)) == [2, 4, 5, 6, 9]
    assert _ids(L.trace_consumption(mov)) == [2, 4, 6, 7, 9, 13]
    assert _ids(L.trace_any(mov)) == [1, 2, 4, 5, 6, 7, 8, 9, 11, 13]


def test_origin_labels_and_seed_lots(spark):
    mov = _mov(spark)
    labels = {r["ID"]: r["tipo_y3"] for r in L.trace_origin(mov).collect()}
    assert labels == {2: "DIRECTO", 4: "MODMED_LOTE_Y3", 5: "MODMED_LOTE_Y3", 6: "DIRECTO", 9: "DIRECTO"}
    assert [tuple(r) for r in L.family_seed_lots(mov).collect()] == [("L1", 1)]


def test_lot_summary(spark):
    rows = LT.lot_summary(L.trace_origin(_mov(spark))).collect()
    got = {(r["LOTE"], r["MATERIAL"], r["tipo_y3"]): (r["primera_orden"], r["dias_en_uso"], r["ordenes"],
                                                       r["movimientos"], r["m2_consumidos"], r["importe_COP"])
           for r in rows}
    d = datetime.date
    assert got == {
        ("L1", "M1", "DIRECTO"): (d(2024, 1, 10), 10, 2, 2, 17.5, 1750.0),
        ("L1", "M2", "MODMED_LOTE_Y3"): (d(2024, 2, 15), 0, 1, 1, 2.0, 200.0),
        ("L1", "M4", "MODMED_LOTE_Y3"): (d(2024, 3, 1), 0, 1, 1, 3.0, 300.0),
        ("L2", "M5", "DIRECTO"): (d(2024, 3, 5), 0, 1, 1, 5.0, 500.0),
    }


def test_companion_materials(spark):
    mov = _mov(spark)
    rows = LT.companion_materials(mov, L.trace_origin(mov)).collect()
    got = {r["MATERIAL"]: (r["ordenes_con_y3"], r["m2_total"], r["importe_COP"], r["movimientos"]) for r in rows}
    assert got == {"M3": (3, 10.0, 1050.0, 3), "M2": (1, 2.0, 200.0, 1), "M4": (1, 3.0, 300.0, 1)}
    assert [r["MATERIAL"] for r in rows][0] == "M3"


def test_order_summary_and_recipes(spark):
    mov = _mov(spark)
    detail = O.order_material_detail(mov, L.trace_consumption(mov))
    summary = O.order_summary(detail, prepack_status(builders.golden_prepack(spark)))
    got = {r["ORDEN"]: (r["fecha_orden"], r["n_materiales"], r["importe_total_COP"], r["m2_y3"], r["m2_total"])
           for r in summary.collect()}
    d = datetime.date
    assert got == {
        "000000000000": (d(2024, 1, 20), 1, 700.0, 7.0, 7.0),
        "000000000001": (d(2024, 1, 9), 2, 1450.0, 10.5, 14.5),
        "000000000002": (d(2024, 2, 15), 2, 250.0, 2.0, 2.0),
        "000000000004": (d(2024, 3, 5), 2, 1100.0, 5.0, 11.0),
        "000000000005": (d(2024, 3, 6), 1, 100.0, 1.0, 1.0),
        "000000000007": (d(2024, 3, 7), 1, 150.0, 1.5, 1.5),
    }
    recipes = {r["ORDEN"]: r["receta"] for r in O.order_recipes(detail).collect()}
    assert recipes["000000000001"] == "PU Y3 + VIDRIO"
    assert recipes["000000000004"] == "VIDRIO + pu y3 b"
    frequency = {r["receta"]: r["veces_usada"] for r in O.recipe_frequency(O.order_recipes(detail)).collect()}
    assert frequency["MODMED"] == 2 and sum(frequency.values()) == len(recipes)
    status = {r["ORDEN"]: r["ESTADO_PREEMPAQUE"] for r in summary.collect()}
    assert status["000000000001"] == "PREEMPAQUE" and status["000000000000"] == "PENDIENTE"


def test_latest_notification_wins_and_cancelled_count(spark):
    pmap = {r["ORDEN"]: r["ZFER"] for r in order_product_map(builders.golden_prepack(spark)).collect()}
    assert pmap == {"000000000001": "700", "000000000002": "702", "000000000004": ""}


def test_cancelled_notifications_can_be_left_out(spark):
    family = Family(include_cancelled=False)
    pmap = {r["ORDEN"]: r["ZFER"] for r in order_product_map(builders.golden_prepack(spark), family).collect()}
    assert pmap == {"000000000001": "700", "000000000004": ""}
    status = {r["ORDEN"] for r in prepack_status(builders.golden_prepack(spark), family).collect()}
    assert "000000000002" not in status


def test_equal_times_pick_smallest_product_and_null_times_last(spark):
    d = datetime.datetime
    rows = builders.prepack(spark, [
        ("9", "705", d(2024, 5, 1), ""), ("9", "704", d(2024, 5, 1), ""), ("9", None, d(2024, 5, 1), ""),
        ("9", "999", None, ""), ("8", None, d(2024, 1, 1), ""), ("8", "100", None, ""),
        ("7", "300", d(2024, 1, 1), "", "CORTE"),
    ])
    pmap = {r["ORDEN"]: r["ZFER"] for r in order_product_map(rows).collect()}
    assert pmap == {"000000000009": "704", "000000000008": None}


def test_layer_compositions(spark):
    comp = {r["ZFER_MATERIAL"]: r for r in B.layer_composition(builders.golden_bom(spark)).collect()}
    assert set(comp) == {"700", "702", "703"}
    assert (comp["700"]["ultimo_SL_pos"], comp["700"]["PC_pos"], comp["700"]["composicion"]) == (30, 70, "Y3x2+MODMEDx1")
    assert (comp["702"]["ultimo_SL_pos"], comp["702"]["PC_pos"], comp["702"]["composicion"]) == (10, 30, "OTROSx1")
    assert comp["703"]["composicion"] == "Y3x1+MODMEDx1+OTROSx1"
    assert comp["700"]["capas_entre"] == "P40:PU/0.38(Y3) | P50:PU/0.38(Y3) | P60:PU/0.38(MODMED)"
    assert comp["702"]["capas_entre"] == "P20:PU/0.38(OTRO)" and comp["702"]["clases_entre"] == ""
    for r in comp.values():
        assert r["n_y3"] + r["n_modmed"] + r["n_otros_pvpb"] == r["n_capas_entre"]


def test_header_fan_out(spark):
    mov = _mov(spark)
    prepack = builders.golden_prepack(spark)
    report = R.bom_report(mov, prepack, builders.golden_headers(spark), builders.golden_bom(spark))
    products = {r["ZFER"]: r["ordenes"] for r in report.products.collect()}
    assert products == {"700": 1, "702": 1}
    op = report.order_products.collect()
    by_order = {}
    for r in op:
        by_order.setdefault(r["ORDEN"], []).append(r)
    assert len(by_order["000000000002"]) == 2
    assert {r["ESTADO_PREEMPAQUE"] for r in by_order["000000000004"]} == {"PREEMPAQUE"}
    assert by_order["000000000004"][0]["ZFER"] is None
    assert {r["ESTADO_PREEMPAQUE"] for r in by_order["000000000000"]} == {"PENDIENTE"}
    oc = report.order_composition.where(F.col("ORDEN") == "000000000002").count()
    assert oc == 4
    conflicts = P.product_header_conflicts(builders.golden_headers(spark)).collect()
    assert [(r["MATERIAL"], r["n_headers"], r["n_filas"], r["zfor_valores"]) for r in conflicts] == [
        ("702", 2, 3, "F2 | F3")]


def test_exclusion_options(spark):
    mov = _mov(spark)
    no_blank = L.trace_origin(mov, Family(exclude_blank_order=True))
    assert _ids(no_blank) == [2, 4, 5, 6]


def test_blank_and_null_lots_are_values(spark):
    rows = [
        (1, "", "M1", "PU Y3", "IM02", None, "101", "1", "1", "20240101"),
        (2, "5", "M9", "VIDRIO", "PP04", None, "261", "2-", "2-", "20240102"),
        (3, "6", "M9", "VIDRIO", "PP04", "", "261", "2-", "2-", "20240102"),
        (4, "7", "M9", "VIDRIO", "PP04", "L7", "261", "2-", "2-", "20240102"),
    ]
    mov = normalize_movements(builders.movements(spark, rows))
    assert _ids(L.trace_origin(mov)) == [2]
    assert _ids(L.trace_origin(mov, Family(exclude_blank_lots=True))) == []


def test_repeated_rows_stay_repeated(spark):
    raw = builders.golden_movements(spark)
    mov = normalize_movements(raw.unionByName(raw.where(F.col("ID") == 2)))
    assert _ids(L.trace_origin(mov)) == [2, 2, 4, 5, 6, 9]
    summary = {(r["LOTE"], r["MATERIAL"]): r["movimientos"] for r in LT.lot_summary(L.trace_origin(mov)).collect()}
    assert summary[("L1", "M1")] == 3


def test_results_survive_repartition(spark):
    mov = _mov(spark)
    a = sorted(tuple(r) for r in LT.lot_summary(L.trace_origin(mov)).collect())
    b = sorted(tuple(r) for r in LT.lot_summary(L.trace_origin(mov.repartition(5, "ID"))).collect())
    assert a == b
