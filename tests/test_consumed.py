"""Hand-worked rows for products and lots against what orders consumed."""

from __future__ import annotations

from datetime import date, datetime
from itertools import combinations

from lamitrace.operators import consumed as C
from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.prepack import order_product_map
from tests import builders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _golden(spark):
    return normalize_movements(builders.golden_movements(spark)), order_product_map(builders.golden_prepack(spark))


def test_composition_drift(spark):
    # Order 1 made 700 (planned Y3 and MODMED) and consumed Y3 and glass. Order 3 made 703 and consumed neither.
    mov, _ = _golden(spark)
    day = datetime(2024, 5, 1)
    made = order_product_map(builders.prepack(spark, [("1", "0700", day, ""), ("3", "703", day, ""), ("2", "704", day, ""), ("", "700", day, "")]))
    assert _rows(C.composition_drift(mov, made, builders.golden_bom(spark))) == [
        ("700", "Y3x2+MODMEDx1", "Y3+MODMED", "Y3", 1, 1, 0),
        ("703", "Y3x1+MODMEDx1+OTROSx1", "Y3+MODMED", "", 1, 0, 0),
    ]


def test_product_actual_recipe(spark):
    mov, made = _golden(spark)
    assert _rows(C.product_actual_recipe(mov, made)) == [
        ("700", "M1", "M2", "COP", 1, 1, 10.5, 1.0, 1050.0, 100.0),
        ("700", "M3", "M2", "COP", 1, 1, 4.0, 0.0, 400.0, 0.0),
        ("702", "M2", "M2", "COP", 1, 1, 2.0, 0.0, 200.0, 0.0),
        ("702", "M3", "M2", "COP", 1, 1, 0.0, 0.0, 50.0, 0.0),
    ]


def test_lot_recall(spark):
    mov, made = _golden(spark)
    assert _rows(C.lot_recall(mov, made, builders.golden_headers(spark)).where("LOTE = 'L9'")) == sorted([
        ("L9", "700", "LAMINADO 700", "PREEMPAQUE", 1, "000000000001", date(2024, 1, 9), date(2024, 1, 9)),
        ("L9", "702", "LAMINADO 702", "PREEMPAQUE", 1, "000000000002", None, None),
        ("L9", None, "", "PREEMPAQUE", 1, "000000000004", date(2024, 3, 5), date(2024, 3, 5)),
    ], key=str)
    odd = normalize_movements(builders.movements(spark, [
        (1, "8", "M1", None, None, " L7 ", "261", "1", "1", "20240101"), (2, "9", "M1", None, None, "L7", "201", "1", "1", "20240103"),
        (3, "", "M1", None, None, "L7", "261", "1", "1", "20240101"), (4, "8", "M1", None, None, " ", "261", "1", "1", "20240101")]))
    assert _rows(C.lot_recall(odd, made, builders.golden_headers(spark))) == [
        ("L7", None, "", "PENDIENTE", 2, "000000000008 | 000000000009", date(2024, 1, 1), date(2024, 1, 3))]


def test_lot_trace_timeline_is_the_same_in_any_blocks(spark):
    rows = [(i, "1", "M1", "PU Y3", "PP04", "L1" if i % 3 else "L2", "261" if i % 2 else "262", str(i), "1", "bad") for i in range(1, 40)]
    rows += [rows[4], (50, "1", "M1", "PU Y3", "PP04", " ", "261", "1", "1", "20240101"), (51, "1", "M1", "x", "PP04", "L1", "261", "?", "1", "20240101")]
    traced = L.trace_any(normalize_movements(builders.movements(spark, rows)))
    want = sorted((lot, i, sum(float(r[7]) for r in rows if r[5] == lot and r[0] <= i and r[6] == "261" and r[7] != "?"))
                  for i, _, _, _, _, lot, *_ in rows if lot != " ")
    for block in (4, 1_000_000):
        assert [tuple(r) for r in LT.lot_trace_timeline(traced, block=block).select("LOTE", "ID", "salida_acumulada").collect()] == want


def test_material_combinations_match_a_count_of_all_subsets(spark):
    orders = {str(n): {m for i, m in enumerate("ABCD") if n % (i + 2)} for n in range(1, 31)}
    detail = spark.createDataFrame([(o, m, f"text {m}") for o, ms in orders.items() for m in ms] * 2 + [("000000000000", "A", "text A")],
                                   "ORDEN string, MATERIAL string, TEXTO_MATE string")
    total = sum(1 for ms in orders.values() if ms)
    for least, share in ((10, 0.01), (1, 0.5), (100, 0.0)):
        want = {}
        for size in (2, 3, 4):
            for some in combinations("ABCD", size):
                n = sum(set(some) <= ms for ms in orders.values())
                if n >= least and n / total >= share:
                    want[" + ".join(some)] = (size, n, n / total, " + ".join(f"text {m}" for m in some))
        got = {r[0]: tuple(r[1:]) for r in C.material_combinations(detail, share, least).collect()}
        assert got == want
    assert C.material_combinations(detail.where("false")).count() == 0
