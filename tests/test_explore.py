"""Explorer and drill-down parameters against brute-force pandas over the same cleaned rows."""

from __future__ import annotations

import datetime
import re

import pandas as pd
import pytest

from lamitrace.operators import explore as E
from lamitrace.operators import lineage as L
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.prepack import prepack_status
from lamitrace.plans import cli
from lamitrace.plans.store import write_movement_panel
from lamitrace.sources.tables import load_movements
from tests import builders


@pytest.fixture(scope="module")
def odd_mov(spark, odd_dir):
    return normalize_movements(load_movements(spark, odd_dir)).cache()


@pytest.fixture(scope="module")
def odd_pdf(odd_mov):
    return odd_mov.toPandas()


def _brute_rollup(pdf: pd.DataFrame, by: str, metric: str, n: int, with_lots: bool = True) -> list[tuple]:
    rows = []
    total = len(pdf)
    groups = pdf[pdf[by].notna()].groupby(pdf[by].map(lambda v: v.isoformat() if isinstance(v, datetime.date) else str(v)))
    for key, g in groups:
        r = {
            "grupo": key, "movimientos": len(g), "m2": g["CANTIDAD_N"].abs().sum(),
            "gcop": g["IMPORTE_N"].abs().sum() / 1e9, "ordenes": g["ORDEN"].dropna().nunique(),
        }
        if with_lots:
            r["lotes"] = g["LOTE"].dropna().nunique()
        rows.append(r)
    rows.sort(key=lambda r: (-r[metric], r["grupo"]))
    out = []
    for r in rows[:n]:
        vals = [r["grupo"], r["movimientos"], round(r["m2"], 4), round(r["gcop"], 4), r["ordenes"]]
        if with_lots:
            vals.append(r["lotes"])
        out.append(tuple(vals) + (total,))
    return out


def _close(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if abs(float(x) - float(y)) > 1e-4:
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("by,metric,years,pattern,classes", [
    ("MES", "gcop", (2021, 2023), None, ("261", "201")),
    ("ANIO", "movimientos", None, None, ("261",)),
    ("CLASE_MOV", "m2", None, "vidrio|y3", None),
    ("ORDEN", "m2", (2020, 2026), "  ", ("201",)),
    ("LOTE", "movimientos", None, "^pu", ("261", "201", "101")),
    ("MATERIAL", "gcop", (2025, 2025), "ModMed", ("261", "201")),
])
def test_explore_movements_parameters(odd_mov, odd_pdf, by, metric, years, pattern, classes):
    got = [tuple(r) for r in E.explore_movements(odd_mov, classes=classes, years=years, pattern=pattern,
                                                    by=by, metric=metric, n=7).collect()]
    pdf = odd_pdf
    if classes is not None:
        pdf = pdf[pdf["CLASE_MOV"].isin(classes)]
    pdf = pdf[pdf["ANIO"].notna()]
    if years:
        pdf = pdf[(pdf["ANIO"] >= years[0]) & (pdf["ANIO"] <= years[1])]
    if pattern and pattern.strip():
        rx = re.compile(pattern.strip(), re.IGNORECASE)
        pdf = pdf[pdf["TEXTO_MATE"].map(lambda t: bool(t is not None and rx.search(t)))]
    if by == "ANIO":
        pdf = pdf.assign(ANIO=pdf["ANIO"].astype("Int64"))
    expected = _brute_rollup(pdf, by, metric, 7)
    assert _close(got, expected), (got, expected)


def test_empty_selection_gives_no_rows(odd_mov):
    assert E.explore_movements(odd_mov, classes=[]).count() == 0
    assert E.explore_family(L.trace_any(odd_mov), warehouses=[]).count() == 0


def test_explore_family_parameters(odd_mov, odd_pdf):
    traced = L.trace_any(odd_mov)
    got = [tuple(r) for r in E.explore_family(traced, warehouses=("PP04", "IM01"), by="TEXTO_MATE",
                                                 metric="movimientos", n=5).collect()]
    pdf = traced.toPandas()
    pdf = pdf[pdf["ALMACEN"].isin(["PP04", "IM01"]) & pdf["ANIO"].notna()]
    assert _close(got, _brute_rollup(pdf, "TEXTO_MATE", "movimientos", 5, with_lots=False))


@pytest.mark.parametrize("by,metric,years,pattern", [
    ("TEXTO_MATE", "m2", None, None), ("MES", "gcop", (2023, 2025), None), ("MATERIAL", "movimientos", None, "y3|vidrio"), ("CLASE_MOV", "m2", None, None)])
def test_stored_panel_gives_the_same_groups(spark, odd_mov, tmp_path, capsys, by, metric, years, pattern):
    out = str(tmp_path / "panel")
    write_movement_panel(odd_mov, out)
    panel = spark.read.parquet(out)
    asked = {"by": by, "metric": metric, "years": years, "pattern": pattern}
    exact, quick = E.explore_movements(odd_mov, **asked).collect(), E.explore_panel(panel, **asked).collect()
    assert exact and [(*r[:4], r[6]) for r in exact] == [(*r[:4], r[6]) for r in quick]
    for a, b in zip(exact, quick):
        assert abs(a["ordenes"] - b["ordenes"]) <= 0.05 * a["ordenes"] and abs(a["lotes"] - b["lotes"]) <= 0.05 * a["lotes"]
    cli.main(["explore", "--panel", out, "--by", by])
    assert "filas_filtradas" in capsys.readouterr().out


def test_order_lookup(spark):
    mov = normalize_movements(builders.golden_movements(spark))
    status = prepack_status(builders.golden_prepack(spark))
    rows = E.order_lookup(mov, status, " 1 ").collect()
    assert {(r["MATERIAL"], r["LOTE"], r["m2"], r["lineas"], r["es_y3"]) for r in rows} == {
        ("M1", "L1", 11.5, 2, True), ("M3", "L9", 4.0, 1, False)}
    assert {(r["ESTADO_PREEMPAQUE"], r["fecha_desde"], r["fecha_hasta"]) for r in rows} == {
        ("PREEMPAQUE", datetime.date(2024, 1, 9), datetime.date(2024, 1, 11))}
    assert [r["m2"] for r in rows] == sorted((r["m2"] for r in rows), reverse=True)
    assert E.order_lookup(mov, status, "").count() == 0
    assert E.order_lookup(mov, status, "0000").count() == 0


def test_lot_drilldowns(spark):
    mov = normalize_movements(builders.golden_movements(spark))
    origin = E.lot_origin(mov, " L1 ").collect()
    assert [(r["TEXTO_MATE"], r["registros"], r["es_lote_y3"]) for r in origin] == [("PU Y3", 1, True)]
    assert E.lot_origin(mov, "L2").count() == 0
    cons = E.lot_consumption(mov, "L1").collect()[0]
    assert (cons["materiales"], cons["movimientos"], cons["ordenes"], cons["m2"], cons["almacenes"]) == (
        "MODMED | PU Y3 | PVB", 4, 4, 22.5, "IM01:2 | PP04:2")
    recent = E.lot_recent_movements(mov, "L1", n=2).collect()
    assert [r["ID"] for r in recent] == [5, 4] and recent[0]["CANTIDAD_N"] == -3.0
    audit = {r["LOTE"]: r for r in E.lot_audit_all(mov).collect()}
    assert audit["L1"]["es_lote_y3"] and audit["L1"]["descripcion_im02"] == "PU Y3"
    assert audit["L2"]["es_lote_y3"] is False and audit["L2"]["descripcion_im02"] is None
    assert (audit["L1"]["materiales"], audit["L1"]["m2"]) == (cons["materiales"], cons["m2"])


def test_monthly_pivot_cells_and_table(spark):
    mov = normalize_movements(builders.golden_movements(spark))
    cells = E.monthly_pivot(mov, months=2)
    got = {(r["MES"], r["TEXTO_MATE"]): r["m2"] for r in cells.collect()}
    d = datetime.date
    assert got == {(d(2024, 3, 1), "PU Y3"): 0.0, (d(2024, 3, 1), "pu y3 b"): 5.0,
                   (d(2024, 4, 1), "PU Y3"): 9.0, (d(2024, 4, 1), "pu y3 b"): 0.0}
    wide = E.monthly_pivot_table(cells, ["PU Y3", "pu y3 b"]).collect()
    assert [tuple(r) for r in wide] == [(d(2024, 3, 1), 0.0, 5.0), (d(2024, 4, 1), 9.0, 0.0)]


def test_groups_with_equal_totals_keep_text_order(spark):
    # Each material issues the same three quantities, in another order.
    parts, rows = ["0.1", "0.2", "0.3"], []
    for m in range(40):
        rows += [(len(rows) + i, "1", f"M{m:02d}", f"TEXT {m:02d}", "PP04", "L1", "261", parts[(i * (1 + m % 2) + m) % 3], "5", "20240102") for i in range(3)]
    raw = builders.movements(spark, rows)
    for parts_of in (1, 3, 7):
        mov = normalize_movements(raw.repartition(parts_of, "CANTIDAD"))
        assert [r["grupo"] for r in E.explore_movements(mov, n=40).collect()] == [f"TEXT {m:02d}" for m in range(40)]
        assert [r["MATERIAL"] for r in E.top_materials(mov, n=40).collect()] == [f"M{m:02d}" for m in range(40)]
