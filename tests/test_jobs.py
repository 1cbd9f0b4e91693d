"""Report jobs, snapshot loads and the stored table write, rerun and read back."""

from __future__ import annotations

import json
import os

import pytest

from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators.normalize import normalize_movements
from lamitrace.plans import cli, jobs
from lamitrace.plans.refresh import refresh_sources
from lamitrace.plans.reports import current_run, read_report_table
from lamitrace.plans.store import read_normalized_store, write_normalized_store
from lamitrace.schemas import MOVEMENTS_SCHEMA, NORMALIZED_COLUMNS
from lamitrace.sources import snapshot
from lamitrace.sources.tables import SchemaMismatch
from tests import builders


def _save(df, path):
    df.write.mode("overwrite").parquet(path)
    return path


def _inputs(spark, tmp_path):
    base = str(tmp_path)
    return (
        _save(builders.golden_movements(spark), f"{base}/movements.parquet"),
        _save(builders.golden_prepack(spark), f"{base}/prepack.parquet"),
        _save(builders.golden_headers(spark), f"{base}/product_header.parquet"),
        _save(builders.golden_bom(spark), f"{base}/bom.parquet"),
    )


def test_lot_report_writes_tables_and_reruns(spark, tmp_path):
    mov, pre, _, _ = _inputs(spark, tmp_path)
    out = str(tmp_path / "lot_report")
    first = jobs.run_lot_report(spark, mov, pre, out)
    assert first.counts == {"movimientos": 5, "lotes": 4, "lotes_ordenes": 5, "acompanantes": 3}
    kpis = first.totals["lot_kpis"][0]
    assert (kpis["lotes_semilla"], kpis["movimientos"], kpis["filas_lotes"]) == (1, 5, 4)
    assert [r["MATERIAL"] for r in first.totals["companion_top10"]] == ["M3", "M2", "M4"]
    again = jobs.run_lot_report(spark, mov, pre, out)
    assert again.counts == first.counts
    assert read_report_table(spark, out, "lotes").count() == 4
    manifest = json.loads(spark.read.text(f"{current_run(spark, out)}/report.json").first()[0])
    assert manifest["tables"] == first.counts


def test_a_stopped_run_leaves_the_previous_report(spark, tmp_path, monkeypatch):
    mov, pre, _, _ = _inputs(spark, tmp_path)
    out = str(tmp_path / "lot_report")
    jobs.run_lot_report(spark, mov, pre, out)
    _save(builders.golden_movements(spark).where("ID <= 2"), str(tmp_path / "fewer.parquet"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.LT, "lot_kpis_from", stop)
        with pytest.raises(RuntimeError):
            jobs.run_lot_report(spark, str(tmp_path / "fewer.parquet"), pre, out)
    assert read_report_table(spark, out, "movimientos").count() == 5
    assert read_report_table(spark, out, "lotes").count() == 4
    jobs.run_lot_report(spark, str(tmp_path / "fewer.parquet"), pre, out)
    assert read_report_table(spark, out, "movimientos").count() == 1


def test_missing_prepack_gives_pending_orders(spark, tmp_path):
    mov, _, _, _ = _inputs(spark, tmp_path)
    out = str(tmp_path / "lot_report")
    jobs.run_lot_report(spark, mov, str(tmp_path / "no_such_prepack.parquet"), out)
    status = {r[0] for r in read_report_table(spark, out, "lotes_ordenes").select("ESTADO_PREEMPAQUE").collect()}
    assert status == {"PENDIENTE"}
    out2 = str(tmp_path / "order_report")
    jobs.run_order_report(spark, mov, None, out2)
    status = {r[0] for r in read_report_table(spark, out2, "resumen_ordenes").select("ESTADO_PREEMPAQUE").collect()}
    assert status == {"PENDIENTE"}


def test_order_and_bom_reports(spark, tmp_path):
    mov, pre, head, bom = _inputs(spark, tmp_path)
    orders = jobs.run_order_report(spark, mov, pre, str(tmp_path / "orders"))
    assert orders.counts["resumen_ordenes"] == 6
    assert orders.totals["order_kpis"][0]["ordenes_total"] == 6
    assert sum(r["veces_usada"] for r in orders.totals["recipe_top10"]) == 6
    result = jobs.run_bom_report(spark, mov, pre, head, bom, str(tmp_path / "bom"))
    assert set(result.counts) == {"ordenes_zfer", "bom_por_zfer", "receta_orden", "composicion_sl_pc",
                                  "ordenes_composicion", "resumen_composiciones"}
    assert len(result.totals["composition_rollup"]) == result.counts["resumen_composiciones"]
    kpis = result.totals["bom_coverage_kpis"][0]
    assert kpis["productos_multi_header"] == 1 and kpis["zfer_con_composicion"] == 2


def test_command_line_runs_a_report(spark, tmp_path, capsys):
    mov, pre, _, _ = _inputs(spark, tmp_path)
    out = str(tmp_path / "cli_lot_report")
    assert cli.main(["lot-report", "--movements", mov, "--prepack", pre, "--out", out]) == 0
    assert "lot_kpis" in capsys.readouterr().out
    assert read_report_table(spark, out, "acompanantes").count() == 3


def test_command_line_explores(spark, tmp_path, capsys):
    mov, _, _, _ = _inputs(spark, tmp_path)
    assert cli.main(["explore", "--movements", mov, "--by", "MATERIAL", "--metric", "movimientos", "--n", "2"]) == 0
    out = capsys.readouterr().out
    assert "grupo=M1" in out and "filas_filtradas=9" in out
    assert cli.main(["explore", "--movements", mov, "--family", "--warehouses", "PP04", "IM01"]) == 0
    assert "grupo=L1" in capsys.readouterr().out


def test_command_line_looks_up_orders_lots_and_sql(spark, tmp_path, capfd):
    mov, pre, _, _ = _inputs(spark, tmp_path)
    assert cli.main(["order", "--movements", mov, "--prepack", pre, "1"]) == 0
    assert cli.main(["lot", "--movements", mov, "L1"]) == 0
    assert cli.main(["sql", "--movements", mov, "SELECT COUNT(*) AS n FROM {view} WHERE ORDEN RLIKE '^[0-9]{12}$'"]) == 0


def test_refresh_loads_all_sources_together(spark, tmp_path):
    _inputs(spark, tmp_path)
    out = str(tmp_path / "sources")
    audit = {r["source"]: (r["source_rows"], r["rows"], r["distinct_keys"]) for r in refresh_sources(spark, str(tmp_path), out).collect()}
    layers = sum(len(stack.split()) for stack in builders.GOLDEN_STACKS.values())
    assert audit == {"movements": (13, 13, 13), "prepack": (4, 4, 3), "product_header": (4, 3, 2), "bom": (layers, layers, 6)}
    _save(builders.golden_movements(spark).where("ID <= 2"), str(tmp_path / "movements.parquet"))
    _save(builders.golden_bom(spark).drop("CLASE"), str(tmp_path / "bom.parquet"))
    with pytest.raises(SchemaMismatch, match="CLASE"):
        refresh_sources(spark, str(tmp_path), out)
    assert read_report_table(spark, out, "movements").count() == 13


def test_movements_snapshot_audit(spark, tmp_path):
    mov, _, _, _ = _inputs(spark, tmp_path)
    out = str(tmp_path / "snapshot")
    audit = snapshot.movements_snapshot(spark, mov, out).collect()[0]
    assert audit["rows"] == len(builders.GOLDEN_MOVEMENTS) and audit["seconds"] > 0 and audit["megabytes"] > 0
    assert audit["path"] == out and audit["source"] == mov
    assert spark.read.parquet(out).schema == MOVEMENTS_SCHEMA
    snapshot.movements_snapshot(spark, mov, out)
    assert spark.read.parquet(out).count() == len(builders.GOLDEN_MOVEMENTS)
    assert spark.read.json(snapshot.audit_path(out)).count() == 1
    kept = {r["ORDEN"] for r in spark.read.parquet(out).collect()}
    assert "0001" in kept and "" in kept


def test_prepack_snapshot_keeps_prepack_rows_newest_first(spark, tmp_path):
    import datetime

    d = datetime.datetime
    rows = builders.prepack(spark, [
        ("1", "1", d(2024, 1, 1), ""), (" 2 ", "2", d(2024, 3, 1), "X"), ("3", "3", None, ""),
        ("4", "4", d(2024, 2, 1), "", "CORTE"), (None, "5", d(2024, 2, 15), ""),
    ])
    src = _save(rows, str(tmp_path / "prepack.parquet"))
    out = str(tmp_path / "prepack_snapshot")
    audit = snapshot.prepack_snapshot(spark, src, out).collect()[0]
    assert audit["rows"] == 4
    got = [(r["ORDEN"], r["ANULADO"]) for r in spark.read.parquet(out).collect()]
    assert sorted(got) == sorted([("000000000001", ""), ("000000000002", "X"), ("000000000003", ""),
                                  ("000000000000", "")])


def test_normalized_store_is_partitioned_by_year(spark, tmp_path):
    raw = builders.golden_movements(spark)
    out = str(tmp_path / "store")
    write_normalized_store(raw, out)
    years = sorted(p for p in os.listdir(out) if p.startswith("ANIO="))
    assert years == ["ANIO=2024", "ANIO=__HIVE_DEFAULT_PARTITION__"]
    back = read_normalized_store(spark, out)
    assert back.columns == NORMALIZED_COLUMNS
    expected = normalize_movements(raw)
    assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))
    write_normalized_store(raw.where("ID < 5"), out)
    assert read_normalized_store(spark, out).count() == 4
    summary = LT.lot_summary(L.trace_origin(read_normalized_store(spark, out)))
    assert summary.count() >= 1
