"""Queries that build on several traces of the movements read them once."""

from __future__ import annotations

import os

import pytest

from lamitrace import queries
from lamitrace.operators import explore
from lamitrace.operators.normalize import normalize_movements
from lamitrace.sources.tables import load_movements
from tests import builders


@pytest.mark.parametrize("name", ["dimension_values", "bom_coverage_kpis"])
def test_movements_are_read_once(spark, data_root, monkeypatch, name):
    data = os.path.join(data_root, "sf0.001")
    raw = load_movements(spark, data)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(queries, "load_movements", lambda *_: raw.mapInArrow(counted, raw.schema))
    assert getattr(queries, name)(spark, data).collect()
    assert read.value == raw.count()


def test_choices_of_filters(spark):
    mov = normalize_movements(builders.golden_movements(spark))
    compositions = spark.createDataFrame([("Y3x2",), ("MODMEDx1",), (None,), ("Y3x2",)], "composicion string")
    # L1, L2 and L3 carried family text, so their other materials and warehouses are offered too; L9's are not.
    assert [tuple(r) for r in explore.dimension_values(mov, compositions).collect()] == [
        ("ANIO", "2024"), ("TEXTO_MATE", "MODMED"), ("TEXTO_MATE", "PU Y3"), ("TEXTO_MATE", "PVB"), ("TEXTO_MATE", "pu y3 b"),
        ("ALMACEN", "IM01"), ("ALMACEN", "IM02"), ("ALMACEN", "PP04"), ("ALMACEN", "PT01"), ("composicion", "MODMEDx1"), ("composicion", "Y3x2")]
