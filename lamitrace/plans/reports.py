"""The three batch reports, each built from one read of its inputs.

A report is a dict of named lazy tables. ``write_tables`` stores them in the folder
of one run and ``publish`` makes them the current report together.
"""

from __future__ import annotations

import copy
import datetime
import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, DEFAULT_LAYERS, Family, LayerRules
from lamitrace.functions import strip_ws
from lamitrace.operators import bom as B
from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators import orders as O
from lamitrace.operators import products as P
from lamitrace.operators.lots import combine_totals
from lamitrace.operators.prepack import order_product_map, prepack_notifications, prepack_status
from lamitrace.session import shared_dir


class BomReport:
    """Every table of the bill-of-materials report and the steps behind them.

    Tables are built on first use only, so asking for one table does not build
    (or analyse) the others.
    """

    def __init__(self, mov: DataFrame, prepack: DataFrame, header: DataFrame, bom: DataFrame,
                 family: Family = DEFAULT_FAMILY, rules: LayerRules = DEFAULT_LAYERS,
                 traced: DataFrame | None = None) -> None:
        self.mov, self.prepack, self.header, self.bom = mov, prepack, header, bom
        self.family, self.rules = family, rules
        if traced is not None:
            self.traced = traced

    # Which steps each step is built from.
    DEPENDS = {
        "products": ("traced", "product_map"),
        "headers": ("products",),
        "family_bom": ("products",),
        "consumption": ("traced",),
        "order_products": ("consumption", "product_map", "headers"),
        "product_bom": ("family_bom", "headers"),
        "bom_summary": ("family_bom",),
        "order_bom": ("order_products", "bom_summary"),
        "layer_composition": ("family_bom",),
        "product_composition": ("layer_composition", "headers"),
        "order_composition": ("order_products", "product_composition"),
    }
    TABLE_NAMES = ("ordenes_zfer", "bom_por_zfer", "receta_orden", "composicion_sl_pc", "ordenes_composicion")

    def with_tables(self, **tables: DataFrame) -> BomReport:
        """A copy whose named steps are replaced (for instance by written tables).

        Steps already built from a replaced step are dropped, so they are built
        again from the replacement.
        """
        stale = set(tables)
        changed = True
        while changed:
            changed = False
            for step, inputs in self.DEPENDS.items():
                if step not in stale and stale.intersection(inputs):
                    stale.add(step)
                    changed = True
        other = copy.copy(self)
        for step in stale:
            other.__dict__.pop(step, None)
        other.__dict__.update(tables)
        return other

    @cached_property
    def traced(self) -> DataFrame:
        return L.trace_origin(self.mov, self.family)

    @cached_property
    def product_map(self) -> DataFrame:
        return order_product_map(self.prepack, self.family)

    @cached_property
    def products(self) -> DataFrame:
        return P.family_products(self.traced, self.product_map)

    @cached_property
    def headers(self) -> DataFrame:
        return P.family_product_headers(self.header, self.products)

    @cached_property
    def family_bom(self) -> DataFrame:
        return P.family_product_bom(self.bom, self.products, self.rules)

    @cached_property
    def consumption(self) -> DataFrame:
        return B.order_consumption(self.traced)

    @cached_property
    def order_products(self) -> DataFrame:
        return B.order_products(self.consumption, self.product_map, self.headers)

    @cached_property
    def product_bom(self) -> DataFrame:
        return B.product_bom(self.family_bom, self.headers)

    @cached_property
    def bom_summary(self) -> DataFrame:
        return B.bom_summary(self.family_bom)

    @cached_property
    def order_bom(self) -> DataFrame:
        return B.order_bom(self.order_products, self.bom_summary)

    @cached_property
    def layer_composition(self) -> DataFrame:
        return B.layer_composition(self.family_bom, self.rules)

    @cached_property
    def product_composition(self) -> DataFrame:
        return B.product_composition(self.layer_composition, self.headers)

    @cached_property
    def order_composition(self) -> DataFrame:
        return B.order_composition(self.order_products, self.product_composition)

    def tables(self) -> dict[str, DataFrame]:
        """The five written tables, under their report names (in TABLE_NAMES order)."""
        return {
            "ordenes_zfer": self.order_products,
            "bom_por_zfer": self.product_bom,
            "receta_orden": self.order_bom,
            "composicion_sl_pc": self.product_composition,
            "ordenes_composicion": self.order_composition,
        }


def lot_report(mov: DataFrame, prepack: DataFrame, family: Family = DEFAULT_FAMILY,
               traced: DataFrame | None = None) -> dict[str, DataFrame]:
    """movimientos, lotes, lotes_ordenes and acompanantes from one origin trace."""
    traced = traced if traced is not None else L.trace_origin(mov, family)
    return {
        "movimientos": traced,
        "lotes": LT.lot_summary(traced),
        "lotes_ordenes": LT.lot_orders(traced, prepack_status(prepack, family)),
        "acompanantes": LT.companion_materials(mov, traced, family),
    }


def order_report(mov: DataFrame, prepack: DataFrame, family: Family = DEFAULT_FAMILY,
                 traced: DataFrame | None = None) -> dict[str, DataFrame]:
    """detalle, resumen_ordenes and recetas from one consumption trace."""
    traced = traced if traced is not None else L.trace_consumption(mov, family)
    detail = O.order_material_detail(mov, traced, family)
    return {
        "detalle": detail,
        "resumen_ordenes": O.order_summary(detail, prepack_status(prepack, family)),
        "recetas": O.recipe_frequency(O.order_recipes(detail)),
    }


def bom_report(mov: DataFrame, prepack: DataFrame, header: DataFrame, bom: DataFrame,
               family: Family = DEFAULT_FAMILY, rules: LayerRules = DEFAULT_LAYERS,
               traced: DataFrame | None = None) -> BomReport:
    """Family orders to products, headers, layers and interlayer compositions."""
    return BomReport(mov, prepack, header, bom, family, rules, traced)


def bom_coverage_kpis(report: BomReport, mov: DataFrame, prepack: DataFrame,
                      family: Family = DEFAULT_FAMILY) -> DataFrame:
    """One row: how far family orders reach products, headers, BOM rows and compositions."""
    count = F.count(F.lit(1))
    notifications = prepack_notifications(prepack, family)
    family_orders = report.traced.select("ORDEN").distinct()
    parts = [
        L.origin_seed_lots(mov, family).agg(count.alias("lotes_semilla")),
        report.traced.agg(F.count_distinct("ORDEN").alias("ordenes_familia"),
                          count.alias("movimientos_familia")),
        notifications.agg(
            count.alias("registros_preempaque"),
            F.count_distinct("ORDEN").alias("ordenes_preempaque"),
            F.count_distinct(strip_ws("ZFER")).alias("zfer_preempaque"),
        ),
        report.product_map.join(family_orders, "ORDEN", "left_semi").agg(
            count.alias("ordenes_familia_con_zfer")),
        report.products.agg(count.alias("zfer_familia")),
        report.headers.agg(F.count("ZFOR").alias("headers_con_zfor")),
        report.headers.groupBy("MATERIAL").count().agg(
            F.count_if(F.col("count") > 1).alias("productos_multi_header")),
        report.family_bom.agg(count.alias("componentes_bom")),
        report.order_products.agg(
            count.alias("filas_ordenes_zfer"),
            F.count_if(F.col("ESTADO_PREEMPAQUE") != F.lit("PREEMPAQUE")).alias("ordenes_sin_zfer"),
        ),
        report.order_bom.agg(count.alias("filas_receta_orden")),
        report.order_composition.agg(count.alias("filas_ordenes_composicion")),
        report.layer_composition.agg(
            count.alias("zfer_con_composicion"),
            F.count_distinct("composicion").alias("composiciones_distintas"),
        ),
    ]
    return combine_totals(*parts)


def bom_coverage_kpis_from_written(report: BomReport, written: dict[str, DataFrame], mov: DataFrame,
                                   prepack: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The coverage KPIs with the report-table counts taken from the written tables."""
    comp = written["composicion_sl_pc"]
    staged = report.with_tables(
        order_products=written["ordenes_zfer"],
        order_bom=written["receta_orden"],
        order_composition=written["ordenes_composicion"],
        layer_composition=comp.select("ZFER_MATERIAL", "composicion").distinct(),
    )
    return bom_coverage_kpis(staged, mov, prepack, family)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    The lineage back to the source is cut, so a lost executor costs a re-read of
    the checkpoint files, not a recomputation from the raw extract.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def new_run(out_dir: str) -> str:
    """A folder of its own for one run of a report; names sort by start time."""
    started = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    return f"{out_dir.rstrip('/')}/run-{started}-{uuid.uuid4().hex[:8]}"


def write_tables(tables: dict[str, DataFrame], run_dir: str) -> dict[str, int]:
    """Write every table under ``run_dir/<name>`` and return the row counts.

    Readers see none of them before ``publish``.
    """
    counts: dict[str, int] = {}
    for name, df in tables.items():
        rows = Observation(f"rows_{name}")
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(f"{run_dir}/{name}")
        counts[name] = int(rows.get["rows"])
    return counts


def publish(spark: SparkSession, run_dir: str, counts: dict[str, int]) -> None:
    """Make all tables of a run the current ones, in one step.

    The step writes the run's ``report.json`` (run and row counts). A run that stops
    earlier has none, and readers stay with the previous one. Earlier runs are kept;
    their folders can be removed once nobody reads them.
    """
    manifest = json.dumps({"run": run_dir.rsplit("/", 1)[-1], "tables": counts})
    spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.text(f"{run_dir}/report.json")


def current_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest published run of a report."""
    manifests = spark.read.text(f"{out_dir.rstrip('/')}/run-*/report.json")
    return f"{out_dir.rstrip('/')}/{manifests.agg(F.max(F.get_json_object('value', '$.run'))).first()[0]}"


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table of the current report under ``out_dir``."""
    return spark.read.parquet(f"{current_run(spark, out_dir)}/{name}")
