"""Command line: each job runs as one command given input and output locations.

    python -m lamitrace.plans.cli lot-report --movements M --prepack P --out DIR
    python -m lamitrace.plans.cli order-report --movements M --prepack P --out DIR
    python -m lamitrace.plans.cli bom-report --movements M --prepack P --product-header H --bom B --out DIR
    python -m lamitrace.plans.cli store --movements M --out DIR
    python -m lamitrace.plans.cli panel --movements M --out DIR      # totals that explore --panel DIR reads
    python -m lamitrace.plans.cli snapshot-movements --source M --out DIR
    python -m lamitrace.plans.cli snapshot-prepack --source P --out DIR
    python -m lamitrace.plans.cli quarantine --movements M --out DIR
    python -m lamitrace.plans.cli explore --movements M [--family] [--by MES] [--metric gcop]
        [--years 2024 2025] [--pattern vidrio] [--classes 261 201] [--warehouses PP04] [--n 20]
    python -m lamitrace.plans.cli lot-recall --movements M --prepack P --product-header H --out DIR
    python -m lamitrace.plans.cli refresh --source FOLDER_OR_JDBC_URL --out DIR [--option user=reader ...]
    python -m lamitrace.plans.cli order --movements M [--prepack P] 100234
    python -m lamitrace.plans.cli lot --store DIR L0042          # reads only the parts that hold the lot
    python -m lamitrace.plans.cli sql --movements M "SELECT CLASE_MOV, COUNT(*) FROM {view} GROUP BY CLASE_MOV"

The same module works under spark-submit; --master is only for local runs.
"""

from __future__ import annotations

import argparse
import sys

from lamitrace.plans import jobs
from lamitrace.session import build_session


def _print_rows(title: str, rows) -> None:
    print(f"== {title}")
    for row in rows:
        print("   " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def _explore(spark, args):
    from lamitrace.operators import explore, lineage
    from lamitrace.operators.normalize import normalize_movements
    from lamitrace.sources.tables import read_table

    years = tuple(args.years) if args.years else None
    classes = args.classes if args.classes is not None else ("261", "201")
    if args.panel:
        return explore.explore_panel(spark.read.parquet(args.panel), classes=classes, years=years, pattern=args.pattern,
                                     by=args.by or "TEXTO_MATE", metric=args.metric, n=args.n)
    mov = normalize_movements(read_table(spark, args.movements, "movements"))
    if args.family:
        warehouses = args.warehouses if args.warehouses is not None else ("PP04",)
        return explore.explore_family(lineage.trace_any(mov), warehouses=warehouses, years=years,
                                      by=args.by or "LOTE", metric=args.metric, n=args.n)
    return explore.explore_movements(mov, classes=classes, years=years, pattern=args.pattern,
                                     by=args.by or "TEXTO_MATE", metric=args.metric, n=args.n)


def _look_up(spark, args) -> None:
    """Print one order, one lot or the answer to a query over the cleaned movements."""
    from lamitrace.operators import explore
    from lamitrace.operators.normalize import normalize_movements
    from lamitrace.operators.prepack import prepack_status
    from lamitrace.operators.sql import run_sql
    from lamitrace.plans.store import read_normalized_store
    from lamitrace.schemas import PREPACK_SCHEMA
    from lamitrace.sources.tables import read_optional_table, read_table

    mov = read_normalized_store(spark, args.store) if args.store else normalize_movements(read_table(spark, args.movements, "movements"))
    if args.job == "sql":
        run_sql(spark, mov, args.what).show(args.n, truncate=False)
    elif args.job == "order":
        pre = read_optional_table(spark, args.prepack, "prepack") if args.prepack else spark.createDataFrame([], PREPACK_SCHEMA)
        explore.order_lookup(mov, prepack_status(pre), args.what).show(args.n, truncate=False)
    else:
        for part in (explore.lot_origin, explore.lot_consumption, explore.lot_recent_movements):
            part(mov, args.what).show(args.n, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lamitrace")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("lot-report", "order-report", "bom-report", "lot-recall"):
        p = sub.add_parser(name)
        p.add_argument("--movements", required=True)
        p.add_argument("--prepack", default=None, help="pre-packing notifications; missing means empty")
        p.add_argument("--out", required=True)
        if name in ("bom-report", "lot-recall"):
            p.add_argument("--product-header", required=True)
        if name == "bom-report":
            p.add_argument("--bom", required=True)
    for name in ("store", "panel", "quarantine"):
        p = sub.add_parser(name)
        p.add_argument("--movements", required=True)
        p.add_argument("--out", required=True)
    p = sub.add_parser("explore", help="top-N rollup of movements, or of family lots with --family")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--movements")
    source.add_argument("--panel", help="totals as the panel command writes them; fast, with estimated counts of orders and lots")
    p.add_argument("--family", action="store_true", help="every movement of family lots, no class filter")
    p.add_argument("--by", default=None)
    p.add_argument("--metric", default="m2", choices=["m2", "gcop", "movimientos"])
    p.add_argument("--years", nargs=2, type=int, default=None)
    p.add_argument("--pattern", default=None, help="case-insensitive regular expression on the description")
    p.add_argument("--classes", nargs="*", default=None, help="movement classes (default 261 201)")
    p.add_argument("--warehouses", nargs="*", default=None, help="warehouses for --family (default PP04)")
    p.add_argument("--n", type=int, default=20)
    for name in ("snapshot-movements", "snapshot-prepack"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="Parquet table, or a jdbc: address")
        p.add_argument("--out", required=True)
        p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="JDBC option, e.g. driver, user or password")
    p = sub.add_parser("refresh", help="snapshot all four sources together")
    p.add_argument("--source", required=True, help="folder of Parquet tables, or a jdbc: address")
    p.add_argument("--out", required=True)
    p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="JDBC option, e.g. driver, user or password")
    for name, what in (("order", "order number"), ("lot", "lot"), ("sql", "query; {view} stands for the cleaned movements")):
        p = sub.add_parser(name)
        p.add_argument("what", help=what)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--movements", help="raw movements, read whole")
        source.add_argument("--store", help="cleaned movements as the store command writes them; fastest for one order or lot")
        p.add_argument("--n", type=int, default=50, help="rows to show")
        if name == "order":
            p.add_argument("--prepack", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"lamitrace-{args.job}", master=args.master)

    if args.job == "lot-report":
        result = jobs.run_lot_report(spark, args.movements, args.prepack, args.out)
    elif args.job == "order-report":
        result = jobs.run_order_report(spark, args.movements, args.prepack, args.out)
    elif args.job == "bom-report":
        result = jobs.run_bom_report(spark, args.movements, args.prepack, args.product_header, args.bom, args.out)
    elif args.job == "lot-recall":
        result = jobs.run_lot_recall(spark, args.movements, args.prepack, args.product_header, args.out)
    elif args.job == "refresh":
        from lamitrace.plans.refresh import refresh_sources

        options = dict(option.split("=", 1) for option in args.option)
        _print_rows("load audit", refresh_sources(spark, args.source, args.out, options).collect())
        return 0
    elif args.job in ("order", "lot", "sql"):
        _look_up(spark, args)
        return 0
    elif args.job == "store":
        print(f"rows written: {jobs.run_normalized_store(spark, args.movements, args.out)}")
        return 0
    elif args.job == "explore":
        _print_rows("explore", _explore(spark, args).collect())
        return 0
    elif args.job == "panel":
        from lamitrace.operators.normalize import normalize_movements
        from lamitrace.plans.store import write_movement_panel
        from lamitrace.sources.tables import read_table

        write_movement_panel(normalize_movements(read_table(spark, args.movements, "movements")), args.out)
        return 0
    elif args.job == "quarantine":
        from lamitrace.plans.store import write_parse_rejects
        from lamitrace.sources.tables import read_table

        write_parse_rejects(read_table(spark, args.movements, "movements"), args.out)
        print(f"rejected rows: {spark.read.parquet(args.out).count()}")
        return 0
    else:
        from lamitrace.sources import snapshot

        load = snapshot.movements_snapshot if args.job == "snapshot-movements" else snapshot.prepack_snapshot
        _print_rows("load audit", load(spark, args.source, args.out, properties=dict(option.split("=", 1) for option in args.option)).collect())
        return 0

    print(f"tables written under {result.run_dir}: {result.counts}")
    for title, rows in result.totals.items():
        _print_rows(title, rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
