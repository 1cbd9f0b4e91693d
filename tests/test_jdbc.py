"""JDBC reads against an embedded in-memory Derby database (no server involved)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lamitrace.plans import cli
from lamitrace.plans.refresh import read_audit, refresh_sources
from lamitrace.plans.reports import read_report_table
from lamitrace.schemas import MOVEMENTS_SCHEMA, PREPACK_SCHEMA, TABLE_SCHEMAS
from lamitrace.sources import jdbc
from lamitrace.sources.snapshot import movements_snapshot_from_frame
from lamitrace.sources.tables import SchemaMismatch
from tests import builders

URL = "jdbc:derby:memory:lamitrace;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def derby(spark):
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("embedded Derby driver not on the classpath")
    def varchar(schema):
        return ", ".join(f"{f.name} VARCHAR(200)" for f in schema.fields if f.dataType.simpleString() == "string")

    mov = builders.golden_movements(spark)
    mov.write.mode("overwrite").format("jdbc").option("url", URL).option("dbtable", "MOVS").option(
        "createTableColumnTypes", varchar(MOVEMENTS_SCHEMA)).options(**DRIVER).save()
    builders.golden_prepack(spark).unionByName(
        builders.prepack(spark, [("9", "900", None, "", "CORTE")])
    ).write.mode("overwrite").format("jdbc").option("url", URL).option("dbtable", "PREPACK").option(
        "createTableColumnTypes", varchar(PREPACK_SCHEMA)).options(**DRIVER).save()
    return URL


def test_parallel_range_read_of_movements(spark, derby):
    df = jdbc.read_movements_jdbc(spark, derby, "MOVS", properties=DRIVER, partition_column="ID",
                                  lower_bound=1, upper_bound=14, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.schema == MOVEMENTS_SCHEMA
    assert sorted(r["ID"] for r in df.collect()) == list(range(1, 14))


def test_prepack_filter_runs_in_the_source(spark, derby):
    df = jdbc.read_prepack_jdbc(spark, derby, "PREPACK", properties=DRIVER)
    assert df.schema == PREPACK_SCHEMA
    assert {r["CLV_MODEL"] for r in df.collect()} == {"PREEMPQ"} and df.count() == 4


def test_snapshot_from_jdbc(spark, derby, tmp_path):
    df = jdbc.read_movements_jdbc(spark, derby, "MOVS", properties=DRIVER)
    audit = movements_snapshot_from_frame(spark, df, str(tmp_path / "snap"), source="MOVS").collect()[0]
    assert audit["rows"] == 13


def _fill(df, table):
    """df as a table. Spark cannot send null texts to Derby, so they are set there."""
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    filled = df.sparkSession.createDataFrame(df.na.fill("<null>", texts).collect(), df.schema)
    filled.write.mode("overwrite").format("jdbc").option("url", URL).option("dbtable", table).option(
        "createTableColumnTypes", ", ".join(f"{c} VARCHAR(200)" for c in texts)).options(**DRIVER).save()
    connection = df.sparkSession._jvm.java.sql.DriverManager.getConnection(URL)
    for c in texts:
        connection.createStatement().execute(f'UPDATE {table} SET "{c}" = NULL WHERE "{c}" = \'<null>\'')
    connection.close()


def _sizes(df) -> list[int]:
    return df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()


def test_ids_with_gaps_give_evenly_filled_ranges(spark, derby):
    # A dense start, a gap of billions, then IDs far apart.
    ids = [*range(1, 301), *range(5_000_000_000, 5_000_000_100), *range(10**12, 10**13, 10**11)]
    rows = builders.movements(spark, [(i, *builders.GOLDEN_MOVEMENTS[0][1:]) for i in ids] + [(7, *builders.GOLDEN_MOVEMENTS[0][1:])])
    _fill(rows, "movements")
    df = jdbc.read_source(spark, derby, "movements", DRIVER)
    assert sorted(r["ID"] for r in df.collect()) == sorted([*ids, 7])
    sizes = _sizes(df)
    assert len(sizes) == 8 and max(sizes) <= 1.2 * len(ids) / 8 and min(sizes) > 0
    assert len(_sizes(jdbc.read_source(spark, derby, "movements", DRIVER, rows_per_query=20))) >= 20


def test_tables_with_text_keys_are_read_in_parallel(spark, derby):
    # Keys in other case, with spaces and quotes, equal ones and none at all.
    keys = [f"{i:04d}" for i in range(60)] + ["7", " 7", "None", "none", "O'Brien", "", None, None] + ["0030"] * 20
    _fill(builders.prepack(spark, [(k, "700", None, "") for k in keys]), "prepack")
    _fill(builders.headers(spark, [(k, "F1", "x") for k in keys]), "product_header")
    _fill(spark.createDataFrame([(k, i, "SL", 0.38, None, 1.0, "c", "K") for i, k in enumerate(keys)], TABLE_SCHEMAS["bom"]), "bom")
    for name, key in (("prepack", "ORDEN"), ("product_header", "MATERIAL"), ("bom", "MATERIAL")):
        df = jdbc.read_source(spark, derby, name, DRIVER)
        assert sorted(map(str, [r[key] for r in df.collect()])) == sorted(map(str, keys))
        assert len([n for n in _sizes(df) if n]) >= 6
    _fill(builders.headers(spark, []), "product_header")
    assert jdbc.read_source(spark, derby, "product_header", DRIVER).count() == 0


def test_all_sources_load_from_a_database(spark, derby, tmp_path):
    _fill(builders.golden_movements(spark), "movements")
    _fill(builders.golden_prepack(spark), "prepack")
    _fill(builders.golden_headers(spark), "product_header")
    _fill(builders.golden_bom(spark), "bom")
    out = str(tmp_path / "sources")
    audit = refresh_sources(spark, derby, out, DRIVER)
    assert audit.columns == ["source", "source_rows", "rows", "distinct_keys", "loaded_at", "seconds", "megabytes", "path"]
    counts = {r["source"]: (r["source_rows"], r["rows"], r["distinct_keys"]) for r in audit.collect()}
    assert counts["movements"] == (13, 13, 13) and counts["prepack"] == (4, 4, 3) and counts["product_header"] == (4, 3, 2)
    # The audit lies beside the snapshots, as returned.
    written = read_audit(spark, out)
    assert sorted(map(str, written.collect())) == sorted(map(str, audit.collect()))
    assert {r["ID"] for r in read_report_table(spark, out, "movements").collect()} == set(range(1, 14))


def test_one_table_loads_from_a_database(spark, derby, tmp_path, capsys):
    _fill(builders.golden_prepack(spark), "prepack")
    cli.main(["snapshot-prepack", "--source", derby, "--out", str(tmp_path / "prepack"), "--option", f"driver={DRIVER['driver']}"])
    assert spark.read.parquet(str(tmp_path / "prepack")).count() == 4 and "rows=4" in capsys.readouterr().out


def test_wrong_types_stop_a_load_before_anything_is_written(spark, derby, tmp_path):
    _fill(builders.golden_bom(spark).withColumn("ESPESOR", F.lit("thick")), "bom")
    with pytest.raises(SchemaMismatch, match="ESPESOR is string, expected double"):
        refresh_sources(spark, derby, str(tmp_path / "none"), DRIVER)
    assert not (tmp_path / "none").exists()
