"""Sums and raw lines with results worked out by hand. All rows are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlens.functions.expressions import dsum, xmean
from ledgerlens.plans.reports import ingest_extracts, merge_reissued_periods
from ledgerlens.sources.extracts import split_fields
from ledgerlens.tables import LINE_SCHEMA, SOURCE_HEADER


def test_sums_keep_small_and_very_large_values(spark):
    def total(*values):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        return tuple(rows.agg(dsum("v"), xmean("v")).head())

    assert total(0.00004) == (0.00004, 0.00004)
    assert total(1e15, 1e15) == (2e15, 1e15)
    assert total(0.1, 0.2, None) == (0.3, 0.15)
    assert total(None, None) == (None, None)


def test_quotes_inside_fields_are_characters(spark):
    lines = {
        '100|012-1|Tubo 1/2"|5.00': ["100", "012-1", 'Tubo 1/2"', "5.00"],
        '1|"a|b"|2': ["1", "a|b", "2"],
        '"a|b"|"|"|': ["a|b", "|", ""],
        '|"x" y|3"|': ["", '"x" y', '3"', ""],
        'Codo 3/4" x 1/2"|7': ['Codo 3/4" x 1/2"', "7"],
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    for row in rows.select("line", split_fields(F.col("line")).alias("fields")).collect():
        assert row.fields == lines[row.line]


FILES = "file_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp"
TEXT = "file_id bigint, line_number bigint, line string"


def listing(spark, *names):
    return spark.createDataFrame([(i, f"z/{n}", n, 9, datetime(2025, 2, 3))
                                  for i, n in enumerate(names, 1)], FILES)


def test_merge_leaves_nothing_of_a_replaced_file(spark, scratch):
    raw = spark.createDataFrame([
        (1, 1, "|".join(SOURCE_HEADER)),
        (1, 2, '1|001-001-1|AP01|1|A|1|Tubo 1/2"|5|5|0|1|0|1||')], TEXT)
    loaded = spark.createDataFrame([], LINE_SCHEMA)

    def counts(files):
        rows = merge_reissued_periods(spark, loaded, files, raw, scratch).collect()
        return [(r.file_id, r.lines) for r in rows]

    assert counts(listing(spark, "Datalle 0125.txt")) == [(1, 1)]
    assert counts(listing(spark, "Datalle 0125.txt", "Datalle 0125_2.txt")) == [(2, 0)]
    assert [p for p in spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(
        f"{scratch}/merge_reissued_periods/lines").collect()] == []


def test_merge_gathers_a_month_from_all_tasks(spark, scratch):
    """The rows that a task sorts and writes don't depend on how the lines were stored."""
    rows = spark.range(80).selectExpr("1L as file_id", "string(id) as invoice_id").repartition(8)
    loaded = spark.createDataFrame([], LINE_SCHEMA).unionByName(rows, allowMissingColumns=True)
    raw = spark.createDataFrame([], TEXT)
    assert merge_reissued_periods(spark, loaded, listing(spark, "Datalle 0125.txt"), raw, scratch).head().lines == 80
    assert len(spark.read.parquet(f"{scratch}/merge_reissued_periods/lines").inputFiles()) == 1


def test_ingest_without_a_kept_file_has_no_rows(spark, scratch):
    raw = spark.createDataFrame([(1, 1, "|".join(SOURCE_HEADER)), (1, 2, "1|2")], TEXT)
    assert ingest_extracts(spark, raw, listing(spark, "resumen.txt"), scratch).count() == 0
