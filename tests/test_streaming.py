"""Streaming ingest: a replayed micro-batch changes nothing, and a later-named
file for the same folder and month replaces the earlier file's lines.

File names and extract lines below are made up for the tests."""

import os

from pyspark.sql import Row

from ledgerlens.streaming import ingest as SI
from ledgerlens.streaming import monthly as SM

HEADER = "MANDT|FACTURA|RUBRO|SECUENCIA|BLOQUE_FACTURA|ID_SUBTOTAL|DESC_RUBRO|PRECIO_UNI|PRECIO_TOTAL|PRECIO_DESC|CANTIDAD|MONTO_IVA|TARIFA|CONSU_HID|MONTO_NEG"


def _line(i: int, amount: str) -> str:
    return f"100|001-003-{i:09d}|AP01|1|A|1|Agua|2.0|{amount}|0|5|0|1||"


def _files(spark):
    return spark.createDataFrame([
        Row(file_id=1, path="z1/Datalle 0325.txt", file_name="Datalle 0325.txt", size_bytes=1),
        Row(file_id=2, path="z1/Datalle 0325_2.txt", file_name="Datalle 0325_2.txt", size_bytes=1),
        Row(file_id=3, path="z1/Datalle 0325 V02.txt", file_name="Datalle 0325 V02.txt", size_bytes=1)])


def _raw(spark, file_id, lines):
    return spark.createDataFrame([Row(file_id=file_id, line_number=i + 1, line=t) for i, t in enumerate(lines)],
                                 SI.RAW_SCHEMA)


def test_ingest_batches_replay_and_replace(spark, scratch):
    files = _files(spark)
    paths = SI.IngestPaths(spark, lines=os.path.join(scratch, "out", "lines"), state=os.path.join(scratch, "state"))
    first = _raw(spark, 1, [HEADER, _line(1, "10.00"), _line(2, "20.00"), _line(2, "20.00")])
    SI._process_batch(spark, files, paths, first, 0)
    SI._process_batch(spark, files, paths, first, 0)  # the same batch again, as after a restart
    got = SI.read_ingested(spark, paths).collect()
    assert sorted(r.amount for r in got) == [10.0, 20.0, 20.0]
    reissue = _raw(spark, 3, [HEADER, _line(9, "99.00")])
    SI._process_batch(spark, files, paths, reissue, 1)
    assert sorted(r.file_id for r in SI.read_ingested(spark, paths).collect()) == [1, 1, 1]
    correction = _raw(spark, 2, [HEADER, _line(1, "11.00"), "broken|line"])
    SI._process_batch(spark, files, paths, correction, 2)
    SI._process_batch(spark, files, paths, correction, 2)
    got = SI.read_ingested(spark, paths).collect()
    assert [(r.file_id, r.amount, r.year, r.month) for r in got] == [(2, 11.0, 2025, 3)]
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [(r.file_id, r.line_number, r.field_count) for r in bad] == [(2, 3, 2)]
    # A later correction with no loadable line empties the month.
    files = files.unionByName(spark.createDataFrame([Row(file_id=4, path="z1/Datalle 0325_3.txt",
                                                         file_name="Datalle 0325_3.txt", size_bytes=1)]))
    SI._process_batch(spark, files, paths, _raw(spark, 4, [HEADER, "only|two"]), 3)
    assert SI.read_ingested(spark, paths).count() == 0
    assert [(r.file_id, r.line_number) for r in spark.read.parquet(paths.quarantine).collect()] == [(4, 2)]


def test_monthly_batches_replay_and_replace(spark, scratch):
    files = _files(spark)
    paths = SM.MonthlyPaths(spark, metrics=os.path.join(scratch, "m"), state=os.path.join(scratch, "s"))
    schema = ("file_id bigint, client string, invoice_id string, category string, line_no bigint, block string, "
              "subtotal_id bigint, description string, unit_price double, amount double, discount double, "
              "quantity double, tax double, tariff string, consumption string, negative_amount string")

    def rows(file_id, amounts):
        return spark.createDataFrame(
            [(file_id, "100", f"001-003-{i}", "AP01", 1, "A", 1, "Agua", 2.0, a, 0.0, 5.0, 0.0, "1", None, None)
             for i, a in enumerate(amounts)], schema)

    base = rows(1, [10.0, 20.0, 30.0])
    SM._process_batch(spark, files, paths, base, 0)
    SM._process_batch(spark, files, paths, base, 0)
    m = SM.read_metrics(spark, paths).first()
    assert (m.records, m.revenue, m.invoices, m.median_price) == (3, 60.0, 3, 20.0)
    SM._process_batch(spark, files, paths, rows(2, [5.0]), 1)
    m = SM.read_metrics(spark, paths).first()
    assert (m.records, m.revenue, m.invoices, m.median_price) == (1, 5.0, 1, 5.0)


def test_backlog_is_one_batch(spark, scratch):
    """Files that arrived together share one round of jobs; the greatest name counts."""
    landing = os.path.join(scratch, "landing")
    rows = [(i, f"001-003-{i}", float(i), 1.0) for i in (1, 2, 3)]
    spark.createDataFrame(rows, "file_id long, invoice_id string, amount double, quantity double").write.partitionBy(
        "file_id").parquet(landing)
    paths = SM.MonthlyPaths(spark, metrics=os.path.join(scratch, "m"), state=os.path.join(scratch, "s"))
    SM.start_monthly_stream(spark, landing, _files(spark), paths).awaitTermination()
    assert [n for n in os.listdir(paths.arrivals) if n.startswith("batch=")] == ["batch=0"]
    assert [(m.records, m.revenue) for m in SM.read_metrics(spark, paths).collect()] == [(1, 2.0)]
