"""Edge cases: file names, text parsing, null keys, gaps, late starts,
sparse categories, negative totals, long horizons, reordered headers.

File names, invoice numbers and extract lines below are made up for the tests."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lines import line, lines_df, month_rows
from ledgerlens.functions import expressions as E
from ledgerlens.operators import categories as C
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import monthly as M
from ledgerlens.sources import extracts as X
from ledgerlens.sources import files as S

HEADER = "MANDT|FACTURA|RUBRO|SECUENCIA|BLOQUE_FACTURA|ID_SUBTOTAL|DESC_RUBRO|PRECIO_UNI|PRECIO_TOTAL|PRECIO_DESC|CANTIDAD|MONTO_IVA|TARIFA|CONSU_HID|MONTO_NEG"


def files_df(spark, names):
    rows = [Row(file_id=i + 1, path=f"d/{n}", file_name=n, size_bytes=100) for i, n in enumerate(names)]
    return spark.createDataFrame(rows)


def test_period_from_filename(spark):
    names = ["Datalle 0125.txt", "Datalle 0125 V02.txt", "Datalle 0125_2.txt", "Datalle 1321.txt",
             "Datalle resumen.txt", "datalle 1021.txt", "Datalle.txt", "Datalle 012.txt"]
    got = {r.file_name: (r.year, r.month) for r in S.period_from_filename(files_df(spark, names)).collect()}
    assert got["Datalle 0125.txt"] == (2025, 1)
    assert got["Datalle 0125_2.txt"] == (2025, 1)
    assert got["Datalle 1321.txt"] == (2021, 13)
    assert got["datalle 1021.txt"] == (2021, 10)
    assert got["Datalle resumen.txt"] == (None, None)
    assert got["Datalle.txt"] == (None, None)
    assert got["Datalle 012.txt"] == (None, None)


def test_select_period_files(spark):
    names = ["Datalle 0125.txt", "Datalle 0125 V02.txt", "Datalle 0125_2.txt", "Datalle 1321.txt",
             "Datalle 0000.txt", "datalle 0225.txt", "Resumen 0225.txt", "Datalle 0225.txt"]
    kept = {r.file_name: (r.year, r.month) for r in S.select_period_files(files_df(spark, names)).collect()}
    assert kept == {"Datalle 0125_2.txt": (2025, 1), "Datalle 0225.txt": (2025, 2)}


def test_folders_never_compete(spark):
    rows = [Row(file_id=1, path="a/Datalle 0125.txt", file_name="Datalle 0125.txt", size_bytes=1),
            Row(file_id=2, path="b/Datalle 0125.txt", file_name="Datalle 0125.txt", size_bytes=1)]
    assert S.select_period_files(spark.createDataFrame(rows)).count() == 2


def test_discover_years_without_files_fails(spark):
    with pytest.raises(ValueError):
        S.discover_years(files_df(spark, ["Resumen 0125.txt"]))


@pytest.mark.parametrize("text,want", [
    ("41.33", 41.33), (" 3 ", 3.0), ("1e3", 1000.0), ("-6.59", -6.59), (".5", 0.5), ("+2", 2.0),
    ("1,5", None), ("5.00-", None), ("3$", None), ("-", None), ("N/A", None), ("NaN", None),
    ("", None), ("1.2.3", None), ("inf", None)])
def test_numeric_text(spark, text, want):
    got = spark.range(1).select(E.numeric_text(F.lit(text)).alias("v")).first().v
    assert got == want


def test_invoice_period(spark):
    df = spark.createDataFrame([("001-012-057647312",), ("nodash",), ("a-",), ("x-7",)], "i string")
    got = [r.p for r in df.select(E.invoice_period("i").alias("p")).collect()]
    assert got == ["012", None, "", "7"]


def _text_rows(file_id, lines):
    return [Row(file_id=file_id, line_number=i + 1, line=t) for i, t in enumerate(lines)]


def test_scan_binds_reordered_header_and_quotes(spark):
    cols = HEADER.split("|")
    reordered = [cols[2], cols[0]] + cols[3:] + [cols[1]]
    line1 = ["AP01", "100", "1", "A", "1", '"Agua | cobro"', "2.0", "10.50", "0", "5", "0", "1", "", "", "001-001-1"]
    text = spark.createDataFrame(
        _text_rows(7, ["|".join(reordered) + "\r", "|".join(line1) + "\r", "", "a|b|c"]))
    rows = X.scan_delimited(text).orderBy("line_number").collect()
    assert len(rows) == 2
    first = rows[0]
    assert (first.client, first.invoice_id, first.category) == ("100", "001-001-1", "AP01")
    assert first.description == "Agua | cobro" and first.amount == "10.50" and first.field_count == 15
    assert first.consumption is None
    assert rows[1].field_count == 3 and rows[1].client == "b" and rows[1].tax is None


def test_ingest_quarantines_and_types(spark):
    files = spark.createDataFrame([Row(file_id=3, path="d/Datalle 1025.txt", file_name="Datalle 1025.txt",
                                       size_bytes=1),
                                   Row(file_id=4, path="d/Datalle 1025 V02.txt",
                                       file_name="Datalle 1025 V02.txt", size_bytes=1)])
    good = "100|001-010-000000001|AP01|1|A|1|Agua|1,5|5.00-|0|N/A|1e3|1||X"
    text = spark.createDataFrame(_text_rows(3, [HEADER, good, "1|2|3", good]) + _text_rows(4, [HEADER, good]))
    typed = X.ingest_extracts(text, files).orderBy("line_number").collect()
    assert [r.line_number for r in typed] == [2, 4]
    r = typed[0]
    assert (r.year, r.month, r.unit_price, r.amount, r.quantity, r.tax) == (2025, 10, None, None, None, 1000.0)
    assert r.negative_amount == "X" and r.consumption is None and r.line_no == 1
    q = X.quarantined_lines(text, files).collect()
    assert [(x.line_number, x.field_count, x.expected_fields) for x in q] == [(3, 3, 15)]


def test_null_keys_are_dropped(spark):
    rows = [line(category=None, amount=5.0), line(category="AP01", amount=3.0, line_no=2)]
    got = D.group_aggregate(lines_df(spark, rows)).collect()
    assert [(r.category, r.SUM) for r in got] == [("AP01", 3.0)]
    with pytest.raises(ValueError):
        D.group_aggregate(lines_df(spark, rows), aggregation="median")
    with pytest.raises(ValueError):
        D.top_by_value(lines_df(spark, rows), 0)


def test_trailing_space_is_a_different_category(spark):
    rows = [line(category="AP01", amount=1.0), line(category="AP01 ", amount=2.0, line_no=2)]
    assert D.group_aggregate(lines_df(spark, rows)).count() == 2


def test_gap_and_late_start(spark):
    rows = month_rows(2025, 3, 10.0) + month_rows(2025, 4, 20.0) + month_rows(2025, 7, 30.0)
    t = FC.monthly_totals(lines_df(spark, rows))
    ch = {r.month: r for r in M.monthly_changes(t).collect()}
    assert ch[3].revenue_change is None and ch[4].revenue_change == 100.0 and ch[7].revenue_change == 50.0
    fc = FC.forecast_revenue(t, 14).orderBy("horizon").collect()
    assert len(fc) == 14 and [r.month for r in fc][:6] == [8, 9, 10, 11, 12, 1]
    # Months beyond the number of loaded months get a factor of 1: the trend itself.
    fit = t.agg(F.regr_intercept("revenue", "month").alias("a"), F.regr_slope("revenue", "month").alias("b")).first()
    assert abs(fc[4].forecast - max(0.0, fit.a + fit.b * 12)) < 1e-6


def test_category_missing_from_some_months_is_zero_filled(spark):
    rows = month_rows(2025, 1, 10.0) + [line(year=2025, month=2, category="AG01", amount=4.0)]
    m = {(r.category, r.month): r.revenue for r in C.category_month_matrix(lines_df(spark, rows), 5).collect()}
    assert m[("AL01", 2)] == 0.0 and m[("AG01", 2)] == 4.0


def test_negative_totals_give_negative_shares(spark):
    rows = [line(category="SB01", amount=-5.0), line(category="AP01", amount=15.0, line_no=2)]
    got = {r.category: r.share_pct for r in D.category_share(lines_df(spark, rows)).collect()}
    assert got == {"SB01": -50.0, "AP01": 150.0}


def test_price_evolution_single_value(spark):
    rows = [line(amount=7.0), line(amount=None, line_no=2), line(month=2, amount=None)]
    got = {r.month: r for r in M.price_evolution(lines_df(spark, rows)).collect()}
    assert (got[1].avg, got[1].median, got[1].std, got[1].q25) == (7.0, 7.0, 0.0, 7.0)
    assert (got[2].avg, got[2].max) == (0.0, 0.0)


def test_summary_stats_all_null_client(spark):
    rows = [line(client="9", amount=None), line(client="1", amount=2.0, line_no=2),
            line(client="1", amount=4.0, line_no=3)]
    got = {r.client: r for r in D.summary_stats(lines_df(spark, rows)).collect()}
    assert got["9"]["count"] == 0 and got["9"]["sum"] == 0.0 and got["9"]["mean"] is None
    assert got["1"].median == 3.0 and got["1"].std == pytest.approx(1.4142135, rel=1e-6)


def test_correlation_constant_column_is_null(spark):
    rows = [line(amount=float(i), quantity=2.0 * i, tax=1.0, line_no=i) for i in range(1, 6)]
    got = {(r.var1, r.var2): r.correlation_raw for r in D.correlation_matrix(lines_df(spark, rows)).collect()}
    assert got[("amount", "quantity")] == pytest.approx(1.0)
    assert got[("amount", "tax")] is None and got[("tax", "tax")] is None
    assert got[("amount", "amount")] == 1.0


def test_union_periods_aligns_by_name(spark):
    jan = spark.createDataFrame([("001-001-1", 10.0)], "invoice_id string, amount double")
    feb = spark.createDataFrame([(5.0, "001-002-1", "AP01")], "amount double, invoice_id string, category string")
    got = sorted(S.union_periods({(2025, 2): feb, (2025, 1): jan}).collect(), key=lambda r: r.month)
    assert [(r.month, r.amount, r.category) for r in got] == [(1, 10.0, None), (2, 5.0, "AP01")]
    with pytest.raises(ValueError):
        S.union_periods({})


def test_columns_absent_from_the_header_are_null(spark):
    text = spark.createDataFrame([Row(file_id=1, line_number=1, line="MANDT|FACTURA"),
                                  Row(file_id=1, line_number=2, line="100|001-001-1")])
    row = X.scan_delimited(text).first()
    assert (row.client, row.invoice_id, row.category, row.amount, row.field_count) == ("100", "001-001-1", None, None, 2)
