"""Audits, bridges, reissues, plan versions and exports on small made-up tables
whose results are worked out by hand."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lines import line, lines_df, month_rows
from ledgerlens.operators import catalogue as CG
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import reissues as RI
from ledgerlens.operators import revenue as RV
from ledgerlens.operators.distribution import exact_quantiles, value_counts
from ledgerlens.operators.repeats import row_repeats
from ledgerlens.plans import reports as R
from ledgerlens.sources import delimited as DL
from ledgerlens.sources import files as S
from ledgerlens.tables import SOURCE_COLUMNS


def listing(spark, names):
    """Files with ids from 1, delivered on the given days of February 2025 (UTC)."""
    rows = [(i, f"in/{name}", name, 1, datetime(2025, 2, day, tzinfo=timezone.utc))
            for i, (name, day) in enumerate(names, 1)]
    return spark.createDataFrame(rows, "file_id long, path string, file_name string, size_bytes long, "
                                       "modified_at timestamp")


def test_quantiles_equal_interpolated_positions(spark):
    values = [(None, 1.0), (None, 2.0), (None, None), ("a", -5.0), ("a", 0.0), ("a", 1e12), ("a", 1e12),
              ("a", 3.5), ("b", None), ("c", 7.0)]
    df = spark.createDataFrame(values, "k string, v double")
    got = {r.k: r[1:] for r in exact_quantiles(value_counts(df, ["k"], "v"), ["k"], (0.0, 0.25, 0.5)).collect()}
    assert got == {None: (1.0, 1.25, 1.5), "a": (-5.0, 0.0, 3.5), "c": (7.0, 7.0, 7.0)}


def test_quantiles_of_many_values_equal_sorting(spark):
    df = spark.range(20000).select((F.rand(7) * 1000 - 300).alias("v"))
    values = sorted(r.v for r in df.collect())
    got = exact_quantiles(value_counts(df, [], "v"), [], (0.5,)).first().q_05
    assert got == pytest.approx((values[9999] + values[10000]) / 2, rel=1e-15)


def test_swapped_nulls_are_no_repeats(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None), (None, None)], "a string, b string")
    r = row_repeats(df, [], ["a", "b"]).first()
    assert (r.rows, r.duplicate_records) == (4, 1)


def test_absent_period_fails_whatever_is_read(spark):
    lines = lines_df(spark, [line(invoice_id="1-003-1")])
    with pytest.raises(Exception, match="has no rows"):
        D.compare_periods(lines, "003", "004").count()


def test_amount_audit(spark):
    rows = [line(line_no=1, amount=10.0, unit_price=2.0, quantity=5.0),
            line(line_no=2, amount=0.0), line(line_no=3, amount=-10.0), line(line_no=4, amount=9.0),
            line(line_no=5, amount=-9.0, unit_price=-2.0, discount=1.0), line(line_no=6, quantity=None)]
    checked = RV.checked_amounts(lines_df(spark, rows))
    assert {r.line_no: (r.fault, r.difference) for r in checked.collect()} == {
        1: (None, 0.0), 2: ("zero", -10.0), 3: ("sign", -20.0), 4: ("size", -1.0), 5: (None, 0.0)}
    assert RV.audit_totals(checked).collect()[0][3:] == (5, 3, -31.0)


def test_revenue_bridge(spark):
    rows = [line(year=2024, amount=10.0, quantity=5.0), line(year=2025, amount=24.0, quantity=8.0),
            line(year=2025, amount=1.0, quantity=None), line(year=2025, month=2, amount=99.0),
            line(year=2024, amount=3.0, quantity=None, category=None)]
    got = {r.category: r[2:] for r in RV.revenue_bridge(lines_df(spark, rows)).collect()}
    assert got["AG01"] == pytest.approx((10.0, 25.0, 6.0, 8.0, 1.0))
    assert got[None] == (3.0, 0.0, 0.0, 0.0, -3.0)
    with pytest.raises(Exception, match="no month is loaded in both"):
        RV.revenue_bridge(lines_df(spark, rows[:1])).collect()


def test_cube_multiplies_cells_not_invoices(spark):
    rows = month_rows(2025, 1, 10.0) + [
        line(invoice_id="both", client=client, month=month, category=None) for client in "12" for month in (2, 3)]
    lines = lines_df(spark, rows)
    # Two categories and their total, and the four cells of the one invoice that overlap.
    assert RV._invoice_cells(lines).count() == 3 + 4
    cube = {(r.client, r.category, r.year, r.month, r.all_categories): r.invoices
            for r in RV.revenue_cube(lines).collect()}
    assert cube[None, None, None, None, True] == 101
    assert cube[None, None, 2025, None, False] == cube["2", None, 2025, None, True] == 1
    assert cube["1", None, 2025, 1, True] == 100 and cube["1", "AG01", None, None, False] == 60


def test_revenue_cube(spark):
    rows = [line(invoice_id="i1", amount=1.0), line(invoice_id="i1", amount=2.0, category=None),
            line(invoice_id="i2", amount=None, client="2", month=2)]
    cube = RV.revenue_cube(lines_df(spark, rows)).collect()
    got = {r[:6]: r[6:] for r in cube}
    assert len(got) == len(cube)
    assert got[None, None, None, None, True, True] == (3, 3.0, 2)
    assert got["1", None, 2025, None, False, True] == (2, 3.0, 1)
    assert got["1", None, 2025, None, False, False] == (1, 2.0, 1)
    assert got[None, "AG01", 2025, 2, True, False] == (1, 0.0, 1)


def test_reissue_changes(spark):
    files = listing(spark, [("Datalle 0125.txt", 1), ("Datalle 0125 V02.txt", 2), ("Datalle 0225.txt", 3)])
    a, b = dict(file_id=1), dict(file_id=2)
    rows = [line(**a, line_no=1, invoice_id="i"), line(**a, line_no=1, invoice_id="i"),
            line(**b, line_no=1, invoice_id="i"), line(**a, line_no=2, invoice_id="i"),
            line(**b, line_no=2, invoice_id="i", amount=4.0), line(**a, line_no=3, invoice_id="i"),
            line(**b, line_no=4, invoice_id="i"), line(file_id=3)]
    lines = lines_df(spark, rows).drop("year", "month")
    chain = RI.delivery_chain(lines, files)
    changes = RI.position_changes(lines, chain)
    assert [r[:] for r in RI.reissue_changes(changes, chain).collect()] == [
        (2, 1, "in", 2025, 1, 1, 1, 1, 1, 40.0, 24.0)]
    assert {r.line_no: (r.change, r.amount_before, r.amount_after) for r in changes.collect()} == {
        1: ("same", 20.0, 10.0), 2: ("changed", 10.0, 4.0), 3: ("dropped", 10.0, None),
        4: ("added", None, 10.0)}


def test_delivery_delay_and_file_options(spark):
    files = listing(spark, [("Datalle 0125.txt", 1), ("Datalle 0125_2.txt", 4), ("Datalle 0125 V02.txt", 9),
                            ("Datalle 0224 V02.txt", 9)])
    assert [r[:] for r in S.delivery_delay(files).collect()] == [("in", 2025, 1, 2, 3.0, 1, 1)]
    assert S.select_period_files(files, year=2024).count() == 0
    assert S.select_period_files(files, reissues=True, year=2024).first().file_id == 4


def test_plan_versions(spark):
    plan = spark.createDataFrame(
        [("1", 2025, 1, 1, 50.0), ("1", 2025, 1, 2, 90.0), ("1", 2025, 2, 2, 10.0), ("1", 2025, 1, 3, None)],
        "client string, year int, month int, version int, planned_revenue double")
    actual = spark.createDataFrame([("1", 2025, 1, 100.0), ("1", 2025, 2, 0.0)],
                                   "client string, year int, month int, actual double")
    got = {r.version: r[2:] for r in FC.plan_accuracy_by_version(actual, plan).collect()}
    assert got == {1: (50.0, 50.0, 50.0, 1, None, 0), 2: (10.0, 10.0, 5.0, 2, 40.0, 1),
                   3: (0.0, 0.0, 0.0, 0, None, 0)}


def test_backtest_uses_earlier_months_only(spark):
    months = [(2024, m, float(10 * m)) for m in (11, 12)] + [(2025, 1, 500.0)]
    series = spark.createDataFrame(months, "year int, month int, revenue double")
    got = FC.forecast_backtest(series, 3).collect()
    assert [(r.year, r.origin_month, r.horizon, r.target_year, r.target_month) for r in got] == [
        (2024, 12, 1, 2025, 1)]
    # The trend gives 130; the first loaded month lies at 110 / 115 of the mean.
    assert got[0].forecast == pytest.approx(130 * 110 / 115) and got[0].actual == 500.0
    assert not got[0].within_bounds


def test_charge_catalogue(spark):
    texts = ["Cargo bÃ¡sico", " CARGO  básico ", "Cargo básico", "Otro", "Otro", " ", None]
    rows = lines_df(spark, [line(category="AG01 ", description=t) for t in texts]
                    + [line(category=" "), line(category="B", description=None)])
    got = {r.category: r[1:] for r in CG.charge_catalogue(CG.description_spellings(rows)).collect()}
    assert got == {"AG01": ("cargo básico", 4, 2, 7), "B": (None, 0, 0, 1)}


def test_delimited_export_comes_back(spark, scratch):
    texts = ['a;b', '"', 'say "x"; y', "back\\slash\\", "two\r\nlines\n", "  edges ", "NA", "null", "007",
             "señal", "€", "\\\"", "", None]
    rows = [line(description=t, amount=0.1 + i, line_no=i) for i, t in enumerate(texts)]
    lines = lines_df(spark, [*rows, rows[0]])
    got = R.export_delimited(spark, lines, root=scratch)
    want = [(2025, 1, *({"€": "?", "": None}.get(v, v) for v in r))
            for r in lines.select(SOURCE_COLUMNS).collect()]
    assert sorted(map(repr, (r[:] for r in got.collect()))) == sorted(map(repr, want))
    with pytest.raises(Exception, match="nowhere"):
        DL.read_delimited(spark, f"{scratch}/nowhere")


def test_yearly_documents(spark, scratch):
    lines = lines_df(spark, month_rows(2025, 1, 10.0, n=5) + month_rows(2024, 3, 1.0, n=5, client="9"))
    docs = {r.year: json.loads(r.document) for r in R.yearly_documents(spark, lines, scratch).collect()}
    assert set(docs) == {2024, 2025}
    assert docs[2025]["yearly_metrics"]["total_revenue"] == 50.0
    assert docs[2025]["monthly_changes"][0]["revenue_change"] is None
    assert [c["category"] for c in docs[2025]["top_categories"]] == ["AG01", "AL01"]
    assert docs[2024]["anomalies"][0]["month"] == 3


def test_single_year_rerun_empties_comparisons(spark, scratch):
    names = [("Datalle 0124.txt", 1), ("Datalle 0125.txt", 2)]
    lines = lines_df(spark, [line(file_id=1), line(file_id=2)]).drop("year", "month")
    R.multi_year_report(spark, lines, listing(spark, names), scratch)
    assert spark.read.parquet(f"{scratch}/multi_year_report/growth_rates").count() == 1
    R.multi_year_report(spark, lines, listing(spark, names[:1]), scratch)
    assert spark.read.parquet(f"{scratch}/multi_year_report/growth_rates").count() == 0
