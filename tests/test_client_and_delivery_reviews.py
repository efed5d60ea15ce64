"""Reports per client and per file, invoice totals and delivery reviews, on small made-up
tables whose results are worked out by hand."""

from datetime import datetime, timezone

import pytest

from lines import line, lines_df
from ledgerlens.operators import billing as B
from ledgerlens.operators import describe as D
from ledgerlens.operators import reissues as RI
from ledgerlens.plans import reports as R
from ledgerlens.sources import files as S
from ledgerlens.tables import LINE_COLUMNS, SOURCE_COLUMNS

FILES_SCHEMA = ("file_id long, path string, file_name string, size_bytes long, modified_at timestamp")


def delivered(spark, names):
    """Files with ids from 1 in folder ``in``, one delivered each day."""
    return spark.createDataFrame(
        [(i, f"in/{name}", name, 1, datetime(2025, 6, i, tzinfo=timezone.utc)) for i, name in enumerate(names, 1)],
        FILES_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def two_clients(spark):
    """Client 1 has both years and billing periods, client 2 the later ones only."""
    names = ["Datalle 0124.txt", "Datalle 0125.txt", "Datalle 0225.txt"]
    own = [line(file_id=1, client="1", invoice_id="1-003-1", amount=10.0),
           line(file_id=2, client="1", invoice_id="1-004-1", amount=30.0),
           line(file_id=2, client="1", invoice_id="1-004-2", amount=10.0, category="AL01"),
           *(line(file_id=2, client="1", invoice_id=f"1-004-{i}", amount=10.0) for i in range(3, 9)),
           line(file_id=2, client="1", invoice_id="1-004-9", amount=900.0)]
    other = [line(file_id=3, client="2", invoice_id="1-004-7", amount=5.0, category=None)]
    return delivered(spark, names), own, other


def test_a_client_report_ignores_other_clients(spark, two_clients, scratch):
    files, own, other = two_clients
    tables = ["yearly_totals", "growth_rates", "compare_years", "compare_year_categories", "common_months",
              "seasonal_breakdown", "recurring_extremes", "compare_periods", "compare_datasets",
              "category_overview", "price_outliers", "top_volume_descriptions", "top_by_value"]
    found = {}
    for name, rows in {"alone": own, "both": own + other}.items():
        lines = lines_df(spark, rows).select(*LINE_COLUMNS)
        R.client_reports(spark, lines, files, root=f"{scratch}/{name}")
        found[name] = {t: spark.read.parquet(f"{scratch}/{name}/client_reports/{t}") for t in tables}
    for t in tables:
        assert rows_of(found["both"][t].where("client = '1'")) == rows_of(found["alone"][t]), t
        assert found["alone"][t].count() > 0, t

    late = {t: found["both"][t].where("client = '2'") for t in tables}
    assert late["compare_years"].count() == late["compare_periods"].count() == late["top_by_value"].count() == 0
    assert [tuple(r) for r in late["common_months"].collect()] == [("2", 2, 1)]
    revenue = late["compare_datasets"].where("metric = 'revenue'").first()
    assert (revenue.current, revenue.baseline, revenue.change_pct) == (5.0, 0.0, 0.0)
    assert [r.amount for r in found["both"]["price_outliers"].collect()] == [900.0]


def test_pattern_tables_equal_the_single_analyses(spark, scratch):
    rows = [line(file_id=f, line_no=i, amount=a, quantity=q, category=c, description=d, tax=t)
            for f in (1, 2) for i, (a, q, c, d, t) in enumerate([
                (5.0 * f, 1.0, "A", "x", 1.0), (7.0, 2.5, "A", "X", 2.0), (None, None, "B", None, None),
                (-1.0, 3.0, None, "x", 0.5), (0.0, None, "B", "y", 3.0), (7.0, 2.5, "A", "X", 2.0)])]
    rows += [line(file_id=3, amount=None, quantity=None, invoice_id="none", category=None, description=None)]
    lines = lines_df(spark, rows).select(*LINE_COLUMNS)
    report = {r.file_id: r for r in R.pattern_report(spark, lines, scratch).collect()}
    assert (report[1].records, report[1].unique_descriptions, report[1].category_count,
            report[1].dominant_category, report[1].zero_price, report[1].negative_prices) == (6, 3, 3, "A", 1, 1)
    assert (report[3].dominant_category, report[3].category_count, report[3].outlier_count) == (None, 1, 0)
    fid = ["file_id"]
    wanted = {"period_stats": D.period_stats(lines, fid), "period_extremes": D.period_extremes(lines, fid),
              "category_stats": D.category_stats(lines, fid), "price_by_category": D.price_by_category(lines, fid),
              "volume_profile": D.volume_profile(lines, fid), "volume_by_category": D.volume_by_category(lines, fid),
              "correlation_matrix": D.correlation_matrix(lines, keys=fid), "price_profile": D.price_profile(lines, fid),
              "null_counts": D.null_counts(lines, SOURCE_COLUMNS, fid)}
    for name, table in wanted.items():
        written = spark.read.parquet(f"{scratch}/pattern_report/{name}")
        assert written.columns == table.columns, name
        for got, want in zip(rows_of(written), rows_of(table), strict=True):
            assert got == pytest.approx(want, nan_ok=True), name


def test_invoice_register(spark):
    rows = [line(file_id=1, invoice_id="a", amount=10.0), line(file_id=1, invoice_id="a", amount=10.0),
            line(file_id=1, invoice_id="a", amount=4.0), line(file_id=2, invoice_id="a", month=2, amount=None),
            line(file_id=2, client="2", invoice_id="a", month=2, amount=1.0)]
    found = {r.client: r for r in B.invoice_register(lines_df(spark, rows)).collect()}
    assert tuple(found["1"]) == ("1", "a", 2025, 1, 2, 4, 24.0, 0.0, 8.0, 1, 10.0)
    assert tuple(found["2"]) == ("2", "a", 2025, 2, 1, 1, 1.0, 0.0, 2.0, 0, 0.0)


def test_charge_pairs(spark):
    rows = [line(invoice_id=i, category=c) for i, c in [
        ("1", "A"), ("1", "B "), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), ("4", " "), ("4", None)]]
    found = {(r.category, r.companion): tuple(r)[2:] for r in B.charge_pairs(lines_df(spark, rows)).collect()}
    assert found == {("A", "B"): (2, 3, 1, 2 / 3, 2 / 3 / (2 / 4)), ("B", "A"): (2, 2, 0, 1.0, 1 / (3 / 4))}


def test_revenue_history_follows_the_file_that_counts(spark):
    files = delivered(spark, ["Datalle 0125_1.txt", "Datalle 0125_3.txt", "Datalle 0125_2.txt", "Datalle V02 0125.txt"])
    lines = lines_df(spark, [line(file_id=1, amount=10.0), line(file_id=2, amount=7.0), line(file_id=2, amount=1.0),
                             line(file_id=3, amount=99.0)])
    found = [(r.file_id, r.records, r.revenue, r.revenue_change) for r in
             RI.revenue_history(lines, files).orderBy("file_id").collect()]
    assert found == [(1, 1, 10.0, 10.0), (2, 2, 8.0, -2.0)]


def test_months_without_a_whole_file_are_found(spark):
    files = delivered(spark, ["Datalle 1124.txt", "Datalle 1224.txt", "Datalle 0225.txt", "Datalle 0325.txt"])
    lines = lines_df(spark, [line(file_id=f) for f, n in ((1, 10), (2, 12), (3, 4)) for _ in range(n)])
    text = spark.createDataFrame([], "file_id long, line_number long, line string")
    found = [(r.year, r.month, r.lines, r.typical_lines, r.status) for r in
             S.delivery_completeness(files, text, lines).orderBy("year", "month").collect()]
    assert found == [(2024, 11, 10, 10.0, "complete"), (2024, 12, 12, 10.0, "complete"), (2025, 1, 0, 10.0, "missing"),
                     (2025, 2, 4, 10.0, "short"), (2025, 3, 0, 10.0, "empty")]
