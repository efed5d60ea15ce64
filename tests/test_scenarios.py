"""Scenarios with known results: a rising year, a July dip, a constant year,
two years, quality faults and the small comparison tables."""

import math

import pytest
from pyspark.sql import functions as F

from lines import lines_df, line, month_rows, year_rows
from ledgerlens.operators import anomalies as N
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import monthly as M
from ledgerlens.operators import years as Y
from ledgerlens.operators import categories as C


def close(a, b, tol=1e-3):
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


@pytest.fixture(scope="module")
def rising(spark):
    return lines_df(spark, year_rows(2025, lambda m: 10 + 0.5 * m))


@pytest.fixture(scope="module")
def july_dip(spark):
    return lines_df(spark, year_rows(2025, lambda m: 5.0 if m == 7 else 10 + 0.5 * m))


def test_rising_year_summary(rising):
    s = M.yearly_summary(M.monthly_metrics(rising)).first()
    assert s.total_revenue == 15900
    assert s.avg_monthly_revenue == 1325 and s.median_monthly_revenue == 1325
    assert close(s.std_monthly_revenue, 172.6026) and close(s.cv_pct, 13.0266)
    assert (s.peak_month, s.low_month, s.months_loaded) == (12, 1, 12)


def test_rising_year_forecast(rising):
    fc = FC.forecast_revenue(FC.monthly_totals(rising), 3).orderBy("horizon").collect()
    for row, want in zip(fc, (1307.5472, 1411.3208, 1518.8679)):
        assert close(row.forecast, want)
        assert close(row.upper_bound - row.forecast, 97.6591)
        assert 0 <= row.lower_bound <= row.forecast <= row.upper_bound
    assert [r.month for r in fc] == [1, 2, 3]
    t = FC.trend_analysis(FC.monthly_totals(rising)).first()
    assert close(t.slope, 50) and t.trend_type == "increasing"
    assert close(t.annual_pct_change, 3.7736) and close(t.seasonality_strength, 22.6415)
    assert t.trend_strength == "weak"


def test_rising_year_category_cv_is_sample(rising):
    top = C.top_categories(rising, 5).orderBy("rank").collect()
    assert [r.category for r in top] == ["AG01", "AL01"]
    assert top[0].cv_monthly == 13.6
    assert top[0].pct_of_total == 60.0


def test_rising_year_revenue_anomalies(rising):
    rows = N.revenue_anomalies(FC.monthly_totals(rising)).orderBy("month").collect()
    assert [r.month for r in rows] == [1, 2, 3, 10, 11, 12]
    assert all(r.severity == "medium" and not r.anomaly for r in rows)


def test_july_dip(july_dip):
    t = FC.monthly_totals(july_dip)
    s = M.yearly_summary(M.monthly_metrics(july_dip)).first()
    assert s.total_revenue == 15050 and close(s.median_monthly_revenue, 1275)
    assert close(s.std_monthly_revenue, 285.3786)
    rows = {r.month: r for r in N.revenue_anomalies(t).collect()}
    assert rows[7].severity == "high" and close(rows[7].z_score, -2.6427)
    assert close(rows[11].z_score, 1.0366) and close(rows[12].z_score, 1.2118)
    fc = FC.forecast_revenue(t, 3).orderBy("horizon").collect()
    for row, want in zip(fc, (1305.9197, 1409.3534, 1516.5370)):
        assert close(row.forecast, want)
    high = N.alerts(N.revenue_anomalies(t), N.price_anomalies(t),
                    N.category_anomalies(C.category_month_matrix(july_dip, 5)), "high")
    revenue_alerts = high.where("type = 'revenue'").collect()
    assert [r.month for r in revenue_alerts] == [7]
    assert "2025-07" in revenue_alerts[0].message and "-2.64" in revenue_alerts[0].message


def test_constant_year_has_no_anomalies(spark):
    flat = lines_df(spark, year_rows(2025, lambda m: 10.0))
    t = FC.monthly_totals(flat)
    assert N.revenue_anomalies(t).count() == 0
    assert N.category_anomalies(C.category_month_matrix(flat, 5)).count() == 0
    assert FC.trend_analysis(t).first().trend_type == "stable"
    assert N.anomaly_matrix(t).agg(F.sum("revenue_flag")).first()[0] == 0


def test_two_years(spark):
    y24 = year_rows(2024, lambda m: 10.0)
    y25 = year_rows(2025, lambda m: 5.0 if m == 7 else 20.0 if m == 8 else 10.0)
    pl = lines_df(spark, y24 + y25)
    summary = M.yearly_summary(M.monthly_metrics(pl))
    got = {r.year: r for r in summary.collect()}
    assert got[2024].total_revenue == 12000 and got[2025].total_revenue == 12500
    assert (got[2025].peak_month, got[2025].low_month) == (8, 7)
    assert (got[2024].peak_month, got[2024].low_month) == (1, 1)
    growth = Y.growth_rates(Y.yearly_totals(summary)).first()
    assert growth.revenue_growth == 4.2
    rec = Y.recurring_extremes(summary).first()
    assert rec.recurring_peak is None
    cmp = {r.metric: r for r in Y.compare_years(Y.yearly_totals(summary), 2024, 2025).collect()}
    assert cmp["revenue"].change_pct == 4.2 and cmp["records"].change_pct == 0.0


def test_recurring_peak(spark):
    rows = []
    for y in (2024, 2025):
        rows += year_rows(y, lambda m: 20.0 if m == 8 else 10.0)
    summary = M.yearly_summary(M.monthly_metrics(lines_df(spark, rows)))
    rec = Y.recurring_extremes(summary).first()
    assert (rec.recurring_peak, rec.recurring_low) == (8, 1)


def test_quality_counts(spark):
    rows = month_rows(2025, 1, 10.0)
    zeros = [r[:9] + (0.0,) + r[10:] for r in rows[:6]]
    pl = lines_df(spark, zeros + rows[6:] + rows[6:11])
    q = M.monthly_quality(pl).first()
    assert q.zero_price == 6 and q.duplicate_records == 5
    # Two of 15 source columns are null on every line.
    assert q.null_percentage == 13.33


def test_compare_periods_two_periods(spark):
    rows = [line(invoice_id=f"001-{p}-{i}", amount=10.0, line_no=i)
            for p, n in (("001", 2), ("002", 3)) for i in range(n)]
    r = D.compare_periods(lines_df(spark, rows), "001", "002").first()
    assert (r.period1_total, r.period2_total, r.difference, r.percentage_change) == (20, 30, 10, 50.0)


def test_compare_periods_absent_period_fails(spark):
    rows = [line(invoice_id="001-001-1")]
    with pytest.raises(Exception, match="no rows"):
        D.compare_periods(lines_df(spark, rows), "001", "009").collect()


@pytest.mark.parametrize("current,change,arrow", [(15.0, 50.0, "↑"), (5.0, -50.0, "↓"), (10.0, 0.0, "↓")])
def test_compare_datasets(spark, current, change, arrow):
    lines = lines_df(spark, month_rows(2025, 1, current) + month_rows(2024, 1, 10.0))
    got = {r.metric: r for r in D.compare_datasets(lines, F.col("year") == 2025, F.col("year") == 2024).collect()}
    assert got["revenue"].change_pct == change and got["revenue"].direction == arrow
    assert got["avg_price"].direction is None


def test_compare_datasets_rounds_one_place(spark):
    lines = lines_df(spark, month_rows(2025, 1, 10.0) + month_rows(2024, 1, 12.0))
    got = {r.metric: r for r in D.compare_datasets(lines, F.col("year") == 2025, F.col("year") == 2024).collect()}
    assert got["revenue"].change_pct == -16.7
