"""Queries without a single right output: approximate statistics checked
against brute force, the isolation forest on planted outliers, the risk
report against its detectors, and the report bundles' written tables."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lines import lines_df, month_rows, year_rows
from ledgerlens import jobs
from ledgerlens.operators import anomalies as N
from ledgerlens.operators import categories as C
from ledgerlens.operators import isolation_forest as IF
from ledgerlens.operators import monthly as M
from ledgerlens.plans import reports as R
from ledgerlens.tables import extract_files, invoice_lines


def test_approx_quartiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    approx = {(r.year, r.month): r for r in jobs.approx_price_evolution(spark, d).collect()}
    pl = jobs.period_lines(spark, d).where(F.col("amount").isNotNull())
    exact = {(r.year, r.month): r for r in pl.groupBy("year", "month").agg(
        F.count("amount").alias("n"),
        F.percentile("amount", [0.24, 0.26, 0.49, 0.51, 0.74, 0.76]).alias("q")).collect()}
    assert set(approx) == set(exact)
    for k, a in approx.items():
        e = exact[k]
        assert a.n == e.n
        lo_hi = list(zip(e.q[0::2], e.q[1::2]))
        for value, (lo, hi) in zip((a.q25, a.median, a.q75), lo_hi):
            assert lo - 1e-9 <= value <= hi + 1e-9
        assert a.q25 <= a.median <= a.q75


def test_approx_invoices_within_five_percent(spark):
    d = data_dir("odd")
    approx = {(r.year, r.month): r for r in jobs.approx_monthly_invoices(spark, d).collect()}
    exact = {(r.year, r.month): r for r in jobs.monthly_metrics(spark, d).collect()}
    for k, a in approx.items():
        assert a.records == exact[k].records
        assert abs(a.invoices_approx - exact[k].invoices) <= 0.05 * exact[k].invoices
        assert a.invoices_approx <= a.records


def test_forest_flags_planted_outlier_and_is_deterministic(spark):
    rows = []
    for y in (2024, 2025):
        rows += year_rows(y, lambda m: 10.0 + (m % 3))
    rows += month_rows(2025, 5, 400.0, n=2)  # one month far from the others on every feature
    metrics = M.monthly_metrics(lines_df(spark, rows))
    flagged = IF.multivariate_anomalies(metrics).collect()
    assert (2025, 5) in {(r.year, r.month) for r in flagged}
    assert all(r.anomaly_count == len([f for f in flagged if f.year == r.year]) for r in flagged)
    scores = IF.isolation_scores(metrics, ["year"], "month", ["revenue", "records", "invoices", "avg_price"])
    again = IF.isolation_scores(metrics.repartition(7), ["year"], "month",
                                ["revenue", "records", "invoices", "avg_price"])
    assert sorted(scores.collect()) == sorted(again.collect())


def test_forest_flags_nothing_on_constant_data(spark):
    metrics = M.monthly_metrics(lines_df(spark, year_rows(2025, lambda m: 10.0)))
    assert IF.multivariate_anomalies(metrics).count() == 0


def test_risk_report_matches_its_detectors(spark):
    d = data_dir("sf0.01")
    t = R.risk_tables(jobs.period_lines(spark, d))
    report = {r.year: r for r in t["risk_report"].collect()}
    high_rev = t["revenue_anomalies"].where("anomaly").groupBy("year").count().collect()
    for r in high_rev:
        assert report[r.year].revenue_anomalies == r["count"]
    for r in report.values():
        total = r.revenue_anomalies + r.price_anomalies + r.volume_anomalies + r.multivariate_anomalies
        assert r.total_anomalies_detected == total
        assert r.risk_score == pytest.approx(min(100.0, 50.0 * total / r.months))
        assert r.risk_level == ("high" if r.risk_score > 50 else "medium" if r.risk_score > 20 else "low")
    cats = t["category_anomalies"].groupBy("year").agg(F.sort_array(F.collect_set("category")).alias("c"))
    for r in cats.collect():
        assert report[r.year].affected_categories == r.c
    breakdown = {r.year: r for r in t["risk_breakdown"].collect()}
    alerts = t["alerts_all"].groupBy("year", "severity").count().collect()
    for a in alerts:
        got = breakdown[a.year].high_alerts if a.severity == "high" else breakdown[a.year].medium_alerts
        assert got == a["count"]


def test_bundles_write_and_rerun_overwrites(spark, scratch):
    d = data_dir("sf0.001")
    lines, files = invoice_lines(spark, d), extract_files(spark, d)
    first = R.yearly_analysis(spark, lines, files, root=scratch).collect()
    again = R.yearly_analysis(spark, lines, files, root=scratch).collect()
    assert sorted(first) == sorted(again)
    base = os.path.join(scratch, "yearly_analysis")
    for table in ("monthly_metrics", "monthly_changes", "top_categories", "category_month_matrix",
                  "price_evolution", "monthly_quality", "yearly_summary"):
        assert os.path.isdir(os.path.join(base, table))
    monthly = spark.read.parquet(os.path.join(base, "monthly_metrics"))
    sums = {r.year: r for r in monthly.groupBy("year").agg(F.sum("revenue").alias("r"),
                                                           F.sum("records").alias("n")).collect()}
    for row in again:
        assert row.total_revenue == pytest.approx(sums[row.year].r)
        assert row.total_records == sums[row.year].n


def test_multi_year_report_writes_comparisons(spark, scratch):
    d = data_dir("sf0.001")
    R.multi_year_report(spark, invoice_lines(spark, d), extract_files(spark, d), root=scratch).collect()
    for table in ("growth_rates", "seasonal_breakdown", "recurring_extremes"):
        assert os.path.isdir(os.path.join(scratch, "multi_year_report", table))


def test_alerts_severity_is_exact(spark):
    d = data_dir("sf0.01")
    pl = jobs.period_lines(spark, d)
    t = M.monthly_metrics(pl)
    cat = N.category_anomalies(C.category_month_matrix(pl, 5))
    rev, price = N.revenue_anomalies(t), N.price_anomalies(t)
    everything = N.alerts(rev, price, cat, "all").count()
    high = N.alerts(rev, price, cat, "high").count()
    medium = N.alerts(rev, price, cat, "medium").count()
    assert everything == high + medium
    assert N.alerts(rev, price, cat, "medium").where("severity <> 'medium'").count() == 0


def test_pattern_report_writes_per_file_tables(spark, scratch):
    d = data_dir("sf0.001")
    lines = invoice_lines(spark, d)
    report = R.pattern_report(spark, lines, root=scratch).collect()
    n_files = lines.select("file_id").distinct().count()
    assert len(report) == n_files
    base = os.path.join(scratch, "pattern_report")
    per_file = {"period_extremes": 1, "volume_profile": 1, "correlation_matrix": 16, "null_counts": 15}
    for table, rows_per_file in per_file.items():
        assert spark.read.parquet(os.path.join(base, table)).count() == rows_per_file * n_files
    stats = spark.read.parquet(os.path.join(base, "period_stats"))
    extremes = spark.read.parquet(os.path.join(base, "period_extremes"))
    counts = {r.file_id: r["count"] for r in stats.groupBy("file_id").count().collect()}
    assert all(r.month_count == counts[r.file_id] for r in extremes.collect())


def test_forest_on_a_longer_series_grows_deeper(spark):
    # A made-up series of 40 points, one far from the rest.
    pts = spark.range(40).select(
        F.lit(1).alias("k"), F.col("id").alias("p"),
        F.when(F.col("id") == 7, 500.0).otherwise(F.col("id") % 5 * 1.0).alias("a"),
        (F.col("id") % 3 * 1.0).alias("b"))
    scored = IF.isolation_flags(pts, ["k"], "p", ["a", "b"]).orderBy("anomaly_score").collect()
    assert scored[0].p == 7 and scored[0].is_anomaly
    assert sum(r.is_anomaly for r in scored) <= 4
