"""Ready-to-run jobs: each reads the tables it needs from a folder of Parquet
tables (``<tables_dir>/<name>.parquet``) and returns the result DataFrame.

Jobs that produce report files also write them under the session's output
folder (see ``ledgerlens.session``) and return the table they promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import tables as T
from ledgerlens.functions.expressions import invoice_period as invoice_period_expr
from ledgerlens.operators import anomalies as N
from ledgerlens.operators import billing as B
from ledgerlens.operators import categories as C
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import isolation_forest as IF
from ledgerlens.operators import monthly as M
from ledgerlens.operators import reissues as RI
from ledgerlens.operators import revenue as RV
from ledgerlens.operators import years as Y
from ledgerlens.plans import reports as R
from ledgerlens.session import materialised
from ledgerlens.sources import extracts as X
from ledgerlens.sources import files as S

CLIENT_YEAR = ("client", "year")


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return T.invoice_lines(spark, d)


def _files(spark: SparkSession, d: str) -> DataFrame:
    return T.extract_files(spark, d)


def _text(spark: SparkSession, d: str) -> DataFrame:
    return T.extract_text(spark, d)


def _period_lines(spark: SparkSession, d: str) -> DataFrame:
    return S.period_lines(_lines(spark, d), _files(spark, d))


def _metrics(spark: SparkSession, d: str) -> DataFrame:
    return M.monthly_metrics(_period_lines(spark, d))


def _totals(spark: SparkSession, d: str, keys=("year",)) -> DataFrame:
    return FC.monthly_totals(_period_lines(spark, d), keys)


# ---- file listing and raw extracts -------------------------------------------------------

def select_period_files(spark, d):
    return S.select_period_files(_files(spark, d))


def period_lines(spark, d):
    return _period_lines(spark, d)


def period_from_filename(spark, d):
    return S.period_from_filename(_files(spark, d))


def discover_years(spark, d):
    return S.discover_years(_files(spark, d))


def file_inventory(spark, d):
    return S.file_inventory(_files(spark, d), _text(spark, d), _lines(spark, d))


def scan_delimited(spark, d):
    return X.scan_delimited(_text(spark, d))


def coerce_numeric(spark, d):
    return X.coerce_numeric(X.scan_delimited(_text(spark, d)))


def quarantined_lines(spark, d):
    return X.quarantined_lines(_text(spark, d), _files(spark, d))


def ingest_extracts(spark, d):
    return R.ingest_extracts(spark, _text(spark, d), _files(spark, d))


def union_periods(spark, d):
    return R.union_periods(spark, T.branch_text(spark, d), T.branch_files(spark, d))


def merge_reissued_periods(spark, d):
    return R.merge_reissued_periods(spark, _lines(spark, d), _files(spark, d), _text(spark, d))


def invoice_period(spark, d):
    lines = _lines(spark, d)
    return (lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"))
            .select("invoice_id", invoice_period_expr("invoice_id").alias("invoice_period"), "lines"))


def table_shape(spark, d):
    return S.table_shape(_lines(spark, d))


# ---- whole-table descriptions ------------------------------------------------------------

def summary_stats(spark, d):
    return D.summary_stats(_lines(spark, d))


def group_aggregate(spark, d):
    return D.group_aggregate(_lines(spark, d), "category", "amount", "sum")


def period_stats(spark, d):
    return D.period_stats(_lines(spark, d))


def period_extremes(spark, d):
    return D.period_extremes(_lines(spark, d))


def category_stats(spark, d):
    return D.category_stats(_lines(spark, d))


def category_overview(spark, d):
    return D.category_overview(_lines(spark, d))


def price_profile(spark, d):
    return D.price_profile(_lines(spark, d))


def price_outliers(spark, d):
    return D.price_outliers(_lines(spark, d))


def price_by_category(spark, d):
    return D.price_by_category(_lines(spark, d))


def volume_profile(spark, d):
    return D.volume_profile(_lines(spark, d))


def volume_by_category(spark, d):
    return D.volume_by_category(_lines(spark, d))


def top_volume_descriptions(spark, d):
    return D.top_volume_descriptions(_lines(spark, d))


def correlation_matrix(spark, d):
    return D.correlation_matrix(_lines(spark, d))


def quality_profile(spark, d):
    return D.quality_profile(_lines(spark, d)).drop("rows")


def null_counts(spark, d):
    return D.null_counts(_lines(spark, d), T.LINE_COLUMNS)


def period_snapshot(spark, d):
    return D.period_snapshot(_lines(spark, d))


def compare_datasets(spark, d):
    return D.compare_datasets(_period_lines(spark, d), F.col("year") == 2025, F.col("year") == 2024)


def compare_period_categories(spark, d):
    return D.compare_period_categories(_lines(spark, d), "003", "004")


def category_share(spark, d):
    return D.category_share(_lines(spark, d))


def top_by_value(spark, d):
    return D.top_by_value(_lines(spark, d), 10)


def top_category_overview(spark, d):
    return D.top_category_overview(_lines(spark, d), 5)


def period_totals(spark, d):
    return D.period_totals(_period_lines(spark, d), ("year", "month"), "quantity")


def compare_periods(spark, d):
    return D.compare_periods(_lines(spark, d), "003", "004")


# ---- monthly and yearly ------------------------------------------------------------------

def monthly_metrics(spark, d):
    return _metrics(spark, d)


def yearly_summary(spark, d):
    return M.yearly_summary(_metrics(spark, d))


def client_yearly_summary(spark, d):
    return M.yearly_summary(M.monthly_metrics(_period_lines(spark, d), CLIENT_YEAR), CLIENT_YEAR)


def monthly_changes(spark, d):
    return M.monthly_changes(_totals(spark, d))


def monthly_detail(spark, d):
    return M.monthly_detail(_metrics(spark, d))


def price_evolution(spark, d):
    return M.price_evolution(_period_lines(spark, d))


def approx_price_evolution(spark, d):
    return M.approx_price_evolution(_period_lines(spark, d))


def monthly_quality(spark, d):
    return M.monthly_quality(_period_lines(spark, d))


def approx_monthly_invoices(spark, d):
    return M.approx_monthly_invoices(_period_lines(spark, d))


def top_categories(spark, d):
    return C.top_categories(_period_lines(spark, d), 5)


def category_month_matrix(spark, d):
    return _top5_matrix(_period_lines(spark, d))


def category_evolution(spark, d):
    return C.category_evolution(_period_lines(spark, d), 10)


def _yearly_totals(spark, d):
    return Y.yearly_totals(M.yearly_summary(_metrics(spark, d)))


def yearly_totals(spark, d):
    return _yearly_totals(spark, d)


def growth_rates(spark, d):
    return Y.growth_rates(_yearly_totals(spark, d))


def compare_years(spark, d):
    return Y.compare_years(_yearly_totals(spark, d), 2024, 2025)


def compare_year_categories(spark, d):
    pl = _period_lines(spark, d)
    cm = C.category_months(pl.where(F.col("year").isin(2024, 2025)))
    top = C.top_categories(pl, 10, cat_months=cm)
    return Y.compare_year_categories(top.where(F.col("year") == 2024), top.where(F.col("year") == 2025))


def common_months(spark, d):
    return Y.common_months(materialised(_totals(spark, d)))


def seasonal_breakdown(spark, d):
    t = materialised(_totals(spark, d))
    return Y.seasonal_breakdown(t, Y.peak_and_low(t))


def recurring_extremes(spark, d):
    return Y.recurring_extremes(Y.peak_and_low(materialised(_totals(spark, d))))


# ---- forecasts ---------------------------------------------------------------------------

def trend_analysis(spark, d):
    return FC.trend_analysis(_totals(spark, d))


def forecast_revenue(spark, d):
    return FC.forecast_revenue(_totals(spark, d), 3)


def client_forecast_revenue(spark, d):
    return FC.forecast_revenue(_totals(spark, d, CLIENT_YEAR), 3, CLIENT_YEAR)


def forecast_category_revenue(spark, d):
    pl = _period_lines(spark, d)
    cm = materialised(C.category_months(pl))
    matrix = C.category_month_matrix(pl, 20, cat_months=cm)
    months = cm.groupBy("year").agg(F.count_distinct("month").alias("months"))
    return FC.forecast_category_revenue(matrix, months, 3)


def forecast_price(spark, d):
    return FC.forecast_price(_totals(spark, d), 3)


def forecast_summary(spark, d):
    return FC.forecast_summary(materialised(_totals(spark, d)), 3)


def forecast_errors(spark, d):
    actual = _totals(spark, d, CLIENT_YEAR).withColumnRenamed("revenue", "actual")
    return FC.forecast_errors(actual, T.revenue_plan(spark, d))


def forecast_accuracy(spark, d):
    plan = T.revenue_plan(spark, d)
    actual = _totals(spark, d, CLIENT_YEAR).withColumnRenamed("revenue", "actual")
    return FC.forecast_accuracy(FC.forecast_errors(actual, plan), plan)


def trend_line(spark, d):
    return FC.trend_line(_totals(spark, d))


def history_with_forecast(spark, d):
    return FC.history_with_forecast(materialised(_totals(spark, d)), 3)


# ---- anomalies ---------------------------------------------------------------------------

def revenue_anomalies(spark, d):
    return N.revenue_anomalies(_totals(spark, d))


def price_anomalies(spark, d):
    return N.price_anomalies(_totals(spark, d))


def volume_anomalies(spark, d):
    return N.volume_anomalies(_totals(spark, d))


def client_revenue_anomalies(spark, d):
    return N.revenue_anomalies(_totals(spark, d, CLIENT_YEAR), CLIENT_YEAR)


def _top5_matrix(pl: DataFrame) -> DataFrame:
    return C.category_month_matrix(pl, 5, cat_months=materialised(C.category_months(pl)))


def category_anomalies(spark, d):
    return N.category_anomalies(_top5_matrix(_period_lines(spark, d)))


def multivariate_anomalies(spark, d):
    return IF.multivariate_anomalies(_metrics(spark, d))


def anomaly_matrix(spark, d):
    return N.anomaly_matrix(materialised(_totals(spark, d)))


def alerts(spark, d):
    pl = _period_lines(spark, d)
    t = materialised(FC.monthly_totals(pl))
    return N.alerts(N.revenue_anomalies(t), N.price_anomalies(t), N.category_anomalies(_top5_matrix(pl)), "high")


def anomaly_detail(spark, d):
    t = materialised(_totals(spark, d))
    return N.anomaly_detail(N.revenue_anomalies(t), N.price_anomalies(t))


def risk_report(spark, d):
    return R.risk_tables(_period_lines(spark, d))["risk_report"]


def risk_breakdown(spark, d):
    return R.risk_tables(_period_lines(spark, d))["risk_breakdown"]


# ---- report bundles ----------------------------------------------------------------------

def yearly_analysis(spark, d):
    return R.yearly_analysis(spark, _lines(spark, d), _files(spark, d))


def forecast_report(spark, d):
    return R.forecast_report(spark, _lines(spark, d), _files(spark, d))


def anomaly_report(spark, d):
    return R.anomaly_report(spark, _lines(spark, d), _files(spark, d))


def multi_year_report(spark, d):
    return R.multi_year_report(spark, _lines(spark, d), _files(spark, d))


def export_report(spark, d):
    return R.export_report(spark, _lines(spark, d), _files(spark, d))


def file_report(spark, d):
    return R.file_report(spark, _lines(spark, d), _files(spark, d))


def pattern_report(spark, d):
    return R.pattern_report(spark, _lines(spark, d))


def client_reports(spark, d):
    return R.client_reports(spark, _lines(spark, d), _files(spark, d))


# ---- billing operations ------------------------------------------------------------------

def billing_lag(spark, d):
    return B.billing_lag(_period_lines(spark, d))


def invoice_register(spark, d):
    return B.invoice_register(_period_lines(spark, d))


def charge_pairs(spark, d):
    return B.charge_pairs(_period_lines(spark, d))


def delivery_completeness(spark, d):
    return S.delivery_completeness(_files(spark, d), _text(spark, d), _lines(spark, d))


def revenue_history(spark, d):
    return RI.revenue_history(_lines(spark, d), _files(spark, d))


def delivery_delay(spark, d):
    return S.delivery_delay(_files(spark, d))


def reissue_changes(spark, d):
    return R.reissue_changes(spark, _lines(spark, d), _files(spark, d))


def amount_audit(spark, d):
    return R.amount_audit(spark, _period_lines(spark, d))


def charge_catalogue(spark, d):
    return R.charge_catalogue(spark, _lines(spark, d))


def revenue_bridge(spark, d):
    return RV.revenue_bridge(_period_lines(spark, d), 2024, 2025)


def revenue_cube(spark, d):
    return RV.revenue_cube(_period_lines(spark, d))


def plan_accuracy_by_version(spark, d):
    actual = _totals(spark, d, CLIENT_YEAR).withColumnRenamed("revenue", "actual")
    return FC.plan_accuracy_by_version(actual, T.revenue_plan(spark, d))


def forecast_backtest(spark, d):
    return R.forecast_backtest(spark, _period_lines(spark, d), 3)


def export_delimited(spark, d):
    return R.export_delimited(spark, _period_lines(spark, d))


def yearly_documents(spark, d):
    return R.yearly_documents(spark, _period_lines(spark, d))
