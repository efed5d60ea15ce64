"""Report bundles: several analyses of the same lines, written as tables.

Each bundle writes its tables to ``<output root>/<bundle>/<table>`` (Parquet,
overwritten on every run, so a rerun replaces its output) and returns the
table it promises, read back from what it wrote, so written and returned
results agree.

The bundles are planned to read the lines as few times as possible: the
small per-month and per-category-month reductions are computed once,
written, and every later table is derived from the written copy. Writing
them also cuts the lineage, so a lost executor never replays the scan of
the lines for a derived table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import rnd
from ledgerlens.operators import anomalies as N
from ledgerlens.operators import catalogue as CG
from ledgerlens.operators import categories as C
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import isolation_forest as IF
from ledgerlens.operators import monthly as M
from ledgerlens.operators import patterns as PT
from ledgerlens.operators import reissues as RI
from ledgerlens.operators import revenue as RV
from ledgerlens.operators import years as Y
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.session import materialised, output_path
from ledgerlens.sources import delimited as DL
from ledgerlens.sources import extracts as X
from ledgerlens.sources import files as S
from ledgerlens.tables import BRANCH_COLUMNS, LINE_COLUMNS, SOURCE_COLUMNS


class TableWriter:
    """Writes the tables of one bundle under one folder and reads them back."""

    def __init__(self, spark: SparkSession, bundle: str, root: str | None = None):
        self.spark = spark
        self.base = root.rstrip("/") + "/" + bundle if root else output_path(spark, bundle)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name, df.columns)

    def has(self, name: str) -> bool:
        """Whether a run has written this table."""
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df


# ---- yearly ------------------------------------------------------------------------------

def yearly_analysis(spark: SparkSession, lines: DataFrame, files: DataFrame,
                    root: str | None = None) -> DataFrame:
    """Yearly report from the delivered files: monthly metrics, changes, top 5
    categories, category-month revenue, price evolution, monthly quality and
    the yearly summary (returned)."""
    return yearly_report(spark, S.period_lines(lines, files), root)


def yearly_report(spark: SparkSession, pl: DataFrame, root: str | None = None,
                  bundle: str = "yearly_analysis") -> DataFrame:
    """The yearly report of period lines (lines tagged with year and month),
    e.g. typed lines parsed from a folder of extract files."""
    out = TableWriter(spark, bundle, root)
    price = out.write("price_evolution", M.price_evolution(pl))
    metrics = out.write("monthly_metrics", M.monthly_metrics(pl, price=price))
    out.write("monthly_changes", M.monthly_changes(metrics))
    cm = out.write("category_months", C.category_months(pl))
    out.write("top_categories", C.top_categories(pl, 5, cat_months=cm))
    out.write("category_month_matrix", C.category_month_matrix(pl, 5, cat_months=cm))
    out.write("monthly_quality", M.monthly_quality(pl))
    return out.write("yearly_summary", M.yearly_summary(metrics))


# ---- forecasts ---------------------------------------------------------------------------

def forecast_report(spark: SparkSession, lines: DataFrame, files: DataFrame, periods: int = 3,
                    root: str | None = None) -> DataFrame:
    """Trends, revenue and price forecasts and the forecast summary per year;
    returns the revenue forecasts."""
    out = TableWriter(spark, "forecast_report", root)
    totals = out.write("monthly_totals", FC.monthly_totals(S.period_lines(lines, files)))
    out.write("trend_analysis", FC.trend_analysis(totals))
    out.write("forecast_price", FC.forecast_price(totals, periods))
    fc = out.write("forecast_revenue", FC.forecast_revenue(totals, periods))
    out.write("forecast_summary", FC.forecast_summary(totals, periods, forecasts=fc))
    return fc


# ---- anomalies ---------------------------------------------------------------------------

def risk_tables(pl: DataFrame, out: TableWriter | None = None) -> dict[str, DataFrame]:
    """Every detector's output, the risk report and its breakdown from period
    lines; written through ``out`` when given."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        return out.write(name, df) if out else df

    def shared(name: str, df: DataFrame) -> DataFrame:
        # Small aggregates that several detectors read: materialised once,
        # in the shared checkpoint folder when nothing is being written.
        if out:
            return out.write(name, df)
        return materialised(df)

    metrics = shared("monthly_metrics", M.monthly_metrics(pl))
    cm = shared("category_months", C.category_months(pl))
    matrix = C.category_month_matrix(pl, 5, cat_months=cm)
    rev = keep("revenue_anomalies", N.revenue_anomalies(metrics))
    price = keep("price_anomalies", N.price_anomalies(metrics))
    vol = keep("volume_anomalies", N.volume_anomalies(metrics))
    cat = keep("category_anomalies", N.category_anomalies(matrix))
    mv = keep("multivariate_anomalies", IF.multivariate_anomalies(metrics))
    report = keep("risk_report", N.risk_report(metrics, rev, price, vol, cat, mv))
    all_alerts = keep("alerts_all", N.alerts(rev, price, cat, "all"))
    breakdown = N.risk_breakdown(report, cat, all_alerts)
    return {"monthly_metrics": metrics, "revenue_anomalies": rev, "price_anomalies": price,
            "volume_anomalies": vol, "category_anomalies": cat, "multivariate_anomalies": mv,
            "risk_report": report, "alerts_all": all_alerts, "risk_breakdown": breakdown}


def anomaly_report(spark: SparkSession, lines: DataFrame, files: DataFrame, severity: str = "high",
                   root: str | None = None) -> DataFrame:
    """Revenue, price, volume, category and multivariate anomalies and the risk
    report per year; returns the alerts of the requested severity."""
    out = TableWriter(spark, "anomaly_report", root)
    t = risk_tables(S.period_lines(lines, files), out)
    out.write("risk_breakdown", t["risk_breakdown"])
    alerts = t["alerts_all"]
    if severity != "all":
        alerts = alerts.where(F.col("severity") == severity)
    return out.write("alerts", alerts)


# ---- across years ------------------------------------------------------------------------

def multi_year_report(spark: SparkSession, lines: DataFrame, files: DataFrame,
                      root: str | None = None) -> DataFrame:
    """Yearly totals (returned); with two or more years also growth rates,
    seasonal breakdown and recurring extremes."""
    out = TableWriter(spark, "multi_year_report", root)
    years = S.discover_years(files)
    multi = bool(years.agg(F.max("multi_year")).first()[0])
    pl = S.period_lines(lines, files)
    metrics = out.write("monthly_metrics", M.monthly_metrics(pl))
    summary = out.write("yearly_summary", M.yearly_summary(metrics))
    totals = out.write("yearly_totals", Y.yearly_totals(summary))
    comparisons = {"growth_rates": Y.growth_rates(totals),
                   "seasonal_breakdown": Y.seasonal_breakdown(metrics, summary),
                   "recurring_extremes": Y.recurring_extremes(summary)}
    for name, table in comparisons.items():
        if multi:
            out.write(name, table)
        elif out.has(name):
            # An earlier run's comparisons no longer hold.
            out.write(name, table.where(F.lit(False)))
    return totals


# ---- full export -------------------------------------------------------------------------

def export_report(spark: SparkSession, lines: DataFrame, files: DataFrame, periods: int = 3,
                  root: str | None = None) -> DataFrame:
    """Yearly summary, monthly detail (returned), top 10 categories, trends,
    revenue forecast, risk report, all alerts and anomaly detail in one place."""
    out = TableWriter(spark, "export_report", root)
    pl = S.period_lines(lines, files)
    t = risk_tables(pl, out)
    metrics = t["monthly_metrics"]
    out.write("yearly_summary", M.yearly_summary(metrics))
    out.write("top_categories", C.top_categories(pl, 10, cat_months=out.read("category_months")))
    out.write("trend_analysis", FC.trend_analysis(metrics))
    out.write("forecast_revenue", FC.forecast_revenue(metrics, periods))
    out.write("anomaly_detail", N.anomaly_detail(t["revenue_anomalies"], t["price_anomalies"]))
    return out.write("monthly_detail", M.monthly_detail(metrics))


# ---- per file ----------------------------------------------------------------------------

def file_report(spark: SparkSession, lines: DataFrame, files: DataFrame, top_n: int = 5,
                root: str | None = None) -> DataFrame:
    """One row per loaded file: size, shape, amount statistics and its top
    categories by revenue."""
    out = TableWriter(spark, "file_report", root)
    fid = ["file_id"]
    stats = D.summary_stats(lines, fid)
    top = (D.ranked_categories(lines, fid, top_n)
           .groupBy("file_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "category"))),
                                               lambda s: s["category"]).alias("top_categories")))
    records = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    listing = bounded_broadcast(files.select("file_id", "path", "size_bytes"), bound=files)
    report = (records.join(listing, "file_id", "inner").join(stats, "file_id", "inner")
              .join(top, "file_id", "left")
              .select("file_id", "path",
                      rnd(F.col("size_bytes") / F.lit(S.MIB), 2).alias("size_mb"), "records",
                      F.lit(len(SOURCE_COLUMNS)).alias("column_count"),
                      F.col("count").alias("amount_count"), F.col("sum").alias("amount_sum"),
                      F.col("mean").alias("amount_mean"), F.col("median").alias("amount_median"),
                      F.col("std").alias("amount_std"), F.col("min").alias("amount_min"),
                      F.col("max").alias("amount_max"),
                      F.coalesce("top_categories", F.array().cast("array<string>")).alias("top_categories")))
    return out.write("file_report", report)


def pattern_report(spark: SparkSession, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Per loaded file: quality, repeats, descriptions, categories and amount
    outliers (returned), plus per-file period statistics and extremes, category,
    price and volume profiles, correlations and null counts."""
    out = TableWriter(spark, "pattern_report", root)
    stats = out.write("part_statistics", PT.part_statistics(lines))
    for name, table in {**PT.part_tables(stats), **PT.cell_tables(lines)}.items():
        out.write(name, table)
    return out.write("pattern_report", PT.file_patterns(lines, stats, out.read("price_profile")))


# ---- per client --------------------------------------------------------------------------

def client_reports(spark: SparkSession, lines: DataFrame, files: DataFrame, n: int = 10,
                   years: tuple[int, int] = (2024, 2025), periods: tuple[str, str] = ("003", "004"),
                   root: str | None = None) -> DataFrame:
    """Every client's own report: its leading ``n`` charges with their share (returned),
    comparisons of its years, seasons, billing periods and datasets, and its outliers.

    A client is compared over its own months only, and has no rows in a comparison of
    years or periods that it lacks.
    """
    out = TableWriter(spark, "client_reports", root)
    client, (before, after) = ["client"], years
    pl = S.period_lines(lines, files)

    metrics = out.write("monthly_metrics", M.monthly_metrics(pl, ["client", "year"]))
    summary = out.write("yearly_summary", M.yearly_summary(metrics, ["client", "year"]))
    totals = out.write("yearly_totals", Y.yearly_totals(summary, client))
    out.write("growth_rates", Y.growth_rates(totals, client))
    out.write("compare_years", Y.compare_years(totals, before, after, client))
    out.write("common_months", Y.common_months(metrics, client))
    out.write("seasonal_breakdown", Y.seasonal_breakdown(metrics, summary, client))
    out.write("recurring_extremes", Y.recurring_extremes(summary, client))
    top = out.write("top_categories", C.top_categories(pl.where(F.col("year").isin(*years)), n, ["client", "year"]))
    out.write("compare_year_categories", Y.compare_year_categories(
        top.where(F.col("year") == before), top.where(F.col("year") == after), client))

    # Clients whose files all lost to others still have lines here, without a year.
    every = lines.join(S.kept_file_periods(files), "file_id", "left")
    out.write("compare_datasets", D.compare_datasets(
        every, F.col("year").eqNullSafe(after), F.col("year").eqNullSafe(before), client))
    out.write("compare_periods", D.compare_periods(lines, *periods, client))
    out.write("category_overview", D.category_overview(lines, client))
    out.write("top_volume_descriptions", D.top_volume_descriptions(lines, 10, client))
    out.write("price_outliers", D.price_outliers(lines, client))
    shares = out.write("category_share", D.category_share(lines, client))
    return out.write("top_by_value", D.first_of(
        shares, client, [F.col("total").desc(), F.col("category").asc()], n).select(
        "client", "rank", "category", "total", "share_pct"))


# ---- raw extracts ------------------------------------------------------------------------

def ingest_extracts(spark: SparkSession, text: DataFrame, files: DataFrame,
                    root: str | None = None) -> DataFrame:
    """Parse the kept raw files into typed lines written partitioned by period,
    with malformed lines quarantined beside them; returns the typed lines."""
    out = TableWriter(spark, "ingest_extracts", root)
    X.write_ingest(X.parse_kept_extracts(text, files), out.path("parsed"))
    return X.read_ingest(spark, out.path("parsed"))


def union_periods(spark: SparkSession, text: DataFrame, files: DataFrame,
                  root: str | None = None) -> DataFrame:
    """Combine monthly files of different layouts and delimiters into one table of
    typed lines, written by period beside the malformed ones; returns the typed lines."""
    path, columns = TableWriter(spark, "union_periods", root).path("parsed"), list(BRANCH_COLUMNS.values())
    X.write_ingest(X.parse_branch_files(text, files), path, columns)
    return X.read_ingest(spark, path, columns=columns)


def merge_reissued_periods(spark: SparkSession, lines: DataFrame, files: DataFrame, text: DataFrame,
                           root: str | None = None) -> DataFrame:
    """Merge parsed raw files into the loaded lines so every folder and period
    holds exactly its kept file's lines; returns the lines per kept file."""
    out = TableWriter(spark, "merge_reissued_periods", root)
    X.write_merged(lines, files, text, out.path("lines"))
    merged = X.read_typed_lines(spark, out.path("lines"), [*LINE_COLUMNS, "year", "month"])
    return out.write("merge_counts", X.merge_counts(merged, files))


def export_delimited(spark: SparkSession, pl: DataFrame, delimiter: str = ";", encoding: str = "ISO-8859-1",
                     root: str | None = None) -> DataFrame:
    """Write period lines as delimited text files; returns what they hold, read back."""
    path = TableWriter(spark, "export_delimited", root).path("lines")
    DL.write_delimited(pl, path, delimiter, encoding)
    return DL.read_delimited(spark, path, delimiter, encoding)


# ---- documents, audits and reviews -------------------------------------------------------

def yearly_documents(spark: SparkSession, pl: DataFrame, root: str | None = None) -> DataFrame:
    """The yearly report as one JSON file per year; returns each year's text."""
    out = TableWriter(spark, "yearly_documents", root)
    summary = yearly_report(spark, pl, root, "yearly_documents")
    parts = {"monthly_changes": ("monthly_changes", "month"), "top_categories": ("top_categories", "rank"),
             "price_evolution": ("price_evolution", "month"), "anomalies": ("monthly_quality", "month")}
    docs = summary.select("year", F.struct(*[c for c in summary.columns if c != "year"]).alias("yearly_metrics"))
    for key, (table, order) in parts.items():
        rows = out.read(table)
        item = F.struct(order, *[c for c in rows.columns if c not in ("year", order)])
        docs = docs.join(rows.groupBy("year").agg(F.sort_array(F.collect_list(item)).alias(key)), "year", "left")
        docs = docs.withColumn(key, F.coalesce(key, F.array().cast(docs.schema[key].dataType)))
    text = F.to_json(F.struct("yearly_metrics", *parts), {"ignoreNullFields": "false"})
    (docs.select("year", text.alias("document")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("year").text(out.path("documents")))
    return spark.read.text(out.path("documents")).select(
        F.col("year").cast("int"), F.col("value").alias("document"))


def amount_audit(spark: SparkSession, pl: DataFrame, root: str | None = None) -> DataFrame:
    """Lines whose amount does not follow from price, quantity and discount
    (returned), and totals per month and category."""
    out = TableWriter(spark, "amount_audit", root)
    checked = RV.checked_amounts(pl)
    out.write("totals", RV.audit_totals(checked))
    return out.write("faults", checked.where("fault is not null"))


def charge_catalogue(spark: SparkSession, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Every spelling of the charge descriptions with its clean text, and the
    catalogue (returned)."""
    out = TableWriter(spark, "charge_catalogue", root)
    return out.write("catalogue", CG.charge_catalogue(out.write("spellings", CG.description_spellings(lines))))


def reissue_changes(spark: SparkSession, lines: DataFrame, files: DataFrame,
                    root: str | None = None) -> DataFrame:
    """What each reissued or corrected file changed (returned), and the positions
    that were changed, added or dropped."""
    out = TableWriter(spark, "reissue_changes", root)
    chain = materialised(RI.delivery_chain(lines, files))
    changes = RI.position_changes(lines, chain)
    out.write("positions", changes.where("change != 'same'"))
    return out.write("files", RI.reissue_changes(changes, chain))


def forecast_backtest(spark: SparkSession, pl: DataFrame, periods: int = 3,
                      root: str | None = None) -> DataFrame:
    """Past forecasts beside what followed (returned), and their accuracy per horizon."""
    out = TableWriter(spark, "forecast_backtest", root)
    tested = out.write("forecasts", FC.forecast_backtest(materialised(FC.monthly_totals(pl)), periods))
    out.write("accuracy", FC.backtest_accuracy(tested))
    return tested
