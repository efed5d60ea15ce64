"""Monthly metrics kept current while loaded lines arrive file by file.

Source: a folder where each arriving file's invoice lines land as one
Parquet file; each micro-batch takes the files that have arrived since the
last one, with progress in a checkpoint.

Each micro-batch reduces its files to per-file partial results and stages
them under its batch id:

* per invoice: lines, exact amount and quantity sums (in units) and counts,
  which merge across files into records, revenue, means and the exact
  distinct-invoice count;
* per amount: a value histogram, which merges into the exact median.

Then every period a new file could change is recomputed from the staged
results of the files kept so far and rewritten as a whole (dynamic
overwrite by ``year``/``month``). A file beaten by a later-named one simply
stops being kept, so its lines drop out of its month; a replayed batch
rewrites exactly what it wrote before, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.expressions import from_units, usum
from ledgerlens.operators.distribution import exact_quantiles
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.session import checkpoint_root, output_path
from ledgerlens.streaming.arrivals import (
    arriving_files, has_rows, kept_among_arrived, period_filter, record_arrivals, stage, touched_periods,
    write_per_period,
)
from ledgerlens.tables import LINE_SCHEMA

# Staged per-file results, read with their schema: a stage may hold no file yet.
STAGED_INVOICES_SCHEMA = ("invoice_id string, n bigint, a_sum double, a_n bigint, q_sum double, q_n bigint, "
                          "file_id bigint, batch bigint")
STAGED_AMOUNTS_SCHEMA = "amount double, cnt bigint, file_id bigint, batch bigint"

METRIC_COLUMNS = ["year", "month", "records", "revenue", "invoices", "avg_price", "median_price",
                  "avg_quantity"]


class MonthlyPaths:
    """Where the monthly-metrics stream keeps its output and its state."""

    def __init__(self, spark: SparkSession, metrics: str | None = None, state: str | None = None):
        self.metrics = metrics or output_path(spark, "stream_monthly_metrics", "monthly_metrics")
        self.state = state or f"{checkpoint_root(spark)}/ledgerlens-streams/monthly_metrics"
        self.checkpoint = f"{self.state}/checkpoint"
        self.invoices = f"{self.state}/staged_invoices"
        self.amounts = f"{self.state}/staged_amounts"
        self.arrivals = f"{self.state}/arrivals"


def per_file_invoices(lines: DataFrame) -> DataFrame:
    a, q = F.col("amount"), F.col("quantity")
    return lines.groupBy("file_id", "invoice_id").agg(
        F.count(F.lit(1)).alias("n"), usum(a).alias("a_sum"), F.count(a).alias("a_n"),
        usum(q).alias("q_sum"), F.count(q).alias("q_n"))


def per_file_amounts(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("amount").isNotNull()).groupBy("file_id", "amount")
            .agg(F.count(F.lit(1)).alias("cnt")))


def merge_months(invoices: DataFrame, amounts: DataFrame, kept: DataFrame) -> DataFrame:
    """Monthly metrics from staged per-file results of the kept files."""
    kept = bounded_broadcast(kept)
    inv = invoices.join(kept, ["batch", "file_id"])
    per_invoice = inv.groupBy("year", "month", "invoice_id").agg(
        F.sum("n").alias("n"), F.sum("a_sum").alias("a_sum"), F.sum("a_n").alias("a_n"),
        F.sum("q_sum").alias("q_sum"), F.sum("q_n").alias("q_n"))
    monthly = per_invoice.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("records"), F.sum("a_sum").alias("a_sum"),
        F.sum("a_n").alias("a_n"), F.sum("q_sum").alias("q_sum"), F.sum("q_n").alias("q_n"),
        F.count("invoice_id").alias("invoices"))
    counts = (amounts.join(kept, ["batch", "file_id"]).groupBy("year", "month", F.col("amount").alias("value_seen"))
              .agg(F.sum("cnt").alias("rows_seen")))
    med = exact_quantiles(counts, ["year", "month"], (0.5,)).withColumnRenamed("q_05", "median_price")
    zero = F.lit(0.0)
    return monthly.join(med, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "records",
        F.coalesce(from_units("a_sum"), zero).alias("revenue"), "invoices",
        F.coalesce(from_units(F.try_divide("a_sum", "a_n")), zero).alias("avg_price"),
        F.coalesce("median_price", zero).alias("median_price"),
        F.coalesce(from_units(F.try_divide("q_sum", "q_n")), zero).alias("avg_quantity"))


def _process_batch(spark: SparkSession, files: DataFrame, paths: MonthlyPaths, batch: DataFrame,
                   batch_id: int) -> None:
    if not has_rows(batch):
        return
    stage(per_file_invoices(batch), paths.invoices, batch_id)
    stage(per_file_amounts(batch), paths.amounts, batch_id)
    staged = spark.read.schema(STAGED_INVOICES_SCHEMA).parquet(f"{paths.invoices}/batch={batch_id}")
    ids = record_arrivals(staged, batch_id, paths.arrivals)
    periods = touched_periods(ids, files).persist()
    if has_rows(periods):
        kept = period_filter(kept_among_arrived(spark, paths.arrivals, files), periods)
        inv = spark.read.schema(STAGED_INVOICES_SCHEMA).parquet(paths.invoices)
        amt = spark.read.schema(STAGED_AMOUNTS_SCHEMA).parquet(paths.amounts)
        write_per_period(merge_months(inv, amt, kept), paths.metrics)
    periods.unpersist()


def start_monthly_stream(spark: SparkSession, landing: str, files: DataFrame,
                         paths: MonthlyPaths | None = None, available_now: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start keeping monthly metrics of the lines landing in ``landing``.

    A micro-batch takes at most ``files_per_batch`` files, or a bounded number of bytes.
    """
    paths = paths or MonthlyPaths(spark)
    raw = arriving_files(spark, landing, LINE_SCHEMA, files_per_batch)
    writer = (raw.writeStream.foreachBatch(lambda df, bid: _process_batch(spark, files, paths, df, bid))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_metrics(spark: SparkSession, paths: MonthlyPaths) -> DataFrame:
    return spark.read.parquet(paths.metrics).select(*METRIC_COLUMNS)
