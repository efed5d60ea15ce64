"""Continuous ingest of raw extract files into the typed lines table.

Source: a folder where each arriving extract file lands as one Parquet file
of its raw lines ``(file_id, line_number, line)``; each micro-batch takes the
files that have arrived since the last one, and Structured Streaming records
its progress in a checkpoint so a restart resumes where it stopped.

Each micro-batch:

1. parses its files exactly like the batch ingest (header binding, quoted
   fields, typing, quarantine) and stages the typed and quarantined lines
   under its batch id;
2. records the batch's file ids under its batch id;
3. for each period a new file could change, rewrites that period of the
   output table from the staged lines of the files kept so far, replacing
   the period as a whole (dynamic overwrite by ``year``/``month``).

Every step overwrites what a replay of the same batch would write, so a
batch repeated after a failure neither drops nor doubles a line. Lines
repeated inside a file stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.session import checkpoint_root, output_path
from ledgerlens.sources import extracts as X
from ledgerlens.streaming.arrivals import (
    arriving_files, has_rows, kept_among_arrived, period_filter, record_arrivals, stage, touched_periods,
    write_per_period,
)
from ledgerlens.tables import SOURCE_COLUMNS

RAW_SCHEMA = "file_id bigint, line_number bigint, line string"

# Staged lines, read with their schema: a stage may hold no file yet.
STAGED_SCHEMA = (
    "line_number bigint, client string, invoice_id string, category string, line_no bigint, "
    "block string, subtotal_id bigint, description string, unit_price double, amount double, "
    "discount double, quantity double, tax double, tariff string, consumption string, "
    "negative_amount string, file_id bigint, malformed boolean, line string, field_count int, "
    "expected_fields int, batch bigint")


class IngestPaths:
    """Where the ingest stream keeps its output and its state."""

    def __init__(self, spark: SparkSession, lines: str | None = None, state: str | None = None):
        self.lines = lines or output_path(spark, "ingest_extracts", "lines")
        self.quarantine = self.lines.rstrip("/") + "_quarantine"
        self.state = state or f"{checkpoint_root(spark)}/ledgerlens-streams/ingest_extracts"
        self.checkpoint = f"{self.state}/checkpoint"
        self.staged = f"{self.state}/staged_lines"
        self.arrivals = f"{self.state}/arrivals"


def _process_batch(spark: SparkSession, files: DataFrame, paths: IngestPaths, batch: DataFrame,
                   batch_id: int) -> None:
    if not has_rows(batch):
        return
    unknown = F.lit(None).cast("int")  # a file's period depends on the files kept
    parsed = X.split_with_layout(batch).withColumns(
        {"malformed": F.col("field_count") != F.col("expected_fields"), "year": unknown, "month": unknown})
    stage(X.typed_and_quarantined(parsed).drop("year", "month"), paths.staged, batch_id)
    ids = record_arrivals(batch, batch_id, paths.arrivals)
    periods = touched_periods(ids, files).persist()
    if has_rows(periods):
        kept = bounded_broadcast(period_filter(kept_among_arrived(spark, paths.arrivals, files), periods))
        staged = spark.read.schema(STAGED_SCHEMA).parquet(paths.staged).join(kept, ["batch", "file_id"])
        write_per_period(staged.where("not malformed").select(
            "file_id", "line_number", "year", "month", *SOURCE_COLUMNS), paths.lines, periods)
        write_per_period(staged.where("malformed").select(
            "file_id", "line_number", "line", "field_count", "expected_fields", "year", "month"),
            paths.quarantine, periods)
    periods.unpersist()


def start_ingest_stream(spark: SparkSession, landing: str, files: DataFrame,
                        paths: IngestPaths | None = None, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start ingesting raw extract files landing in ``landing``.

    ``files`` is the extract-file listing (names give folders and periods).
    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running. A micro-batch takes at most ``files_per_batch``
    files, or a bounded number of bytes.
    """
    paths = paths or IngestPaths(spark)
    raw = arriving_files(spark, landing, RAW_SCHEMA, files_per_batch)
    writer = (raw.writeStream.foreachBatch(lambda df, bid: _process_batch(spark, files, paths, df, bid))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The typed lines table the stream maintains."""
    return X.read_typed_lines(spark, paths.lines)
