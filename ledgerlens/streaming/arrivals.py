"""Shared bookkeeping of the streaming jobs: which files have arrived, and
which of them each folder-period keeps.

A micro-batch takes all files that have arrived since the last one, up to a
number of bytes: a file that arrives alone is processed at once, and a backlog
of thousands costs as much as its data, not a round of jobs for each file.

Every micro-batch records the ids of the files it carried under its own
batch id, overwriting that record, so a batch replayed after a restart
leaves the same record. Its results are staged in the same way. The files
kept so far are the file-name selection applied to the arrived files, so a
later-named file replaces an earlier one as soon as it arrives. A file that
arrives again counts as it was in its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.files import select_period_files

# Most bytes of landed files that one micro-batch takes.
BATCH_BYTES = 8 << 30


def arriving_files(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """The stream of files landing in a folder, in batches of ``files_per_batch`` files,
    or of ``BATCH_BYTES`` if that is None."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else (
        "maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def stage(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows under its batch id, replacing only those."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def record_arrivals(batch: DataFrame, batch_id: int, arrivals_path: str) -> DataFrame:
    """Write the distinct file ids of a batch under its batch id; return them."""
    stage(batch.select("file_id").distinct(), arrivals_path, batch_id)
    return batch.sparkSession.read.schema("file_id bigint").parquet(f"{arrivals_path}/batch={batch_id}")


def write_per_period(df: DataFrame, path: str, periods: DataFrame | None = None) -> None:
    """Write rows of whole periods, replacing only the periods present in ``df``.

    ``periods`` lists every period being replaced; those that receive no row
    are emptied, so a period whose new file has no lines loses the old ones.
    It holds the periods of one micro-batch's files: at most one row per month.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    if periods is None:
        return
    data = df.drop("year", "month")
    written = df.select("year", "month").distinct()
    for r in periods.join(written, ["year", "month"], "left_anti").collect():
        data.limit(0).write.mode("overwrite").parquet(f"{path}/year={r.year}/month={r.month}")


def kept_among_arrived(spark: SparkSession, arrivals_path: str, files: DataFrame) -> DataFrame:
    """``(batch, file_id, year, month)`` of the files kept by the file-name rules among
    those that have arrived so far; ``batch`` is the last that carried the file."""
    arrived = (spark.read.schema("file_id bigint, batch bigint").parquet(arrivals_path)
               .groupBy("file_id").agg(F.max("batch").alias("batch")))
    listing = files.join(arrived, "file_id", "left_semi")
    return (select_period_files(listing).join(arrived, "file_id")
            .select("batch", "file_id", "year", "month"))


def touched_periods(batch_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Candidate periods ``(year, month)`` of the files in a batch."""
    return (select_period_files(files.join(batch_ids, "file_id", "left_semi"))
            .select("year", "month").distinct())


def has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def period_filter(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows of ``df`` in the given ``(year, month)`` periods (one row per month, broadcast)."""
    return df.join(F.broadcast(periods), ["year", "month"], "left_semi")
