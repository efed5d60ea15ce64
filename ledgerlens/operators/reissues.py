"""What a reissued or corrected extract file changed against the one before it.

A position is a distinct (invoice, line number) of a file. Its rows are reduced
to a fingerprint of their set, so both files' positions meet in one narrow
shuffle, and repeats and row order don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import from_units, usum, xsum
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.repeats import fingerprint
from ledgerlens.sources.files import period_deliveries
from ledgerlens.tables import SOURCE_COLUMNS

POSITION = ["invoice_id", "line_no"]


def delivery_chain(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded files in delivery order within their folder and month, each with
    the file before and after it; one row per file that has either."""
    order = Window.partitionBy("folder", "year", "month").orderBy("modified_at", "file_id")
    return (period_deliveries(files)
            .join(lines.select("file_id").distinct(), "file_id", "left_semi")
            .select("file_id", "folder", "year", "month",
                    F.lag("file_id").over(order).alias("previous_file_id"),
                    F.lead("file_id").over(order).alias("next_file_id"))
            .where("previous_file_id is not null or next_file_id is not null"))


def position_changes(lines: DataFrame, chain: DataFrame) -> DataFrame:
    """Per compared file and position: ``change`` (same, changed, added or
    dropped) and the position's amounts in both files."""
    one, two = fingerprint(lines, SOURCE_COLUMNS)
    rows = (lines.select("file_id", *POSITION, one.alias("one"), two.alias("two"), "amount")
            .join(bounded_broadcast(chain.select("file_id", "previous_file_id", "next_file_id")), "file_id"))
    chained = ["file_id", "previous_file_id", "next_file_id", *POSITION]
    positions = (rows.groupBy(*chained, "one", "two").agg(usum("amount").alias("units"))
                 .groupBy(*chained).agg(
                     F.struct(F.bit_xor("one"), F.bit_xor("two"), F.count(F.lit(1))).alias("content"),
                     F.sum("units").alias("units")))
    sides = positions.select(*POSITION, "content", "units", F.inline(F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("compared"),
                 F.lit(True).alias("later")),
        F.struct(F.col("next_file_id").alias("compared"), F.lit(False).alias("later")))))
    later = F.col("later")
    both = sides.where("compared is not null").groupBy("compared", *POSITION).agg(
        F.max(F.when(~later, F.col("content"))).alias("before"),
        F.max(F.when(later, F.col("content"))).alias("after"),
        F.sum(F.when(~later, F.col("units"))).alias("units_before"),
        F.sum(F.when(later, F.col("units"))).alias("units_after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "dropped")
              .when(F.col("before") == F.col("after"), "same").otherwise("changed"))
    return both.select(F.col("compared").alias("file_id"), *POSITION, change.alias("change"),
                       from_units("units_before").alias("amount_before"),
                       from_units("units_after").alias("amount_after"))


def reissue_changes(changes: DataFrame, chain: DataFrame) -> DataFrame:
    """Per compared file: positions that stayed the same, changed, were added or
    dropped, and the revenue of both files."""
    counts = changes.groupBy("file_id").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("same", "changed", "added", "dropped")],
        *[xsum(f"amount_{t}").alias(f"revenue_{t}") for t in ("before", "after")])
    return chain.where("previous_file_id is not null").join(counts, "file_id").select(
        "file_id", "previous_file_id", "folder", "year", "month", "same", "changed", "added", "dropped",
        "revenue_before", "revenue_after")


def revenue_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each month's records and revenue right after every delivery that changed them.

    A delivered file counts if its name beats those that its folder had for the month
    until then; it then replaces the file that counted before. One row per such file.
    """
    loaded = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), usum("amount").alias("units"))
    zero = F.lit(0)
    arrived = (period_deliveries(files).where(~F.col("file_name").contains("V02")).join(loaded, "file_id", "left")
               .withColumns({"records": F.coalesce("records", zero), "units": F.coalesce("units", F.lit(0.0))}))
    period = ["year", "month"]
    order = ["modified_at", "file_id"]
    earlier = Window.partitionBy("folder", *period).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    name = F.struct("file_name", "file_id")
    best = F.max(F.struct("file_name", "file_id", "records", "units")).over(earlier)
    counted = arrived.withColumn("before", best).where(
        F.col("before").isNull() | (name > F.struct("before.file_name", "before.file_id")))
    so_far = Window.partitionBy(*period).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    change = {c: F.col(c) - F.coalesce(f"before.{c}", zero) for c in ("records", "units")}
    return counted.select(
        "file_id", *period, F.col("modified_at").alias("reported_at"),
        F.sum(change["records"]).over(so_far).alias("records"),
        from_units(F.sum(change["units"]).over(so_far)).alias("revenue"),
        from_units(change["units"]).alias("revenue_change"))
