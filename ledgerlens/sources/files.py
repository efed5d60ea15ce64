"""Extract-file listing: which delivered file counts for which month.

Each delivery folder receives one pipe-delimited file of invoice lines per
month, named ``Datalle MMYY.txt``. Reissues (``V02``) are ignored, and when a
folder has several files for one month (e.g. a correction ``_2``), the one
with the greatest name wins. Everything here works on the file listing, which
is small (one row per delivered file); it is broadcast only after a row-count
check, so joining it to the lines never shuffles the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import file_period, rnd, strip_cr
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.session import materialised
from ledgerlens.tables import LINE_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADER

MIB = 1048576.0


def folder_of(path_col: str = "path"):
    """Path before its last '/' (empty for a bare name)."""
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def period_from_filename(files: DataFrame) -> DataFrame:
    """Year and month encoded in every file name, null when it carries none."""
    year, month = file_period("file_name")
    return files.select("file_id", "file_name", year.alias("year"), month.alias("month"))


def period_deliveries(files: DataFrame, prefix: str = "Datalle") -> DataFrame:
    """Delivered files named ``<prefix>... .txt`` with a valid ``MMYY`` period,
    reissues (``V02``) included, with their folder, year and month."""
    name = F.col("file_name")
    year, month = file_period("file_name")
    return (files.where(name.startswith(prefix) & name.endswith(".txt"))
            .select("file_id", folder_of().alias("folder"), "file_name", year.alias("year"),
                    month.alias("month"), *[c for c in ("modified_at",) if c in files.columns])
            .where(F.col("month").between(1, 12)))


def select_period_files(files: DataFrame, prefix: str = "Datalle", reissues: bool = False,
                        year: int | None = None) -> DataFrame:
    """One kept file per (folder, year, month), by the file-name rules.

    Candidates start with ``prefix``, end with ``.txt`` and, unless ``reissues``
    are wanted, do not contain ``V02``; their period must be a valid ``MMYY``, of
    ``year`` if one is given. Within a folder and period the greatest name in
    code-point order is kept.
    """
    candidates = period_deliveries(files, prefix)
    if not reissues:
        candidates = candidates.where(~F.col("file_name").contains("V02"))
    if year is not None:
        candidates = candidates.where(F.col("year") == year)
    best = F.max_by(F.struct("file_id", "file_name"), F.struct("file_name", "file_id"))
    return (candidates.groupBy("folder", "year", "month").agg(best.alias("kept"))
            .select("kept.file_id", "folder", "kept.file_name", "year", "month"))


def delivery_delay(files: DataFrame) -> DataFrame:
    """Per folder and month: the kept file, the days from the month's end (UTC) to
    its delivery, and how many reissues and corrections came after the first
    delivery."""
    period = ["folder", "year", "month"]
    first = F.min("modified_at").over(Window.partitionBy(*period))
    again = F.col("modified_at") > first
    reissue = F.col("file_name").contains("V02")
    later = period_deliveries(files).select(*period, (again & reissue).alias("r"), (again & ~reissue).alias("c"))
    counts = later.groupBy(*period).agg(F.count_if("r").alias("reissues"), F.count_if("c").alias("corrections"))
    kept = select_period_files(files).join(files.select("file_id", "modified_at"), "file_id")
    month_end = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    days = F.unix_micros("modified_at") / F.lit(86400e6) - month_end
    return kept.withColumn("delay_days", days).join(counts, period).select(
        *period, "file_id", "delay_days", "reissues", "corrections")


def delivery_completeness(files: DataFrame, text: DataFrame, lines: DataFrame,
                          short: float = 0.5) -> DataFrame:
    """Every folder's months with the state of their kept file: complete, missing, empty,
    or short (fewer lines than ``short`` times the folder's median).

    A folder's months run without gaps from its first kept period to the latest of any
    folder.
    """
    kept = select_period_files(files).join(
        file_inventory(files, text, lines).select("file_id", F.col("row_count").alias("lines")), "file_id")
    kept = materialised(kept.withColumn("start", F.make_date("year", "month", F.lit(1))))
    folders = kept.groupBy("folder").agg(
        F.min("start").alias("first"), F.median(F.when(F.col("lines") > 0, F.col("lines"))).alias("typical_lines"))
    month = F.sequence("first", "latest", F.expr("interval 1 month"))
    months = folders.crossJoin(F.broadcast(kept.agg(F.max("start").alias("latest")))).select(
        "folder", "typical_lines", F.explode(month).alias("start"))
    count = F.coalesce("lines", F.lit(0))
    status = (F.when(F.col("file_id").isNull(), "missing").when(count == 0, "empty")
              .when(count < short * F.col("typical_lines"), "short").otherwise("complete"))
    return months.join(kept.select("folder", "start", "file_id", "lines"), ["folder", "start"], "left").select(
        "folder", F.year("start").alias("year"), F.month("start").alias("month"), "file_id",
        count.alias("lines"), "typical_lines", status.alias("status"))


def kept_file_periods(files: DataFrame, **selection) -> DataFrame:
    """Kept files as ``(file_id, year, month)``, checked small and marked for broadcast."""
    return bounded_broadcast(select_period_files(files, **selection).select("file_id", "year", "month"), bound=files)


def period_lines(lines: DataFrame, files: DataFrame, **selection) -> DataFrame:
    """Invoice lines of the kept files, tagged with the year and month of their
    file name. Repeated rows are kept; lines of other files are dropped.
    ``selection`` takes the options of ``select_period_files``."""
    return (lines.join(kept_file_periods(files, **selection), "file_id", "inner")
            .select(*LINE_COLUMNS, "year", "month"))


def union_periods(tables: dict[tuple[int, int], DataFrame]) -> DataFrame:
    """Lines of several monthly tables as one, each tagged with its
    ``(year, month)`` and aligned by column name; a column missing from a
    table is null there."""
    tagged = [df.withColumn("year", F.lit(y).cast("int")).withColumn("month", F.lit(m).cast("int"))
              for (y, m), df in sorted(tables.items())]
    if not tagged:
        raise ValueError("no tables to combine")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def discover_years(files: DataFrame) -> DataFrame:
    """Years that have kept files, their number of files, and whether there are
    at least two years. Having no kept file at all is an error."""
    kept = select_period_files(files)
    if kept.limit(1).count() == 0:
        raise ValueError("no extract file with a valid period was found")
    per_year = kept.groupBy("year").agg(F.count(F.lit(1)).alias("files"))
    years = per_year.agg(F.count(F.lit(1)).alias("n_years"))
    return (per_year.crossJoin(F.broadcast(years))
            .select(F.col("year").cast("int"), "files", (F.col("n_years") >= 2).alias("multi_year")))


def file_inventory(files: DataFrame, text: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivered file: path, size in MiB, header columns and exact
    count of data rows, from the raw text when the file is unloaded and from
    the loaded lines otherwise."""
    clean = strip_cr("line")
    raw = (text.groupBy("file_id").agg(
        F.max(F.when(F.col("line_number") == 1, clean)).alias("header_line"),
        F.count_if((F.col("line_number") > 1) & (clean != "")).alias("text_rows")))
    loaded = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    standard = F.array(*[F.lit(h) for h in SOURCE_HEADER])
    empty = F.array().cast("array<string>")
    return (files.select("file_id", "path", "size_bytes")
            .join(raw, "file_id", "left")
            .join(loaded, "file_id", "left")
            .select(
                "file_id", "path",
                rnd(F.col("size_bytes") / F.lit(MIB), 2).alias("size_mb"),
                F.when(F.col("text_rows").isNotNull(),
                       F.coalesce(F.split(F.col("header_line"), r"\|", -1), empty))
                .when(F.col("loaded_rows").isNotNull(), standard)
                .otherwise(empty).alias("header_columns"),
                F.coalesce("text_rows", "loaded_rows", F.lit(0)).cast("bigint").alias("row_count")))


def table_shape(lines: DataFrame) -> DataFrame:
    """Row count of each loaded file and the 15 source column names."""
    names = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    return (lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"))
            .select("file_id", "row_count", names.alias("columns")))
