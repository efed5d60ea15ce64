"""Raw extract text: parsing, typing, quarantine, ingest and merge.

Raw files arrive as text lines ``(file_id, line_number, line)``. Line 1 of a
file is its header; columns bind by header name, so a reordered header reads
correctly. Fields are split at the delimiter, ``|`` unless another is given; a
double-quoted field may contain it and loses its quotes. Each file's header becomes one small layout row (the
position of every source column), which is broadcast after a size check, so
the lines are parsed where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    NULL_TOKENS, null_token, numeric_text, strip_cr, trim_space, whole_number_text,
)
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.sources.files import kept_file_periods, select_period_files
from ledgerlens.tables import (
    BRANCH_COLUMNS, HEADER_TO_COLUMN, LINE_COLUMNS, NUMERIC_COLUMNS, SOURCE_COLUMNS, WHOLE_NUMBER_COLUMNS,
)

# A field in double quotes, which may hold the delimiter and doubled quotes. A quote
# elsewhere, as in a pipe of 1/2", is a character like others. The pattern never
# steps back, so a field may be of any length.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'

TYPED_COLUMNS = ["file_id", "line_number", "year", "month", *SOURCE_COLUMNS]


def split_fields(line: Column, delimiter: str | Column = "|", undouble: bool = False) -> Column:
    """Fields of a delimited line; quoted fields keep their delimiters and lose their quotes.

    ``delimiter`` is one character other than a letter or digit, or a column of such.
    With ``undouble``, a doubled quote inside a quoted field becomes one.
    """
    sign = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    literal = F.concat(F.lit("\\"), sign)
    field = F.concat(literal, F.lit(f"({_QUOTED}(?="), literal, F.lit(r"|\z)|[^"), literal, F.lit("]*+)"))

    def unquoted(f: Column) -> Column:
        inside = F.substring(f, F.lit(2), F.length(f) - 2)
        inside = F.replace(inside, F.lit('""'), F.lit('"')) if undouble else inside
        return F.when(f.rlike(rf"\A{_QUOTED}\z"), inside).otherwise(f)

    # With a delimiter before the first field too, every match begins with one.
    quoted = F.transform(F.regexp_extract_all(F.concat(sign, line), field, F.lit(1)), unquoted)
    # Only lines with a quote pay for the quote-aware split.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, literal, -1))


def file_layouts(text: DataFrame, headers: DataFrame | None = None,
                 columns: dict[str, str] = HEADER_TO_COLUMN, **splitting) -> DataFrame:
    """One row per file: its header's field count and the 1-based position of
    each of ``columns`` (by header name) in it (0 when absent).

    ``headers`` (``file_id, line``), when a reader already has each file's
    first line, saves looking line 1 up in ``text``.
    """
    header = split_fields(strip_cr(F.col("line")), **splitting)
    first = headers if headers is not None else text.where(F.col("line_number") == 1)
    heads = first.select("file_id", header.alias("header"))
    return heads.select(
        "file_id",
        F.size("header").alias("expected_fields"),
        *[F.array_position("header", h).cast("int").alias(f"pos_{c}") for h, c in columns.items()])


def _data_lines(text: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is dropped."""
    return (text.where(F.col("line_number") > 1)
            .withColumn("clean", strip_cr(F.col("line")))
            .where(F.col("clean") != ""))


def split_with_layout(text: DataFrame, bound: DataFrame | None = None, headers: DataFrame | None = None,
                      columns: dict[str, str] = HEADER_TO_COLUMN, **splitting) -> DataFrame:
    """Data lines split into fields and joined to their file's layout, with
    the field count; ``bound`` caps the number of layouts for the broadcast check.
    ``splitting`` takes the options of ``split_fields``."""
    lines = _data_lines(text).withColumn("fields", split_fields(F.col("clean"), **splitting))
    layouts = file_layouts(text, headers, columns, **splitting)
    return (lines.join(bounded_broadcast(layouts, bound=bound), "file_id", "inner")
            .withColumn("field_count", F.size("fields").cast("int")))


def _field(name: str):
    # Position 0 (column absent from the header) gives index -1, which ``get``
    # turns into null like any index past the end; empty fields are null too.
    return F.nullif(F.get(F.col("fields"), F.col(f"pos_{name}") - 1), F.lit(""))


def scan_delimited(text: DataFrame, delimiter: str = "|") -> DataFrame:
    """Every data line as named text columns, bound by its file's own header.

    Empty fields are null; missing trailing fields are null and extra ones are
    dropped. No type conversion.
    """
    parsed = split_with_layout(text, delimiter=delimiter)
    return parsed.select("file_id", "line_number", "field_count",
                         *[_field(c).alias(c) for c in SOURCE_COLUMNS])


def coerce_numeric(scanned: DataFrame) -> DataFrame:
    """Numbers from the scanned text amounts; anything unparsable is null.

    ``invalid_amount`` marks an amount text that was neither empty nor a
    missing-value token and still failed to parse.
    """
    raw = trim_space(F.col("amount"))
    invalid = (F.col("amount").isNotNull() & (raw != "") & ~raw.isin(NULL_TOKENS)
               & numeric_text("amount").isNull())
    return scanned.select("file_id", "line_number",
                          *[numeric_text(c).alias(c) for c in NUMERIC_COLUMNS],
                          invalid.alias("invalid_amount"))


def _typed(name: str):
    if name in NUMERIC_COLUMNS:
        return numeric_text(name).alias(name)
    if name in WHOLE_NUMBER_COLUMNS:
        return whole_number_text(name).alias(name)
    return null_token(F.col(name)).alias(name)


def _kept_text(text: DataFrame, files: DataFrame) -> DataFrame:
    return text.join(kept_file_periods(files), "file_id", "inner")


def parse_kept_extracts(text: DataFrame, files: DataFrame, headers: DataFrame | None = None,
                        **options) -> DataFrame:
    """Raw lines of the kept files, split and bound to their header, with the
    file's period and a flag for a field count that differs from the header's.
    ``options`` are those of ``split_with_layout``."""
    # Layouts of kept files are at most one per listed file.
    parsed = split_with_layout(_kept_text(text, files), bound=files, headers=headers, **options)
    return parsed.withColumn("malformed", F.col("field_count") != F.col("expected_fields"))


def _with_types(parsed: DataFrame, columns: Sequence[str], *others: str) -> DataFrame:
    """Parsed lines with typed ``columns``, and with ``others`` as they are."""
    scanned = parsed.select("file_id", "line_number", "year", "month", *others,
                            *[_field(c).alias(c) for c in columns])
    return scanned.select("file_id", "line_number", F.col("year").cast("int"),
                          F.col("month").cast("int"), *others, *[_typed(c) for c in columns])


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed parsed lines as typed invoice lines.

    Missing-value tokens become null; text keeps its exact text; numbers parse
    as plain decimals and line/subtotal numbers as whole numbers.
    """
    return _with_types(parsed.where(~F.col("malformed")), SOURCE_COLUMNS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose field count differs from the header's, text as stored."""
    return parsed.where(F.col("malformed")).select(
        "file_id", "line_number", "line", "field_count", F.col("expected_fields").cast("int"))


def ingest_extracts(text: DataFrame, files: DataFrame) -> DataFrame:
    """Typed invoice lines of the kept raw files (one file per folder and
    period), without the quarantined lines."""
    return typed_lines(parse_kept_extracts(text, files))


def parse_branch_files(text: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines of the kept branch files, each split at its file's own ``delimiter`` and
    bound to its own header. Columns that a file lacks are null on its lines."""
    delimiters = bounded_broadcast(files.select("file_id", "delimiter"), bound=files)
    return parse_kept_extracts(text.join(delimiters, "file_id"), files, columns=BRANCH_COLUMNS,
                               delimiter=F.col("delimiter"), undouble=True)


def quarantined_lines(text: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the kept raw files that cannot load because their field count
    differs from their file's header."""
    return quarantine_rows(parse_kept_extracts(text, files))


def typed_and_quarantined(parsed: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """All parsed lines, typed, with ``malformed`` and both field counts; ``line`` holds the
    text of the malformed ones."""
    kept = F.when(F.col("malformed"), F.col("line"))
    rows = _with_types(parsed.withColumn("quarantined", kept), columns,
                       "malformed", "quarantined", "field_count", "expected_fields")
    return rows.withColumnRenamed("quarantined", "line")


def _write_by_period(rows: DataFrame, path: str, *by: str) -> None:
    """Replace a table by rows partitioned by the columns ``by``.

    Each task sorts its rows by these columns. Rebalanced, it gets a bounded number of
    bytes, however large the files are that the rows come from; a large period is
    divided among tasks, and a small one doesn't end in a file from every task.
    """
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(path))


def write_ingest(parsed: DataFrame, path: str, columns: Sequence[str] = SOURCE_COLUMNS) -> None:
    """Write parsed lines in one pass: typed lines in ``malformed=false``, partitioned by
    period, and quarantined ones with their text in ``malformed=true``.

    A rerun replaces its own output and adds nothing.
    """
    _write_by_period(typed_and_quarantined(parsed, columns), path, "malformed", "year", "month")


def read_ingest(spark: SparkSession, path: str, malformed: bool = False,
                columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """The typed lines that ``write_ingest`` wrote, or the quarantined ones."""
    found = (["file_id", "line_number", "line", "field_count", "expected_fields"] if malformed
             else ["file_id", "line_number", "year", "month", *columns])
    schema = ", ".join(f"{c} {_column_type(c)}" for c in dict.fromkeys([*found, "malformed", "year", "month"]))
    return spark.read.schema(schema).parquet(path).where(F.col("malformed") == malformed).select(*found)


def _column_type(name: str) -> str:
    if name in ("year", "month", "field_count", "expected_fields"):
        return "int"
    if name == "malformed":
        return "boolean"
    whole = name in ("file_id", "line_number") or name in WHOLE_NUMBER_COLUMNS
    return "bigint" if whole else "double" if name in NUMERIC_COLUMNS else "string"


def read_typed_lines(spark, path: str, columns: list[str] = TYPED_COLUMNS) -> DataFrame:
    """The written lines; none if no file was kept."""
    schema = ", ".join(f"{c} {_column_type(c)}" for c in columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def merged_lines(lines: DataFrame, files: DataFrame, text: DataFrame) -> DataFrame:
    """The lines table after merging new raw files into the loaded lines.

    Every folder and period holds exactly the lines of its kept file, from
    whichever source has them: loaded lines first, otherwise parsed raw lines.
    """
    loaded = lines.join(kept_file_periods(files), "file_id", "inner").select(*LINE_COLUMNS, "year", "month")
    loaded_ids = lines.select("file_id").distinct()
    # Files that are loaded already are left out before their text is parsed.
    new = text.join(bounded_broadcast(loaded_ids, bound=files), "file_id", "left_anti")
    parsed = ingest_extracts(new, files).select(*LINE_COLUMNS, "year", "month")
    return loaded.unionByName(parsed)


def merge_counts(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Per kept file: its folder, period and number of rows in the merged table."""
    kept = select_period_files(files).select("file_id", "folder", "year", "month")
    counts = merged.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return (kept.join(counts, "file_id", "left")
            .select("folder", F.col("year").cast("int"), F.col("month").cast("int"), "file_id",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def write_merged(lines: DataFrame, files: DataFrame, text: DataFrame, path: str) -> None:
    """Write the merged lines table partitioned by period.

    The whole table is replaced, so merging the same input twice gives the same
    table, and nothing stays of a file that another one replaced, even if that
    one has no lines yet.
    """
    _write_by_period(merged_lines(lines, files, text), path, "year", "month")


__all__ = [
    "coerce_numeric", "file_layouts", "ingest_extracts", "merge_counts", "merged_lines",
    "parse_kept_extracts", "quarantine_rows", "quarantined_lines", "scan_delimited",
    "read_ingest", "split_fields", "split_with_layout", "typed_lines", "write_ingest", "write_merged",
]
