"""Read a folder of delivered extract files directly.

Produces the same two tables the rest of the library works on: a file
listing shaped like ``extract_files`` and raw lines shaped like
``extract_text``, so a folder of ``Datalle MMYY.txt`` files can be parsed
with ``ingest_extracts`` and analysed like loaded lines.

Lines are read with Spark's splittable text source, so a large file is read
by many tasks. Exact 1-based line numbers come without gathering a file
into one task: within one split, rows keep file order and take consecutive
row ids, so each line's number is its offset inside its split plus the
number of lines in the file's earlier splits. Those per-split counts are a
small table (one row per split), prefix-summed per file and broadcast back
after a size check.

A file's id is a 64-bit hash of its decoded path, the same in both tables.
Empty files hold no lines and are not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.session import checkpoint_root
from ledgerlens.tables import HEADER_TO_COLUMN, LINE_SCHEMA, SOURCE_COLUMNS


def _decoded(path_col):
    # The text source reports percent-encoded paths; keep a literal '+' as it is.
    return F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))


def _file_id(path_col):
    return F.xxhash64(path_col)


def _name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def list_extract_files(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """``file_id, path, file_name, size_bytes, modified_at`` of every matching
    file under ``folder`` (file contents are not read)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(folder)
               .select("path", "length", "modificationTime"))
    return listing.select(_file_id("path").alias("file_id"), "path", _name("path").alias("file_name"),
                          F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def read_extract_lines(spark: SparkSession, folder: str, pattern: str = "*.txt",
                       encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """``file_id, line_number, line`` for every line of every matching file,
    and ``file_id, line`` of each file's first line (its header), which the
    line-numbering pass finds on the way."""
    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .option("encoding", encoding).text(folder)
           .select(_decoded(F.col("_metadata.file_path")).alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid"), F.col("value").alias("line")))
    splits = raw.groupBy("path", "block").agg(F.min("rid").alias("first_rid"),
                                              F.count(F.lit(1)).alias("n"),
                                              F.min_by("line", "rid").alias("first_line"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # Materialised once in the shared checkpoint folder: counted for the
    # broadcast check and joined back without re-reading the files for it.
    checkpoint_root(spark)
    splits = splits.select("path", "block", "first_rid", "offset", "first_line").checkpoint(eager=True)
    lines = raw.join(bounded_broadcast(splits.drop("first_line")), ["path", "block"], "inner")
    text = lines.select(_file_id("path").alias("file_id"),
                        (F.col("rid") - F.col("first_rid") + F.col("offset") + 1).alias("line_number"),
                        "line")
    headers = splits.where(F.col("offset") == 0).select(_file_id("path").alias("file_id"),
                                                        F.col("first_line").alias("line"))
    return text, headers


def read_extract_folder(spark: SparkSession, folder: str, pattern: str = "*.txt",
                        encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The file listing, the raw lines and the header lines of a folder of
    extract files; pass the headers to the parsing functions to spare them a
    pass over the text."""
    text, headers = read_extract_lines(spark, folder, pattern, encoding)
    return list_extract_files(spark, folder, pattern), text, headers


def _delimited_options(delimiter: str, encoding: str) -> dict[str, str]:
    """Options under which texts come back exactly; an empty one comes back null."""
    return {"sep": delimiter, "encoding": encoding, "header": "true", "quote": '"', "escape": '"',
            "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def write_delimited(lines: DataFrame, path: str, delimiter: str = ";", encoding: str = "ISO-8859-1",
                    rows_per_file: int = 1_000_000) -> None:
    """Write period lines as delimited text, a folder per year and month, under
    the extract files' header names. Characters that the encoding lacks become
    ``?``. What an earlier run wrote there is replaced."""
    named = [F.col(c).alias(h) for h, c in HEADER_TO_COLUMN.items()]
    (lines.select("year", "month", *named).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("maxRecordsPerFile", rows_per_file)
     .options(**_delimited_options(delimiter, encoding)).option("quoteAll", "true")
     .partitionBy("year", "month").csv(path))


def read_delimited(spark: SparkSession, path: str, delimiter: str = ";",
                   encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines written by ``write_delimited``, typed, with their year and month. A
    path that is missing or holds no file is an error."""
    types = dict(part.rsplit(" ", 1) for part in LINE_SCHEMA.split(", "))
    schema = ", ".join(f"{c} {types[c]}" for c in SOURCE_COLUMNS) + ", year int, month int"
    lines = (spark.read.schema(schema).options(**_delimited_options(delimiter, encoding))
             .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    if not lines.inputFiles():
        raise ValueError(f"no delimited file in {path}")
    return lines.select("year", "month", *SOURCE_COLUMNS)
