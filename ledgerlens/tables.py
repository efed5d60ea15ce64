"""Table layouts and loading.

Invoice lines carry 15 source columns, named in the extract files by their
billing-system header names and in DataFrames by canonical names, plus the
``file_id`` of the extract file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Header names of the 15 source columns of an extract file, in standard order.
SOURCE_HEADER = [
    "MANDT", "FACTURA", "RUBRO", "SECUENCIA", "BLOQUE_FACTURA", "ID_SUBTOTAL",
    "DESC_RUBRO", "PRECIO_UNI", "PRECIO_TOTAL", "PRECIO_DESC", "CANTIDAD",
    "MONTO_IVA", "TARIFA", "CONSU_HID", "MONTO_NEG",
]

# Canonical names of the same 15 columns, in the same order.
SOURCE_COLUMNS = [
    "client", "invoice_id", "category", "line_no", "block", "subtotal_id",
    "description", "unit_price", "amount", "discount", "quantity", "tax",
    "tariff", "consumption", "negative_amount",
]

HEADER_TO_COLUMN = dict(zip(SOURCE_HEADER, SOURCE_COLUMNS))

# Branch offices' files may also name the meter and the reading route.
BRANCH_COLUMNS = {**HEADER_TO_COLUMN, "MEDIDOR": "meter", "RUTA": "route"}

NUMERIC_COLUMNS = ["unit_price", "amount", "discount", "quantity", "tax"]
WHOLE_NUMBER_COLUMNS = ["line_no", "subtotal_id"]

# Columns of a loaded invoice-lines table.
LINE_COLUMNS = ["file_id", *SOURCE_COLUMNS]

LINE_SCHEMA = (
    "file_id bigint, client string, invoice_id string, category string, line_no bigint, "
    "block string, subtotal_id bigint, description string, unit_price double, amount double, "
    "discount double, quantity double, tax double, tariff string, consumption string, "
    "negative_amount string"
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_files")


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_text")


def branch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "branch_files")


def branch_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "branch_text")


def revenue_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "revenue_plan")
