"""Builders for small invoice-line tables used by the tests.

The rows follow the layout of a full extract line; values are made up for
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.tables import LINE_SCHEMA

PERIOD_SCHEMA = LINE_SCHEMA + ", year int, month int"

DEFAULTS = dict(file_id=1, client="1", invoice_id=None, category="AG01", line_no=1, block="A",
                subtotal_id=1, description="Agua", unit_price=2.0, amount=10.0, discount=0.0,
                quantity=5.0, tax=2.0, tariff="1", consumption=None, negative_amount=None)

COLUMNS = list(DEFAULTS) + ["year", "month"]


def line(**kw) -> tuple:
    row = {**DEFAULTS, "year": 2025, "month": 1, **kw}
    if row["invoice_id"] is None:
        row["invoice_id"] = f"001-{row['month']:03d}-{row['line_no']:09d}"
    return tuple(row[c] for c in COLUMNS)


def lines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def month_rows(year: int, month: int, amount: float, n: int = 100, **kw) -> list[tuple]:
    """``n`` lines of one month at a constant amount: 60 of category AG01 and
    the rest AL01, each on its own invoice, from the file of that month."""
    out = []
    for i in range(n):
        cat = "AG01" if i < 0.6 * n else "AL01"
        out.append(line(file_id=year * 100 + month, year=year, month=month, amount=amount,
                        category=cat, description="Agua" if cat == "AG01" else "Alcantarillado",
                        line_no=i + 1, subtotal_id=i + 1,
                        invoice_id=f"001-{month:02d}-{i:06d}", **kw))
    return out


def year_rows(year: int, amount_of_month) -> list[tuple]:
    rows = []
    for m in range(1, 13):
        rows += month_rows(year, m, amount_of_month(m))
    return rows
