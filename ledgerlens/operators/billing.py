"""Reviews of billing: late cycles, invoice totals and charges that go together.

Billing lag is how far invoice billing cycles trail the month of their file. An invoice number carries its billing cycle (``001``..``012``); a file of
month ``m`` normally bills cycle ``m``, and late billing shows up as cycles
one or two months earlier. The lag is ``(m - cycle) mod 12``; a cycle that is
not a month number gives a null lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import from_units, invoice_period, usum, xsum
from ledgerlens.operators.catalogue import trimmed
from ledgerlens.operators.repeats import fingerprint
from ledgerlens.tables import LINE_COLUMNS

YEAR = ("year",)


def billing_lag(lines: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per series, month and lag in months: lines and revenue (exact sum)."""
    keys = list(keys)
    cycle = invoice_period("invoice_id").try_cast("int")
    lag = F.when(cycle.between(1, 12), F.pmod(F.col("month") - cycle, F.lit(12)))
    return (lines.select(*keys, "month", lag.cast("int").alias("months_behind"), "amount")
            .groupBy(*keys, "month", "months_behind")
            .agg(F.count(F.lit(1)).alias("lines"), xsum("amount").alias("revenue"))
            .select(*keys, F.col("month").cast("int"), "months_behind", "lines", "revenue"))


def invoice_register(lines: DataFrame) -> DataFrame:
    """Every invoice's totals and what is billed twice on it, from period lines.

    A repeated line is each further copy of a row that equals another in all columns.
    An invoice belongs to the earliest period among its lines; more than one file
    means that several deliveries bill it.
    """
    invoice = ["client", "invoice_id"]
    one, two = fingerprint(lines, LINE_COLUMNS)
    money = ["amount", "discount", "tax"]
    rows = lines.select(*invoice, "file_id", "year", "month", *money, one.alias("one"), two.alias("two"))
    different = rows.groupBy(*invoice, "file_id", "one", "two").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("year", "month")).alias("period"),
        *[F.first(c).alias(c) for c in money]).withColumn("further", F.col("copies") - 1)
    sums = {c: usum(c, "copies") for c in money} | {"repeated_amount": usum("amount", "further")}
    per_file = different.groupBy(*invoice, "file_id").agg(
        F.min("period").alias("period"), F.sum("copies").alias("lines"),
        F.sum("further").alias("repeated_lines"), *[total.alias(c) for c, total in sums.items()])
    totals = per_file.groupBy(*invoice).agg(
        F.min("period").alias("period"), F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
        F.sum("repeated_lines").alias("repeated_lines"),
        *[F.coalesce(from_units(F.sum(c)), F.lit(0.0)).alias(c) for c in sums])
    return totals.select(*invoice, "period.year", "period.month", "files", "lines", *money,
                         "repeated_lines", "repeated_amount")


def charge_pairs(lines: DataFrame) -> DataFrame:
    """Per ordered pair of charges that share an invoice: how many invoices have both,
    how many lack the companion, and how much likelier it is beside this charge.

    Invoices with the same charges are counted together first, so pairs are formed once
    for each different set of charge codes, not for each invoice.
    """
    charges = lines.select("invoice_id", trimmed("category").alias("category")).where("category != ''")
    sets = (charges.groupBy("invoice_id").agg(F.array_sort(F.collect_set("category")).alias("charges"))
            .groupBy("charges").agg(F.count(F.lit(1)).alias("n")))
    each = sets.select("charges", "n", F.explode("charges").alias("category"))
    pairs = each.select("category", "n", F.explode("charges").alias("companion")).groupBy(
        "category", "companion").agg(F.sum("n").alias("invoices"))
    # A charge beside itself counts the invoices that have it.
    own = pairs.where("category = companion")
    everything = sets.agg(F.sum("n").alias("all_invoices"))
    confidence = F.col("invoices") / F.col("category_invoices")
    return (pairs.where("category != companion")
            .join(own.select("category", F.col("invoices").alias("category_invoices")), "category")
            .join(own.select("companion", F.col("invoices").alias("companion_invoices")), "companion")
            .crossJoin(F.broadcast(everything))
            .select("category", "companion", "invoices", "category_invoices",
                    (F.col("category_invoices") - F.col("invoices")).alias("missing"),
                    confidence.alias("confidence"),
                    (confidence / (F.col("companion_invoices") / F.col("all_invoices"))).alias("lift")))
