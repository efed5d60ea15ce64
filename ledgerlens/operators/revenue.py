"""Where revenue comes from and why it changes: audit, bridge and cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import from_units, rnd, usum, xsum
from ledgerlens.operators.checks import fail_if_empty
from ledgerlens.session import materialised

AUDIT_TOLERANCE = 0.01


def checked_amounts(lines: DataFrame) -> DataFrame:
    """Lines with amount, price, quantity and discount, the amount these lead to,
    the difference (4 places) and the kind of fault, null when there is none.

    Credits have a negative price: their expected amount is negated.
    """
    price, amount = F.col("unit_price"), F.col("amount")
    sign = F.when(price < 0, -1.0).otherwise(1.0)
    rows = (lines.where(" and ".join(f"{c} is not null" for c in ("amount", "unit_price", "quantity", "discount")))
            .withColumn("expected", sign * (F.abs(price) * F.col("quantity") - F.col("discount")))
            .withColumn("difference", rnd(amount - F.col("expected"), 4)))
    fault = (F.when(amount == 0, "zero")
             .when(F.abs(rnd(amount + F.col("expected"), 4)) <= AUDIT_TOLERANCE, "sign").otherwise("size"))
    return rows.select("file_id", "year", "month", "invoice_id", "line_no", "category", "amount", "expected",
                       "difference",
                       F.when(F.abs("difference") > AUDIT_TOLERANCE, fault).alias("fault"))


def audit_totals(checked: DataFrame) -> DataFrame:
    """Per month and category: lines checked, lines at fault and their summed difference."""
    wrong = F.col("fault").isNotNull()
    return checked.groupBy("year", "month", "category").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(wrong).alias("at_fault"),
        xsum(F.when(wrong, F.col("difference"))).alias("difference"))


def revenue_bridge(lines: DataFrame, year_a: int = 2024, year_b: int = 2025) -> DataFrame:
    """Per client and category: the revenue of two years over the months loaded in
    both, and its change split into volume, price and other effects.

    Without quantities in both years the whole change is other. No month loaded
    in both years is an error.
    """
    amount, quantity = F.col("amount"), F.col("quantity")
    cells = materialised(
        lines.where(F.col("year").isin(year_a, year_b)).groupBy("client", "category", "year", "month").agg(
            usum(amount).alias("all"), usum(F.when(quantity.isNotNull(), amount)).alias("r"),
            usum(F.when(amount.isNotNull(), quantity)).alias("q"),
            usum(F.when(quantity.isNull(), amount)).alias("rest")))
    shared = cells.groupBy("month").agg(F.count_distinct("year").alias("years")).where("years = 2")
    sums = cells.join(shared.select("month"), "month").groupBy("client", "category").agg(*[
        F.coalesce(from_units(F.sum(F.when(F.col("year") == year, F.col(c)))), F.lit(0.0)).alias(f"{c}_{tag}")
        for c in ("all", "r", "q", "rest") for year, tag in ((year_a, "a"), (year_b, "b"))])
    q_a, q_b, r_a, r_b = (F.col(c) for c in ("q_a", "q_b", "r_a", "r_b"))
    priced = (q_a != 0) & (q_b != 0)
    zero = F.lit(0.0)
    bridge = sums.select(
        "client", "category", F.col("all_a").alias("revenue_a"), F.col("all_b").alias("revenue_b"),
        F.when(priced, F.try_divide((q_b - q_a) * r_a, q_a)).otherwise(zero).alias("volume_effect"),
        F.when(priced, q_b * (F.try_divide(r_b, q_b) - F.try_divide(r_a, q_a))).otherwise(zero)
        .alias("price_effect"),
        F.when(priced, F.col("rest_b") - F.col("rest_a")).otherwise(F.col("all_b") - F.col("all_a"))
        .alias("other_effect"))
    return fail_if_empty(bridge, f"no month is loaded in both {year_a} and {year_b}")


def _invoice_cells(lines: DataFrame) -> DataFrame:
    """Distinct invoices per client, category and month, such that they can be added up.

    Nearly every invoice has one client and month. These are counted per cell
    (``counted`` = category) and once without a category (``counted`` = total). Only the
    others keep their ``invoice_id``, since their cells overlap in the totals.
    """
    period = ["client", "year", "month"]
    cells = (lines.where("invoice_id is not null").groupBy("invoice_id")
             .agg(F.collect_set(F.struct(*period, "category")).alias("cells")))
    homes = F.array_distinct(F.transform("cells", lambda c: F.struct(*[c[p].alias(p) for p in period])))

    def rows(found: Column, counted: str, category: bool, invoice: Column) -> Column:
        return F.transform(found, lambda c: F.struct(
            *[c[p].alias(p) for p in period],
            (c["category"] if category else F.lit(None).cast("string")).alias("category"),
            F.lit(counted).alias("counted"), invoice.alias("invoice_id")))

    none = F.lit(None).cast("string")
    single = F.concat(rows(F.col("cells"), "category", True, none), rows(F.col("homes"), "total", False, none))
    several = rows(F.col("cells"), "invoice", True, F.col("invoice_id"))
    found = cells.withColumn("homes", homes).select(
        F.inline(F.when(F.size("homes") == 1, single).otherwise(several)))
    return found.groupBy(*period, "category", "counted", "invoice_id").agg(F.count(F.lit(1)).alias("invoices"))


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Lines, revenue and distinct invoices for one or all clients, one or all
    categories, and a month, a year or all time.

    Only sums per client, category and month are multiplied for the 12 levels, and
    the few invoices that have several clients or months.
    """
    sums = lines.groupBy("client", "category", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), usum("amount").alias("units"))
    parts = sums.unionByName(_invoice_cells(lines), allowMissingColumns=True)
    levels = [[*client, *category, *time, "counted", "invoice_id"] for client in (["client"], [])
              for category in (["category"], []) for time in (["year", "month"], ["year"], [])]
    totalled = {c: F.grouping(c).cast("boolean") for c in ("client", "category", "year", "month")}
    spread = parts.groupingSets(levels, "client", "category", "year", "month", "counted", "invoice_id").agg(
        *[flag.alias(f"all_{c}") for c, flag in totalled.items()],
        F.sum("n").alias("n"), F.sum("units").alias("units"), F.sum("invoices").alias("invoices"))
    counted = F.col("counted")
    invoices = F.when(counted == "invoice", 1).when(
        counted == F.when(F.col("all_category"), "total").otherwise("category"), F.col("invoices"))
    level = ["client", "category", "year", "month", *[f"all_{c}" for c in totalled]]
    return spread.groupBy(*level).agg(
        F.sum("n").alias("lines"), F.coalesce(from_units(F.sum("units")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(invoices), F.lit(0)).alias("invoices")).where("lines > 0").select(
        "client", "category", "year", "month", F.col("all_client").alias("all_clients"),
        F.col("all_category").alias("all_categories"), "lines", "revenue", "invoices")
