"""Reference SQL (DuckDB) for the analyses over invoice lines.

Each constant is a complete query over the tables registered as views under
their own names; the tests compare the Spark jobs with it. Rounding is half
to even (``round_even``); money sums are plain sums.
"""

from ledgerlens.sources.reference_sql import FILE_INVENTORY_SQL, KEPT_FILES_CTE, PERIOD_LINES_CTE


def _r(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _pct(new: str, old: str, strict: bool = True) -> str:
    guard = f"({old}) > 0" if strict else f"({old}) <> 0"
    return f"(CASE WHEN ({new}) IS NULL OR ({old}) IS NULL THEN NULL WHEN {guard} " \
           f"THEN (({new}) - ({old})) / ({old}) * 100 ELSE 0.0 END)"


PL = "WITH " + PERIOD_LINES_CTE

# Per month: line count, revenue, distinct invoices, mean and median amount, mean quantity.
MONTHLY_CTE = """,
mm AS (
  SELECT year, month, count(*) AS records, coalesce(sum(amount), 0) AS revenue,
         count(DISTINCT invoice_id) AS invoices, coalesce(avg(amount), 0) AS avg_price,
         coalesce(median(amount), 0) AS median_price, coalesce(avg(quantity), 0) AS avg_quantity
  FROM period_lines GROUP BY year, month
)"""

MONTHLY_METRICS_SQL = PL + MONTHLY_CTE + """
SELECT year, month, CAST(records AS BIGINT) AS records, revenue, CAST(invoices AS BIGINT) AS invoices,
       avg_price, median_price, avg_quantity FROM mm"""

_SUMMARY_COLUMNS = """months_loaded, total_revenue, avg_monthly_revenue, median_monthly_revenue,
       std_monthly_revenue, min_monthly_revenue, max_monthly_revenue, cv_pct, total_records,
       avg_monthly_records, total_invoices, avg_lines_per_invoice, peak_month, low_month"""


def _summary_cte(keys: str, source: str) -> str:
    return f""",
ys AS (
  SELECT {keys}, count(*) AS months_loaded, sum(revenue) AS total_revenue,
         avg(revenue) AS avg_monthly_revenue, median(revenue) AS median_monthly_revenue,
         stddev_pop(revenue) AS std_monthly_revenue, min(revenue) AS min_monthly_revenue,
         max(revenue) AS max_monthly_revenue, CAST(sum(records) AS BIGINT) AS total_records,
         avg(records) AS avg_monthly_records, CAST(sum(invoices) AS BIGINT) AS total_invoices,
         arg_min(month, (-revenue, month)) AS peak_month, arg_min(month, (revenue, month)) AS low_month
  FROM {source} GROUP BY {keys}
),
summary AS (
  SELECT {keys}, CAST(months_loaded AS BIGINT) AS months_loaded, total_revenue, avg_monthly_revenue,
         median_monthly_revenue, std_monthly_revenue, min_monthly_revenue, max_monthly_revenue,
         CASE WHEN avg_monthly_revenue > 0 THEN 100 * std_monthly_revenue / avg_monthly_revenue
              ELSE 0.0 END AS cv_pct,
         total_records, avg_monthly_records, total_invoices,
         CASE WHEN total_invoices > 0 THEN total_records / total_invoices ELSE 0.0 END
           AS avg_lines_per_invoice,
         CAST(peak_month AS INTEGER) AS peak_month, CAST(low_month AS INTEGER) AS low_month
  FROM ys
)"""


YEARLY_SUMMARY_SQL = PL + MONTHLY_CTE + _summary_cte("year", "mm") + """
SELECT * FROM summary"""

CLIENT_MONTHLY_CTE = """,
cm AS (
  SELECT client, year, month, count(*) AS records, coalesce(sum(amount), 0) AS revenue,
         count(DISTINCT invoice_id) AS invoices
  FROM period_lines GROUP BY client, year, month
)"""

CLIENT_YEARLY_SUMMARY_SQL = PL + CLIENT_MONTHLY_CTE + _summary_cte("client, year", "cm") + """
SELECT * FROM summary"""

_CHANGES_CTE = f""",
ch AS (
  SELECT year, month, revenue, CAST(records AS BIGINT) AS records, avg_price, invoices,
         lag(revenue) OVER w AS prev_r, lag(records) OVER w AS prev_n
  FROM mm WINDOW w AS (PARTITION BY year ORDER BY month)
),
changes AS (
  SELECT year, month, revenue, records, invoices, avg_price,
         {_r(_pct('revenue', 'prev_r'), 1)} AS revenue_change,
         {_r(_pct('records', 'prev_n'), 1)} AS records_change,
         CASE WHEN prev_r IS NULL THEN NULL WHEN {_pct('revenue', 'prev_r')} > 0 THEN '↑' ELSE '↓' END
           AS direction
  FROM ch
)"""

MONTHLY_CHANGES_SQL = PL + MONTHLY_CTE + _CHANGES_CTE + """
SELECT year, month, revenue, records, revenue_change, records_change, direction FROM changes"""

MONTHLY_DETAIL_SQL = PL + MONTHLY_CTE + _CHANGES_CTE + f"""
SELECT year, month, revenue, records, CAST(invoices AS BIGINT) AS invoices,
       {_r('avg_price', 2)} AS avg_price, revenue_change FROM changes"""

PRICE_EVOLUTION_SQL = PL + """
SELECT year, month, coalesce(avg(amount), 0) AS avg, coalesce(quantile_cont(amount, 0.5), 0) AS median,
       coalesce(stddev_samp(amount), 0) AS std, coalesce(min(amount), 0) AS min,
       coalesce(max(amount), 0) AS max, coalesce(quantile_cont(amount, 0.25), 0) AS q25,
       coalesce(quantile_cont(amount, 0.75), 0) AS q75
FROM period_lines GROUP BY year, month"""

MONTHLY_QUALITY_SQL = PL + f""",
rows_ AS (
  SELECT year, month, file_id, client, invoice_id, category, line_no, block, subtotal_id, description,
         unit_price, amount, discount, quantity, tax, tariff, consumption, negative_amount,
         count(*) AS cnt
  FROM period_lines
  GROUP BY ALL
)
SELECT year, month,
       CAST(coalesce(sum(cnt) FILTER (WHERE amount = 0), 0) AS BIGINT) AS zero_price,
       CAST(coalesce(sum(cnt) FILTER (WHERE amount < 0), 0) AS BIGINT) AS negative_price,
       CAST(sum(cnt - 1) AS BIGINT) AS duplicate_records,
       {_r('''100.0 * sum(cnt * ((client IS NULL)::INT + (invoice_id IS NULL)::INT + (category IS NULL)::INT
          + (line_no IS NULL)::INT + (block IS NULL)::INT + (subtotal_id IS NULL)::INT
          + (description IS NULL)::INT + (unit_price IS NULL)::INT + (amount IS NULL)::INT
          + (discount IS NULL)::INT + (quantity IS NULL)::INT + (tax IS NULL)::INT
          + (tariff IS NULL)::INT + (consumption IS NULL)::INT + (negative_amount IS NULL)::INT))
          / (sum(cnt) * 15)''', 2)} AS null_percentage
FROM rows_ GROUP BY year, month"""

_CAT_MONTH_CTE = """,
catm AS (
  SELECT year, category, month, coalesce(sum(amount), 0) AS revenue, count(*) AS records
  FROM period_lines WHERE category IS NOT NULL GROUP BY year, category, month
)"""


def _top_categories_cte(n: int) -> str:
    return _CAT_MONTH_CTE + f""",
percat AS (
  SELECT year, category, sum(revenue) AS total_revenue, avg(revenue) AS avg_monthly,
         stddev_samp(revenue) AS std_monthly,
         arg_min(month, (revenue, month)) AS min_month, arg_min(month, (-revenue, month)) AS max_month,
         sum(records) AS records_total
  FROM catm GROUP BY year, category
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, category) AS rank,
         sum(total_revenue) OVER (PARTITION BY year) AS grand
  FROM percat
),
top AS (
  SELECT year, CAST(rank AS INTEGER) AS rank, category, total_revenue,
         {_r('100.0 * total_revenue / nullif(grand, 0)', 1)} AS pct_of_total,
         avg_monthly, std_monthly,
         CASE WHEN std_monthly IS NULL THEN NULL
              WHEN avg_monthly > 0 THEN {_r('100.0 * std_monthly / avg_monthly', 1)} ELSE 0.0 END AS cv_monthly,
         CAST(min_month AS INTEGER) AS min_month, CAST(max_month AS INTEGER) AS max_month,
         CAST(records_total AS BIGINT) AS records_total
  FROM ranked WHERE rank <= {n}
)"""


TOP_CATEGORIES_SQL = PL + _top_categories_cte(5) + "\nSELECT * FROM top"


def _matrix_cte(n: int) -> str:
    return _top_categories_cte(n) + """,
months AS (SELECT DISTINCT year, month FROM period_lines),
matrix AS (
  SELECT t.year, t.category, m.month, coalesce(c.revenue, 0.0) AS revenue
  FROM top t JOIN months m ON t.year = m.year
  LEFT JOIN catm c ON c.year = t.year AND c.category = t.category AND c.month = m.month
)"""


CATEGORY_MONTH_MATRIX_SQL = PL + _matrix_cte(5) + "\nSELECT year, category, CAST(month AS INTEGER) AS month, revenue FROM matrix"

CATEGORY_EVOLUTION_SQL = PL + _CAT_MONTH_CTE + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, category, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, category) AS rank FROM catm)
WHERE rank <= 10"""

_TOTALS_CTE = MONTHLY_CTE + _summary_cte("year", "mm") + """,
totals AS (
  SELECT year, total_revenue AS revenue, total_records AS records, total_invoices AS invoices,
         avg_monthly_revenue, cv_pct AS cv_monthly_revenue, months_loaded FROM summary
)"""

YEARLY_TOTALS_SQL = PL + _TOTALS_CTE + "\nSELECT * FROM totals"

GROWTH_RATES_SQL = PL + _TOTALS_CTE + f"""
SELECT CAST(year_from AS INTEGER) AS year_from, CAST(year_to AS INTEGER) AS year_to,
       {_r(_pct('r', 'pr'), 1)} AS revenue_growth, {_r(_pct('n', 'pn'), 1)} AS records_growth,
       {_r(_pct('i', 'pi'), 1)} AS invoices_growth
FROM (
  SELECT lag(year) OVER w AS year_from, year AS year_to, revenue AS r, lag(revenue) OVER w AS pr,
         CAST(records AS DOUBLE) AS n, CAST(lag(records) OVER w AS DOUBLE) AS pn,
         CAST(invoices AS DOUBLE) AS i, CAST(lag(invoices) OVER w AS DOUBLE) AS pi
  FROM totals WINDOW w AS (ORDER BY year))
WHERE year_from IS NOT NULL"""

COMPARE_YEARS_SQL = PL + _TOTALS_CTE + f""",
ab AS (
  SELECT 'revenue' AS metric, 1 AS o, max(revenue) FILTER (WHERE year = 2024) AS value_a,
         max(revenue) FILTER (WHERE year = 2025) AS value_b FROM totals
  UNION ALL
  SELECT 'records', 2, max(records) FILTER (WHERE year = 2024), max(records) FILTER (WHERE year = 2025) FROM totals
  UNION ALL
  SELECT 'invoices', 3, max(invoices) FILTER (WHERE year = 2024), max(invoices) FILTER (WHERE year = 2025) FROM totals
)
SELECT metric, CAST(value_a AS DOUBLE) AS value_a, CAST(value_b AS DOUBLE) AS value_b,
       {_r(_pct('CAST(value_b AS DOUBLE)', 'CAST(value_a AS DOUBLE)'), 1)} AS change_pct
FROM ab ORDER BY o"""

COMPARE_YEAR_CATEGORIES_SQL = PL + _top_categories_cte(10) + f""",
a AS (SELECT category, total_revenue AS ra FROM top WHERE year = 2024),
b AS (SELECT category, total_revenue AS rb FROM top WHERE year = 2025)
SELECT coalesce(a.category, b.category) AS category, coalesce(ra, 0.0) AS revenue_a,
       coalesce(rb, 0.0) AS revenue_b,
       CASE WHEN coalesce(ra, 0.0) > 0 THEN {_r('(coalesce(rb, 0.0) - ra) / ra * 100', 1)} END AS change_pct
FROM a FULL OUTER JOIN b ON a.category = b.category"""

COMMON_MONTHS_SQL = PL + MONTHLY_CTE + """
SELECT CAST(month AS INTEGER) AS month, CAST((SELECT count(DISTINCT year) FROM mm) AS BIGINT) AS years
FROM mm GROUP BY month HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM mm)"""

SEASONAL_BREAKDOWN_SQL = PL + MONTHLY_CTE + _summary_cte("year", "mm") + """,
shared AS (
  SELECT month FROM mm GROUP BY month HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM mm)
)
SELECT CAST(m.month AS INTEGER) AS month, m.year, m.revenue, m.month = s.peak_month AS was_peak,
       m.month = s.low_month AS was_low
FROM mm m JOIN shared USING (month) JOIN summary s USING (year)"""

RECURRING_EXTREMES_SQL = PL + MONTHLY_CTE + _summary_cte("year", "mm") + """
SELECT year, peak_month, low_month,
       CASE WHEN (SELECT min(peak_month) = max(peak_month) FROM summary)
            THEN (SELECT min(peak_month) FROM summary) END AS recurring_peak,
       CASE WHEN (SELECT min(low_month) = max(low_month) FROM summary)
            THEN (SELECT min(low_month) FROM summary) END AS recurring_low
FROM summary"""

PERIOD_TOTALS_SQL = PL + """
SELECT year, month, coalesce(sum(quantity), 0) AS total FROM period_lines GROUP BY year, month
ORDER BY year, month"""

COMPARE_DATASETS_SQL = PL + f""",
f AS (
  SELECT coalesce(sum(amount) FILTER (WHERE year = 2025), 0) AS rc,
         coalesce(sum(amount) FILTER (WHERE year = 2024), 0) AS rb,
         CAST(count(*) FILTER (WHERE year = 2025) AS DOUBLE) AS nc,
         CAST(count(*) FILTER (WHERE year = 2024) AS DOUBLE) AS nb,
         avg(amount) FILTER (WHERE year = 2025) AS ac, avg(amount) FILTER (WHERE year = 2024) AS ab
  FROM period_lines
)
SELECT 'revenue' AS metric, rc AS current, rb AS baseline, {_r(_pct('rc', 'rb', False), 1)} AS change_pct,
       CASE WHEN {_pct('rc', 'rb', False)} > 0 THEN '↑' ELSE '↓' END AS direction FROM f
UNION ALL
SELECT 'records', nc, nb, {_r(_pct('nc', 'nb', False), 1)},
       CASE WHEN {_pct('nc', 'nb', False)} > 0 THEN '↑' ELSE '↓' END FROM f
UNION ALL
SELECT 'avg_price', ac, ab, {_r(_pct('ac', 'ab'), 1)}, NULL FROM f"""

# ---- whole-table descriptions over invoice_lines ---------------------------------------------

SUMMARY_STATS_SQL = """
SELECT client, count(amount) AS count, coalesce(sum(amount), 0) AS sum, avg(amount) AS mean,
       median(amount) AS median, stddev_samp(amount) AS std, min(amount) AS min, max(amount) AS max
FROM invoice_lines GROUP BY client"""

GROUP_AGGREGATE_SQL = """
SELECT category, coalesce(sum(amount), 0) AS "SUM" FROM invoice_lines
WHERE category IS NOT NULL GROUP BY category"""

_PERIOD = "CASE WHEN contains(invoice_id, '-') THEN regexp_extract(invoice_id, '^[^-]*-([^-]*)', 1) END"

_PERIOD_STATS_CTE = f"""
WITH ps AS (
  SELECT invoice_period, count(amount) AS count, {_r('coalesce(sum(amount), 0)', 2)} AS sum,
         {_r('avg(amount)', 2)} AS mean, {_r('stddev_samp(amount)', 2)} AS std,
         {_r('min(amount)', 2)} AS min, {_r('max(amount)', 2)} AS max
  FROM (SELECT {_PERIOD} AS invoice_period, amount FROM invoice_lines)
  WHERE invoice_period IS NOT NULL GROUP BY invoice_period
)"""

PERIOD_STATS_SQL = _PERIOD_STATS_CTE + "\nSELECT * FROM ps"

PERIOD_EXTREMES_SQL = _PERIOD_STATS_CTE + """
SELECT arg_min(invoice_period, (-sum, invoice_period)) AS top_month,
       arg_min(invoice_period, (sum, invoice_period)) AS lowest_month,
       avg(sum) AS avg_monthly_revenue, count(*) AS month_count
FROM ps"""

CATEGORY_STATS_SQL = f"""
SELECT category, count(amount) AS amount_count, {_r('coalesce(sum(amount), 0)', 2)} AS amount_sum,
       {_r('avg(amount)', 2)} AS amount_mean, {_r('stddev_samp(amount)', 2)} AS amount_std,
       {_r('coalesce(sum(quantity), 0)', 2)} AS quantity_sum, {_r('avg(quantity)', 2)} AS quantity_mean
FROM invoice_lines WHERE category IS NOT NULL GROUP BY category"""

CATEGORY_OVERVIEW_SQL = """
WITH c AS (SELECT category, count(*) AS n FROM invoice_lines GROUP BY category)
SELECT list_sort(list(category) FILTER (WHERE category IS NOT NULL)) AS categories,
       count(*) AS category_count,
       arg_min(category, (-n, category)) FILTER (WHERE category IS NOT NULL) AS dominant_category
FROM c"""

PRICE_PROFILE_SQL = f"""
WITH s AS (
  SELECT count(amount) AS n, avg(amount) AS mean, median(amount) AS median, stddev_samp(amount) AS std,
         min(amount) AS min, max(amount) AS max FROM invoice_lines
), o AS (
  SELECT count(*) AS outlier_count FROM invoice_lines, s
  WHERE amount < s.mean - 2 * s.std OR amount > s.mean + 2 * s.std
)
SELECT CASE WHEN n > 0 THEN mean ELSE 0.0 END AS mean, CASE WHEN n > 0 THEN median ELSE 0.0 END AS median,
       CASE WHEN n > 0 THEN std ELSE 0.0 END AS std, CASE WHEN n > 0 THEN min ELSE 0.0 END AS min,
       CASE WHEN n > 0 THEN max ELSE 0.0 END AS max, outlier_count,
       CASE WHEN n > 0 THEN {_r('100.0 * outlier_count / n', 2)} ELSE 0.0 END AS outlier_percentage
FROM s, o"""

PRICE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM invoice_lines)
SELECT file_id, invoice_id, line_no, category, amount, (amount - m) / sd AS z
FROM invoice_lines, s WHERE sd > 0 AND (amount < m - 2 * sd OR amount > m + 2 * sd)"""

PRICE_BY_CATEGORY_SQL = f"""
SELECT category, {_r('min(amount)', 2)} AS min, {_r('avg(amount)', 2)} AS mean, {_r('max(amount)', 2)} AS max,
       {_r('stddev_samp(amount)', 2)} AS std
FROM invoice_lines WHERE category IS NOT NULL AND amount IS NOT NULL GROUP BY category"""

VOLUME_PROFILE_SQL = """
SELECT CASE WHEN count(quantity) > 0 THEN sum(quantity) ELSE 0.0 END AS total_volume,
       CASE WHEN count(quantity) > 0 THEN avg(quantity) ELSE 0.0 END AS mean,
       CASE WHEN count(quantity) > 0 THEN stddev_samp(quantity) ELSE 0.0 END AS std,
       CASE WHEN count(quantity) > 0 THEN min(quantity) ELSE 0.0 END AS min,
       CASE WHEN count(quantity) > 0 THEN max(quantity) ELSE 0.0 END AS max
FROM invoice_lines"""

VOLUME_BY_CATEGORY_SQL = f"""
SELECT category, count(quantity) AS count, {_r('coalesce(sum(quantity), 0)', 2)} AS sum,
       {_r('avg(quantity)', 2)} AS mean, {_r('stddev_samp(quantity)', 2)} AS std
FROM invoice_lines WHERE category IS NOT NULL GROUP BY category"""

TOP_VOLUME_DESCRIPTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum DESC, description) AS INTEGER) AS rank, description, count, sum, mean
FROM (
  SELECT description, count(quantity) AS count, {_r('coalesce(sum(quantity), 0)', 2)} AS sum,
         {_r('avg(quantity)', 2)} AS mean
  FROM invoice_lines WHERE description IS NOT NULL GROUP BY description)
ORDER BY sum DESC, description LIMIT 10"""

_VARS = ["unit_price", "amount", "quantity", "tax"]


def _corr_sql() -> str:
    parts = []
    for x in _VARS:
        for y in _VARS:
            if x == y:
                expr = (f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 THEN 1.0 END")
            else:
                expr = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                        f"AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / "
                        f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
            parts.append(f"SELECT '{x}' AS var1, '{y}' AS var2, {_r('r', 3)} AS correlation, "
                         f"r AS correlation_raw FROM (SELECT {expr} AS r FROM invoice_lines)")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

QUALITY_PROFILE_SQL = f"""
WITH r AS (SELECT *, count(*) AS cnt FROM invoice_lines GROUP BY ALL)
SELECT CAST(coalesce(sum(cnt) FILTER (WHERE amount = 0), 0) AS BIGINT) AS zero_price,
       CAST(coalesce(sum(cnt) FILTER (WHERE amount < 0), 0) AS BIGINT) AS negative_prices,
       CAST(coalesce(sum(cnt - 1), 0) AS BIGINT) AS duplicate_records,
       CASE WHEN sum(cnt) > 0 THEN {_r('100.0 * sum(cnt - 1) / sum(cnt)', 2)} ELSE 0.0 END AS duplicate_percentage,
       (SELECT count(DISTINCT description) FROM invoice_lines) AS unique_descriptions
FROM r"""

_LINE_COLS = ["file_id", "client", "invoice_id", "category", "line_no", "block", "subtotal_id",
              "description", "unit_price", "amount", "discount", "quantity", "tax", "tariff",
              "consumption", "negative_amount"]

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM invoice_lines"
    for c in _LINE_COLS)

PERIOD_SNAPSHOT_SQL = """
WITH c AS (SELECT file_id, category, count(*) AS n FROM invoice_lines WHERE category IS NOT NULL
           GROUP BY file_id, category),
d AS (SELECT file_id, count(*) AS categories, arg_min(category, (-n, category)) AS dominant_category
      FROM c GROUP BY file_id)
SELECT l.file_id, count(*) AS records, count(DISTINCT invoice_id) AS invoices,
       coalesce(sum(amount), 0) AS revenue, avg(amount) AS avg_price, median(amount) AS median_price,
       count(*) / count(DISTINCT invoice_id) AS lines_per_invoice,
       CAST(coalesce(any_value(d.categories), 0) AS BIGINT) AS categories,
       any_value(d.dominant_category) AS dominant_category
FROM invoice_lines l LEFT JOIN d USING (file_id) GROUP BY l.file_id"""

_PERIOD_TOPS = f"""
WITH t AS (
  SELECT p, category, coalesce(sum(amount), 0) AS total FROM (
    SELECT {_PERIOD} AS p, category, amount FROM invoice_lines)
  WHERE p IN ('003', '004') AND category IS NOT NULL GROUP BY p, category
), r AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY total DESC, category) AS rk FROM t
)"""

COMPARE_PERIOD_CATEGORIES_SQL = _PERIOD_TOPS + """
SELECT a.category, a.total AS period1_total, b.total AS period2_total
FROM r a JOIN r b ON a.category = b.category
WHERE a.p = '003' AND b.p = '004' AND a.rk <= 10 AND b.rk <= 10"""

CATEGORY_SHARE_SQL = """
WITH t AS (SELECT category, coalesce(sum(amount), 0) AS total FROM invoice_lines
           WHERE category IS NOT NULL GROUP BY category)
SELECT category, total, 100.0 * total / nullif((SELECT sum(total) FROM t), 0) AS share_pct FROM t"""

TOP_BY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank, category, total
FROM (SELECT category, coalesce(sum(amount), 0) AS total FROM invoice_lines
      WHERE category IS NOT NULL GROUP BY category)
ORDER BY total DESC, category LIMIT 10"""

TOP_CATEGORY_OVERVIEW_SQL = """
WITH t AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank, category, total
  FROM (SELECT category, coalesce(sum(amount), 0) AS total FROM invoice_lines
        WHERE category IS NOT NULL GROUP BY category)
  ORDER BY total DESC, category LIMIT 5
)
SELECT rank, category, total, 100.0 * total / nullif((SELECT sum(total) FROM t), 0) AS share_of_top,
       (SELECT coalesce(sum(amount), 0) FROM invoice_lines) AS overall_sum,
       (SELECT avg(amount) FROM invoice_lines) AS overall_mean
FROM t ORDER BY rank"""

COMPARE_PERIODS_SQL = f"""
WITH s AS (
  SELECT coalesce(sum(amount) FILTER (WHERE p = '003'), 0) AS t1,
         coalesce(sum(amount) FILTER (WHERE p = '004'), 0) AS t2
  FROM (SELECT {_PERIOD} AS p, amount FROM invoice_lines)
)
SELECT '003' AS period1, '004' AS period2, t1 AS period1_total, t2 AS period2_total, t2 - t1 AS difference,
       CASE WHEN t1 <> 0 THEN {_r('(t2 - t1) / t1 * 100', 2)} ELSE 0.0 END AS percentage_change
FROM s"""

# ---- forecasts --------------------------------------------------------------------------------

_FIT_CTE = """,
fit AS (
  SELECT year, count(*) AS n, regr_intercept(revenue, month) AS a, regr_slope(revenue, month) AS b,
         avg(revenue) AS mean, stddev_pop(revenue) AS sigma, max(month) AS last_month,
         list(revenue ORDER BY month) AS ys
  FROM mm GROUP BY year HAVING count(*) >= 2
),
hz AS (
  SELECT f.*, h AS horizon, CAST((last_month + h - 1) % 12 + 1 AS INTEGER) AS tm,
         a + b * (last_month + h) AS trend
  FROM fit f, range(1, 4) t(h)
),
fc AS (
  SELECT year, CAST(horizon AS INTEGER) AS horizon, tm AS month,
         greatest(0.0, trend * CASE WHEN tm <= n THEN ys[tm] / mean ELSE 1.0 END) AS forecast,
         1.96 * sigma / sqrt(n) AS e
  FROM hz
)"""

FORECAST_REVENUE_SQL = PL + MONTHLY_CTE + _FIT_CTE + """
SELECT year, horizon, month, forecast, greatest(0.0, forecast - e) AS lower_bound, forecast + e AS upper_bound,
       forecast + e - greatest(0.0, forecast - e) AS confidence_interval_width
FROM fc"""

FORECAST_PRICE_SQL = PL + MONTHLY_CTE + """,
fit AS (
  SELECT year, count(*) AS n, regr_intercept(avg_price, month) AS a, regr_slope(avg_price, month) AS b,
         stddev_pop(avg_price) AS sigma, max(month) AS last_month
  FROM mm GROUP BY year HAVING count(*) >= 2
),
fc AS (
  SELECT year, CAST(h AS INTEGER) AS horizon, CAST((last_month + h - 1) % 12 + 1 AS INTEGER) AS month,
         greatest(0.0, a + b * (last_month + h)) AS forecast, 1.96 * sigma / sqrt(n) AS e
  FROM fit, range(1, 4) t(h)
)
SELECT year, horizon, month, forecast, greatest(0.0, forecast - e) AS lower_bound, forecast + e AS upper_bound
FROM fc"""

FORECAST_SUMMARY_SQL = PL + MONTHLY_CTE + _FIT_CTE + """
SELECT f.year, printf('Months %02d-%02d', min(m.month), max(m.month)) AS base_period,
       avg(m.revenue) AS historical_avg_monthly, stddev_pop(m.revenue) AS historical_std_monthly,
       any_value(p.total) AS projected_total_revenue, any_value(p.total) / 3.0 AS projected_avg_monthly,
       CAST(0.95 AS DOUBLE) AS forecast_confidence
FROM (SELECT DISTINCT year FROM fc) f JOIN mm m USING (year)
JOIN (SELECT year, sum(forecast) AS total FROM fc GROUP BY year) p USING (year)
GROUP BY f.year"""

CLIENT_FORECAST_REVENUE_SQL = PL + """,
cm AS (SELECT client, year, month, coalesce(sum(amount), 0) AS revenue FROM period_lines
       GROUP BY client, year, month),
fit AS (
  SELECT client, year, count(*) AS n, regr_intercept(revenue, month) AS a, regr_slope(revenue, month) AS b,
         avg(revenue) AS mean, stddev_pop(revenue) AS sigma, max(month) AS last_month,
         list(revenue ORDER BY month) AS ys
  FROM cm GROUP BY client, year HAVING count(*) >= 2
),
fc AS (
  SELECT client, year, CAST(h AS INTEGER) AS horizon, CAST((last_month + h - 1) % 12 + 1 AS INTEGER) AS month,
         greatest(0.0, (a + b * (last_month + h)) *
           CASE WHEN (last_month + h - 1) % 12 + 1 <= n THEN ys[(last_month + h - 1) % 12 + 1] / mean
                ELSE 1.0 END) AS forecast,
         1.96 * sigma / sqrt(n) AS e
  FROM fit, range(1, 4) t(h)
)
SELECT client, year, horizon, month, forecast, greatest(0.0, forecast - e) AS lower_bound,
       forecast + e AS upper_bound, forecast + e - greatest(0.0, forecast - e) AS confidence_interval_width
FROM fc"""

FORECAST_CATEGORY_REVENUE_SQL = PL + MONTHLY_CTE + _matrix_cte(20) + """,
loaded AS (SELECT year, count(*) AS months FROM mm GROUP BY year),
fit AS (
  SELECT x.year, category, count(*) AS n, regr_intercept(revenue, month) AS a,
         regr_slope(revenue, month) AS b, avg(revenue) FILTER (WHERE revenue > 0) AS mu,
         coalesce(stddev_pop(revenue) FILTER (WHERE revenue > 0), 0) AS sigma,
         max(abs(revenue)) AS absmax, max(month) AS last_month,
         list(revenue ORDER BY month) AS ys
  FROM matrix x JOIN loaded l ON x.year = l.year WHERE l.months >= 2
  GROUP BY x.year, category
),
fac AS (
  SELECT *, list_transform(ys, lambda y: CASE WHEN y > 0 THEN y / mu ELSE 1.0 END) AS factors FROM fit WHERE absmax > 0
),
fc AS (
  SELECT year, category, CAST(h AS INTEGER) AS horizon, CAST((last_month + h - 1) % 12 + 1 AS INTEGER) AS month,
         greatest(0.0, (a + b * (last_month + h)) *
           CASE WHEN (last_month + h - 1) % 12 + 1 <= n THEN factors[(last_month + h - 1) % 12 + 1]
                ELSE list_sum(factors) / n END) AS forecast, sigma, n
  FROM fac, range(1, 4) t(h)
)
SELECT year, category, horizon, month, forecast,
       greatest(0.0, forecast - 1.96 * CASE WHEN sigma = 0 THEN 0.2 * forecast ELSE sigma END / sqrt(n))
         AS lower_bound,
       forecast + 1.96 * CASE WHEN sigma = 0 THEN 0.2 * forecast ELSE sigma END / sqrt(n) AS upper_bound
FROM fc"""

TREND_ANALYSIS_SQL = PL + MONTHLY_CTE + """,
s AS (
  SELECT year, count(*) AS months, regr_slope(revenue, month) AS slope, avg(revenue) AS mean,
         stddev_pop(revenue) AS sigma,
         avg(revenue) FILTER (WHERE pos <= 6) AS first6, avg(revenue) FILTER (WHERE pos > 6) AS rest
  FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY month) AS pos FROM mm)
  GROUP BY year HAVING count(*) >= 2
),
t AS (
  SELECT *, CASE WHEN slope > 1e-9 * abs(mean) THEN 'increasing'
                 WHEN slope < -1e-9 * abs(mean) THEN 'decreasing' ELSE 'stable' END AS trend_type
  FROM s
)
SELECT year, CAST(months AS BIGINT) AS months, slope, trend_type,
       CASE WHEN trend_type = 'stable' THEN 0.0 ELSE 100 * slope / nullif(mean, 0) END AS annual_pct_change,
       100 * sigma / nullif(mean, 0) AS volatility_cv,
       CASE WHEN months > 6 THEN 100 * abs(first6 - rest) / nullif(mean, 0) END AS seasonality_strength,
       CASE WHEN abs(CASE WHEN trend_type = 'stable' THEN 0.0 ELSE 100 * slope / nullif(mean, 0) END) > 10
            THEN 'strong' ELSE 'weak' END AS trend_strength
FROM t"""

TREND_LINE_SQL = PL + MONTHLY_CTE + """
SELECT year, month, revenue, CAST(pos AS INTEGER) AS position, b * pos + mean AS trend, a + b * month AS fitted
FROM (
  SELECT year, month, revenue, row_number() OVER w - 1 AS pos,
         regr_slope(revenue, month) OVER y AS b, regr_intercept(revenue, month) OVER y AS a,
         avg(revenue) OVER y AS mean, count(*) OVER y AS n
  FROM mm WINDOW w AS (PARTITION BY year ORDER BY month), y AS (PARTITION BY year))
WHERE n >= 2"""

HISTORY_WITH_FORECAST_SQL = PL + MONTHLY_CTE + _FIT_CTE + """,
pfit AS (
  SELECT year, count(*) AS n, regr_intercept(avg_price, month) AS a, regr_slope(avg_price, month) AS b,
         stddev_pop(avg_price) AS sigma, max(month) AS last_month
  FROM mm GROUP BY year HAVING count(*) >= 2
),
pfc AS (
  SELECT year, CAST(h AS INTEGER) AS horizon, CAST((last_month + h - 1) % 12 + 1 AS INTEGER) AS month,
         greatest(0.0, a + b * (last_month + h)) AS forecast, 1.96 * sigma / sqrt(n) AS e
  FROM pfit, range(1, 4) t(h)
)
SELECT year, 'revenue' AS metric, 'actual' AS kind, month, CAST(NULL AS INTEGER) AS horizon, revenue AS value,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
FROM mm WHERE year IN (SELECT year FROM fit)
UNION ALL
SELECT year, 'price', 'actual', month, NULL, avg_price, NULL, NULL FROM mm WHERE year IN (SELECT year FROM fit)
UNION ALL
SELECT year, 'revenue', 'forecast', month, horizon, forecast, greatest(0.0, forecast - e), forecast + e FROM fc
UNION ALL
SELECT year, 'price', 'forecast', month, horizon, forecast, greatest(0.0, forecast - e), forecast + e FROM pfc"""

_ERRORS_CTE = """,
actual AS (SELECT client, year, month, coalesce(sum(amount), 0) AS actual FROM period_lines
           GROUP BY client, year, month),
planv AS (SELECT client, year, month, arg_max_null(planned_revenue, version) AS predicted FROM revenue_plan
          GROUP BY client, year, month),
errs AS (
  SELECT a.client, a.year, a.month, actual, predicted, actual - predicted AS error,
         CASE WHEN actual <> 0 THEN 100 * (actual - predicted) / actual ELSE 0.0 END AS pct_error
  FROM actual a JOIN planv p ON a.client = p.client AND a.year = p.year AND a.month = p.month
  WHERE predicted IS NOT NULL
)"""

FORECAST_ERRORS_SQL = PL + _ERRORS_CTE + "\nSELECT * FROM errs"

FORECAST_ACCURACY_SQL = PL + _ERRORS_CTE + """
SELECT c.client, coalesce(avg(abs(error)), 0) AS mae, coalesce(sqrt(avg(error * error)), 0) AS rmse,
       coalesce(avg(abs(pct_error)), 0) AS mape, CAST(count(e.client) AS BIGINT) AS sample_size
FROM (SELECT DISTINCT client FROM revenue_plan) c LEFT JOIN errs e ON c.client = e.client
GROUP BY c.client"""

# ---- anomalies --------------------------------------------------------------------------------


def _z_rows(value: str, source: str = "mm", keys: str = "year", floor: float = 1.0) -> str:
    return f"""
SELECT {keys}, month, {value}, z AS z_score,
       100 * ({value} - series_mean) / nullif(series_mean, 0) AS deviation_from_mean_pct,
       CASE WHEN abs(z) > 2.0 THEN 'high' ELSE 'medium' END AS severity, abs(z) > 2.0 AS anomaly,
       series_mean, series_std
FROM (
  SELECT *, CASE WHEN series_std IS NULL OR series_std = 0 THEN 0.0
                 ELSE ({value} - series_mean) / series_std END AS z
  FROM (SELECT *, avg({value}) OVER w AS series_mean, stddev_pop({value}) OVER w AS series_std
        FROM {source} WINDOW w AS (PARTITION BY {keys})))
WHERE abs(z) > {floor}"""


REVENUE_ANOMALIES_SQL = PL + MONTHLY_CTE + _z_rows("revenue")
PRICE_ANOMALIES_SQL = PL + MONTHLY_CTE + _z_rows("avg_price")
VOLUME_ANOMALIES_SQL = PL + MONTHLY_CTE + _z_rows("records")

CLIENT_REVENUE_ANOMALIES_SQL = PL + """,
cm AS (SELECT client, year, month, coalesce(sum(amount), 0) AS revenue FROM period_lines
       GROUP BY client, year, month)""" + _z_rows("revenue", "cm", "client, year")

_CATEGORY_ANOMALIES_CTE = _matrix_cte(5) + """,
cz AS (
  SELECT *, CASE WHEN series_std = 0 THEN 0.0 ELSE (revenue - series_mean) / series_std END AS z
  FROM (SELECT *, avg(revenue) OVER w AS series_mean, stddev_pop(revenue) OVER w AS series_std,
               sum(revenue) OVER w AS total
        FROM matrix WINDOW w AS (PARTITION BY year, category))
  WHERE total <> 0 AND series_std <> 0
),
cat_anoms AS (
  SELECT year, category, CAST(month AS INTEGER) AS month, revenue, z AS z_score,
         CASE WHEN abs(z) > 2.0 THEN 'high' ELSE 'medium' END AS severity, series_mean, series_std
  FROM cz WHERE abs(z) > 1.5
)"""

CATEGORY_ANOMALIES_SQL = PL + _CATEGORY_ANOMALIES_CTE + "\nSELECT * FROM cat_anoms"


def _flag(value: str) -> str:
    return (f"CAST(abs(CASE WHEN stddev_pop({value}) OVER w = 0 THEN 0.0 ELSE ({value} - avg({value}) OVER w) "
            f"/ stddev_pop({value}) OVER w END) > 2.0 AS INTEGER)")


ANOMALY_MATRIX_SQL = PL + MONTHLY_CTE + f"""
SELECT year, month, {_flag('revenue')} AS revenue_flag, {_flag('avg_price')} AS price_flag,
       {_flag('records')} AS volume_flag
FROM mm WINDOW w AS (PARTITION BY year)"""

_DETAIL_CTE = MONTHLY_CTE + ",\nrev AS (" + _z_rows("revenue") + "),\nprice AS (" + _z_rows("avg_price") + ")"

ANOMALY_DETAIL_SQL = PL + _DETAIL_CTE + f"""
SELECT 'revenue' AS type, year, month, {_r('revenue', 2)} AS value, {_r('z_score', 2)} AS z_score,
       {_r('deviation_from_mean_pct', 1)} AS deviation_pct, severity FROM rev
UNION ALL
SELECT 'price', year, month, {_r('avg_price', 2)}, {_r('z_score', 2)}, {_r('deviation_from_mean_pct', 1)},
       severity FROM price"""

ALERTS_SQL = PL + _DETAIL_CTE + _CATEGORY_ANOMALIES_CTE + f"""
SELECT * FROM (
  SELECT year, 'revenue' AS type, CAST(NULL AS VARCHAR) AS category, month, severity,
         {_r('deviation_from_mean_pct', 1)} AS deviation_pct, {_r('z_score', 2)} AS z_score,
         printf('Revenue in %04d-%02d is %+.1f%% against the yearly average (z-score %.2f)', year, month,
                {_r('deviation_from_mean_pct', 1)}, {_r('z_score', 2)}) AS message
  FROM rev
  UNION ALL
  SELECT year, 'price', NULL, month, severity, {_r('deviation_from_mean_pct', 1)}, {_r('z_score', 2)},
         printf('Average line amount in %04d-%02d is %+.1f%% against the yearly average (z-score %.2f)', year,
                month, {_r('deviation_from_mean_pct', 1)}, {_r('z_score', 2)})
  FROM price
  UNION ALL
  SELECT year, 'category', category, month, severity, NULL, {_r('z_score', 2)},
         printf('Category %s has unusual revenue in %04d-%02d (z-score %.2f)', category, year, month,
                {_r('z_score', 2)})
  FROM cat_anoms)
WHERE severity = 'high'"""

QUERIES = {
    "monthly_metrics": MONTHLY_METRICS_SQL,
    "yearly_summary": YEARLY_SUMMARY_SQL,
    "client_yearly_summary": CLIENT_YEARLY_SUMMARY_SQL,
    "monthly_changes": MONTHLY_CHANGES_SQL,
    "monthly_detail": MONTHLY_DETAIL_SQL,
    "price_evolution": PRICE_EVOLUTION_SQL,
    "monthly_quality": MONTHLY_QUALITY_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "category_month_matrix": CATEGORY_MONTH_MATRIX_SQL,
    "category_evolution": CATEGORY_EVOLUTION_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "growth_rates": GROWTH_RATES_SQL,
    "compare_years": COMPARE_YEARS_SQL,
    "compare_year_categories": COMPARE_YEAR_CATEGORIES_SQL,
    "common_months": COMMON_MONTHS_SQL,
    "seasonal_breakdown": SEASONAL_BREAKDOWN_SQL,
    "recurring_extremes": RECURRING_EXTREMES_SQL,
    "period_totals": PERIOD_TOTALS_SQL,
    "compare_datasets": COMPARE_DATASETS_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "group_aggregate": GROUP_AGGREGATE_SQL,
    "period_stats": PERIOD_STATS_SQL,
    "period_extremes": PERIOD_EXTREMES_SQL,
    "category_stats": CATEGORY_STATS_SQL,
    "category_overview": CATEGORY_OVERVIEW_SQL,
    "price_profile": PRICE_PROFILE_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "price_by_category": PRICE_BY_CATEGORY_SQL,
    "volume_profile": VOLUME_PROFILE_SQL,
    "volume_by_category": VOLUME_BY_CATEGORY_SQL,
    "top_volume_descriptions": TOP_VOLUME_DESCRIPTIONS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "quality_profile": QUALITY_PROFILE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "period_snapshot": PERIOD_SNAPSHOT_SQL,
    "compare_period_categories": COMPARE_PERIOD_CATEGORIES_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "top_by_value": TOP_BY_VALUE_SQL,
    "top_category_overview": TOP_CATEGORY_OVERVIEW_SQL,
    "compare_periods": COMPARE_PERIODS_SQL,
    "forecast_revenue": FORECAST_REVENUE_SQL,
    "forecast_price": FORECAST_PRICE_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "client_forecast_revenue": CLIENT_FORECAST_REVENUE_SQL,
    "forecast_category_revenue": FORECAST_CATEGORY_REVENUE_SQL,
    "trend_analysis": TREND_ANALYSIS_SQL,
    "trend_line": TREND_LINE_SQL,
    "history_with_forecast": HISTORY_WITH_FORECAST_SQL,
    "forecast_errors": FORECAST_ERRORS_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "revenue_anomalies": REVENUE_ANOMALIES_SQL,
    "price_anomalies": PRICE_ANOMALIES_SQL,
    "volume_anomalies": VOLUME_ANOMALIES_SQL,
    "client_revenue_anomalies": CLIENT_REVENUE_ANOMALIES_SQL,
    "category_anomalies": CATEGORY_ANOMALIES_SQL,
    "anomaly_matrix": ANOMALY_MATRIX_SQL,
    "anomaly_detail": ANOMALY_DETAIL_SQL,
    "alerts": ALERTS_SQL,
}

BILLING_LAG_SQL = PL + """,
lagged AS (
  SELECT year, month, amount,
         CASE WHEN TRY_CAST(CASE WHEN contains(invoice_id, '-')
                                 THEN regexp_extract(invoice_id, '^[^-]*-([^-]*)', 1) END AS INTEGER)
                   BETWEEN 1 AND 12
              THEN CAST((month - TRY_CAST(regexp_extract(invoice_id, '^[^-]*-([^-]*)', 1) AS INTEGER)
                         + 12) % 12 AS INTEGER) END AS months_behind
  FROM period_lines
)
SELECT year, month, months_behind, count(*) AS lines, coalesce(sum(amount), 0) AS revenue
FROM lagged GROUP BY year, month, months_behind"""

QUERIES["billing_lag"] = BILLING_LAG_SQL

INVOICE_REGISTER_SQL = PL + """,
folded AS (
  SELECT *, count(*) AS copies FROM period_lines GROUP BY ALL
)
SELECT client, invoice_id, CAST(min(year * 100 + month) // 100 AS INTEGER) AS year,
       CAST(min(year * 100 + month) % 100 AS INTEGER) AS month, count(DISTINCT file_id) AS files,
       CAST(sum(copies) AS BIGINT) AS lines, coalesce(sum(amount * copies), 0) AS amount,
       coalesce(sum(discount * copies), 0) AS discount, coalesce(sum(tax * copies), 0) AS tax,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_lines,
       coalesce(sum(amount * (copies - 1)), 0) AS repeated_amount
FROM folded GROUP BY client, invoice_id"""

CHARGE_PAIRS_SQL = PL + """,
charged AS (
  SELECT DISTINCT invoice_id, regexp_replace(category, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS category
  FROM period_lines WHERE regexp_replace(category, '[\\s\\p{Z}]+', '', 'g') <> ''
),
single AS (SELECT category, count(*) AS n FROM charged GROUP BY category)
SELECT a.category, b.category AS companion, count(*) AS invoices, any_value(sa.n) AS category_invoices,
       any_value(sa.n) - count(*) AS missing, count(*) / any_value(sa.n) AS confidence,
       count(*) / any_value(sa.n) / (any_value(sb.n) / (SELECT count(DISTINCT invoice_id) FROM charged)) AS lift
FROM charged a JOIN charged b ON a.invoice_id = b.invoice_id AND a.category <> b.category
JOIN single sa ON sa.category = a.category JOIN single sb ON sb.category = b.category
GROUP BY a.category, b.category"""

# For every arriving file, the month as it stood then is selected anew.
REVENUE_HISTORY_SQL = PL + """,
arrived AS (
  SELECT n.file_id, n.folder, n.file_name, n.year, n.month, f.modified_at,
         (SELECT count(*) FROM invoice_lines l WHERE l.file_id = n.file_id) AS rows,
         (SELECT coalesce(sum(amount), 0) FROM invoice_lines l WHERE l.file_id = n.file_id) AS amount
  FROM named n JOIN extract_files f USING (file_id)
  WHERE starts_with(n.file_name, 'Datalle') AND ends_with(n.file_name, '.txt')
    AND NOT contains(n.file_name, 'V02') AND n.month BETWEEN 1 AND 12
),
standing AS (
  SELECT a.file_id AS at_file, b.file_id, b.rows, b.amount,
         row_number() OVER (PARTITION BY a.file_id, b.folder ORDER BY b.file_name DESC, b.file_id DESC) AS place,
         row_number() OVER (PARTITION BY a.file_id, b.folder, b.file_id = a.file_id
                            ORDER BY b.file_name DESC, b.file_id DESC) AS place_before
  FROM arrived a JOIN arrived b ON a.year = b.year AND a.month = b.month
   AND (b.modified_at, b.file_id) <= (a.modified_at, a.file_id)
)
SELECT a.file_id, a.year, a.month, a.modified_at AT TIME ZONE 'UTC' AS reported_at,
       CAST(sum(s.rows) FILTER (WHERE place = 1) AS BIGINT) AS records,
       sum(s.amount) FILTER (WHERE place = 1) AS revenue,
       sum(s.amount) FILTER (WHERE place = 1)
         - coalesce(sum(s.amount) FILTER (WHERE place_before = 1 AND s.file_id <> a.file_id), 0) AS revenue_change
FROM arrived a JOIN standing s ON s.at_file = a.file_id
GROUP BY a.file_id, a.year, a.month, a.modified_at
HAVING bool_or(s.file_id = a.file_id AND place = 1)"""

DELIVERY_COMPLETENESS_SQL = "WITH inventory AS (" + FILE_INVENTORY_SQL + "), " + KEPT_FILES_CTE + """,
held AS (
  SELECT k.*, i.row_count AS lines, make_date(k.year, k.month, 1) AS start
  FROM kept k JOIN inventory i USING (file_id)
),
folders AS (
  SELECT folder, min(start) AS first, median(lines) FILTER (WHERE lines > 0) AS typical_lines
  FROM held GROUP BY folder
),
months AS (
  SELECT folder, typical_lines,
         CAST(unnest(generate_series(first, (SELECT max(start) FROM held), INTERVAL 1 MONTH)) AS DATE) AS start
  FROM folders
)
SELECT m.folder, CAST(year(m.start) AS INTEGER) AS year, CAST(month(m.start) AS INTEGER) AS month, h.file_id,
       coalesce(h.lines, 0) AS lines, m.typical_lines,
       CASE WHEN h.file_id IS NULL THEN 'missing' WHEN h.lines = 0 THEN 'empty'
            WHEN h.lines < 0.5 * m.typical_lines THEN 'short' ELSE 'complete' END AS status
FROM months m LEFT JOIN held h ON h.folder = m.folder AND h.start = m.start"""

CLIENT_REPORTS_SQL = """
WITH t AS (
  SELECT client, category, coalesce(sum(amount), 0) AS total FROM invoice_lines
  WHERE category IS NOT NULL GROUP BY client, category
),
r AS (
  SELECT client, CAST(row_number() OVER (PARTITION BY client ORDER BY round(total, 4) DESC, category) AS INTEGER)
           AS rank, category, total,
         CASE WHEN sum(total) OVER (PARTITION BY client) <> 0
              THEN 100.0 * total / sum(total) OVER (PARTITION BY client) END AS share_pct
  FROM t
)
SELECT * FROM r WHERE rank <= 10"""

QUERIES |= {
    "invoice_register": INVOICE_REGISTER_SQL,
    "charge_pairs": CHARGE_PAIRS_SQL,
    "revenue_history": REVENUE_HISTORY_SQL,
    "delivery_completeness": DELIVERY_COMPLETENESS_SQL,
    "client_reports": CLIENT_REPORTS_SQL,
}
