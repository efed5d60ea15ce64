"""Reference SQL (DuckDB) for the report bundles' returned tables."""

from ledgerlens.operators import reference_sql as ops


def _r(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


FILE_REPORT_SQL = f"""
WITH t AS (
  SELECT file_id, category, coalesce(sum(amount), 0) AS total FROM invoice_lines
  WHERE category IS NOT NULL GROUP BY file_id, category
), top AS (
  SELECT file_id, list(category ORDER BY rk) AS top_categories FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY total DESC, category) AS rk FROM t)
  WHERE rk <= 5 GROUP BY file_id
), s AS (
  SELECT file_id, count(*) AS records, count(amount) AS amount_count, coalesce(sum(amount), 0) AS amount_sum,
         avg(amount) AS amount_mean, median(amount) AS amount_median, stddev_samp(amount) AS amount_std,
         min(amount) AS amount_min, max(amount) AS amount_max
  FROM invoice_lines GROUP BY file_id
)
SELECT s.file_id, f.path, {_r('f.size_bytes / 1048576.0', 2)} AS size_mb, s.records, 15 AS column_count,
       s.amount_count, s.amount_sum, s.amount_mean, s.amount_median, s.amount_std, s.amount_min, s.amount_max,
       coalesce(top.top_categories, []::VARCHAR[]) AS top_categories
FROM s JOIN extract_files f ON s.file_id = f.file_id LEFT JOIN top ON s.file_id = top.file_id"""

PATTERN_REPORT_SQL = f"""
WITH r AS (SELECT *, count(*) AS cnt FROM invoice_lines GROUP BY ALL),
q AS (
  SELECT file_id, sum(cnt) AS records,
         coalesce(sum(cnt) FILTER (WHERE amount = 0), 0) AS zero_price,
         coalesce(sum(cnt) FILTER (WHERE amount < 0), 0) AS negative_prices,
         sum(cnt - 1) AS duplicate_records
  FROM r GROUP BY file_id
),
d AS (SELECT file_id, count(DISTINCT description) AS unique_descriptions FROM invoice_lines GROUP BY file_id),
c AS (SELECT file_id, category, count(*) AS n FROM invoice_lines GROUP BY file_id, category),
cc AS (
  SELECT file_id, count(*) AS category_count,
         arg_min(category, (-n, category)) FILTER (WHERE category IS NOT NULL) AS dominant_category
  FROM c GROUP BY file_id
),
st AS (SELECT file_id, avg(amount) AS m, stddev_samp(amount) AS sd, count(amount) AS n FROM invoice_lines
       GROUP BY file_id),
o AS (
  SELECT st.file_id, count(l.amount) FILTER (WHERE l.amount < st.m - 2 * st.sd OR l.amount > st.m + 2 * st.sd)
           AS outlier_count, any_value(st.n) AS n
  FROM st JOIN invoice_lines l ON l.file_id = st.file_id GROUP BY st.file_id
)
SELECT q.file_id, CAST(q.records AS BIGINT) AS records, CAST(q.zero_price AS BIGINT) AS zero_price,
       CAST(q.negative_prices AS BIGINT) AS negative_prices, CAST(q.duplicate_records AS BIGINT) AS duplicate_records,
       CASE WHEN q.records > 0 THEN {_r('100.0 * q.duplicate_records / q.records', 2)} ELSE 0.0 END
         AS duplicate_percentage,
       d.unique_descriptions, cc.category_count, cc.dominant_category,
       CAST(o.outlier_count AS BIGINT) AS outlier_count,
       CASE WHEN o.n > 0 THEN {_r('100.0 * o.outlier_count / o.n', 2)} ELSE 0.0 END AS outlier_percentage
FROM q JOIN d USING (file_id) JOIN cc USING (file_id) JOIN o USING (file_id)"""

QUERIES = {
    "file_report": FILE_REPORT_SQL,
    "pattern_report": PATTERN_REPORT_SQL,
    "yearly_analysis": ops.YEARLY_SUMMARY_SQL,
    "forecast_report": ops.FORECAST_REVENUE_SQL,
    "anomaly_report": ops.ALERTS_SQL,
    "multi_year_report": ops.YEARLY_TOTALS_SQL,
    "export_report": ops.MONTHLY_DETAIL_SQL,
}
