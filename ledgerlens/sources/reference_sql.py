"""Reference SQL (DuckDB) for the file-listing and raw-extract queries.

Each constant is a complete query over the tables registered as views under
their own names; the tests compare the Spark jobs with it.
"""

# Kept files: one per (folder, year, month) by the file-name rules; then the
# invoice lines of those files tagged with the period of their file name.
KEPT_FILES_CTE = r"""
cand AS (
  SELECT file_id, path, file_name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(regexp_replace(file_name, '\.txt$', ''), '^\s*\S+\s+(\S+)', 1) AS tok
  FROM extract_files
),
named AS (
  SELECT *,
    CASE WHEN regexp_matches(tok, '^[0-9]{4}') THEN CAST(substr(tok, 1, 2) AS INTEGER) END AS month,
    CASE WHEN regexp_matches(tok, '^[0-9]{4}') THEN 2000 + CAST(substr(tok, 3, 2) AS INTEGER) END AS year
  FROM cand
),
kept AS (
  SELECT file_id, folder, file_name, year, month FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, year, month
                                 ORDER BY file_name DESC, file_id DESC) AS rn
    FROM named
    WHERE starts_with(file_name, 'Datalle') AND ends_with(file_name, '.txt')
      AND NOT contains(file_name, 'V02') AND month BETWEEN 1 AND 12)
  WHERE rn = 1
)"""

PERIOD_LINES_CTE = KEPT_FILES_CTE + r""",
period_lines AS (
  SELECT l.file_id, l.client, l.invoice_id, l.category, l.line_no, l.block, l.subtotal_id,
         l.description, l.unit_price, l.amount, l.discount, l.quantity, l.tax, l.tariff,
         l.consumption, l.negative_amount, k.year, k.month
  FROM invoice_lines l JOIN kept k ON l.file_id = k.file_id
)"""

SELECT_PERIOD_FILES_SQL = "WITH " + KEPT_FILES_CTE + """
SELECT file_id, folder, file_name, year, month FROM kept"""

PERIOD_LINES_SQL = "WITH " + PERIOD_LINES_CTE + """
SELECT * FROM period_lines"""

PERIOD_FROM_FILENAME_SQL = "WITH " + KEPT_FILES_CTE + """
SELECT file_id, file_name, year, month FROM named"""

DISCOVER_YEARS_SQL = "WITH " + KEPT_FILES_CTE + """
SELECT year, count(*) AS files, (SELECT count(DISTINCT year) FROM kept) >= 2 AS multi_year
FROM kept GROUP BY year"""

FILE_INVENTORY_SQL = """
WITH raw AS (
  SELECT file_id,
         max(CASE WHEN line_number = 1 THEN regexp_replace(line, '\r$', '') END) AS header_line,
         count(*) FILTER (WHERE line_number > 1 AND regexp_replace(line, '\r$', '') <> '') AS text_rows
  FROM extract_text GROUP BY file_id
), loaded AS (
  SELECT file_id, count(*) AS loaded_rows FROM invoice_lines GROUP BY file_id
)
SELECT f.file_id, f.path, round_even(f.size_bytes / 1048576.0 * 100, 0) / 100 AS size_mb,
       CASE WHEN r.text_rows IS NOT NULL THEN string_split(r.header_line, '|')
            WHEN l.loaded_rows IS NOT NULL THEN ['MANDT', 'FACTURA', 'RUBRO', 'SECUENCIA',
              'BLOQUE_FACTURA', 'ID_SUBTOTAL', 'DESC_RUBRO', 'PRECIO_UNI', 'PRECIO_TOTAL',
              'PRECIO_DESC', 'CANTIDAD', 'MONTO_IVA', 'TARIFA', 'CONSU_HID', 'MONTO_NEG']
            ELSE []::VARCHAR[] END AS header_columns,
       CAST(coalesce(r.text_rows, l.loaded_rows, 0) AS BIGINT) AS row_count
FROM extract_files f LEFT JOIN raw r USING (file_id) LEFT JOIN loaded l USING (file_id)"""

# Raw lines split into fields. Quoted fields hold at most a few '|'; each is
# masked before the split and restored after it.
_SPLIT_CTE = r"""
lines AS (
  SELECT file_id, line_number, line, regexp_replace(line, '\r$', '') AS clean FROM extract_text
),
masked AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(clean,
      '"([^"|]*)\|([^"]*)"', '"\1' || chr(1) || '\2"', 'g'),
      '"([^"|]*)\|([^"]*)"', '"\1' || chr(1) || '\2"', 'g'),
      '"([^"|]*)\|([^"]*)"', '"\1' || chr(1) || '\2"', 'g') AS m
  FROM lines
),
split AS (
  SELECT file_id, line_number, line, clean,
         list_transform(string_split(m, '|'),
                        lambda x: regexp_replace(replace(x, chr(1), '|'), '^"(.*)"$', '\1')) AS fields
  FROM masked
),
layout AS (
  SELECT file_id, len(fields) AS expected_fields,
    list_position(fields, 'MANDT') AS p_client, list_position(fields, 'FACTURA') AS p_invoice_id,
    list_position(fields, 'RUBRO') AS p_category, list_position(fields, 'SECUENCIA') AS p_line_no,
    list_position(fields, 'BLOQUE_FACTURA') AS p_block, list_position(fields, 'ID_SUBTOTAL') AS p_subtotal_id,
    list_position(fields, 'DESC_RUBRO') AS p_description, list_position(fields, 'PRECIO_UNI') AS p_unit_price,
    list_position(fields, 'PRECIO_TOTAL') AS p_amount, list_position(fields, 'PRECIO_DESC') AS p_discount,
    list_position(fields, 'CANTIDAD') AS p_quantity, list_position(fields, 'MONTO_IVA') AS p_tax,
    list_position(fields, 'TARIFA') AS p_tariff, list_position(fields, 'CONSU_HID') AS p_consumption,
    list_position(fields, 'MONTO_NEG') AS p_negative_amount
  FROM split WHERE line_number = 1
),
data AS (
  SELECT s.file_id, s.line_number, s.line, CAST(len(s.fields) AS INTEGER) AS field_count,
         y.expected_fields, s.fields, y.* EXCLUDE (file_id, expected_fields)
  FROM split s JOIN layout y ON s.file_id = y.file_id
  WHERE s.line_number > 1 AND s.clean <> ''
)"""

_COLUMNS = ["client", "invoice_id", "category", "line_no", "block", "subtotal_id", "description",
            "unit_price", "amount", "discount", "quantity", "tax", "tariff", "consumption",
            "negative_amount"]


def _field(c: str) -> str:
    return (f"nullif(CASE WHEN p_{c} > 0 AND p_{c} <= len(fields) THEN fields[p_{c}] END, '')")


_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _number(expr: str) -> str:
    t = f"trim({expr})"
    return f"CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END"


def _whole(expr: str) -> str:
    t = f"trim({expr})"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"


_TOKENS = "('N/A', 'NA', 'NaN', 'nan', 'null', 'NULL', 'None', 'n/a')"


def _typed(c: str) -> str:
    f = _field(c)
    if c in ("unit_price", "amount", "discount", "quantity", "tax"):
        return f"{_number(f)} AS {c}"
    if c in ("line_no", "subtotal_id"):
        return f"{_whole(f)} AS {c}"
    return f"CASE WHEN {f} IN {_TOKENS} THEN NULL ELSE {f} END AS {c}"


SCAN_DELIMITED_SQL = "WITH " + _SPLIT_CTE + "\nSELECT file_id, line_number, field_count, " + \
    ", ".join(f"{_field(c)} AS {c}" for c in _COLUMNS) + " FROM data"

COERCE_NUMERIC_SQL = "WITH " + _SPLIT_CTE + ", scanned AS (SELECT file_id, line_number, " + \
    ", ".join(f"{_field(c)} AS {c}" for c in _COLUMNS) + " FROM data)\nSELECT file_id, line_number, " + \
    ", ".join(f"{_number(c)} AS {c}" for c in ("unit_price", "amount", "discount", "quantity", "tax")) + \
    ", (amount IS NOT NULL AND trim(amount) <> '' AND " \
    "trim(amount) NOT IN " + _TOKENS + " AND (" + _number("amount") + \
    ") IS NULL) AS invalid_amount FROM scanned"

INGEST_EXTRACTS_SQL = "WITH " + KEPT_FILES_CTE + "," + _SPLIT_CTE + \
    "\nSELECT d.file_id, d.line_number, k.year, k.month, " + ", ".join(_typed(c) for c in _COLUMNS) + \
    " FROM data d JOIN kept k ON d.file_id = k.file_id WHERE d.field_count = d.expected_fields"

QUARANTINED_LINES_SQL = "WITH " + KEPT_FILES_CTE + "," + _SPLIT_CTE + """
SELECT d.file_id, d.line_number, d.line, d.field_count, CAST(d.expected_fields AS INTEGER) AS expected_fields
FROM data d JOIN kept k ON d.file_id = k.file_id WHERE d.field_count <> d.expected_fields"""

MERGE_REISSUED_PERIODS_SQL = "WITH " + KEPT_FILES_CTE + "," + _SPLIT_CTE + """,
parsed AS (
  SELECT d.file_id FROM data d JOIN kept k ON d.file_id = k.file_id
  WHERE d.field_count = d.expected_fields
    AND d.file_id NOT IN (SELECT DISTINCT file_id FROM invoice_lines)
),
merged AS (
  SELECT l.file_id FROM invoice_lines l JOIN kept k ON l.file_id = k.file_id
  UNION ALL SELECT file_id FROM parsed
)
SELECT k.folder, k.year, k.month, k.file_id,
       CAST(coalesce((SELECT count(*) FROM merged m WHERE m.file_id = k.file_id), 0) AS BIGINT) AS lines
FROM kept k"""

INVOICE_PERIOD_SQL = """
SELECT invoice_id,
       CASE WHEN contains(invoice_id, '-') THEN regexp_extract(invoice_id, '^[^-]*-([^-]*)', 1) END
         AS invoice_period,
       count(*) AS lines
FROM invoice_lines GROUP BY invoice_id"""

TABLE_SHAPE_SQL = """
SELECT file_id, count(*) AS row_count,
       ['client', 'invoice_id', 'category', 'line_no', 'block', 'subtotal_id', 'description',
        'unit_price', 'amount', 'discount', 'quantity', 'tax', 'tariff', 'consumption',
        'negative_amount'] AS columns
FROM invoice_lines GROUP BY file_id"""

QUERIES = {
    "select_period_files": SELECT_PERIOD_FILES_SQL,
    "period_lines": PERIOD_LINES_SQL,
    "period_from_filename": PERIOD_FROM_FILENAME_SQL,
    "discover_years": DISCOVER_YEARS_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "scan_delimited": SCAN_DELIMITED_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "ingest_extracts": INGEST_EXTRACTS_SQL,
    "quarantined_lines": QUARANTINED_LINES_SQL,
    "merge_reissued_periods": MERGE_REISSUED_PERIODS_SQL,
    "invoice_period": INVOICE_PERIOD_SQL,
    "table_shape": TABLE_SHAPE_SQL,
}
