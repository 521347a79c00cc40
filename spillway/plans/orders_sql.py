"""Independent SQL (DuckDB dialect) stating what the order-file jobs return.

DuckDB has no lossy UTF-8 decoder, so the statements decode each line by
splitting its hex form into well-formed UTF-8 sequences and single bytes and
replacing every stray byte of 0x80 or above with U+FFFD (EF BF BD).
"""

# Hex tokens: one well-formed UTF-8 character, or else any single byte.
_UTF8_TOKEN = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|.."
)

# Every line of every file decoded to text.
_LINES = f"""
  SELECT bucket, object_key, line_no,
    COALESCE(try(decode(raw)), decode(unhex(array_to_string(
      list_transform(regexp_extract_all(hex(raw), '{_UTF8_TOKEN}'),
                     lambda t: CASE WHEN length(t) = 2 AND t >= '80' THEN 'EFBFBD' ELSE t END), '')))) AS text
  FROM order_file_lines
"""

ORDER_FIELDS = [
    "Category", "City", "Country", "CustomerName", "Manufacturer", "OrderDate", "OrderID", "PostalCode",
    "ProductName", "Region", "Segment", "ShipDate", "ShipMode", "State", "SubCategory", "Discount", "Profit",
    "Quantity", "Sales",
]
_FIELDS = ", ".join(f"NULLIF(v[COALESCE(list_position(h, '{f}'), 0)], '') AS {f}" for f in ORDER_FIELDS)
_HAS_ALL = " AND ".join(f"list_contains(h, '{f}')" for f in ORDER_FIELDS)

# Every data line of every file with fields bound by the file's own header.
FILES_SCAN_SQL = f"""
WITH l AS ({_LINES}),
hdr AS (SELECT bucket, object_key, string_split(text, chr(9)) AS h FROM l WHERE line_no = 1)
SELECT l.bucket, l.object_key, l.line_no, {_FIELDS}, {_HAS_ALL} AS has_all_fields
FROM (SELECT *, string_split(text, chr(9)) AS v FROM l WHERE line_no > 1 AND text <> '') l
JOIN hdr USING (bucket, object_key)
"""

# One row per announced object of each distinct message.
NOTIFICATION_RECORDS_SQL = """
WITH m AS (
  SELECT message_id, any_value(sent_at) AS sent_at, any_value(body) AS body FROM file_notifications GROUP BY 1
), v AS (
  SELECT *, json_valid(body) AS valid FROM m
), r AS (
  SELECT message_id, sent_at, CAST(i AS INTEGER) AS record_index,
         json_extract(body, concat('$.Records[', i, ']')) AS rec, TRUE AS valid
  FROM v, range(CAST(COALESCE(json_array_length(body, '$.Records'), 0) AS BIGINT)) t(i)
  WHERE valid AND json_type(body, '$.Records') = 'ARRAY'
)
SELECT message_id, sent_at, record_index, rec->'s3'->'bucket'->>'name' AS bucket,
       rec->'s3'->'object'->>'key' AS raw_key,
       url_decode(replace(rec->'s3'->'object'->>'key', '+', ' ')) AS object_key,
       rec->>'eventTime' AS event_time, valid
FROM r
UNION ALL
SELECT message_id, sent_at, NULL, NULL, NULL, NULL, NULL, FALSE FROM v WHERE NOT valid
"""

_NAMED = f"""
  SELECT bucket, object_key, count(DISTINCT message_id) AS notifications, min(sent_at) AS first_sent_at
  FROM ({NOTIFICATION_RECORDS_SQL}) WHERE valid AND object_key IS NOT NULL GROUP BY 1, 2
"""

# Rows of every named file whose header has all order fields.
NOTIFIED_LOAD_SQL = f"""
SELECT s.bucket, s.object_key, s.line_no, {", ".join("s." + f for f in ORDER_FIELDS)}
FROM ({FILES_SCAN_SQL}) s SEMI JOIN ({_NAMED}) n USING (bucket, object_key)
WHERE s.has_all_fields
"""

_HEADERS = f"""
  SELECT bucket, object_key, text AS header, string_split(text, chr(9)) AS h
  FROM ({_LINES}) WHERE line_no = 1
"""

_OUTCOMES = f"""
  SELECT n.bucket, n.object_key,
    CASE WHEN COALESCE({_HAS_ALL.replace("list_contains(h", "list_contains(hd.h")}, FALSE) THEN 200 ELSE 500 END AS status_code,
    CASE WHEN hd.h IS NULL THEN 'missing_file'
         WHEN NOT ({_HAS_ALL.replace("list_contains(h", "list_contains(hd.h")}) THEN 'missing_column' END AS reason,
    CASE WHEN COALESCE({_HAS_ALL.replace("list_contains(h", "list_contains(hd.h")}, FALSE)
         THEN COALESCE(d.data_lines, 0) ELSE 0 END AS loaded_rows,
    n.notifications, n.first_sent_at
  FROM ({_NAMED}) n
  LEFT JOIN ({_HEADERS}) hd USING (bucket, object_key)
  LEFT JOIN (SELECT bucket, object_key, count(*) AS data_lines FROM order_file_lines
             WHERE line_no > 1 AND octet_length(raw) > 0 GROUP BY 1, 2) d USING (bucket, object_key)
"""

# One load outcome per named file.
FILE_OUTCOMES_SQL = f"""
SELECT bucket, object_key, status_code, reason, loaded_rows, notifications FROM ({_OUTCOMES})
"""

# Files that no valid notification named.
UNANNOUNCED_FILES_SQL = f"""
SELECT bucket, object_key, count(*) FILTER (WHERE line_no > 1 AND octet_length(raw) > 0) AS data_lines
FROM order_file_lines ANTI JOIN ({_NAMED}) n USING (bucket, object_key)
GROUP BY 1, 2
"""

_STANDARD = "\t".join(ORDER_FIELDS)
_MISSING = "list_filter([" + ", ".join(f"'{f}'" for f in ORDER_FIELDS) + "], lambda f: NOT list_contains(h, f))"

# Distinct header layouts.
HEADER_LAYOUTS_SQL = f"""
SELECT header, count(*) AS files, len({_MISSING}) = 0 AS has_all_fields,
  header = '{_STANDARD}' AS same_order, {_MISSING} AS missing
FROM ({_HEADERS}) GROUP BY header, h
"""

_DATE = """COALESCE(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%Y/%m/%d'), try_strptime({c}, '%d-%m-%Y'))::DATE"""


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _num(c: str, t: str) -> str:
    return f"CASE WHEN NOT regexp_matches({c}, '^\\s|\\s$') THEN TRY_CAST({c} AS {t}) END"


# Typed order lines.
DATES_PARSE_SQL = f"""
SELECT bucket, object_key, line_no, {_date('OrderDate')} AS order_date, {_date('ShipDate')} AS ship_date,
  CAST({_date('ShipDate')} - {_date('OrderDate')} AS INTEGER) AS days_to_ship,
  {_num('Sales', 'DECIMAL(12,2)')} AS sales, {_num('Profit', 'DECIMAL(12,2)')} AS profit,
  {_num('Discount', 'DOUBLE')} AS discount, {_int('Quantity')} AS quantity
FROM ({NOTIFIED_LOAD_SQL})
"""

_TYPED = f"""
  SELECT *, {_date('OrderDate')} AS order_date, {_num('Sales', 'DECIMAL(12,2)')} AS sales_value,
    {_num('Profit', 'DECIMAL(12,2)')} AS profit_value, {_int('Quantity')} AS quantity_value
  FROM ({NOTIFIED_LOAD_SQL})
"""

# Monthly sales, profit and volume per region.
MONTHLY_SALES_TREND_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, Region, count(*) AS order_lines,
  count(DISTINCT OrderID) AS orders, CAST(sum(sales_value) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit_value) AS DECIMAL(22,2)) AS profit, sum(quantity_value) AS quantity
FROM ({_TYPED}) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

# Sales, profit and margin per category and sub-category.
CATEGORY_KPIS_SQL = f"""
SELECT Category, SubCategory, count(*) AS order_lines, CAST(sum(sales_value) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit_value) AS DECIMAL(22,2)) AS profit,
  CAST(sum(profit_value) AS DOUBLE) / NULLIF(CAST(sum(sales_value) AS DOUBLE), 0) AS margin
FROM ({_TYPED}) GROUP BY 1, 2
"""

# Ten best-selling products per category.
TOP_PRODUCTS_SQL = f"""
SELECT Category, CAST(rank AS INTEGER) AS rank, ProductName, sales, order_lines FROM (
  SELECT Category, ProductName, CAST(sum(sales_value) AS DECIMAL(22,2)) AS sales, count(*) AS order_lines,
    row_number() OVER (PARTITION BY Category ORDER BY sum(sales_value) DESC, ProductName ASC) AS rank
  FROM ({_TYPED}) WHERE Category IS NOT NULL AND ProductName IS NOT NULL AND sales_value IS NOT NULL
  GROUP BY 1, 2
) WHERE rank <= 10
"""

# Daily monitor of the notified load.
DAILY_LOAD_MONITOR_SQL = f"""
WITH f AS (
  SELECT CAST(first_sent_at AS DATE) AS day, count(*) AS files,
    count(*) FILTER (WHERE status_code = 200) AS loaded_files,
    count(*) FILTER (WHERE status_code = 500) AS failed_files, sum(loaded_rows) AS rows_loaded
  FROM ({_OUTCOMES}) GROUP BY 1
), b AS (
  SELECT CAST(sent_at AS DATE) AS day, count(DISTINCT message_id) AS bad_messages
  FROM file_notifications WHERE NOT json_valid(body) GROUP BY 1
)
SELECT day, COALESCE(files, 0) AS files, COALESCE(loaded_files, 0) AS loaded_files,
  COALESCE(failed_files, 0) AS failed_files, COALESCE(rows_loaded, 0) AS rows_loaded,
  COALESCE(bad_messages, 0) AS bad_messages
FROM f FULL JOIN b USING (day)
"""


def _field(f: str) -> str:
    return f"NULLIF(v[COALESCE(list_position(h, '{f}'), 0)], '')"


def _bad(f: str, parsed: str, issue: str) -> str:
    return f"CASE WHEN {_field(f)} IS NOT NULL AND ({parsed}) IS NULL THEN '{issue}' END"


# Loaded order lines with data-quality issues.
LINE_ISSUES_SQL = f"""
WITH l AS (
  SELECT d.*, try(decode(o.raw)) IS NOT NULL AS utf8
  FROM ({_LINES}) d JOIN order_file_lines o USING (bucket, object_key, line_no)
  SEMI JOIN ({_NAMED}) n USING (bucket, object_key)
), hdr AS (
  SELECT bucket, object_key, string_split(text, chr(9)) AS h FROM l WHERE line_no = 1
), x AS (
  SELECT l.bucket, l.object_key, l.line_no, l.utf8, string_split(l.text, chr(9)) AS v, hdr.h
  FROM l JOIN hdr USING (bucket, object_key)
  WHERE l.line_no > 1 AND l.text <> '' AND {_HAS_ALL.replace("list_contains(h", "list_contains(hdr.h")}
), i AS (
  SELECT bucket, object_key, line_no, list_filter([
    CASE WHEN len(v) < len(h) THEN 'short_row' END,
    CASE WHEN len(v) > len(h) THEN 'long_row' END,
    CASE WHEN NOT utf8 THEN 'invalid_utf8' END,
    {_bad('OrderDate', _date(_field('OrderDate')), 'bad_order_date')},
    {_bad('ShipDate', _date(_field('ShipDate')), 'bad_ship_date')},
    {_bad('Sales', _num(_field('Sales'), 'DECIMAL(12,2)'), 'bad_sales')},
    {_bad('Profit', _num(_field('Profit'), 'DECIMAL(12,2)'), 'bad_profit')},
    {_bad('Discount', _num(_field('Discount'), 'DOUBLE'), 'bad_discount')},
    {_bad('Quantity', _int(_field('Quantity')), 'bad_quantity')}
  ], lambda s: s IS NOT NULL) AS issues
  FROM x
)
SELECT bucket, object_key, line_no, issues FROM i WHERE len(issues) > 0
"""

_EXACT = {
    "OrderDate": ("DATE", r"\d{4}-\d{2}-\d{2}"), "ShipDate": ("DATE", r"\d{4}-\d{2}-\d{2}"), "Quantity": ("INTEGER", r"-?\d+"),
    "Discount": ("DECIMAL(4,2)", r"-?\d+(\.\d+)?"), "Profit": ("DECIMAL(12,2)", r"-?\d+(\.\d+)?"), "Sales": ("DECIMAL(12,2)", r"-?\d+(\.\d+)?"),
}


def _exact(i: int, field: str) -> str:
    text = f"NULLIF(v[{i}], '')"
    if field not in _EXACT:
        return text
    spark_type, form = _EXACT[field]
    return f"CASE WHEN regexp_full_match({text}, '{form}') THEN TRY_CAST({text} AS {spark_type}) END"


_EXACT_COLUMNS = ", ".join(f"{_exact(i, f)} AS {f}" for i, f in enumerate(ORDER_FIELDS, 1))
_ALL_FIT = " AND ".join(f"(NULLIF(v[{i}], '') IS NULL OR ({_exact(i, f)}) IS NOT NULL)" for i, f in enumerate(ORDER_FIELDS, 1) if f in _EXACT)

# Lines of the files with the standard header that fit the typed order table.
STAGE_COPY_SQL = f"""
WITH l AS ({_LINES})
SELECT bucket, object_key, line_no, {_EXACT_COLUMNS}
FROM (SELECT *, string_split(text, chr(9)) AS v FROM l WHERE line_no > 1)
WHERE len(v) = {len(ORDER_FIELDS)} AND {_ALL_FIT}
  AND (bucket, object_key) IN (SELECT (bucket, object_key) FROM l WHERE line_no = 1 AND text = '{_STANDARD}')
"""
