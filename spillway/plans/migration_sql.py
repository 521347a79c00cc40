"""Independent SQL (DuckDB dialect) stating what the migration checks return."""

# Rows whose copy counts differ between source and target.
ROW_DIFFERENCES_SQL = """
WITH u AS (
  SELECT *, 1 AS s_, 0 AS t_ FROM legacy_orders
  UNION ALL
  SELECT *, 0 AS s_, 1 AS t_ FROM migrated_orders
), g AS (
  SELECT order_line_id, order_id, order_date, ship_date, ship_mode, customer_name, segment, country, city, state,
    postal_code, region, category, sub_category, manufacturer, product_name, sales, quantity, discount, profit,
    updated_at, sum(s_) AS s, sum(t_) AS t
  FROM u GROUP BY ALL
)
SELECT CASE WHEN s > t THEN 'missing_in_target' ELSE 'extra_in_target' END AS side, CAST(abs(s - t) AS BIGINT) AS copies,
  order_line_id, order_id, order_date, ship_date, ship_mode, customer_name, segment, country, city, state,
  postal_code, region, category, sub_category, manufacturer, product_name, sales, quantity, discount, profit, updated_at
FROM g WHERE s <> t
"""

# Status of every key whose migrated copy is not a single identical row.
KEY_STATUS_SQL = """
WITH s AS (SELECT order_line_id AS k, count(*) AS sn, any_value(l) AS srow FROM legacy_orders l GROUP BY 1),
t AS (SELECT order_line_id AS k, count(*) AS tn, list(m) AS trows FROM migrated_orders m GROUP BY 1),
j AS (
  SELECT COALESCE(s.k, t.k) AS order_line_id, COALESCE(sn, 0) AS source_rows, COALESCE(tn, 0) AS target_rows,
    CASE WHEN COALESCE(tn, 0) = 0 THEN 'missing'
         WHEN COALESCE(sn, 0) = 0 THEN 'extra'
         WHEN len(list_filter(trows, lambda r: r IS DISTINCT FROM srow)) > 0 THEN 'changed'
         WHEN tn > 1 THEN 'duplicated' END AS status
  FROM s FULL JOIN t ON s.k = t.k
)
SELECT order_line_id, status, source_rows, target_rows FROM j WHERE status IS NOT NULL
"""

# The order table with its order month.
BULK_IMPORT_SQL = """
SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM legacy_orders
"""

# The order table unchanged.
ROUND_TRIP_SQL = """
SELECT * FROM legacy_orders
"""

# The copy after merging the source rows changed since the last import.
INCREMENTAL_IMPORT_SQL = """
WITH changes AS (SELECT * FROM legacy_orders WHERE updated_at >= TIMESTAMP '2025-06-01 00:00:00')
SELECT * FROM migrated_orders WHERE order_line_id NOT IN (SELECT order_line_id FROM changes)
UNION ALL SELECT * FROM changes
"""

# Pairs of sub-categories in one order, and their lift.
BASKET_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, sub_category AS s FROM legacy_orders),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM legacy_orders),
alone AS (SELECT s, COUNT(*) AS orders FROM held GROUP BY s),
pairs AS (SELECT x.s AS a, y.s AS b, COUNT(*) AS orders FROM held x JOIN held y ON x.order_id = y.order_id AND x.s < y.s GROUP BY ALL)
SELECT a AS sub_category_a, b AS sub_category_b, pairs.orders, pairs.orders * n::DOUBLE / (x.orders * y.orders) AS lift
FROM pairs JOIN alone x ON a = x.s JOIN alone y ON b = y.s, n
"""
