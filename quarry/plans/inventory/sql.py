"""The inventory queries restated in plain SQL (DuckDB dialect) over the application's tables."""

_RECENT = """
anchor AS (SELECT max(entry_date) AS d FROM stock_entries),
recent AS (
  SELECT e.change_type, abs(e.change_quantity) * p.price AS v
  FROM stock_entries e JOIN products p ON p.product_id = e.product_id, anchor
  WHERE e.entry_date >= CAST(anchor.d - INTERVAL 3 MONTH AS DATE))
"""

MOVEMENT_VALUE = f"""
WITH {_RECENT}
SELECT CAST(round(sum(v) FILTER (WHERE change_type = 'Sale'), 2) AS DECIMAL(38,2)) AS sales_value,
       CAST(round(sum(v) FILTER (WHERE change_type = 'Restock'), 2) AS DECIMAL(38,2)) AS restock_value
FROM recent
"""

RESTOCK_GAP = """
SELECT count(*) AS products_to_restock FROM products
WHERE stock_quantity < reorder_level
  AND product_id NOT IN (SELECT product_id FROM reorders WHERE status = 'Pending')
"""

INVENTORY_KPIS = f"""
WITH {_RECENT}
SELECT (SELECT count(*) FROM suppliers) AS total_suppliers,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(DISTINCT category) FROM products) AS total_categories,
       (SELECT CAST(round(sum(v) FILTER (WHERE change_type = 'Sale'), 2) AS DECIMAL(38,2)) FROM recent) AS sales_value_3m,
       (SELECT CAST(round(sum(v) FILTER (WHERE change_type = 'Restock'), 2) AS DECIMAL(38,2)) FROM recent) AS restock_value_3m,
       ({RESTOCK_GAP}) AS products_to_restock
"""

STOCK_BY_SUPPLIER = """
SELECT p.product_id, p.product_name, s.supplier_name, p.stock_quantity, p.reorder_level
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
"""

NEEDS_REORDER = """
SELECT product_id, product_name, stock_quantity, reorder_level FROM products WHERE stock_quantity <= reorder_level
"""

SUPPLIER_CONTACTS = "SELECT supplier_id, supplier_name, contact_name, email, phone FROM suppliers"

PRODUCT_HISTORY = """
SELECT m.product_id, m.record_type, m.record_date, m.quantity, m.change_type, p.supplier_id
FROM (SELECT product_id, 'Shipment' AS record_type, CAST(shipment_date AS TIMESTAMP) AS record_date,
             quantity_received AS quantity, CAST(NULL AS VARCHAR) AS change_type FROM shipments
      UNION ALL
      SELECT product_id, 'Stock Entry', CAST(entry_date AS TIMESTAMP), change_quantity, change_type FROM stock_entries) m
JOIN products p ON p.product_id = m.product_id
"""

REORDER_LIST = """
SELECT r.reorder_id, p.product_name FROM reorders r JOIN products p ON p.product_id = r.product_id
"""

PRICE_PERCENT_RANKS = """
WITH n AS (SELECT count(*) AS n FROM products WHERE price IS NOT NULL),
d AS (SELECT price, count(*) AS c FROM products WHERE price IS NOT NULL GROUP BY 1),
r AS (SELECT price, coalesce(sum(c) OVER (ORDER BY price ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM d)
SELECT r.price, CAST(CASE WHEN n.n <= 1 THEN 0 ELSE round(CAST(r.before AS DECIMAL(38,10)) / (n.n - 1), 2) END AS DECIMAL(3,2)) AS pct_rank
FROM r, n
"""

PRICE_AT_PERCENT_RANK = f"""
WITH ranks AS ({PRICE_PERCENT_RANKS}),
ps AS (SELECT CAST(p AS DECIMAL(3,2)) AS p FROM (VALUES (0.25), (0.50), (0.75)) t(p))
SELECT ps.p, max(ranks.price) AS price FROM ps LEFT JOIN ranks ON ranks.pct_rank = ps.p GROUP BY 1
"""

PRICE_STOCK_MOMENTS = """
WITH m AS (SELECT avg(price::DOUBLE) AS mx, avg(stock_quantity::DOUBLE) AS my, count(*) AS n,
                  stddev_pop(price::DOUBLE) AS sx, stddev_pop(stock_quantity::DOUBLE) AS sy FROM products),
s AS (SELECT sum((price::DOUBLE - mx) * (stock_quantity - my)) AS sxy, sum((price::DOUBLE - mx) * (price::DOUBLE - mx)) AS sxx
      FROM products, m WHERE price IS NOT NULL AND stock_quantity IS NOT NULL),
c AS (SELECT round(sxy / nullif(n - 1, 0), 2) AS cov, sx, sy, sxy, sxx FROM s, m)
SELECT cov AS covariance, round(cov / nullif(sx * sy, 0), 2) AS correlation, sxy / nullif(sxx, 0) AS slope FROM c
"""

CATEGORY_COVARIANCE = """
WITH m AS (SELECT avg(price::DOUBLE) AS mx, avg(stock_quantity::DOUBLE) AS my FROM products)
SELECT category, CASE WHEN count(*) > 1
                      THEN round(sum((price::DOUBLE - mx) * (stock_quantity - my)) / (count(*) - 1), 2) END AS covariance
FROM products, m GROUP BY category
"""

CATEGORY_PRICE_SUMMARY = """
SELECT min(category) AS category,
       CAST(round(avg(price), 2) AS DECIMAL(12,2)) AS mean, CAST(min(price) AS DECIMAL(12,2)) AS minimum,
       CAST(max(price) AS DECIMAL(12,2)) AS maximum, CAST(round(stddev_pop(price::DOUBLE), 2) AS DECIMAL(12,2)) AS stddev
FROM products GROUP BY lower(category)
"""

SUPPLIERS_PER_CATEGORY = "SELECT category, count(DISTINCT supplier_id) AS suppliers FROM products GROUP BY 1"

LOOKUP_LISTS = """
SELECT DISTINCT 'category' AS list_name, NULL::BIGINT AS id, category AS label FROM products
UNION ALL SELECT 'supplier', supplier_id, supplier_name FROM suppliers
UNION ALL SELECT 'product', product_id, product_name FROM products
"""

STOCK_BALANCE_CHECK = """
WITH expected AS (
    SELECT p.product_id, p.product_name, p.stock_quantity,
           CAST(coalesce(o.opening_quantity, 0) + coalesce((
               SELECT sum(e.change_quantity) FROM stock_entries e
               WHERE e.product_id = p.product_id AND (o.opening_date IS NULL OR e.entry_date >= o.opening_date)), 0) AS BIGINT) AS expected_quantity
    FROM products p LEFT JOIN opening_stock o ON o.product_id = p.product_id)
SELECT *, stock_quantity - expected_quantity AS difference FROM expected WHERE stock_quantity <> expected_quantity
"""

STOCK_LEVEL_HISTORY = """
SELECT product_id, entry_date, net_change, CAST(closing_quantity AS BIGINT) AS closing_quantity, closing_quantity <= reorder_level AS needs_reorder
FROM (SELECT p.product_id, e.entry_date, p.reorder_level, CAST(sum(e.change_quantity) AS BIGINT) AS net_change,
             coalesce(any_value(o.opening_quantity), 0)
             + sum(sum(e.change_quantity)) OVER (PARTITION BY p.product_id ORDER BY e.entry_date) AS closing_quantity
      FROM stock_entries e JOIN products p USING (product_id) LEFT JOIN opening_stock o USING (product_id)
      WHERE o.product_id IS NULL OR e.entry_date >= o.opening_date
      GROUP BY p.product_id, e.entry_date, p.reorder_level)
"""

REORDER_LEAD_TIME = """
WITH matched AS (
  SELECT r.reorder_id, r.reorder_date,
         (SELECT min({'day': s.shipment_date, 'id': s.shipment_id, 'supplier': s.supplier_id}) FROM shipments s
          WHERE s.product_id = r.product_id AND s.shipment_date >= r.reorder_date) AS s
  FROM reorders r WHERE lower(trim(r.status)) = 'received'),
days AS (SELECT s.supplier AS supplier_id, s.day - reorder_date AS days FROM matched WHERE s IS NOT NULL)
SELECT d.supplier_id, any_value(p.supplier_name) AS supplier_name, count(*) AS reorders, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) - quantile_cont(days, 0.25) AS iqr_days
FROM days d LEFT JOIN suppliers p USING (supplier_id) GROUP BY d.supplier_id
"""

REORDER_DEADLINES = f"""
WITH lead AS ({REORDER_LEAD_TIME}),
span AS (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) AS first_day, max(entry_date) AS last_day FROM stock_entries),
figures AS (
  SELECT p.product_id, p.product_name, p.supplier_id, p.stock_quantity, last_day - first_day + 1 AS days,
         (SELECT CAST(coalesce(sum(abs(e.change_quantity)), 0) AS BIGINT) FROM stock_entries e
          WHERE e.product_id = p.product_id AND e.change_type = 'Sale' AND e.entry_date >= first_day) AS units_sold,
         (SELECT CAST(coalesce(sum(r.reorder_quantity), 0) AS BIGINT) FROM reorders r
          WHERE r.product_id = p.product_id AND lower(trim(r.status)) IN ('ordered', 'pending')) AS on_order,
         (SELECT median_days FROM lead l WHERE l.supplier_id = p.supplier_id) AS lead_days
  FROM products p, span),
lasting AS (SELECT *, CASE WHEN units_sold > 0 THEN greatest((stock_quantity + on_order) * days // units_sold, 0) END AS days_left FROM figures)
SELECT product_id, product_name, supplier_id, units_sold, on_order, days_left, lead_days, days_left - lead_days AS order_within_days
FROM lasting
"""
