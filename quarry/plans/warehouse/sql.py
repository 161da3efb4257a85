"""The warehouse queries restated in plain SQL (DuckDB dialect) over the raw source tables.

They state what each job returns in a second, independent form; the tests run them with DuckDB
over the same Parquet tables and compare. Each constant is named for the table it computes.
"""

SILVER_CUSTOMERS = """
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST, cst_key ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST((SELECT min(CAST(p2.prd_start_dt AS DATE)) FROM crm_prd_info p2
             WHERE p2.prd_key = p.prd_key AND CAST(p2.prd_start_dt AS DATE) > CAST(p.prd_start_dt AS DATE))
            - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info p
"""


def _int_date(col: str) -> str:
    return (
        f"CASE WHEN {col} = 0 OR length(CAST({col} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date('sls_order_dt')} AS sls_order_dt,
       {_int_date('sls_ship_dt')} AS sls_ship_dt,
       {_int_date('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CASE WHEN sls_quantity = 0 OR sls_sales IS NULL THEN NULL
                           ELSE trunc(CAST(sls_sales AS DOUBLE) / sls_quantity) END
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS = """
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
"""

_SILVER = f"""
s_customers AS ({SILVER_CUSTOMERS}),
s_products AS ({SILVER_PRODUCTS}),
s_sales AS ({SILVER_SALES}),
s_demo AS ({SILVER_DEMOGRAPHICS}),
s_loc AS ({SILVER_LOCATIONS}),
s_cat AS ({SILVER_CATEGORIES})
"""

_CUSTOMER_ROWS = """
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date,
         c.cst_gndr AS crm_gender, d.gen AS erp_gender
  FROM s_customers c LEFT JOIN s_demo d ON d.cid = c.cst_key LEFT JOIN s_loc l ON l.cid = c.cst_key)
"""

_GOLD = f"""
{_SILVER},
{_CUSTOMER_ROWS},
g_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, gender NULLS FIRST,
                                          birthdate NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
  FROM customer_rows),
g_products AS (
  SELECT CAST(row_number() OVER (ORDER BY p.prd_start_dt NULLS FIRST, p.prd_key NULLS FIRST, p.prd_id NULLS FIRST,
                                          k.cat NULLS FIRST, k.subcat NULLS FIRST) AS BIGINT) AS product_key,
         p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM s_products p LEFT JOIN s_cat k ON k.id = p.cat_id
  WHERE p.prd_end_dt IS NULL),
g_fact AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s LEFT JOIN g_products p ON s.sls_prd_key = p.product_number
                 LEFT JOIN g_customers c ON s.sls_cust_id = c.customer_id)
"""

DIM_CUSTOMERS = f"WITH {_GOLD} SELECT * FROM g_customers"
DIM_PRODUCTS = f"WITH {_GOLD} SELECT * FROM g_products"
FACT_SALES = f"WITH {_GOLD} SELECT * FROM g_fact"

SALES_BY_CATEGORY_COUNTRY = f"""
WITH {_GOLD}
SELECT p.category, c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(*) AS order_lines
FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
              LEFT JOIN g_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""

SALES_BY_CUSTOMER_PROFILE = f"""
WITH {_GOLD}
SELECT c.country, c.gender, c.marital_status, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT c.customer_key) AS customers, count(*) AS order_lines
FROM g_fact f LEFT JOIN g_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
"""

SALES_BY_PRODUCT = f"""
WITH {_GOLD}
SELECT f.product_key, p.product_number, p.product_name, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS orders
FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
GROUP BY 1, 2, 3, 4
"""

MONTHLY_CATEGORY_SALES = f"""
WITH {_GOLD}
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(*) AS order_lines,
       count(DISTINCT f.order_number) AS orders
FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
WHERE f.order_date >= DATE '2025-06-01' AND f.order_date < DATE '2025-07-01'
GROUP BY 1
"""

FACT_ORPHANS = f"WITH {_GOLD} SELECT * FROM g_fact WHERE product_key IS NULL OR customer_key IS NULL"

CUSTOMER_JOIN_FANOUT = f"""
WITH {_GOLD}
SELECT customer_id, count(*) AS row_count FROM g_customers GROUP BY 1 HAVING count(*) > 1
"""

GENDER_SOURCE_CONFLICTS = f"WITH {_GOLD} SELECT DISTINCT crm_gender, erp_gender, gender FROM customer_rows"

CUSTOMER_KEY_VIOLATIONS = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY 1 HAVING count(*) > 1 OR cst_id IS NULL
"""

INVALID_ORDER_DATES = """
SELECT DISTINCT v AS sls_order_dt FROM (SELECT nullif(sls_order_dt, 0) AS v FROM crm_sales_details)
WHERE v IS NULL OR v <= 0 OR length(CAST(v AS VARCHAR)) <> 8 OR v > 20500101 OR v < 19000101
"""

SALES_DATE_ORDER_VIOLATIONS = f"""
WITH s_sales AS ({SILVER_SALES})
SELECT * FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

SALES_AMOUNT_VIOLATIONS = f"""
WITH s_sales AS ({SILVER_SALES})
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

NAME_WHITESPACE_CHECK = """
SELECT cst_id, cst_key, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
WHERE cst_firstname <> trim(cst_firstname)
UNION ALL
SELECT cst_id, cst_key, 'cst_lastname', cst_lastname FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname)
"""

CODE_DOMAINS = """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS rows
FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12 GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY 3
"""

BIRTHDATE_RANGE_VIOLATIONS = f"""
WITH s_demo AS ({SILVER_DEMOGRAPHICS})
SELECT DISTINCT bdate FROM s_demo WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
"""

PRODUCT_COST_VIOLATIONS = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

PRODUCT_DATE_ORDER_VIOLATIONS = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""

SALES_DUPLICATE_LINES = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)) AS duplicate_rows
FROM crm_sales_details
"""

ORDER_PRODUCT_LISTS = """
SELECT sls_ord_num,
       string_agg(sls_prd_key, ', ' ORDER BY sls_prd_key) FILTER (WHERE sls_prd_key IS NOT NULL) AS products,
       count(*) AS lines
FROM crm_sales_details GROUP BY 1
"""

CUSTOMER_NAME_SEARCH = """
SELECT * FROM crm_cust_info WHERE cst_lastname ILIKE '%ren%' OR cst_lastname ILIKE 'ka%'
"""

SALES_NUMERIC_SUMMARY = f"""
WITH s_sales AS ({SILVER_SALES})
SELECT 'sls_sales' AS column_name, CAST(min(sls_sales) AS BIGINT) AS minimum, CAST(max(sls_sales) AS BIGINT) AS maximum,
       avg(sls_sales) AS mean, stddev_pop(sls_sales) AS stddev_pop, stddev_samp(sls_sales) AS stddev_samp FROM s_sales
UNION ALL
SELECT 'sls_quantity', min(sls_quantity), max(sls_quantity), avg(sls_quantity), stddev_pop(sls_quantity),
       stddev_samp(sls_quantity) FROM s_sales
UNION ALL
SELECT 'sls_price', min(sls_price), max(sls_price), avg(sls_price), stddev_pop(sls_price), stddev_samp(sls_price)
FROM s_sales
"""

SALES_AMOUNT_OUTLIERS = f"""
WITH s_sales AS ({SILVER_SALES}),
q AS (SELECT quantile_cont(sls_sales, 0.25) AS q1, quantile_cont(sls_sales, 0.75) AS q3 FROM s_sales)
SELECT s.* FROM s_sales s, q
WHERE s.sls_sales < q.q1 - 1.5 * (q.q3 - q.q1) OR s.sls_sales > q.q3 + 1.5 * (q.q3 - q.q1)
"""

SALES_PRICE_RANGES = f"""
WITH s_sales AS ({SILVER_SALES}),
b AS (SELECT CASE WHEN sls_price BETWEEN 0 AND 500 THEN '0-0.5K'
                  WHEN sls_price BETWEEN 501 AND 1500 THEN '0.5K- 1.5K'
                  WHEN sls_price BETWEEN 1501 AND 3000 THEN '1.5K- 3K'
                  WHEN sls_price BETWEEN 3001 AND 6000 THEN '3K- 6K' ELSE '>6K' END AS bucket FROM s_sales)
SELECT bucket, count(*) AS lines, repeat('*', CAST(floor(count(*) / 5.0 + 0.5) AS INTEGER)) AS bar FROM b GROUP BY 1
"""

YEARLY_SALES_TREND = f"""
WITH {_GOLD}
SELECT year(f.order_date) AS order_year, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(*) AS order_lines, count(DISTINCT f.order_number) AS orders
FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key
GROUP BY 1, 2
"""

PRODUCT_LIFECYCLE = f"""
WITH versions AS ({SILVER_PRODUCTS}),
lines AS (SELECT row_number() OVER () AS line, * FROM ({SILVER_SALES})),
fits AS (SELECT v.rowid AS version, l.* FROM (SELECT row_number() OVER () AS rowid, * FROM versions) v
         JOIN lines l ON l.sls_prd_key = v.prd_key AND l.sls_order_dt BETWEEN v.prd_start_dt AND coalesce(v.prd_end_dt, DATE '9999-12-31'))
SELECT v.prd_key AS product_number, v.prd_id AS product_id, v.prd_nm AS product_name, v.prd_cost AS cost,
       v.prd_start_dt AS start_date, v.prd_end_dt AS end_date, count(l.line) AS order_lines,
       CAST(sum(l.sls_sales) AS BIGINT) AS total_sales, CAST(sum(l.sls_quantity) AS BIGINT) AS total_quantity
FROM (SELECT row_number() OVER () AS rowid, * FROM versions) v
LEFT JOIN lines l ON l.sls_prd_key = v.prd_key AND l.sls_order_dt BETWEEN v.prd_start_dt AND coalesce(v.prd_end_dt, DATE '9999-12-31')
GROUP BY v.rowid, 1, 2, 3, 4, 5, 6
UNION ALL
SELECT sls_prd_key, NULL, NULL, NULL, NULL, NULL, count(*), CAST(sum(sls_sales) AS BIGINT), CAST(sum(sls_quantity) AS BIGINT)
FROM lines WHERE line NOT IN (SELECT line FROM fits) GROUP BY 1
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
                 WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
popular AS (SELECT p, count(*) AS n FROM baskets GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN popular x ON x.p = pa JOIN popular y ON y.p = pb
"""

CUSTOMER_SEGMENTS = f"""
WITH fact AS ({FACT_SALES}), customers AS ({DIM_CUSTOMERS}),
measures AS (
  SELECT c.customer_key, sum(f.sales_amount) AS sales,
         CASE WHEN count(f.customer_key) > 0 THEN count(DISTINCT f.order_number) END AS orders,
         DATE '2026-01-01' - max(f.order_date) AS recency
  FROM customers c LEFT JOIN fact f ON f.customer_key = c.customer_key GROUP BY 1),
quartiles AS (SELECT quantile_cont(sales, [0.25, 0.5, 0.75]) AS s, quantile_cont(orders, [0.25, 0.5, 0.75]) AS o,
                     quantile_cont(recency, [0.25, 0.5, 0.75]) AS r FROM measures)
SELECT CASE WHEN sales IS NOT NULL THEN 1 + (sales > s[1])::INT + (sales > s[2])::INT + (sales > s[3])::INT END AS sales_band,
       CASE WHEN orders IS NOT NULL THEN 1 + (orders > o[1])::INT + (orders > o[2])::INT + (orders > o[3])::INT END AS orders_band,
       CASE WHEN recency IS NOT NULL THEN 1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT END AS recency_band,
       count(*) AS customers, CAST(sum(sales) AS BIGINT) AS total_sales
FROM measures, quartiles GROUP BY 1, 2, 3
"""

CUSTOMER_360 = f"""
WITH {_GOLD},
lines AS (SELECT f.*, p.category FROM g_fact f LEFT JOIN g_products p ON f.product_key = p.product_key WHERE f.customer_key IS NOT NULL),
totals AS (SELECT customer_key, count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
                  min(order_date) AS first_order, max(order_date) AS last_order FROM lines GROUP BY 1),
top AS (SELECT customer_key, category,
               row_number() OVER (PARTITION BY customer_key ORDER BY coalesce(sum(sales_amount), 0) DESC, category) AS place
        FROM lines WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT c.customer_key, c.customer_id, c.first_name, c.last_name, c.country, c.gender, c.marital_status,
       date_part('year', age(DATE '2026-01-01', c.birthdate)) AS age, coalesce(t.orders, 0) AS orders, t.total_sales,
       t.first_order, t.last_order, top.category AS top_category
FROM g_customers c LEFT JOIN totals t ON t.customer_key = c.customer_key
                   LEFT JOIN top ON top.customer_key = c.customer_key AND top.place = 1
"""

CUSTOMER_HISTORY = """
WITH rows AS (
  SELECT *, coalesce(cst_create_date, DATE '0001-01-01') AS day, row_number() OVER (
      PARTITION BY cst_id, cst_create_date
      ORDER BY cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS place
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
clean AS (
  SELECT cst_id, day, cst_create_date, {
           'first': trim(cst_firstname), 'last': trim(cst_lastname),
           'status': CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END,
           'gender': CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END} AS profile
  FROM rows WHERE place = 1),
starts AS (SELECT c.* FROM clean c WHERE (
    SELECT b.profile FROM clean b WHERE b.cst_id = c.cst_id AND b.day < c.day ORDER BY b.day DESC LIMIT 1) IS DISTINCT FROM c.profile)
SELECT cst_id, profile.first, profile.last, profile.status, profile.gender, cst_create_date AS valid_from,
       (SELECT min(n.day) - 1 FROM starts n WHERE n.cst_id = s.cst_id AND n.day > s.day) AS valid_to
FROM starts s
"""

CUSTOMER_RETENTION = f"""
WITH lines AS (SELECT sls_cust_id AS customer, date_trunc('month', sls_order_dt) AS month, sls_sales FROM ({SILVER_SALES})
               WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
cohorts AS (SELECT customer, min(month) AS cohort FROM lines GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_later, any_value(customers) AS cohort_customers,
       count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / any_value(customers) AS retention,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM lines JOIN cohorts USING (customer) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

BEST_SELLING_PRODUCTS = f"""
SELECT * FROM ({SALES_BY_PRODUCT}) WHERE product_key IS NOT NULL ORDER BY total_sales DESC NULLS LAST, product_key LIMIT 10
"""

CUSTOMER_NUMBER_VIOLATIONS = """
SELECT cst_id, cst_key FROM crm_cust_info WHERE NOT regexp_full_match(trim(substr(cst_key, 3)), '[+-]?[0-9]+')
"""
