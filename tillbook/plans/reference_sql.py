"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the raw tables registered as views
under their own names (``shop_orders``, ``order_items``, ``ledger_raw``, ...).
The test suite runs them in DuckDB and compares with the Spark reports, so the
cleaning rules are written out a second time, independently, in plain SQL.
Money is compared numerically; rounded ratios use integer arithmetic so that
they round exactly once, half away from zero.
"""

# Clean tables and the shipped-line fact, shared by the retail queries.
_RETAIL = r"""
WITH clean_orders AS (
  SELECT order_id, customer_id, order_status, CAST(order_date AS DATE) AS order_date,
         CAST(required_date AS DATE) AS required_date, CAST(shipped_date AS DATE) AS shipped_date,
         store_id, staff_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC NULLS LAST,
          customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_date DESC NULLS LAST,
          required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, store_id DESC NULLS LAST,
          staff_id DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1
), clean_items AS (
  SELECT order_id, item_id, product_id, quantity, CAST(list_price AS DECIMAL(10,2)) AS list_price,
         CAST(discount AS DECIMAL(10,2)) AS discount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at DESC NULLS LAST,
          product_id DESC NULLS LAST, quantity DESC NULLS LAST, list_price DESC NULLS LAST,
          discount DESC NULLS LAST) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL) WHERE rn = 1
), distinct_products AS (SELECT DISTINCT * FROM products
), clean_products AS (
  SELECT product_id, product_name, brand_id, category_id, model_year,
         CAST(list_price AS DECIMAL(10,2)) AS list_price
  FROM distinct_products
  WHERE product_id IN (SELECT product_id FROM distinct_products GROUP BY product_id
                       HAVING count(*) = 1
                          AND bool_and(list_price IS NULL
                                       OR TRY_CAST(list_price AS DECIMAL(10,2)) IS NOT NULL))
), catalogue AS (
  SELECT * FROM distinct_products WHERE product_id IN (
    SELECT product_id FROM distinct_products GROUP BY product_id HAVING count(*) = 1)
), distinct_stocks AS (SELECT DISTINCT * FROM stocks
), clean_stocks AS (
  SELECT * FROM distinct_stocks d
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    AND (SELECT count(*) FROM distinct_stocks e
         WHERE e.store_id = d.store_id AND e.product_id = d.product_id) = 1
), fact AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount,
         i.quantity * i.list_price * (1 - i.discount) AS net,
         o.customer_id, o.store_id, o.staff_id, o.order_date, o.shipped_date,
         strftime(o.order_date, '%Y-%m') AS month, p.category_id, p.brand_id
  FROM clean_items i JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN catalogue p ON i.product_id = p.product_id
  WHERE o.shipped_date IS NOT NULL
)
"""

# Parsed and clean ledger, shared by the ledger queries.
_LEDGER = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(sale_date, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
                 THEN try_strptime(sale_date, '%m/%d/%Y %H:%M') END AS sale_ts
  FROM ledger_raw
), ledger AS (
  SELECT emp_id, emp_name, sale_ts, TRY_CAST(sale_amount AS DECIMAL(10,2)) AS amount
  FROM parsed
  WHERE sale_ts IS NOT NULL
    AND NOT (sale_amount IS NOT NULL AND TRY_CAST(sale_amount AS DECIMAL(10,2)) IS NULL)
), monthly AS (
  SELECT emp_id, emp_name, strftime(sale_ts, '%Y-%m') AS month, sum(amount) AS total
  FROM ledger GROUP BY ALL
)
"""

CLEAN_ORDERS = _RETAIL + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = _RETAIL + "SELECT * FROM clean_items"
CLEAN_PRODUCTS = _RETAIL + "SELECT * FROM clean_products"
CLEAN_STOCKS = _RETAIL + "SELECT * FROM clean_stocks"
CLEAN_CUSTOMERS = r"""
WITH d AS (SELECT DISTINCT * FROM customers)
SELECT * FROM d WHERE customer_id IN (
  SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1)
"""
SALES_FACT = _RETAIL + "SELECT * FROM fact"

MONTHLY_REVENUE = _RETAIL + "SELECT month, sum(net) AS revenue FROM fact GROUP BY month"
STORE_REVENUE = _RETAIL + "SELECT store_id, sum(net) AS revenue FROM fact GROUP BY store_id"
STORE_TOP_PRODUCTS = _RETAIL + """
, units AS (
  SELECT f.store_id, f.product_id, p.product_name, sum(f.quantity) AS units
  FROM fact f JOIN catalogue p ON f.product_id = p.product_id
  GROUP BY f.store_id, f.product_id, p.product_name
)
SELECT * FROM (
  SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY units DESC) AS ranking FROM units)
WHERE ranking <= 3
"""
PRODUCT_ORDER_SEQUENCE = _RETAIL + """
SELECT f.store_id, f.order_id, f.product_id, p.product_name, f.quantity,
       dense_rank() OVER (PARTITION BY f.store_id, f.product_id ORDER BY f.order_id) AS order_seq
FROM fact f JOIN catalogue p ON f.product_id = p.product_id
"""
ORDER_AMOUNTS = _RETAIL + """
SELECT order_id, customer_id, order_date, sum(net) AS amount
FROM fact GROUP BY order_id, customer_id, order_date
"""
STORE_PRODUCT_MONTHLY = _RETAIL + """
SELECT store_id, product_id, list_price, month, units,
       CASE WHEN units <> 0 AND s4 IS NOT NULL THEN
         CAST(sign(s4) * ((2 * abs(s4) + units) // (2 * units)) AS DECIMAL(38,0)) * 0.0001
       END AS avg_price
FROM (SELECT store_id, product_id, list_price, month, sum(quantity) AS units,
             CAST(sum(net) * 10000 AS HUGEINT) AS s4
      FROM fact GROUP BY store_id, product_id, list_price, month)
"""
STAFF_REVENUE_RANK = _RETAIL + """
, rev AS (SELECT staff_id, sum(net) AS revenue FROM fact
          WHERE staff_id IN (SELECT staff_id FROM staffs) GROUP BY staff_id)
SELECT staff_id, revenue, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS ranking FROM rev
"""
STAFF_ORDER_COUNTS = _RETAIL + """
SELECT staff_id, count(order_id) AS order_count FROM clean_orders
WHERE shipped_date IS NOT NULL AND staff_id IN (SELECT staff_id FROM staffs)
GROUP BY staff_id
"""
STAFF_ORDER_COUNTS_ALL = _RETAIL + """
SELECT s.staff_id, count(o.order_id) AS order_count
FROM (SELECT DISTINCT staff_id FROM staffs) s
LEFT JOIN clean_orders o ON o.staff_id = s.staff_id AND o.shipped_date IS NOT NULL
GROUP BY s.staff_id
"""
STAFF_RUNNING_REVENUE = _RETAIL + """
, per_order AS (SELECT staff_id, order_id, sum(net) AS revenue FROM fact GROUP BY staff_id, order_id)
SELECT staff_id, order_id, revenue,
       sum(revenue) OVER (PARTITION BY staff_id ORDER BY order_id) AS running_total
FROM per_order
"""
_CATALOG = """
, catalog AS (
  SELECT st.store_id, st.store_name, p.product_id, p.product_name, s.quantity, c.category_name
  FROM clean_stocks s JOIN stores st ON s.store_id = st.store_id
  JOIN catalogue p ON s.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
)
"""
LOW_STOCK = _RETAIL + """
SELECT st.store_id, st.store_name, p.product_id, p.product_name, s.quantity
FROM clean_stocks s JOIN stores st ON s.store_id = st.store_id
JOIN catalogue p ON s.product_id = p.product_id
WHERE s.store_id = 1 AND s.quantity < 10
"""
STOCK_CATALOG = _RETAIL + _CATALOG + "SELECT * FROM catalog"
LOW_STOCK_BY_CATEGORY = _RETAIL + _CATALOG + """
SELECT store_id, store_name, category_name, count(product_id) AS product_count
FROM catalog WHERE quantity < 5 GROUP BY store_id, store_name, category_name
"""
REVENUE_RECONCILIATION = _RETAIL + """
, m AS (SELECT sum(revenue) AS v FROM (SELECT month, sum(net) AS revenue FROM fact GROUP BY month)),
  s AS (SELECT sum(revenue) AS v FROM (SELECT store_id, sum(net) AS revenue FROM fact GROUP BY store_id)),
  o AS (SELECT sum(amount) AS v FROM (SELECT order_id, sum(net) AS amount FROM fact GROUP BY ALL))
SELECT m.v AS by_month, s.v AS by_store, o.v AS by_order,
       (m.v IS NOT DISTINCT FROM s.v AND s.v IS NOT DISTINCT FROM o.v) AS consistent
FROM m, s, o
"""
STORE_MONTHLY_REVENUE_CHANGE = _RETAIL + """
, g AS (SELECT store_id, month, sum(net) AS revenue FROM fact WHERE month IS NOT NULL GROUP BY ALL)
SELECT store_id, month, revenue,
       lag(revenue, 1, 0) OVER (PARTITION BY store_id ORDER BY month) AS prev_revenue,
       revenue - lag(revenue, 1, 0) OVER (PARTITION BY store_id ORDER BY month) AS change
FROM g
"""
CATEGORY_BRAND_REVENUE = _RETAIL + """
, g AS (SELECT category_id, brand_id, sum(quantity) AS units, sum(net) AS revenue
        FROM fact GROUP BY category_id, brand_id)
SELECT g.category_id, c.category_name, g.brand_id, b.brand_name, g.units, g.revenue
FROM g LEFT JOIN categories c ON g.category_id = c.category_id
LEFT JOIN brands b ON g.brand_id = b.brand_id
"""
LATE_SHIPMENTS_BY_STORE = _RETAIL + """
SELECT store_id, count(*) AS shipped_orders,
       count(*) FILTER (WHERE shipped_date > required_date) AS late_orders,
       (count(*) FILTER (WHERE shipped_date > required_date))::DOUBLE / count(*) AS late_share
FROM clean_orders WHERE shipped_date IS NOT NULL GROUP BY store_id
"""
UNSHIPPED_BACKLOG = _RETAIL + """
SELECT store_id, count(*) AS open_orders, min(order_date) AS oldest_order_date
FROM clean_orders WHERE shipped_date IS NULL AND order_status IN (1, 2) GROUP BY store_id
"""
CUSTOMER_LIFETIME_VALUE = _RETAIL + """
SELECT customer_id, count(DISTINCT order_id) AS orders, sum(net) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact GROUP BY customer_id
"""
TOP_CUSTOMERS_PER_STORE = _RETAIL + """
, g AS (SELECT store_id, customer_id, sum(net) AS revenue FROM fact
        WHERE customer_id IS NOT NULL AND net IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY store_id ORDER BY revenue DESC) AS ranking FROM g)
WHERE ranking <= 10
"""
STAFF_MONTHLY_LEADERS = _RETAIL + """
, g AS (SELECT staff_id, month, sum(net) AS revenue FROM fact
        WHERE month IS NOT NULL AND net IS NOT NULL GROUP BY ALL)
SELECT month, staff_id, revenue FROM g
WHERE revenue = (SELECT max(revenue) FROM g g2 WHERE g2.month = g.month)
"""
CUSTOMER_COHORT_RETENTION = _RETAIL + """
, active AS (SELECT DISTINCT customer_id, month FROM fact
             WHERE customer_id IS NOT NULL AND month IS NOT NULL),
  cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((CAST(substr(a.month, 1, 4) AS INT) * 12 + CAST(substr(a.month, 6, 2) AS INT))
          - (CAST(substr(c.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INT))
            AS INT) AS months_since,
       count(*) AS customers
FROM active a JOIN cohort c ON a.customer_id = c.customer_id
GROUP BY ALL
"""
STOCK_COVER = _RETAIL + """
, demand AS (SELECT store_id, product_id, sum(quantity) AS units FROM fact
             WHERE order_date >= DATE '2025-10-01' - INTERVAL 90 DAY AND order_date < DATE '2025-10-01'
             GROUP BY ALL)
SELECT s.store_id, s.product_id, s.quantity, coalesce(d.units, 0) AS units_90d,
       CASE WHEN coalesce(d.units, 0) <> 0 THEN s.quantity::DOUBLE * 90 / d.units END AS cover_days
FROM clean_stocks s LEFT JOIN demand d ON s.store_id = d.store_id AND s.product_id = d.product_id
"""
PRODUCT_PAIR_COUNTS = _RETAIL + """
, baskets AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 5
"""
ORPHAN_ORDER_LINES = _RETAIL + """
SELECT order_id, item_id, product_id, quantity, list_price, discount FROM clean_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
"""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in [("brands", "brand_id"), ("categories", "category_id"), ("stores", "store_id"),
                 ("staffs", "staff_id"), ("customers", "customer_id"),
                 ("products", "product_id"), ("shop_orders", "order_id")])
ORDER_ITEM_KEY_VIOLATIONS = """
SELECT order_id, item_id, count(*) AS row_count FROM order_items GROUP BY order_id, item_id
HAVING order_id IS NULL OR item_id IS NULL OR count(*) > 1
"""
STOCK_KEY_VIOLATIONS = """
SELECT store_id, product_id, count(*) AS row_count FROM stocks GROUP BY store_id, product_id
HAVING store_id IS NULL OR product_id IS NULL OR count(*) > 1
"""
ORDER_ITEM_DUPLICATE_KEYS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id
     ORDER BY product_id NULLS FIRST, quantity NULLS FIRST, list_price NULLS FIRST,
              discount NULLS FIRST, loaded_at NULLS FIRST) AS row_num
  FROM order_items) WHERE row_num >= 2
"""
PHONE_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_id, phone, "
    f"CAST(length(phone) AS INT) AS phone_length FROM {t} WHERE length(phone) > 20"
    for t, k in [("customers", "customer_id"), ("staffs", "staff_id"), ("stores", "store_id")])

LEDGER_PARSE_FAILURES = _LEDGER + """
SELECT emp_id, emp_name, sale_date, sale_amount FROM parsed
WHERE sale_date IS NOT NULL AND sale_ts IS NULL
"""
LEDGER_DUPLICATE_ROWS = """
SELECT emp_id, emp_name, sale_date, sale_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id, emp_name, sale_date, sale_amount) AS rn
  FROM ledger_raw) WHERE rn > 1
"""
LEDGER_DUPLICATE_TAGS = """
SELECT *, CAST(row_number() OVER (PARTITION BY emp_id, emp_name, sale_date, sale_amount) AS INT)
       AS row_num FROM ledger_raw
"""
LEDGER_NULL_AUDIT = """
SELECT * FROM ledger_raw
WHERE emp_id IS NULL OR emp_name IS NULL OR sale_date IS NULL OR sale_amount IS NULL
"""
LEDGER_NULL_BLANK_AUDIT = """
SELECT * FROM ledger_raw
WHERE emp_id IS NULL OR emp_name IS NULL OR sale_date IS NULL OR sale_amount IS NULL
   OR regexp_matches(emp_name, '^ *$') OR regexp_matches(sale_date, '^ *$')
"""
DISTINCT_EMPLOYEE_NAMES = "SELECT DISTINCT emp_name FROM ledger_raw"
DECIMAL_OVERFLOW_REJECTS = """
SELECT * FROM ledger_raw
WHERE sale_amount IS NOT NULL AND TRY_CAST(sale_amount AS DECIMAL(10,2)) IS NULL
"""

MONTHLY_SALES = _LEDGER + """
SELECT strftime(sale_ts, '%Y-%m') AS month, sum(amount) AS total FROM ledger GROUP BY 1
"""
TRAILING_SALES = _LEDGER + """
SELECT sum(amount) AS total FROM ledger
WHERE sale_ts >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
"""
PERIOD_SALES = _LEDGER + """
SELECT sum(amount) AS total FROM ledger
WHERE sale_ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-08-31 23:59:59'
"""
EMPLOYEE_PERIOD_SALES = _LEDGER + """
SELECT emp_id, emp_name, sum(amount) AS total FROM ledger
WHERE sale_ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-08-31 23:59:59'
GROUP BY emp_id, emp_name
"""
EMPLOYEE_TOTALS = _LEDGER + """
SELECT emp_id, emp_name, sum(amount) AS total FROM ledger GROUP BY emp_id, emp_name
"""
EMPLOYEE_MAX_SALE = _LEDGER + """
SELECT emp_id, emp_name, max(amount) AS max_sale FROM ledger GROUP BY emp_id, emp_name
"""
TOP_EMPLOYEES = _LEDGER + """
SELECT emp_id, emp_name, sum(amount) AS total FROM ledger GROUP BY emp_id, emp_name
ORDER BY total DESC NULLS LAST, emp_id ASC NULLS LAST, emp_name ASC NULLS LAST LIMIT 3
"""
AVERAGE_SALE = _LEDGER + """
SELECT CASE WHEN count(amount) > 0 THEN
  CAST(sign(c) * ((2 * abs(c) * 10000 + count(amount)) // (2 * count(amount))) AS DECIMAL(38,0))
  * 0.000001 END AS avg_sale
FROM (SELECT amount, CAST(sum(amount) OVER () * 100 AS HUGEINT) AS c FROM ledger)
GROUP BY c
"""
ABOVE_AVERAGE_EMPLOYEES = _LEDGER + """
, t AS (SELECT emp_id, emp_name, sum(amount) AS total FROM ledger GROUP BY emp_id, emp_name)
SELECT * FROM t
WHERE total * (SELECT count(total) FROM t) > (SELECT sum(total) FROM t)
"""
ABOVE_AVERAGE_EMPLOYEES_BY_ID = _LEDGER + """
, t AS (SELECT emp_id, emp_name, sum(amount) AS total FROM ledger GROUP BY emp_id, emp_name),
  i AS (SELECT emp_id, sum(amount) AS total FROM ledger GROUP BY emp_id)
SELECT * FROM t
WHERE total * (SELECT count(total) FROM i) > (SELECT sum(total) FROM i)
"""
EMPLOYEE_MONTHLY_AVERAGE = _LEDGER + """
SELECT emp_name, month,
       CASE WHEN n > 0 THEN CAST(sign(c) * ((2 * abs(c) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
            * 0.000001 END AS avg_sale
FROM (SELECT emp_name, strftime(sale_ts, '%Y-%m') AS month, count(amount) AS n,
             CAST(sum(amount) * 100 AS HUGEINT) AS c
      FROM ledger GROUP BY 1, 2)
"""
MONTH_TOP_EMPLOYEE = _LEDGER + """
SELECT emp_id, emp_name, month, total FROM monthly
WHERE month = '2024-01' AND total IS NOT NULL
ORDER BY total DESC, emp_id ASC NULLS LAST, emp_name ASC NULLS LAST LIMIT 1
"""
MONTH_TOP_EMPLOYEES_TIED = _LEDGER + """
SELECT emp_id, emp_name, month, total FROM monthly
WHERE month = '2024-01' AND total = (SELECT max(total) FROM monthly WHERE month = '2024-01')
"""
MONTHLY_LEADERS = _LEDGER + """
SELECT emp_id, emp_name, month, total, 1 AS ranking FROM monthly m
WHERE total = (SELECT max(total) FROM monthly m2 WHERE m2.month = m.month)
"""
EMPLOYEE_RUNNING_TOTAL = _LEDGER + """
SELECT emp_id, emp_name, month, total,
       sum(total) OVER (PARTITION BY emp_id ORDER BY month) AS running_total
FROM monthly
"""
EMPLOYEE_MONTHLY_CHANGE = _LEDGER + """
SELECT emp_id, emp_name, month, total,
       lag(total, 1, 0) OVER w AS prev_total,
       total - lag(total, 1, 0) OVER w AS change
FROM monthly
WINDOW w AS (PARTITION BY emp_id ORDER BY month, emp_name NULLS FIRST)
"""

CLEAN_LEDGER = _LEDGER + "SELECT emp_id, emp_name, sale_ts, amount FROM ledger"
LEDGER_STAGING_COPY = "SELECT * FROM ledger_raw"
ORDER_VERSION_HISTORY = r"""
WITH v AS (SELECT DISTINCT ON (order_id, loaded_at) * FROM shop_orders)
SELECT order_id, customer_id, order_status, CAST(order_date AS DATE) AS order_date,
       CAST(shipped_date AS DATE) AS shipped_date, store_id, staff_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) IS NULL AS is_current
FROM v
"""
RETAIL_INGEST = _RETAIL + r"""
, counts AS (
  SELECT 'brands' AS table_name, (SELECT count(*) FROM brands) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM brands) d WHERE brand_id IS NOT NULL AND brand_id IN
            (SELECT brand_id FROM (SELECT DISTINCT * FROM brands) GROUP BY 1 HAVING count(*) = 1)) AS rows_written
  UNION ALL SELECT 'categories', (SELECT count(*) FROM categories),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM categories) d WHERE category_id IN
            (SELECT category_id FROM (SELECT DISTINCT * FROM categories) GROUP BY 1 HAVING count(*) = 1))
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM stores) d WHERE store_id IN
            (SELECT store_id FROM (SELECT DISTINCT * FROM stores) GROUP BY 1 HAVING count(*) = 1))
  UNION ALL SELECT 'staffs', (SELECT count(*) FROM staffs),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM staffs) d WHERE staff_id IN
            (SELECT staff_id FROM (SELECT DISTINCT * FROM staffs) GROUP BY 1 HAVING count(*) = 1))
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) d WHERE customer_id IN
            (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) GROUP BY 1 HAVING count(*) = 1))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'stocks', (SELECT count(*) FROM stocks), (SELECT count(*) FROM clean_stocks)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM clean_items)
), quarantined AS (
  SELECT 'brands' AS table_name, count(*) AS n FROM brands WHERE brand_id IS NULL OR brand_id IN
    (SELECT brand_id FROM (SELECT DISTINCT * FROM brands) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'categories', count(*) FROM categories WHERE category_id IS NULL OR category_id IN
    (SELECT category_id FROM (SELECT DISTINCT * FROM categories) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'stores', count(*) FROM stores WHERE store_id IS NULL OR store_id IN
    (SELECT store_id FROM (SELECT DISTINCT * FROM stores) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'staffs', count(*) FROM staffs WHERE staff_id IS NULL OR staff_id IN
    (SELECT staff_id FROM (SELECT DISTINCT * FROM staffs) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'customers', count(*) FROM customers WHERE customer_id IS NULL OR customer_id IN
    (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'products', count(*) FROM products WHERE product_id IS NULL OR product_id NOT IN
    (SELECT product_id FROM clean_products)
  UNION ALL SELECT 'stocks', count(*) FROM stocks s WHERE store_id IS NULL OR product_id IS NULL
    OR (SELECT count(*) FROM (SELECT DISTINCT * FROM stocks) e
        WHERE e.store_id = s.store_id AND e.product_id = s.product_id) > 1
  UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders WHERE order_id IS NULL
  UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE order_id IS NULL OR item_id IS NULL
)
SELECT c.table_name, c.rows_read, c.rows_written, q.n AS rows_quarantined
FROM counts c JOIN quarantined q USING (table_name)
"""

STORE_DAILY_REVENUE = """
WITH days AS (
  SELECT DISTINCT order_id, CAST(order_date AS DATE) AS day FROM shop_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL
), orders AS (
  SELECT order_id, day, store_id, order_date, shipped_date, row_number() OVER (
           PARTITION BY order_id, day ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
           order_status DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST,
           shipped_date DESC NULLS LAST, store_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
  FROM days JOIN shop_orders USING (order_id) WHERE loaded_at < day + INTERVAL 31 DAY
), lines AS (
  SELECT order_id, day, quantity * CAST(list_price AS DECIMAL(10,2))
           * (1 - CAST(discount AS DECIMAL(10,2))) AS net, row_number() OVER (
           PARTITION BY order_id, day, item_id ORDER BY loaded_at DESC, product_id DESC NULLS LAST,
           quantity DESC NULLS LAST, list_price DESC NULLS LAST, discount DESC NULLS LAST) AS rn
  FROM days JOIN order_items USING (order_id)
  WHERE item_id IS NOT NULL AND loaded_at < day + INTERVAL 31 DAY
)
SELECT store_id, day AS order_date, sum(net) AS revenue, count(*) AS lines
FROM orders o JOIN lines l USING (order_id, day)
WHERE o.rn = 1 AND l.rn = 1 AND shipped_date IS NOT NULL AND CAST(order_date AS DATE) = day
GROUP BY ALL
"""
LEDGER_QUARANTINE = _LEDGER + """
SELECT emp_id, emp_name, sale_date, sale_amount FROM parsed
WHERE sale_ts IS NULL OR (sale_amount IS NOT NULL AND TRY_CAST(sale_amount AS DECIMAL(10,2)) IS NULL)
"""
LATE_ORDERS = """
SELECT order_id, order_date, loaded_at,
       CAST(floor(date_diff('second', order_date, loaded_at) / 86400) AS INT) AS delay_days
FROM shop_orders
WHERE order_date IS NOT NULL AND loaded_at > order_date + INTERVAL 7 DAY
"""
DISTINCT_KEYED_ORDER_ITEMS = """
SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL
"""

STAFF_HIERARCHY_REVENUE = _RETAIL.replace("WITH clean_orders", "WITH RECURSIVE clean_orders", 1) + """
, paths(node, ancestor, distance) AS (
  SELECT staff_id, staff_id, 0 FROM staffs
  UNION ALL
  SELECT p.node, s.manager_id, p.distance + 1 FROM paths p JOIN staffs s ON s.staff_id = p.ancestor
  WHERE s.manager_id IS NOT NULL
), own AS (
  SELECT staff_id, sum(net) AS own FROM fact WHERE staff_id IN (SELECT staff_id FROM staffs)
  GROUP BY staff_id
)
SELECT s.staff_id, s.manager_id,
       CAST((SELECT max(distance) FROM paths p WHERE p.node = s.staff_id) AS INT) AS depth,
       coalesce(o.own, 0) AS own_revenue,
       (SELECT coalesce(sum(o2.own), 0) FROM paths p LEFT JOIN own o2 ON o2.staff_id = p.node
        WHERE p.ancestor = s.staff_id) AS team_revenue
FROM staffs s LEFT JOIN own o ON o.staff_id = s.staff_id
"""
STORE_BASKET_SIZE = _RETAIL + """
, per_order AS (SELECT order_id, store_id, month, count(*) AS n_lines, sum(quantity) AS units,
                       sum(net) AS value FROM fact GROUP BY order_id, store_id, month),
  g AS (SELECT store_id, month, count(*) AS orders,
               CAST(sum(n_lines) * 10000 AS HUGEINT) AS l4,
               CAST(sum(units) * 10000 AS HUGEINT) AS u4,
               CAST(sum(value) * 10000 AS HUGEINT) AS v4
        FROM per_order GROUP BY store_id, month)
SELECT store_id, month, orders,
       CAST(sign(l4) * ((2 * abs(l4) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.0001 AS avg_lines,
       CAST(sign(u4) * ((2 * abs(u4) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.0001 AS avg_units,
       CAST(sign(v4) * ((2 * abs(v4) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.0001 AS avg_value
FROM g
"""
INACTIVE_STAFF_SALES = _RETAIL + """
SELECT f.store_id, f.staff_id, s.first_name, s.last_name, s.store_id AS home_store_id,
       count(DISTINCT f.order_id) AS orders, sum(f.net) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact f JOIN staffs s ON f.staff_id = s.staff_id
WHERE s.active = 0
GROUP BY f.store_id, f.staff_id, s.first_name, s.last_name, s.store_id
"""
CUSTOMER_REPEAT_INTERVAL = _RETAIL + """
, shipped AS (SELECT customer_id, order_id, order_date FROM clean_orders
              WHERE shipped_date IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
  gaps AS (SELECT customer_id, order_date,
                  date_diff('day', lag(order_date) OVER (PARTITION BY customer_id
                                                         ORDER BY order_date, order_id),
                            order_date) AS gap
           FROM shipped)
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       quantile_cont(gap, 0.5) AS median_gap_days,
       CASE WHEN count(*) > 1 THEN
         CAST((2 * 10000 * date_diff('day', min(order_date), max(order_date)) + count(*) - 1)
              // (2 * (count(*) - 1)) AS DECIMAL(38,0)) * 0.0001 END AS mean_gap_days
FROM gaps GROUP BY customer_id
"""
STORE_DISCOUNT_SHARE = _RETAIL + """
, g AS (SELECT f.store_id, f.month, sum(f.quantity * f.list_price) AS gross,
               sum(f.quantity * f.list_price * f.discount) AS discount_given, count(*) AS lines,
               count(*) FILTER (WHERE f.list_price <> p.list_price) AS promo_lines
        FROM fact f LEFT JOIN clean_products p ON f.product_id = p.product_id
        GROUP BY f.store_id, f.month),
  h AS (SELECT *, CAST(discount_given * 10000 AS HUGEINT) AS d4,
               CAST(gross * 10000 AS HUGEINT) AS g4 FROM g)
SELECT store_id, month, gross, discount_given,
       CASE WHEN g4 <> 0 AND d4 IS NOT NULL THEN
         CAST(sign(d4) * sign(g4) * ((2 * abs(d4) * 10000 + abs(g4)) // (2 * abs(g4)))
              AS DECIMAL(38,0)) * 0.0001 END AS discount_share,
       lines, promo_lines,
       CAST((2 * promo_lines * 10000 + lines) // (2 * lines) AS DECIMAL(38,0)) * 0.0001
         AS promo_line_share
FROM h
"""
PRODUCT_REORDER_RATE = _RETAIL + """
, per_customer AS (SELECT product_id, customer_id, count(DISTINCT order_id) AS orders FROM fact
                   WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
                   GROUP BY product_id, customer_id),
  g AS (SELECT product_id, count(*) AS customers,
               count(*) FILTER (WHERE orders >= 2) AS repeat_customers
        FROM per_customer GROUP BY product_id)
SELECT product_id, customers, repeat_customers,
       CAST((2 * repeat_customers * 10000 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.0001
         AS reorder_rate
FROM g
"""

LEDGER_REPAIRS = _LEDGER + r"""
, quarantined AS (
  SELECT emp_id, emp_name, sale_date, sale_amount, coalesce(sale_ts, CASE
           WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?')
           THEN TRY_CAST(sale_date || CASE WHEN length(sale_date) = 16 THEN ':00' ELSE '' END
                         AS TIMESTAMP) END) AS sale_ts,
         TRY_CAST(sale_amount AS DECIMAL(10,2)) AS amount,
         sale_amount IS NOT NULL AND TRY_CAST(sale_amount AS DECIMAL(10,2)) IS NULL AS overflows,
         sale_ts IS NULL AS unread
  FROM parsed)
SELECT emp_id, emp_name, sale_date, sale_amount, sale_ts, amount,
       sale_ts IS NOT NULL AND NOT overflows AS repaired
FROM quarantined WHERE unread OR overflows
"""
SALES_PIVOT = _RETAIL + """
SELECT store_id, category_id, month, grouping(store_id) = 1 AS all_stores,
       grouping(category_id) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(net) AS revenue
FROM fact GROUP BY CUBE (store_id, category_id, month)
"""
CUSTOMER_RFM_SCORES = _RETAIL + """
, g AS (SELECT customer_id, max(order_date) AS latest, count(DISTINCT order_id) AS orders,
               sum(net) AS revenue
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
        HAVING max(order_date) IS NOT NULL AND sum(net) IS NOT NULL)
SELECT customer_id, (SELECT max(latest) FROM g) - latest AS recency_days, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY latest) - 1) // (SELECT count(*) FROM g) AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT count(*) FROM g) AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // (SELECT count(*) FROM g) AS value_score
FROM g
"""
FOREIGN_KEY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS row_count, count(*) - count({column}) AS null_rows,
       count(*) FILTER ({column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN
         (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_values
FROM {child}""" for child, column, parent, key in [
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_items", "product_id", "products", "product_id"),
        ("stocks", "product_id", "products", "product_id"),
        ("stocks", "store_id", "stores", "store_id"),
        ("shop_orders", "customer_id", "customers", "customer_id"),
        ("shop_orders", "store_id", "stores", "store_id"),
        ("shop_orders", "staff_id", "staffs", "staff_id"),
        ("staffs", "store_id", "stores", "store_id"),
        ("staffs", "manager_id", "staffs", "staff_id"),
        ("products", "brand_id", "brands", "brand_id"),
        ("products", "category_id", "categories", "category_id")])
CUSTOMER_BASKET_AFFINITY = _RETAIL + """
, g AS (SELECT customer_id, category_id, sum(net) AS spend FROM fact
        WHERE customer_id IS NOT NULL AND net IS NOT NULL GROUP BY ALL)
SELECT customer_id, category_id, category_name, spend,
       CASE WHEN total <> 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (SELECT *, sum(spend) OVER (PARTITION BY customer_id) AS total, row_number() OVER (
        PARTITION BY customer_id ORDER BY spend DESC, category_id NULLS LAST) AS place FROM g)
LEFT JOIN categories USING (category_id) WHERE place = 1
"""
PRODUCT_ABC_CLASSES = _RETAIL + """
, g AS (SELECT product_id, coalesce((SELECT sum(net) FROM fact f WHERE f.product_id = p.product_id), 0)
                 AS revenue, TRY_CAST(list_price AS DECIMAL(10,2)) AS price,
               coalesce((SELECT sum(quantity) FROM clean_stocks s WHERE s.product_id = p.product_id), 0)
                 AS stock_units
        FROM catalogue p),
h AS (SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING
                AND CURRENT ROW EXCLUDE GROUP), 0) AS ahead, sum(revenue) OVER () AS total FROM g)
SELECT product_id, revenue, CASE WHEN total <> 0 THEN CAST(ahead AS DOUBLE) / CAST(total AS DOUBLE) END
         AS ahead_share,
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END
         AS abc_class, stock_units, stock_units * price AS stock_value
FROM h
"""
LEDGER_SALE_OUTLIERS = _LEDGER + """
, q AS (SELECT emp_id, emp_name, quantile_disc(amount, 0.25) AS q1, quantile_disc(amount, 0.75) AS q3
        FROM ledger WHERE amount IS NOT NULL GROUP BY ALL)
SELECT l.emp_id, l.emp_name, sale_ts, amount, q1, q3
FROM ledger l JOIN q ON l.emp_id IS NOT DISTINCT FROM q.emp_id AND l.emp_name IS NOT DISTINCT FROM q.emp_name
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
"""
REVENUE_HISTORY = """
WITH known AS (
  SELECT DISTINCT date_trunc('month', loaded_at) AS start
  FROM (SELECT loaded_at FROM shop_orders UNION ALL SELECT loaded_at FROM order_items)
), orders AS (
  SELECT start, order_id, order_date, shipped_date, row_number() OVER (
           PARTITION BY start, order_id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
           order_status DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST,
           shipped_date DESC NULLS LAST, store_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
  FROM known JOIN shop_orders ON loaded_at < start + INTERVAL 1 MONTH WHERE order_id IS NOT NULL
), lines AS (
  SELECT start, order_id, quantity * CAST(list_price AS DECIMAL(10,2))
           * (1 - CAST(discount AS DECIMAL(10,2))) AS net, row_number() OVER (
           PARTITION BY start, order_id, item_id ORDER BY loaded_at DESC, product_id DESC NULLS LAST,
           quantity DESC NULLS LAST, list_price DESC NULLS LAST, discount DESC NULLS LAST) AS rn
  FROM known JOIN order_items ON loaded_at < start + INTERVAL 1 MONTH
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT strftime(order_date, '%Y-%m') AS month, strftime(start, '%Y-%m') AS known_month,
       count(*) AS lines, sum(net) AS revenue
FROM orders o JOIN lines l USING (start, order_id)
WHERE o.rn = 1 AND l.rn = 1 AND shipped_date IS NOT NULL
GROUP BY ALL
"""
STOCK_LEVELS = _RETAIL + """
, taken AS (SELECT store_id, product_id, sum(quantity) AS units FROM fact
            WHERE shipped_date >= DATE '2025-07-01' GROUP BY ALL)
SELECT store_id, product_id, quantity AS counted, coalesce(units, 0) AS shipped,
       quantity - coalesce(units, 0) AS on_hand, quantity - coalesce(units, 0) < 5 AS low
FROM clean_stocks LEFT JOIN taken USING (store_id, product_id) WHERE quantity IS NOT NULL
"""
