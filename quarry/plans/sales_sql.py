"""Reference SQL (DuckDB dialect) for the store sales analyses, over the raw ``purchase_rows`` view."""

_CLEAN = """
WITH numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, product, quantity_ordered, price_each, order_date, purchase_address
      ORDER BY source_file, line_no) AS copy_no
  FROM purchase_rows
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)
),
clean AS (
  SELECT source_file, line_no,
         TRY_CAST(order_id AS BIGINT) AS order_id,
         product,
         TRY_CAST(quantity_ordered AS INTEGER) AS quantity_ordered,
         TRY_CAST(price_each AS DOUBLE) AS price_each,
         CAST(try_strptime(order_date, '%m/%d/%y %H:%M') AS TIMESTAMP) AS order_date,
         purchase_address,
         TRY_CAST(substr(order_date, 1, 2) AS INTEGER) AS month,
         TRY_CAST(quantity_ordered AS INTEGER) * TRY_CAST(price_each AS DOUBLE) AS sales,
         string_split(purchase_address, ',')[2] || ' (' || string_split(string_split(purchase_address, ',')[3], ' ')[2] || ')' AS city,
         CAST(hour(try_strptime(order_date, '%m/%d/%y %H:%M')) AS INTEGER) AS hour,
         CAST(minute(try_strptime(order_date, '%m/%d/%y %H:%M')) AS INTEGER) AS minute
  FROM numbered
  WHERE copy_no = 1 AND order_date IS DISTINCT FROM 'Order Date'
),
multi AS (
  SELECT source_file, line_no, order_id, product, count(*) OVER (PARTITION BY order_id) AS line_count
  FROM clean WHERE order_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
)"""

CLEAN_SALES = f"{_CLEAN}\nSELECT * FROM clean"

SALES_CLEANING_AUDIT = """
WITH blank_dropped AS (
  SELECT * FROM purchase_rows
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)
),
dedup AS (
  SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM blank_dropped
),
counts AS (
  SELECT (SELECT count(*) FROM purchase_rows) AS raw,
         (SELECT count(*) FROM blank_dropped) AS blank,
         (SELECT count(*) FROM dedup) AS dedup,
         (SELECT count(*) FROM dedup WHERE order_date IS DISTINCT FROM 'Order Date') AS headers
)
SELECT 'raw' AS step, 0::BIGINT AS rows_removed, raw AS rows_left FROM counts
UNION ALL SELECT 'blank_dropped', raw - blank, blank FROM counts
UNION ALL SELECT 'deduplicated', blank - dedup, dedup FROM counts
UNION ALL SELECT 'headers_dropped', dedup - headers, headers FROM counts
"""

SALES_NULL_ROWS = """
SELECT * FROM purchase_rows
WHERE order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
   OR order_date IS NULL OR purchase_address IS NULL
"""

SALES_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM purchase_rows"
    for c in ["source_file", "line_no", "order_id", "product", "quantity_ordered", "price_each",
              "order_date", "purchase_address"]
)

MONTHLY_SALES = f"""{_CLEAN}
SELECT month, CAST(sum(quantity_ordered) AS BIGINT) AS quantity_ordered, sum(sales) AS sales
FROM clean WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""

MONTHLY_BEST_SELLERS = f"""{_CLEAN}
SELECT month, product, units AS quantity_ordered, sales,
       CAST(rank() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST) AS INTEGER) AS quantity_rank
FROM (SELECT month, product, CAST(sum(quantity_ordered) AS BIGINT) AS units, sum(sales) AS sales FROM clean GROUP BY ALL)
ORDER BY month NULLS FIRST, quantity_rank, product NULLS FIRST
"""

CITY_SALES = f"""{_CLEAN}
SELECT city, sum(sales) AS sales, CAST(sum(quantity_ordered) AS BIGINT) AS quantity_ordered
FROM clean GROUP BY city ORDER BY sales DESC NULLS LAST, city
"""

HOURLY_SALES = f"""{_CLEAN}
SELECT hour, count(*) AS line_count FROM clean WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
"""

PRODUCT_DEMAND = f"""{_CLEAN}
SELECT product, CAST(sum(quantity_ordered) AS BIGINT) AS quantity_ordered, avg(price_each) AS mean_price
FROM clean GROUP BY product ORDER BY quantity_ordered DESC NULLS LAST, product
"""

MULTI_LINE_ORDERS = f"{_CLEAN}\nSELECT * FROM multi"

ORDER_BASKETS = f"""{_CLEAN}
SELECT order_id, list(product ORDER BY source_file, line_no) AS products,
       array_to_string(list(product ORDER BY source_file, line_no), ', ') AS basket,
       CAST(count(*) AS INTEGER) AS n_lines
FROM multi GROUP BY order_id
"""

LINE_BASKET_LABELS = f"""{_CLEAN},
labels AS (
  SELECT order_id, array_to_string(list(product ORDER BY source_file, line_no), ', ') AS basket
  FROM multi GROUP BY order_id
)
SELECT m.source_file, m.line_no, m.order_id, m.product, l.basket
FROM multi m JOIN labels l ON m.order_id = l.order_id
"""

PRODUCT_PAIRS = f"""{_CLEAN}
SELECT a.product AS first_product, b.product AS second_product, count(*) AS pair_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, a.product, b.product) AS INTEGER) AS pair_rank
FROM multi a JOIN multi b ON a.order_id = b.order_id
 AND (a.source_file < b.source_file OR (a.source_file = b.source_file AND a.line_no < b.line_no))
GROUP BY a.product, b.product
ORDER BY pair_count DESC, first_product, second_product
LIMIT 10
"""

PRODUCT_TRIPLES = f"""{_CLEAN},
ordered AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, line_no) AS pos FROM multi)
SELECT a.product AS first_product, b.product AS second_product, c.product AS third_product,
       count(*) AS triple_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, a.product, b.product, c.product) AS INTEGER) AS triple_rank
FROM ordered a
JOIN ordered b ON a.order_id = b.order_id AND a.pos < b.pos
JOIN ordered c ON b.order_id = c.order_id AND b.pos < c.pos
GROUP BY a.product, b.product, c.product
ORDER BY triple_count DESC, first_product, second_product, third_product
LIMIT 10
"""

PRODUCT_PAIRS_CANONICAL = f"""{_CLEAN},
items AS (SELECT DISTINCT order_id, product FROM multi WHERE product IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS basket_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product
"""

CITY_HOUR_SALES = f"""{_CLEAN}
SELECT city, hour, count(*) AS line_count, sum(sales) AS sales
FROM clean WHERE hour IS NOT NULL GROUP BY city, hour
"""

BASKET_SIZE_PROFILE = f"""{_CLEAN},
orders AS (SELECT order_id, count(*) AS n_lines, sum(sales) AS sales FROM clean WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(n_lines AS INTEGER) AS n_lines, count(*) AS order_count, sum(sales) AS sales,
       sum(sales) / (SELECT sum(sales) FROM orders) AS sales_share
FROM orders GROUP BY n_lines ORDER BY n_lines
"""
