"""DuckDB statements that state what the dimension, fact and audit jobs return.

They run over the four feeds registered as views under their own names and
serve as independent checks of the Spark jobs.  ``STAR_CTES`` defines the
star once (as common table expressions); each statement below extends it.
"""

# Price text: every '$' removed, outer white space trimmed, a finite decimal.
PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(replace({p}, '$', ''), '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace(replace({p}, '$', ''), '^\\s+|\\s+$', '', 'g') AS DECIMAL(10,2)) END"
)

STAR_CTES = f"""
customer_dim AS (
  SELECT customer_id, customer_name, gender, feed_seq FROM shoppers
  WHERE customer_name IS NOT NULL AND gender IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq) = 1
),
product_rows AS (
  SELECT product_id, product_name, {PRICE_SQL.format(p='product_price')} AS product_price,
         supplier_id, supplier_name, store_id, store_name, feed_seq,
         product_name IS NOT NULL AND supplier_id IS NOT NULL AND supplier_name IS NOT NULL
           AND store_id IS NOT NULL AND store_name IS NOT NULL AS filled
  FROM catalog_feed
),
product_dim AS (
  SELECT product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name, feed_seq
  FROM product_rows WHERE filled AND product_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_seq) = 1
),
lines AS (SELECT DISTINCT * FROM purchase_lines),
classified AS (
  SELECT l.*, p.product_name, p.product_price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
    CASE WHEN l.order_id IS NULL OR l.order_ts IS NULL OR l.product_id IS NULL OR l.quantity_ordered IS NULL
              OR l.customer_id IS NULL OR l.time_id IS NULL THEN 'missing_field'
         WHEN p.product_id IS NULL THEN 'unknown_product'
         WHEN c.customer_id IS NULL THEN 'unknown_customer' END AS problem
  FROM lines l
  LEFT JOIN product_dim p ON l.product_id = p.product_id
  LEFT JOIN customer_dim c ON l.customer_id = c.customer_id
),
chosen AS (
  SELECT * FROM classified WHERE problem IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_seq) = 1
),
chosen_lines AS (
  SELECT * FROM classified WHERE problem IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_seq) = 1
),
facts AS (
  SELECT order_id,
         CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS date_id,
         CAST(hour(order_ts) * 10000 + minute(order_ts) * 100 + second(order_ts) AS INTEGER) AS time_id,
         product_id, customer_id, quantity_ordered,
         TRY_CAST(CAST(quantity_ordered AS DECIMAL(18,0)) * product_price AS DECIMAL(10,2)) AS total_sale,
         line_seq, CAST(order_ts AS DATE) AS date, product_name, supplier_id, supplier_name, store_id, store_name
  FROM chosen
),
line_facts AS (
  SELECT order_id, product_id,
         CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS date_id,
         CAST(hour(order_ts) * 10000 + minute(order_ts) * 100 + second(order_ts) AS INTEGER) AS time_id,
         customer_id, quantity_ordered,
         TRY_CAST(CAST(quantity_ordered AS DECIMAL(18,0)) * product_price AS DECIMAL(10,2)) AS total_sale,
         product_name
  FROM chosen_lines
)
"""


def with_star(body: str) -> str:
    """A statement over the star CTEs."""
    return f"WITH {STAR_CTES}{body}"


LOAD_CUSTOMER_DIM_SQL = with_star("SELECT customer_id, customer_name, gender FROM customer_dim")

LOAD_PRODUCT_DIM_SQL = with_star(
    "SELECT product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name "
    "FROM product_dim"
)

LOAD_SALES_FACTS_SQL = with_star(
    "SELECT order_id, date_id, time_id, product_id, customer_id, quantity_ordered, total_sale FROM facts"
)

LOAD_SALES_FACTS_LINE_GRAIN_SQL = with_star(
    "SELECT order_id, product_id, date_id, time_id, customer_id, quantity_ordered, total_sale FROM line_facts"
)

DATE_DIMENSION_SQL = with_star(
    """SELECT DISTINCT date_id, date, strftime(date, '%A') AS day_of_week,
       dayofweek(date) IN (0, 6) AS is_weekend, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter
    FROM facts"""
)

TIME_DIMENSION_SQL = with_star(
    """SELECT DISTINCT time_id, CAST(time_id // 10000 AS INTEGER) AS hour,
       CAST((time_id // 100) % 100 AS INTEGER) AS minute, CAST(time_id % 100 AS INTEGER) AS second
    FROM facts"""
)

TRANSACTION_REJECTS_SQL = with_star(
    """SELECT c.line_seq, c.order_id, coalesce(c.problem, 'duplicate_order') AS reason
    FROM classified c WHERE c.line_seq NOT IN (SELECT line_seq FROM chosen)"""
)

SKIPPED_MASTER_ROWS_SQL = with_star(
    """SELECT 'shoppers' AS source, s.feed_seq, s.customer_id AS entity_id,
           CASE WHEN s.customer_name IS NULL OR s.gender IS NULL THEN 'invalid' ELSE 'duplicate_id' END AS reason
    FROM shoppers s WHERE s.feed_seq NOT IN (SELECT feed_seq FROM customer_dim)
    UNION ALL
    SELECT 'catalog_feed', r.feed_seq, r.product_id,
           CASE WHEN r.filled AND r.product_price IS NOT NULL THEN 'duplicate_id' ELSE 'invalid' END
    FROM product_rows r WHERE r.feed_seq NOT IN (SELECT feed_seq FROM product_dim)"""
)

ENRICH_TRANSACTIONS_SQL = with_star(
    """SELECT l.line_seq, l.order_id, l.order_ts, l.product_id, p.product_name, p.product_price, p.store_name,
           p.supplier_name, l.quantity_ordered, l.customer_id, c.customer_name
    FROM lines l JOIN product_dim p ON l.product_id = p.product_id
    LEFT JOIN customer_dim c ON l.customer_id = c.customer_id"""
)

MASTER_DATA_CONFLICTS_SQL = with_star(
    """SELECT 'supplier_id_names' AS kind, CAST(supplier_id AS VARCHAR) AS value,
           CAST(count(DISTINCT supplier_name) AS BIGINT) AS variants
    FROM product_dim GROUP BY supplier_id HAVING count(DISTINCT supplier_name) > 1
    UNION ALL
    SELECT 'supplier_name_ids', supplier_name, count(DISTINCT supplier_id)
    FROM product_dim GROUP BY supplier_name HAVING count(DISTINCT supplier_id) > 1
    UNION ALL
    SELECT 'product_name_ids', product_name, count(DISTINCT product_id)
    FROM product_dim GROUP BY product_name HAVING count(DISTINCT product_id) > 1
    UNION ALL
    SELECT 'store_id_names', CAST(store_id AS VARCHAR), count(DISTINCT store_name)
    FROM product_dim GROUP BY store_id HAVING count(DISTINCT store_name) > 1"""
)

FEED_CONSTRAINT_AUDIT_SQL = with_star(
    """, audited AS (
      SELECT l.*, p.product_id AS known_product, c.customer_id AS known_customer
      FROM lines l LEFT JOIN product_dim p ON l.product_id = p.product_id
      LEFT JOIN customer_dim c ON l.customer_id = c.customer_id
    )
    SELECT 'shoppers' AS table_name, 'duplicate_key' AS rule,
           CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS violations FROM shoppers
    UNION ALL SELECT 'shoppers', 'null_field',
           count(*) FILTER (WHERE customer_name IS NULL OR gender IS NULL) FROM shoppers
    UNION ALL SELECT 'shoppers', 'too_long',
           count(*) FILTER (WHERE length(gender) > 10 OR length(customer_name) > 255) FROM shoppers
    UNION ALL SELECT 'catalog_feed', 'duplicate_key', count(*) - count(DISTINCT product_id) FROM catalog_feed
    UNION ALL SELECT 'catalog_feed', 'null_field', count(*) FILTER (WHERE NOT filled) FROM product_rows
    UNION ALL SELECT 'catalog_feed', 'bad_price', count(*) FILTER (WHERE product_price IS NULL) FROM product_rows
    UNION ALL SELECT 'purchase_lines', 'null_field', count(*) FILTER (WHERE order_id IS NULL OR order_ts IS NULL
           OR product_id IS NULL OR quantity_ordered IS NULL OR customer_id IS NULL OR time_id IS NULL) FROM audited
    UNION ALL SELECT 'purchase_lines', 'unknown_product',
           count(*) FILTER (WHERE product_id IS NOT NULL AND known_product IS NULL) FROM audited
    UNION ALL SELECT 'purchase_lines', 'unknown_customer',
           count(*) FILTER (WHERE customer_id IS NOT NULL AND known_customer IS NULL) FROM audited
    UNION ALL SELECT 'purchase_lines', 'duplicate_order', count(order_id) - count(DISTINCT order_id) FROM audited
    UNION ALL SELECT 'purchase_lines', 'nonpositive_quantity',
           count(*) FILTER (WHERE quantity_ordered <= 0) FROM audited"""
)

ORDER_PAIR_COUNTS_SQL = with_star(
    """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM line_facts a JOIN line_facts b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2"""
)

PRODUCT_AFFINITY_SQL = with_star(
    """SELECT a.product_name AS product_1, b.product_name AS product_2, count(*) AS frequency
    FROM line_facts a JOIN line_facts b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 ORDER BY frequency DESC, product_1, product_2 LIMIT 5"""
)
