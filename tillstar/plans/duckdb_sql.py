"""DuckDB statements that state what the reports return.

They run over the four feeds registered as views under their own names and
extend the star defined in :mod:`tillstar.operators.duckdb_sql`.  Money
sums are cast to ``DECIMAL(20,2)`` and ratios are computed from exact sums
cast to double, as the Spark reports do.
"""

from tillstar.operators.duckdb_sql import PRODUCT_AFFINITY_SQL, STAR_CTES, with_star
from tillstar.sources.duckdb_sql import DROP_CTES, drop_ctes

_GROWTH = "CASE WHEN prev IS NOT NULL AND prev <> 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END"

TOP_PRODUCTS_DAY_TYPE_SQL = with_star(
    """SELECT product_name, CAST(month(date) AS INTEGER) AS month,
           CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue
    FROM facts WHERE year(date) = 2019
    GROUP BY 1, 2, 3
    ORDER BY total_revenue DESC NULLS LAST, product_name, month, day_type LIMIT 5"""
)

TOP_PRODUCTS_DAY_TYPE_BY_YEAR_SQL = with_star(
    """, cells AS (
      SELECT CAST(year(date) AS INTEGER) AS year, product_name, CAST(month(date) AS INTEGER) AS month,
             CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
             CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue
      FROM facts GROUP BY 1, 2, 3, 4
    )
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST,
                  product_name, month, day_type) AS INTEGER) AS rank,
           product_name, month, day_type, total_revenue
    FROM cells QUALIFY rank <= 5"""
)

STORE_QUARTERLY_GROWTH_SQL = with_star(
    f""", q AS (
      SELECT store_id, store_name, CAST(quarter(date) AS INTEGER) AS quarter,
             CAST(sum(total_sale) AS DECIMAL(20,2)) AS cur
      FROM facts WHERE year(date) = 2019 GROUP BY 1, 2, 3
    ), w AS (
      SELECT *, lag(cur) OVER (PARTITION BY store_id ORDER BY quarter, store_name) AS prev FROM q
    )
    SELECT store_id, store_name, quarter, cur AS total_revenue, prev AS previous_quarter_revenue,
           {_GROWTH} AS growth_rate
    FROM w"""
)

STORE_QUARTERLY_GROWTH_BY_YEAR_SQL = with_star(
    f""", q AS (
      SELECT store_id, store_name, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
             CAST(sum(total_sale) AS DECIMAL(20,2)) AS cur
      FROM facts GROUP BY 1, 2, 3, 4
    ), w AS (
      SELECT *, lag(cur) OVER (PARTITION BY store_id, year ORDER BY quarter, store_name) AS prev FROM q
    )
    SELECT store_id, store_name, year, quarter, cur AS total_revenue, prev AS previous_quarter_revenue,
           {_GROWTH} AS growth_rate
    FROM w"""
)

SUPPLIER_CONTRIBUTION_SQL = with_star(
    """SELECT store_id, store_name, supplier_id, supplier_name, product_name,
           CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sales_contribution
    FROM facts GROUP BY 1, 2, 3, 4, 5"""
)

_SEASON = """CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer'
                  WHEN month(date) IN (9, 10, 11) THEN 'Fall' WHEN month(date) IN (12, 1, 2) THEN 'Winter'
                  ELSE 'Unknown' END"""

SEASONAL_SALES_SQL = with_star(
    f"""SELECT product_name, {_SEASON} AS season, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sales
    FROM facts GROUP BY 1, 2"""
)

SEASONAL_SALES_2019_SQL = with_star(
    f"""SELECT product_name, {_SEASON} AS season, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sales
    FROM facts WHERE year(date) = 2019 GROUP BY 1, 2"""
)

MONTHLY_VOLATILITY_SQL = with_star(
    """, m AS (
      SELECT store_name, supplier_name, CAST(month(date) AS INTEGER) AS month,
             CAST(sum(total_sale) AS DECIMAL(20,2)) AS cur
      FROM facts GROUP BY 1, 2, 3
    ), w AS (
      SELECT *, lag(cur) OVER (PARTITION BY store_name, supplier_name ORDER BY month) AS prev FROM m
    )
    SELECT store_name, supplier_name, month, cur AS monthly_revenue, prev AS previous_month_revenue,
           CASE WHEN prev IS NOT NULL AND prev <> 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100
           END AS volatility
    FROM w"""
)

REVENUE_ROLLUP_SQL = with_star(
    """SELECT store_name, supplier_name, product_name, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sales
    FROM facts GROUP BY ROLLUP (store_name, supplier_name, product_name) HAVING count(*) > 0"""
)

HALF_YEAR_SALES_SQL = with_star(
    """SELECT product_name,
           CAST(sum(CASE WHEN month(date) <= 6 THEN total_sale ELSE 0 END) AS DECIMAL(20,2)) AS H1_revenue,
           CAST(sum(CASE WHEN month(date) > 6 THEN total_sale ELSE 0 END) AS DECIMAL(20,2)) AS H2_revenue,
           CAST(sum(CASE WHEN month(date) <= 6 THEN quantity_ordered ELSE 0 END) AS BIGINT) AS H1_quantity,
           CAST(sum(CASE WHEN month(date) > 6 THEN quantity_ordered ELSE 0 END) AS BIGINT) AS H2_quantity,
           CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(quantity_ordered) AS BIGINT) AS total_quantity
    FROM facts GROUP BY 1"""
)

DAILY_PRODUCT_SALES_SQL = with_star(
    """SELECT product_id, date, CAST(sum(total_sale) AS DECIMAL(20,2)) AS daily_sales,
           CAST(sum(quantity_ordered) AS BIGINT) AS units, count(*) AS orders
    FROM facts GROUP BY 1, 2"""
)

PRODUCT_DAILY_AVERAGE_SQL = with_star(
    """, d AS (SELECT product_id, date, sum(total_sale) AS daily_sales FROM facts GROUP BY 1, 2)
    SELECT product_id, count(*) AS days, CAST(sum(daily_sales) AS DECIMAL(20,2)) AS total,
           CAST(sum(daily_sales) AS DOUBLE) / count(daily_sales) AS daily_avg_sales
    FROM d GROUP BY 1"""
)

REVENUE_SPIKES_SQL = with_star(
    """, d AS (
      SELECT product_id, product_name, date, CAST(sum(total_sale) AS DECIMAL(20,2)) AS daily_sales
      FROM facts GROUP BY 1, 2, 3
    ), a AS (
      SELECT product_id, sum(daily_sales) AS total, count(daily_sales) AS n FROM d GROUP BY 1
    )
    SELECT d.product_id, d.product_name, d.date, d.daily_sales,
           CAST(a.total AS DOUBLE) / a.n AS daily_avg_sales,
           CASE WHEN d.daily_sales * a.n > 2 * a.total THEN 'Outlier' ELSE 'Normal' END AS status
    FROM d JOIN a ON d.product_id = a.product_id"""
)

STORE_QUARTERLY_SALES_SQL = with_star(
    """SELECT store_name, CAST(quarter(date) AS INTEGER) AS quarter, CAST(sum(total_sale) AS DECIMAL(20,2))
           AS total_sales
    FROM facts GROUP BY 1, 2"""
)

REPORT_RECONCILIATION_SQL = with_star(
    """, t AS (SELECT CAST(sum(total_sale) AS DECIMAL(38,2)) AS fact_total FROM facts),
    r AS (
      SELECT 'supplier_contribution' AS report, CAST(sum(total_sale) AS DECIMAL(38,2)) AS report_total FROM facts
      UNION ALL SELECT 'seasonal_sales', CAST(sum(total_sale) AS DECIMAL(38,2)) FROM facts
      UNION ALL SELECT 'half_year_sales', CAST(sum(total_sale) AS DECIMAL(38,2)) FROM facts
      UNION ALL SELECT 'store_quarterly_sales', CAST(sum(total_sale) AS DECIMAL(38,2)) FROM facts
      UNION ALL SELECT 'revenue_rollup', CAST(sum(total_sale) AS DECIMAL(38,2)) FROM facts
    )
    SELECT r.report, r.report_total, t.fact_total, r.report_total IS NOT DISTINCT FROM t.fact_total AS matches
    FROM r, t"""
)

_DROP_SALES = """drop_sales AS (
  SELECT t.order_id,
         CAST(year(t.order_date) * 10000 + month(t.order_date) * 100 + day(t.order_date) AS INTEGER) AS date_id,
         CAST(hour(t.order_date) * 10000 + minute(t.order_date) * 100 + second(t.order_date) AS INTEGER) AS time_id,
         t.product_id, t.customer_id, t.quantity_ordered,
         TRY_CAST(CAST(t.quantity_ordered AS DECIMAL(18,0)) * coalesce(p.product_price, 0) AS DECIMAL(10,2))
           AS total_sale
  FROM drop_transactions t
  LEFT JOIN first_drop_products p ON t.product_id = p.product_id
  WHERE t.product_id IN (SELECT product_id FROM stored_products)
    AND t.customer_id IN (SELECT customer_id FROM stored_customers)
    AND t.order_id NOT IN (SELECT order_id FROM stored_sales)
  QUALIFY row_number() OVER (PARTITION BY t.order_id ORDER BY t.file_name, t.line_no) = 1
)"""

def _etl_counts(dialect: str) -> str:
    return f"""WITH {drop_ctes(dialect)},
stored_customers AS (SELECT customer_id FROM first_drop_customers),
stored_products AS (SELECT product_id FROM first_drop_products),
stored_sales AS (SELECT CAST(NULL AS BIGINT) AS order_id WHERE false),
{_DROP_SALES}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM first_drop_customers
UNION ALL SELECT 'products', count(*) FROM first_drop_products
UNION ALL SELECT 'dates', count(DISTINCT date_id) FROM drop_sales
UNION ALL SELECT 'times', count(DISTINCT time_id) FROM drop_sales
UNION ALL SELECT 'sales', count(*) FROM drop_sales"""


ETL_LOAD_STAR_SQL = _etl_counts("plain")
ETL_LOAD_STAR_QUOTED_SQL = _etl_counts("quoted")

INCREMENTAL_SALES_LOAD_SQL = f"""WITH {STAR_CTES}, {DROP_CTES},
stored_customers AS (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM first_drop_customers),
stored_products AS (SELECT product_id FROM product_dim UNION SELECT product_id FROM first_drop_products),
stored_sales AS (SELECT order_id FROM facts),
{_DROP_SALES}
SELECT order_id, date_id, time_id, product_id, customer_id, quantity_ordered, total_sale FROM drop_sales"""

# The warehouse after a drop alone, and then with the master data of the feeds.
_DROP_THEN_FEEDS = f"""{STAR_CTES}, {DROP_CTES},
stored_customers AS (SELECT customer_id FROM first_drop_customers),
stored_products AS (SELECT product_id FROM first_drop_products),
stored_sales AS (SELECT CAST(NULL AS BIGINT) AS order_id WHERE false),
{_DROP_SALES},
all_customers AS (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM first_drop_customers),
all_products AS (
  SELECT product_id, product_price FROM first_drop_products
  UNION ALL SELECT product_id, product_price FROM product_dim WHERE product_id NOT IN (SELECT product_id FROM first_drop_products)
)"""


def _sales_of(lines: str, ts: str, order: str) -> str:
    """The sales that lines add to those of the drop, at the stored price."""
    return f"""SELECT t.order_id, CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER) AS date_id,
       CAST(hour({ts}) * 10000 + minute({ts}) * 100 + second({ts}) AS INTEGER) AS time_id,
       t.product_id, t.customer_id, t.quantity_ordered,
       TRY_CAST(CAST(t.quantity_ordered AS DECIMAL(18,0)) * p.product_price AS DECIMAL(10,2)) AS total_sale
FROM {lines} t JOIN all_products p ON t.product_id = p.product_id
WHERE t.customer_id IN (SELECT customer_id FROM all_customers) AND t.order_id NOT IN (SELECT order_id FROM drop_sales)
  AND t.quantity_ordered IS NOT NULL AND {ts} IS NOT NULL AND t.time_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.order_id ORDER BY {order}) = 1"""


REPLAY_QUARANTINE_SQL = f"WITH {_DROP_THEN_FEEDS} {_sales_of('drop_transactions', 'order_date', 'file_name, line_no')}"

STREAM_INTO_LOADED_WAREHOUSE_SQL = f"""WITH {_DROP_THEN_FEEDS}, streamed AS ({_sales_of('lines', 'order_ts', 'line_seq')})
SELECT * FROM drop_sales UNION ALL SELECT * FROM streamed"""

PRODUCT_DIMENSION_HISTORY_SQL = with_star(
    """, valid AS (
      SELECT *, lag((product_name, product_price, supplier_id, supplier_name, store_id, store_name))
                  OVER (PARTITION BY product_id ORDER BY feed_seq) AS before
      FROM product_rows WHERE filled AND product_price IS NOT NULL
    ), opened AS (
      SELECT * FROM valid
      WHERE before IS NULL OR before <> (product_name, product_price, supplier_id, supplier_name, store_id, store_name)
    )
    SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, feed_seq AS valid_from, lead(feed_seq) OVER w AS valid_to,
           product_name, product_price, supplier_id, supplier_name, store_id, store_name
    FROM opened WINDOW w AS (PARTITION BY product_id ORDER BY feed_seq)"""
)

STORE_DAY_REVENUE_BY_YEAR_SQL = with_star(
    """, d AS (
      SELECT store_id, date, CAST(year(date) AS INTEGER) AS year, CAST(sum(total_sale) AS DECIMAL(20,2)) AS revenue, count(*) AS sales
      FROM facts GROUP BY 1, 2
    )
    SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY store_id, year) AS DOUBLE), 0) AS year_share FROM d"""
)

CUSTOMER_COHORT_RETENTION_SQL = with_star(
    """, f AS (SELECT customer_id, date, CAST(date_trunc('month', min(date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month FROM facts),
    c AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY 1)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, date) AS INTEGER) AS months_since, count(DISTINCT customer_id) AS customers,
           cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
    FROM f JOIN c USING (cohort_month) GROUP BY 1, 2, 4"""
)

SUPPLIER_CONSOLIDATION_SQL = f"""WITH RECURSIVE {STAR_CTES},
names AS (SELECT DISTINCT supplier_id, supplier_name FROM product_dim),
links AS (SELECT DISTINCT a.supplier_id AS id, b.supplier_id AS other FROM names a JOIN names b USING (supplier_name)),
reached AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id),
roots AS (SELECT id AS supplier_id, min(other) AS supplier_group FROM reached GROUP BY 1),
revenue AS (SELECT supplier_group, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue FROM facts JOIN roots USING (supplier_id) GROUP BY 1)
SELECT supplier_group, min(supplier_name) AS supplier_name, count(DISTINCT supplier_id) AS supplier_ids,
       count(DISTINCT supplier_name) AS supplier_names, any_value(total_revenue) AS total_revenue
FROM names JOIN roots USING (supplier_id) LEFT JOIN revenue USING (supplier_group) GROUP BY 1"""

DAILY_STORE_REVENUE_SQL = with_star(
    """SELECT store_id, date, CAST(sum(total_sale) AS DECIMAL(20,2)) AS revenue, count(*) AS sales
    FROM facts GROUP BY 1, 2"""
)

EXPORT_REPORT_TSV_SQL = with_star(
    """, q AS (
      SELECT store_name, CAST(quarter(date) AS INTEGER) AS quarter, CAST(sum(total_sale) AS DECIMAL(20,2)) AS t
      FROM facts GROUP BY 1, 2
    )
    SELECT CAST(1 AS BIGINT) AS line_no, 'store_name' || chr(9) || 'quarter' || chr(9) || 'total_sales' AS line
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY store_name, quarter),
           coalesce(store_name, 'null') || chr(9) || CAST(quarter AS VARCHAR) || chr(9)
             || coalesce(CAST(t AS VARCHAR), 'null')
    FROM q"""
)

# Rows of each report, in the order the report run executes them.
RUN_REPORTS_ORDER = (
    ("top_products_day_type", TOP_PRODUCTS_DAY_TYPE_SQL),
    ("store_quarterly_growth", STORE_QUARTERLY_GROWTH_SQL),
    ("supplier_contribution", SUPPLIER_CONTRIBUTION_SQL),
    ("seasonal_sales", SEASONAL_SALES_SQL),
    ("monthly_volatility", MONTHLY_VOLATILITY_SQL),
    ("product_affinity", PRODUCT_AFFINITY_SQL),
    ("revenue_rollup", REVENUE_ROLLUP_SQL),
    ("half_year_sales", HALF_YEAR_SALES_SQL),
    ("revenue_spikes", REVENUE_SPIKES_SQL),
    ("store_quarterly_sales", STORE_QUARTERLY_SALES_SQL),
)

RUN_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows, 'ok' AS status FROM ({sql})"
    for name, sql in RUN_REPORTS_ORDER
)

BASKET_SIZE_DISTRIBUTION_SQL = with_star(
    """, k AS (SELECT order_id, count(*) AS basket_size FROM line_facts GROUP BY 1)
    SELECT basket_size, count(*) AS orders, basket_size * count(*) AS lines,
           CAST(count(*) * basket_size * (basket_size - 1) / 2 AS BIGINT) AS pairs
    FROM k GROUP BY 1"""
)

ARRIVAL_DELAY_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT line_seq, order_ts, received_at FROM purchase_lines),
d AS (SELECT order_ts, date_diff('day', CAST(order_ts AS DATE), CAST(CAST(received_at AS TIMESTAMP) AS DATE)) AS days
      FROM l)
SELECT CASE WHEN order_ts IS NULL THEN 'no_order_date' WHEN days < 0 THEN 'before_order'
            WHEN days <= 0 THEN 'same_day' WHEN days <= 7 THEN '1_to_7_days' WHEN days <= 30 THEN '8_to_30_days'
            WHEN days <= 120 THEN '31_to_120_days' ELSE 'over_120_days' END AS delay,
       count(*) AS lines, CAST(max(days) AS INTEGER) AS max_days
FROM d GROUP BY 1"""

REVENUE_BY_GENDER_SQL = with_star(
    """SELECT CAST(year(f.date) AS INTEGER) AS year,
           CASE WHEN lower(trim(c.gender)) IN ('female', 'f') THEN 'Female'
                WHEN lower(trim(c.gender)) IN ('male', 'm') THEN 'Male' ELSE 'Unknown' END AS gender_group,
           count(DISTINCT f.customer_id) AS customers, count(*) AS sales,
           CAST(sum(f.total_sale) AS DECIMAL(20,2)) AS revenue
    FROM facts f JOIN customer_dim c ON f.customer_id = c.customer_id
    GROUP BY 1, 2"""
)

CUSTOMER_VALUE_SCORES_SQL = with_star(
    """, c AS (SELECT customer_id, max(date) AS last_date, count(*) AS sales,
                     CAST(coalesce(sum(total_sale), 0) AS DECIMAL(20,2)) AS revenue FROM facts GROUP BY 1)
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
    FROM c"""
)

# A star loaded from the feeds breaks no key, NULL, range or foreign-key rule;
# only overlong customer values can be present, since loading accepts any
# non-null name and gender.
WAREHOUSE_CONSTRAINT_AUDIT_SQL = with_star(
    """, rules(table_name, rule) AS (VALUES
      ('customers', 'duplicate_key'), ('customers', 'null_field'), ('products', 'duplicate_key'),
      ('products', 'null_field'), ('dates', 'duplicate_key'), ('dates', 'null_field'),
      ('times', 'duplicate_key'), ('times', 'null_field'), ('sales', 'duplicate_key'), ('sales', 'null_field'),
      ('sales', 'total_out_of_range'), ('sales', 'unknown_date'), ('sales', 'unknown_time'),
      ('sales', 'unknown_product'), ('sales', 'unknown_customer'))
    SELECT table_name, rule, CAST(0 AS BIGINT) AS violations FROM rules
    UNION ALL
    SELECT 'customers', 'too_long', count(*) FILTER (WHERE length(gender) > 10 OR length(customer_name) > 255)
    FROM customer_dim"""
)
