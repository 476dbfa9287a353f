"""DuckDB reference queries for the results that the sales reports return or estimate."""

from __future__ import annotations

from quayside.plans.shared_sql import ORDER_LINES

_ORDERS_WITH_CUSTOMER_NAME = """(
    SELECT retail_orders.*, format('{} {}', first_name, last_name) AS customer_name
    FROM retail_orders JOIN customers USING (customer_id))"""

_SALES_LINES = f"""(
    SELECT l.*, customer_id, date_trunc('month', order_date)::DATE AS order_month,
           category, product_name, p.unit_price AS list_price
    FROM {ORDER_LINES} l JOIN retail_orders USING (order_id) JOIN products p USING (product_id))"""

ORDER_DETAILS = f"""
SELECT order_id, customer_name, order_date, status, product_name, quantity, l.unit_price, line_total
FROM {ORDER_LINES} l JOIN {_ORDERS_WITH_CUSTOMER_NAME} USING (order_id) JOIN products USING (product_id)
ORDER BY order_id
"""

ORDER_TOTALS = f"""
SELECT order_id, customer_name, order_date, sum(line_total)::DECIMAL(20,2) AS order_total
FROM {ORDER_LINES} JOIN {_ORDERS_WITH_CUSTOMER_NAME} USING (order_id)
GROUP BY ALL ORDER BY order_id
"""

REVENUE_BY_NATION = """
SELECT n_name AS nation, count(DISTINCT o_orderkey) AS num_orders,
       sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(12,2)))::DECIMAL(22,2) AS total_revenue
FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation n ON n_nationkey = c_nationkey
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, n_name
"""

CATEGORY_REVENUE_ROLLUP = f"""
SELECT CASE grouping(category, order_month) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'CATEGORY' ELSE 'ALL' END AS rollup_level,
       category, order_month, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
       sum(line_total)::DECIMAL(20,2) AS revenue
FROM {_SALES_LINES} GROUP BY ROLLUP (category, order_month) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT product_id, category,
       row_number() OVER (PARTITION BY category ORDER BY sum(line_total) DESC, product_id)::INT AS product_rank,
       product_name, sum(line_total)::DECIMAL(20,2) AS revenue, sum(quantity)::BIGINT AS units,
       count(*) FILTER (unit_price < list_price) AS lines_below_list
FROM {_SALES_LINES} WHERE line_total IS NOT NULL
GROUP BY product_id, category, product_name QUALIFY product_rank <= 5
"""

EXACT_CATEGORY_BUYERS = f"""
WITH sold AS (SELECT *, min(order_month) OVER (PARTITION BY category, customer_id) AS first_month FROM {_SALES_LINES})
SELECT category, order_month, count(*) AS num_lines, count(DISTINCT customer_id) AS month_buyers,
       sum(count(DISTINCT customer_id) FILTER (first_month = order_month))
           OVER (PARTITION BY category ORDER BY order_month)::BIGINT AS buyers_to_date
FROM sold GROUP BY category, order_month
"""

CUSTOMER_VALUE = f"""
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT customer_id, count(DISTINCT order_id) AS num_orders,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date,
             coalesce(sum(line_total), 0)::DECIMAL(20,2) AS revenue
      FROM customers LEFT JOIN retail_orders USING (customer_id) LEFT JOIN {ORDER_LINES} USING (order_id)
      GROUP BY customer_id)
"""

SIGNUP_COHORT_RETENTION = """
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
             count(*) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM customers)
JOIN retail_orders USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
"""

SEGMENT_FEATURES = f"""
SELECT customer_id, ((SELECT max(order_date) FROM retail_orders) - last_order_date)::INT AS recency_days,
       num_orders, revenue
FROM ({CUSTOMER_VALUE}) WHERE num_orders > 0
"""

CANCEL_RISK_FEATURES = """
SELECT order_id, order_date, (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS num_lines,
       NOT coalesce(contains(email, '@'), false) AS bad_email,
       greatest(coalesce(order_date - signup_date, 0), 0)::INT AS tenure_days,
       status IS NOT DISTINCT FROM 'CANCELLED' AS was_cancelled
FROM retail_orders o JOIN customers USING (customer_id)
"""

PRODUCT_COMPANIONS = """
WITH held AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN retail_orders USING (order_id) JOIN products USING (product_id) WHERE quantity > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM held)
SELECT a.product_id, b.product_id AS companion_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS companion_rank,
       count(*) AS orders_together, count(*) / a.orders AS confidence,
       count(*) / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders QUALIFY companion_rank <= 5
"""
