"""DuckDB SQL stating what the order and sales jobs return, over tables registered as views by name."""

from tideline.plans.sensor_sql import SENSOR_CTES
from tideline.plans.ticket_sql import DECODED_TICKETS_CTE

# Current order state, counted sales lines with exact decimal net revenue, and the sales fact.
ORDER_CTES = """
_h AS (SELECT order_id, client_id, site_code, timezone('UTC', ordered_at) AS ordered_at, status,
              timezone('UTC', updated_at) AS updated_at,
              coalesce(list_position(['placed', 'shipped', 'delivered', 'cancelled'], status), 0) AS _rank
       FROM order_headers),
_cur AS (SELECT * FROM _h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, _rank DESC) = 1),
_l AS (SELECT DISTINCT * FROM order_lines),
_sl AS (SELECT l.order_id, l.line_no, l.product_id, p.product_name, lower(trim(p.category)) AS category,
               p.product_id IS NOT NULL AS known_product, c.client_id, c.site_code,
               CAST(c.ordered_at AS DATE) AS sale_date, l.quantity,
               l.quantity * l.unit_price * (100 - l.discount_pct) * CAST(0.01 AS DECIMAL(3, 2)) AS net
        FROM _l l JOIN _cur c ON l.order_id = c.order_id AND c.status <> 'cancelled'
        LEFT JOIN products p ON l.product_id = p.product_id
        WHERE l.unit_price IS NOT NULL),
_fact AS (SELECT sale_date, site_code, category, count(DISTINCT order_id) AS orders, count(*) AS lines,
                 CAST(sum(quantity) AS BIGINT) AS units, CAST(round(sum(net), 2) AS DECIMAL(38, 2)) AS net_revenue
          FROM _sl GROUP BY ALL)
"""
ORDER_CTE = "WITH " + ORDER_CTES

FACT_SALES_SQL = ORDER_CTE + """
SELECT sale_date, site_code, category, orders, lines, units, net_revenue FROM _fact
"""

SAME_DATE_JOIN_SQL = ORDER_CTE + ", " + SENSOR_CTES + """
, _sales AS (SELECT sale_date AS day, site_code, CAST(sum(orders) AS BIGINT) AS orders,
                    CAST(sum(net_revenue) AS DECIMAL(38, 2)) AS net_revenue FROM _fact GROUP BY ALL),
_factory AS (SELECT CAST(event_time AS DATE) AS day, site_code, count(*) AS readings,
                    count(DISTINCT device_id) AS devices_reporting FROM _u GROUP BY ALL)
SELECT s.day, s.site_code, s.orders, s.net_revenue, f.readings, f.devices_reporting
FROM _sales s JOIN _factory f ON s.day = f.day AND s.site_code = f.site_code
"""

CURRENT_ORDERS_SQL = ORDER_CTE + """
SELECT order_id, client_id, site_code, ordered_at, status, updated_at FROM _cur
"""

ORDER_STATUS_HISTORY_SQL = ORDER_CTE + """
, _v AS (SELECT * FROM _h QUALIFY row_number() OVER (PARTITION BY order_id, status, updated_at) = 1)
SELECT order_id, status, client_id, site_code, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, _rank) AS valid_to,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, _rank) IS NULL AS is_current
FROM _v
"""

ORPHAN_ORDER_LINES_SQL = ORDER_CTE + """
SELECT l.order_id, l.line_no, l.product_id,
       list_filter([CASE WHEN l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
                    CASE WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM _l l
WHERE l.order_id NOT IN (SELECT order_id FROM order_headers) OR l.product_id NOT IN (SELECT product_id FROM products)
"""

TOP_PRODUCTS_DAILY_SQL = ORDER_CTE + """
, _p AS (SELECT sale_date, product_id, any_value(product_name) AS product_name, sum(net) AS revenue
         FROM _sl WHERE known_product GROUP BY sale_date, product_id)
SELECT sale_date, CAST(row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, CAST(round(revenue, 2) AS DECIMAL(38, 2)) AS net_revenue
FROM _p QUALIFY rank <= 5
"""

RUNNING_REVENUE_SQL = ORDER_CTE + """
, _d AS (SELECT site_code, sale_date, sum(net_revenue) AS day_revenue FROM _fact GROUP BY ALL)
SELECT site_code, sale_date, CAST(day_revenue AS DECIMAL(38, 2)) AS day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY site_code ORDER BY sale_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_revenue
FROM _d
"""

ORDER_STATUS_COUNTS_SQL = ORDER_CTE + """
SELECT site_code, status, count(*) AS orders FROM _cur GROUP BY ALL
"""

REVENUE_ROLLUP_SQL = ORDER_CTE + """
SELECT site_code, category, CAST(GROUPING(site_code, category) AS INTEGER) AS level,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(net_revenue) AS DECIMAL(38, 2)) AS net_revenue
FROM _fact GROUP BY CUBE (site_code, category)
"""

CLIENT_SUPPORT_VALUE_SQL = DECODED_TICKETS_CTE + ", " + ORDER_CTES + """
, _t AS (SELECT client_id, count(*) AS tickets, count(*) FILTER (WHERE priority IN ('high', 'critical')) AS urgent_tickets
         FROM _dec WHERE client_id IS NOT NULL GROUP BY client_id),
_rev AS (SELECT order_id, sum(net) AS revenue FROM _sl GROUP BY order_id),
_o AS (SELECT c.client_id, count(*) AS orders, sum(r.revenue) AS revenue
       FROM _cur c LEFT JOIN _rev r ON c.order_id = r.order_id
       WHERE c.status <> 'cancelled' AND c.client_id IS NOT NULL GROUP BY c.client_id)
SELECT coalesce(t.client_id, o.client_id) AS client_id, coalesce(t.tickets, 0) AS tickets,
       coalesce(t.urgent_tickets, 0) AS urgent_tickets, coalesce(o.orders, 0) AS orders,
       CAST(round(coalesce(o.revenue, 0), 2) AS DECIMAL(38, 2)) AS net_revenue
FROM _t t FULL OUTER JOIN _o o ON t.client_id = o.client_id
"""

SITE_ORDER_BACKLOG_SQL = ORDER_CTE + """
, _v AS (SELECT * FROM _h QUALIFY row_number() OVER (PARTITION BY order_id, status, updated_at) = 1),
_hist AS (SELECT order_id, status, site_code, updated_at AS valid_from,
                 lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, _rank) AS valid_to FROM _v),
_days AS (SELECT CAST(d AS DATE) AS day
          FROM generate_series((SELECT min(CAST(updated_at AS DATE)) FROM _h),
                               (SELECT max(CAST(updated_at AS DATE)) FROM _h), INTERVAL 1 DAY) AS t(d))
SELECT h.site_code, d.day, count(*) AS backlog_orders
FROM _hist h JOIN _days d
  ON h.valid_from < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)
 AND (h.valid_to IS NULL OR h.valid_to >= CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))
WHERE h.status = 'placed'
GROUP BY h.site_code, d.day
"""

# The sales fact after a load at 02:30 of 20 October and one of all later order versions on 15 November.
NIGHTLY_SALES_LOAD_SQL = ORDER_CTE + """
, _late AS (SELECT DISTINCT order_id FROM _h WHERE updated_at >= TIMESTAMP '2026-10-20 00:00:00'),
_before AS (SELECT * FROM _h WHERE updated_at < TIMESTAMP '2026-10-20 00:00:00'
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, _rank DESC) = 1),
_touched AS (SELECT CAST(ordered_at AS DATE) AS d FROM _before WHERE order_id IN (SELECT order_id FROM _late)
             UNION SELECT CAST(ordered_at AS DATE) FROM _cur WHERE order_id IN (SELECT order_id FROM _late)),
_fresh AS (SELECT max(updated_at) AS all_rows, max(updated_at) FILTER (WHERE updated_at < TIMESTAMP '2026-10-20 00:00:00') AS early FROM _h)
SELECT f.*, CASE WHEN d IS NULL THEN TIMESTAMP '2026-10-20 02:30:00' ELSE TIMESTAMP '2026-11-15 02:30:00' END AS data_loaded_at,
       CASE WHEN d IS NULL THEN early ELSE all_rows END AS data_is_fresh_as_of
FROM (SELECT sale_date, site_code, category, orders, lines, units, net_revenue FROM _fact) f
LEFT JOIN _touched ON f.sale_date = d CROSS JOIN _fresh
"""

SALES_FACTORY_CORRELATION_SQL = ORDER_CTE + ", " + SENSOR_CTES + """
, _sales AS (SELECT sale_date, site_code, CAST(sum(net_revenue) AS DOUBLE) AS revenue FROM _fact GROUP BY ALL),
_factory AS (SELECT CAST(event_time AS DATE) AS day, site_code, lower(trim(metric)) AS metric, avg(reading) AS reading FROM _u GROUP BY ALL)
SELECT s.site_code, metric, count(*) AS days,
       CASE WHEN min(revenue) < max(revenue) AND min(reading) < max(reading) THEN corr(revenue, reading) END AS correlation
FROM _sales s JOIN _factory f ON s.sale_date = f.day AND s.site_code = f.site_code GROUP BY ALL
"""

RECONCILE_SALES_LINES_SQL = ORDER_CTE + """
SELECT CAST(c.ordered_at AS DATE) AS sale_date,
       CASE WHEN c.order_id IS NULL THEN 'unknown_order' WHEN c.status = 'cancelled' THEN 'cancelled'
            WHEN l.unit_price IS NULL THEN 'no_price' ELSE 'counted' END AS outcome,
       count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(round(coalesce(sum(l.quantity * l.unit_price * (100 - l.discount_pct) * CAST(0.01 AS DECIMAL(3, 2))), 0), 2) AS DECIMAL(38, 2)) AS net_revenue
FROM _l l LEFT JOIN _cur c ON l.order_id = c.order_id GROUP BY ALL
"""
