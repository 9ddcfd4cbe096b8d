"""Reference SQL for invoice checks and unusual days, written for DuckDB."""

from motorlens.plans.booking_sql import BOOKING_CHAIN

MISTYPED_VINS_SQL = r"""
WITH known AS (SELECT DISTINCT upper(trim(TRY_CAST(details AS JSON)->>'vin')) AS k FROM listings WHERE trim(TRY_CAST(details AS JSON)->>'vin') <> ''),
u AS (SELECT upper(trim(vin)) AS vin, count(*) AS invoices, sum(amount) AS amount FROM sale_invoices WHERE trim(vin) <> '' GROUP BY 1)
SELECT vin, count(k) AS candidates, CASE WHEN count(k) = 1 THEN min(k) END AS likely_vin, invoices, amount
FROM u LEFT JOIN known ON levenshtein(vin, k) = 1 WHERE vin NOT IN (SELECT k FROM known) GROUP BY vin, invoices, amount
"""

INVOICE_BALANCE_SQL = BOOKING_CHAIN + r""",
o AS (SELECT stock_id, 1 AS d, returned AS r, 0 AS i, 0 AS c, 0 AS a FROM outcomes WHERE delivered = 1
  UNION ALL SELECT nullif(regexp_extract(stock_id, '^\s*(\d+)(\.0*)?\s*$', 1), ''), 0, 0, CAST(lower(trim(kind)) = 'sale' AS INT), CAST(lower(trim(kind)) = 'credit' AS INT), amount FROM sale_invoices),
g AS (SELECT stock_id, sum(d) AS deliveries, sum(r) AS returns, sum(i) AS invoices, sum(c) AS credits, sum(a) AS amount FROM o WHERE stock_id IS NOT NULL GROUP BY 1)
SELECT *, invoices - credits - deliveries + returns AS difference,
  CASE WHEN difference = 0 THEN 'balanced' WHEN difference < 0 THEN 'missing_invoice' WHEN deliveries = 0 THEN 'not_delivered'
    WHEN credits < returns THEN 'not_credited' ELSE 'extra_invoice' END AS status
FROM g
"""

UNUSUAL_DAYS_SQL = BOOKING_CHAIN + r""",
e AS (
  SELECT 'views' AS metric, CAST(viewed_at AS DATE) AS day FROM (SELECT DISTINCT * FROM page_views WHERE stock_id IS NOT NULL)
  UNION ALL SELECT 'bookings', booked_on FROM facts
  UNION ALL SELECT 'stock', day FROM (SELECT DISTINCT regexp_extract(stock_id, '\d+'), day FROM inventory_history WHERE published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED'))
),
days AS (SELECT metric, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e GROUP BY 1),
v AS (SELECT d.metric, d.day, count(e.day) AS value FROM days d LEFT JOIN e USING (metric, day) GROUP BY 1, 2),
x AS (
  SELECT v.metric, v.day, v.value, CASE WHEN count(b.day) >= 4 THEN median(b.value) END AS expected
  FROM v LEFT JOIN v b ON b.metric = v.metric AND b.day < v.day AND b.day >= v.day - 56 AND (v.day - b.day) % 7 = 0 GROUP BY v.metric, v.day, v.value
),
s AS (
  SELECT x.metric, x.day, x.value, x.expected, CASE WHEN x.expected IS NOT NULL THEN greatest(1, 1.4826 * median(abs(b.value - x.expected))) END AS spread
  FROM x LEFT JOIN v b ON b.metric = x.metric AND b.day < x.day AND b.day >= x.day - 56 AND (x.day - b.day) % 7 = 0 GROUP BY x.metric, x.day, x.value, x.expected
)
SELECT *, CASE WHEN expected IS NULL THEN NULL WHEN value - expected > 3 * spread THEN 'high' WHEN expected - value > 3 * spread THEN 'low' ELSE 'usual' END AS verdict FROM s
"""
