"""Reference SQL (DuckDB dialect) for the booking chain, written independently of the
DataFrame code, against views named after the tables. Tests compare the jobs with it."""

# Common steps: live bookings with consolidated dates, deduplication, uniqueness,
# outcomes (no overrides), purchases, consignment history and categories.
BOOKING_CHAIN = r"""
WITH bh AS (
  SELECT *,
    CASE WHEN stock_id = floor(stock_id) THEN CAST(CAST(stock_id AS DECIMAL(38,0)) AS VARCHAR) END AS skey
  FROM booking_history
),
live AS (
  SELECT * FROM bh
  WHERE coalesce(lower(trim(is_deleted)) NOT IN ('true', '1'), true)
    AND upper(trim(country)) = 'MX'
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY booking_id) = 1
),
opp AS (
  SELECT opportunity_id, closed_on,
    coalesce(lower(trim(stage)) LIKE 'closed won%' OR lower(trim(stage)) LIKE 'cerrada ganada%'
          OR lower(trim(status)) LIKE 'closed won%' OR lower(trim(status)) LIKE 'cerrada ganada%', false) AS won,
    coalesce(lower(trim(stage)) LIKE 'closed lost%' OR lower(trim(stage)) LIKE 'cerrada perdida%'
          OR lower(trim(status)) LIKE 'closed lost%' OR lower(trim(status)) LIKE 'cerrada perdida%', false) AS lost
  FROM opportunities
),
ledger_keyed AS (
  SELECT *,
    coalesce(
      CASE WHEN stock_id = floor(stock_id) THEN CAST(CAST(stock_id AS DECIMAL(38,0)) AS VARCHAR) END,
      CASE WHEN regexp_full_match(split_part(trim(item_name), ' ', 2), '[0-9]+')
           THEN split_part(trim(item_name), ' ', 2) END) AS skey
  FROM ledger_lines
),
receipts AS (
  SELECT skey, min(received_on) AS purchased_on FROM ledger_keyed
  WHERE transaction_type = 'ItemRcpt' AND skey IS NOT NULL GROUP BY skey
),
facts AS (
  SELECT l.booking_id, l.opportunity_id, l.skey AS stock_id,
    nullif(upper(trim(l.vin)), '') AS vin, nullif(lower(trim(l.email)), '') AS email,
    l.b2b, l.car_type, l.payment_method, l.hub, l.created_at,
    CAST(timezone('America/Mexico_City', timezone('UTC', l.created_at)) AS DATE) AS booked_on,
    coalesce(o.won, false) AS is_won,
    coalesce(l.completed_on, l.delivered_on,
             CASE WHEN coalesce(o.won, false) THEN coalesce(l.declared_sale_on, o.closed_on) END) AS delivered_final,
    coalesce(l.cancelled_on,
             CASE WHEN coalesce(o.lost, false) THEN coalesce(l.sale_cancelled_on, l.returned_on, o.closed_on) END) AS cancelled_final,
    l.cancelled_on, l.returned_on, r.purchased_on
  FROM live l LEFT JOIN opp o USING (opportunity_id) LEFT JOIN receipts r ON r.skey = l.skey
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY email, stock_id) AS n_bookings,
    row_number() OVER (PARTITION BY email, stock_id ORDER BY is_won DESC, created_at DESC, booking_id DESC) AS rn
  FROM facts
),
dedup AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
pair AS (
  SELECT email, vin, min(booked_on) AS first_on, max(booked_on) AS last_on
  FROM dedup WHERE email IS NOT NULL AND vin IS NOT NULL GROUP BY email, vin
),
uniq AS (
  SELECT d.*,
    CASE WHEN d.email IS NULL OR d.vin IS NULL THEN NULL
         WHEN d.booked_on = p.last_on THEN 1 ELSE 0 END AS is_unique,
    p.first_on AS first_booked_on
  FROM dedup d LEFT JOIN pair p ON p.email = d.email AND p.vin = d.vin
),
outcomes AS (
  SELECT *,
    coalesce(cancelled_on, returned_on) AS any_cancel_on,
    CASE WHEN delivered_final IS NOT NULL THEN 1 ELSE 0 END AS delivered,
    CASE WHEN cancelled_on IS NOT NULL THEN 1 ELSE 0 END AS cancelled,
    CASE WHEN returned_on IS NOT NULL THEN 1 ELSE 0 END AS returned,
    CASE WHEN cancelled_on IS NOT NULL OR returned_on IS NOT NULL THEN 1 ELSE 0 END AS any_cancel,
    CASE WHEN delivered_final IS NULL AND cancelled_on IS NULL AND returned_on IS NULL THEN 1 ELSE 0 END AS active
  FROM uniq
),
purchased AS (
  SELECT skey AS stock_id, min(received_on) AS first_received_on,
    bool_or(coalesce(lower(vendor) LIKE '%consignacion%', false)) AS from_consignment,
    count(DISTINCT line_id) AS lines
  FROM ledger_keyed
  WHERE transaction_type = 'ItemRcpt' AND subsidiary = 'Rodar Mexico Operaciones'
    AND account = '1150 Inventario Vehiculos' AND skey IS NOT NULL
  GROUP BY skey
),
consigned AS (
  SELECT DISTINCT CAST(stock_id AS VARCHAR) AS stock_id FROM listings
  WHERE lower(trim(business_module)) = 'third_party'
),
listed_vins AS (
  SELECT DISTINCT nullif(upper(trim(json_extract_string(details, '$.vin'))), '') AS vin
  FROM listings WHERE json_valid(details)
),
history AS (
  SELECT DISTINCT nullif(upper(trim(vin)), '') AS vin, nullif(lower(trim(email)), '') AS email
  FROM bh WHERE skey IN (SELECT stock_id FROM consigned)
    AND nullif(upper(trim(vin)), '') IS NOT NULL AND nullif(lower(trim(email)), '') IS NOT NULL
),
flagged AS (
  SELECT o.*,
    coalesce(o.stock_id IN (SELECT stock_id FROM purchased), false) AS bought,
    EXISTS (SELECT 1 FROM history h WHERE h.vin = o.vin AND h.email = o.email) AS same_customer,
    coalesce(o.stock_id IN (SELECT stock_id FROM consigned)
      OR o.vin IN (SELECT vin FROM listed_vins WHERE vin IS NOT NULL), false) AS listed,
    coalesce(o.b2b = 1, false) AS is_b2b
  FROM outcomes o
),
classified AS (
  SELECT *,
    CASE WHEN bought AND same_customer AND NOT is_b2b THEN 'converted_retail'
         WHEN bought AND same_customer THEN 'converted_b2b'
         WHEN bought AND is_b2b THEN 'owned_b2b'
         WHEN bought THEN 'owned_retail'
         WHEN listed AND is_b2b THEN 'consigned_b2b'
         WHEN listed THEN 'consigned_retail'
         ELSE 'unclassified' END AS category
  FROM flagged
),
bucketed AS (
  SELECT *,
    CASE WHEN category IN ('converted_retail', 'converted_b2b', 'consigned_retail') THEN 'core'
         WHEN category IN ('owned_b2b', 'owned_retail', 'consigned_b2b') THEN 'partner'
         ELSE 'none' END AS bucket
  FROM classified
)
"""

BOOKING_FACTS_SQL = BOOKING_CHAIN + """
SELECT booking_id, opportunity_id, stock_id, vin, email, b2b, car_type, payment_method, created_at,
  booked_on, is_won, delivered_final, cancelled_final, cancelled_on, returned_on, purchased_on
FROM facts
"""

DEDUP_BOOKINGS_SQL = BOOKING_CHAIN + """
SELECT booking_id, email, stock_id, vin, booked_on, is_won, n_bookings FROM dedup
"""

UNIQUE_BOOKINGS_SQL = BOOKING_CHAIN + """
SELECT booking_id, email, vin, booked_on, is_unique, first_booked_on FROM uniq
"""

BOOKING_OUTCOMES_SQL = BOOKING_CHAIN + """
SELECT booking_id, booked_on, is_unique, first_booked_on, delivered_final, cancelled_on, returned_on,
  any_cancel_on, delivered, cancelled, returned, any_cancel, active
FROM outcomes
"""

PURCHASED_STOCKS_SQL = BOOKING_CHAIN + "SELECT * FROM purchased"

CONSIGNMENT_HISTORY_SQL = BOOKING_CHAIN + "SELECT vin, email FROM history"

CLASSIFY_BOOKINGS_SQL = BOOKING_CHAIN + """
SELECT booking_id, bought, same_customer, listed, category, bucket FROM bucketed
"""

SELL_THROUGH_EVENT_SQL = BOOKING_CHAIN + """,
ev AS (
  SELECT bucket, date_trunc('month', delivered_final) AS month, 'd' AS e FROM bucketed WHERE delivered_final IS NOT NULL
  UNION ALL SELECT bucket, date_trunc('month', returned_on), 'r' FROM bucketed WHERE returned_on IS NOT NULL
  UNION ALL SELECT bucket, date_trunc('month', cancelled_on), 'c' FROM bucketed WHERE is_unique = 1 AND cancelled_on IS NOT NULL
  UNION ALL SELECT bucket, date_trunc('month', any_cancel_on), 't' FROM bucketed WHERE is_unique = 1 AND any_cancel_on IS NOT NULL
),
agg AS (
  SELECT bucket, CAST(month AS DATE) AS month,
    count(*) FILTER (WHERE e = 'd') AS deliveries, count(*) FILTER (WHERE e = 'r') AS returns,
    count(*) FILTER (WHERE e = 'c') AS booking_cancels, count(*) FILTER (WHERE e = 't') AS total_cancels
  FROM ev GROUP BY ALL
)
SELECT bucket, month, deliveries, returns, deliveries - returns AS net_deliveries, booking_cancels, total_cancels,
  round(100.0 * deliveries / nullif(deliveries + booking_cancels, 0), 1) AS str_gross,
  round(100.0 * (deliveries - returns) / nullif(deliveries + booking_cancels, 0), 1) AS str_net
FROM agg
"""

BOOKING_VOLUME_SQL = BOOKING_CHAIN + """,
ev AS (
  SELECT date_trunc('month', booked_on) AS month, 'g' AS e FROM outcomes WHERE booked_on IS NOT NULL
  UNION ALL SELECT date_trunc('month', first_booked_on), 'u' FROM outcomes WHERE is_unique = 1 AND first_booked_on IS NOT NULL
  UNION ALL SELECT date_trunc('month', first_booked_on), 'f' FROM outcomes
    WHERE is_unique = 1 AND first_booked_on IS NOT NULL
      AND lower(trim(payment_method)) IN ('financiamiento', 'financing')
  UNION ALL SELECT date_trunc('month', booked_on), 'a' FROM outcomes WHERE active = 1 AND booked_on IS NOT NULL
),
agg AS (
  SELECT CAST(month AS DATE) AS month,
    count(*) FILTER (WHERE e = 'g') AS gross_bookings, count(*) FILTER (WHERE e = 'u') AS unique_bookings,
    count(*) FILTER (WHERE e = 'f') AS financed, count(*) FILTER (WHERE e = 'a') AS active
  FROM ev GROUP BY ALL
)
SELECT month, gross_bookings, unique_bookings, financed,
  round(100.0 * financed / nullif(unique_bookings, 0), 1) AS financed_share, active
FROM agg WHERE gross_bookings > 0 OR unique_bookings > 0
"""

CANCELLATION_RATES_SQL = BOOKING_CHAIN + """
SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, count(*) AS bookings,
  sum(cancelled) AS cancellations, sum(returned) AS returns,
  round(100.0 * sum(cancelled) / count(*), 1) AS cancel_rate,
  round(100.0 * sum(returned) / count(*), 1) AS return_rate
FROM outcomes WHERE booked_on IS NOT NULL GROUP BY 1
"""

AS_OF = "(SELECT CAST(max(day) + INTERVAL 1 DAY AS DATE) FROM inventory_history)"

_DEALER = r""",
lv AS (
  SELECT nullif(upper(trim(json_extract_string(details, '$.vin'))), '') AS vin, dealer_id, updated_at, listing_id
  FROM listings WHERE dealer_id IS NOT NULL AND json_valid(details)
),
by_vin AS (SELECT vin, dealer_id FROM lv WHERE vin IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY vin ORDER BY updated_at DESC, listing_id DESC) = 1),
by_stock AS (SELECT CAST(stock_id AS VARCHAR) AS stock_id, dealer_id FROM listings WHERE dealer_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, listing_id DESC) = 1),
dealt AS (
  SELECT b.*, coalesce(v.dealer_id, s.dealer_id, CASE WHEN b.stock_id IN (SELECT stock_id FROM purchased) THEN 5001 END) AS dealer_id,
    CASE WHEN v.dealer_id IS NOT NULL THEN 'vin' WHEN s.dealer_id IS NOT NULL THEN 'stock'
         WHEN b.stock_id IN (SELECT stock_id FROM purchased) THEN 'fleet' ELSE 'none' END AS dealer_source
  FROM bucketed b LEFT JOIN by_vin v ON v.vin = b.vin LEFT JOIN by_stock s ON s.stock_id = b.stock_id
)
"""

RESOLVE_DEALER_SQL = BOOKING_CHAIN + _DEALER + "SELECT booking_id, CAST(dealer_id AS BIGINT) AS dealer_id, dealer_source FROM dealt"

DELIVERIES_BY_MONTH_SQL = BOOKING_CHAIN + r""",
ev AS (
  SELECT CAST(date_trunc('month', delivered_final) AS DATE) AS month, count(*) AS gross, 0 AS returns FROM outcomes WHERE delivered_final IS NOT NULL GROUP BY 1
  UNION ALL SELECT CAST(date_trunc('month', returned_on) AS DATE), 0, count(*) FROM outcomes WHERE returned_on IS NOT NULL GROUP BY 1
),
e AS (SELECT 'event' AS view, month, sum(gross) AS gross, sum(returns) AS returns FROM ev GROUP BY 2),
c AS (SELECT 'cohort' AS view, CAST(date_trunc('month', booked_on) AS DATE) AS month, sum(delivered) AS gross, sum(returned) AS returns
      FROM outcomes WHERE booked_on IS NOT NULL GROUP BY 2)
SELECT view, month, gross, returns, gross - returns AS net FROM (SELECT * FROM e UNION ALL SELECT * FROM c)
WHERE gross > 0 OR returns > 0
"""

SELL_THROUGH_COHORT_SQL = BOOKING_CHAIN + r""",
g AS (
  SELECT bucket, CAST(date_trunc('month', booked_on) AS DATE) AS month, count(*) AS bookings, sum(delivered) AS deliveries,
    sum(returned) AS returns, count(*) FILTER (WHERE is_unique = 1 AND cancelled = 1) AS booking_cancels
  FROM bucketed WHERE booked_on IS NOT NULL GROUP BY 1, 2
)
SELECT bucket, month, bookings, deliveries, returns, booking_cancels,
  round(100.0 * deliveries / nullif(deliveries + booking_cancels, 0), 1) AS str_gross,
  round(100.0 * (deliveries - returns) / nullif(deliveries + booking_cancels, 0), 1) AS str_net,
  """ + AS_OF + r""" >= last_day(month) + INTERVAL 60 DAY AS mature
FROM g
"""

BOOKING_SLA_SQL = BOOKING_CHAIN + _DEALER + r""",
v AS (
  SELECT 'to_delivery' AS measure, dealer_id, datediff('day', booked_on, delivered_final) AS d FROM dealt
  UNION ALL SELECT 'to_any_cancel', dealer_id, datediff('day', booked_on, any_cancel_on) FROM dealt
  UNION ALL SELECT 'to_booking_cancel', dealer_id, datediff('day', booked_on, cancelled_on) FROM dealt
),
ok AS (SELECT * FROM v WHERE d IS NOT NULL AND d >= 0)
SELECT measure, 'all' AS scope, CAST(NULL AS BIGINT) AS dealer_id, count(*) AS n, avg(d) AS mean,
  quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.75) AS p75, CAST(max(d) AS INTEGER) AS max
FROM ok GROUP BY measure
UNION ALL
SELECT measure, 'dealer', CAST(dealer_id AS BIGINT), count(*), avg(d), quantile_cont(d, 0.25), quantile_cont(d, 0.5),
  quantile_cont(d, 0.75), CAST(max(d) AS INTEGER)
FROM ok WHERE dealer_id IS NOT NULL GROUP BY measure, dealer_id
"""

CATEGORY_REPORT_SQL = BOOKING_CHAIN + _DEALER + r""",
r AS (
  SELECT bucket, category, CASE WHEN dealer_id = 5001 THEN 'fleet' ELSE 'agencies' END AS source_group, returned
  FROM dealt WHERE delivered_final IS NOT NULL
)
SELECT 'detail' AS level, bucket, category, source_group, count(*) AS deliveries, count(*) FILTER (WHERE returned <> 1) AS net_deliveries FROM r GROUP BY 2, 3, 4
UNION ALL SELECT 'category', bucket, category, NULL, count(*), count(*) FILTER (WHERE returned <> 1) FROM r GROUP BY 2, 3
UNION ALL SELECT 'bucket', bucket, NULL, NULL, count(*), count(*) FILTER (WHERE returned <> 1) FROM r GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), count(*) FILTER (WHERE returned <> 1) FROM r
"""

PRICE_AT_BOOKING_SQL = BOOKING_CHAIN + r""",
off AS (SELECT DISTINCT listing_id, details, created_at, updated_at FROM offers),
priced AS (
  SELECT CAST(l.stock_id AS VARCHAR) AS stock_id, o.created_at, o.updated_at,
    TRY_CAST(json_extract_string(o.details, '$.amount') AS DECIMAL(20,2)) AS amount
  FROM off o JOIN listings l USING (listing_id) WHERE json_valid(o.details)
),
m AS (
  SELECT f.booking_id, p.amount, p.created_at AS priced_at FROM facts f JOIN priced p
    ON p.stock_id = f.stock_id AND p.created_at <= f.created_at AND p.amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.booking_id ORDER BY p.created_at DESC, p.updated_at DESC, p.amount DESC) = 1
)
SELECT f.booking_id, f.stock_id, m.amount AS price, m.priced_at FROM facts f LEFT JOIN m USING (booking_id)
"""

REKEYED_DELIVERIES_SQL = BOOKING_CHAIN + r""",
old AS (
  SELECT DISTINCT nullif(upper(trim(json_extract_string(details, '$.vin'))), '') AS vin, CAST(stock_id AS VARCHAR) AS old_stock
  FROM listings WHERE lower(trim(business_module)) = 'third_party' AND json_valid(details)
),
new AS (SELECT DISTINCT nullif(upper(trim(vin)), '') AS vin, skey AS new_stock FROM ledger_keyed WHERE transaction_type = 'ItemRcpt' AND skey IS NOT NULL),
pairs AS (SELECT DISTINCT o.vin, o.old_stock, n.new_stock FROM old o JOIN new n ON n.vin = o.vin WHERE o.old_stock <> n.new_stock AND o.vin IS NOT NULL),
dl AS (SELECT stock_id, min(delivered_final) AS d FROM facts GROUP BY 1),
won AS (SELECT f.stock_id, min(o.closed_on) AS w FROM facts f JOIN opp o USING (opportunity_id) WHERE o.won GROUP BY 1)
SELECT p.vin, p.old_stock, p.new_stock, coalesce(dl.d, won.w) AS delivered_on,
  CASE WHEN dl.d IS NOT NULL THEN 'delivery' WHEN won.w IS NOT NULL THEN 'won' ELSE 'none' END AS source
FROM pairs p LEFT JOIN dl ON dl.stock_id = p.new_stock LEFT JOIN won ON won.stock_id = p.new_stock
"""

PURCHASE_VOLUME_SQL = BOOKING_CHAIN + r"""
SELECT CAST(date_trunc('month', received_on) AS DATE) AS month, supply_type, count(DISTINCT skey) AS purchases
FROM ledger_keyed
WHERE transaction_type = 'ItemRcpt' AND subsidiary = 'Rodar Mexico Operaciones' AND account = '1150 Inventario Vehiculos'
  AND received_on IS NOT NULL AND skey IS NOT NULL
GROUP BY 1, 2
"""
