"""Reference SQL (DuckDB dialect) for breakdowns, trends, regions and table comparison, written
independently of the DataFrame code."""

from motorlens.plans import booking_sql, demand_sql, inventory_sql, table_sql

_SNAP = r"""
snap AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid,
    CASE WHEN upper(region) LIKE '%CDMX%' THEN 'CDMX' ELSE region END AS area, *
  FROM inventory_history
)
"""

BOOKING_DAY_REGION_SQL = booking_sql.BOOKING_CHAIN + "," + _SNAP + r"""
SELECT f.booking_id, f.stock_id, f.booked_on,
  (SELECT min(area) FROM snap s WHERE s.sid = f.stock_id AND s.day = f.booked_on) AS region
FROM facts f
"""

DEALER_REGION_MAP_SQL = "WITH" + _SNAP + r""",
n AS (
  SELECT l.dealer_id, s.area, count(DISTINCT (s.sid, s.day)) AS days
  FROM listings l JOIN snap s ON s.sid = CAST(l.stock_id AS VARCHAR)
  WHERE s.area IS NOT NULL GROUP BY 1, 2
),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY days DESC, area) = 1)
SELECT d.dealer_id, top.area AS region, coalesce(top.days, 0) AS stock_days,
  (SELECT count(*) FROM n WHERE n.dealer_id = d.dealer_id) AS regions
FROM (SELECT DISTINCT dealer_id FROM listings WHERE dealer_id IS NOT NULL AND dealer_id <> 5001) d LEFT JOIN top USING (dealer_id)
"""

SELL_THROUGH_BREAKDOWN_SQL = booking_sql.BOOKING_CHAIN + booking_sql._DEALER + r""",
cuts AS (
  SELECT *, 'dealer' AS cut, coalesce(CAST(dealer_id AS VARCHAR), 'unknown') AS value FROM dealt
  UNION ALL SELECT *, 'category', category FROM dealt
  UNION ALL SELECT *, 'payment', CASE WHEN payment_method IS NULL THEN 'unknown'
    WHEN lower(trim(payment_method)) IN ('financiamiento', 'financing') THEN 'financed'
    WHEN lower(trim(payment_method)) IN ('contado', 'cash', 'cash payment') THEN 'cash' ELSE 'other' END FROM dealt
  UNION ALL SELECT *, 'hub_type', CASE WHEN lower(hub) LIKE '%rodar%' OR lower(hub) LIKE 'hq%' THEN 'own' ELSE 'partner' END FROM dealt
),
ev AS (
  SELECT bucket, cut, value, delivered_final AS d, 1 AS deliveries, 0 AS returns, 0 AS cancels, 0 AS totals FROM cuts
  UNION ALL SELECT bucket, cut, value, returned_on, 0, 1, 0, 0 FROM cuts
  UNION ALL SELECT bucket, cut, value, cancelled_on, 0, 0, 1, 0 FROM cuts WHERE is_unique = 1
  UNION ALL SELECT bucket, cut, value, any_cancel_on, 0, 0, 0, 1 FROM cuts WHERE is_unique = 1
),
agg AS (
  SELECT bucket, CAST(date_trunc('month', d) AS DATE) AS month, cut, value, CAST(sum(deliveries) AS BIGINT) AS deliveries,
    CAST(sum(returns) AS BIGINT) AS returns, CAST(sum(cancels) AS BIGINT) AS booking_cancels, CAST(sum(totals) AS BIGINT) AS total_cancels
  FROM ev WHERE d IS NOT NULL GROUP BY ALL
)
SELECT bucket, month, cut, value, deliveries, returns, deliveries - returns AS net_deliveries, booking_cancels, total_cancels,
  round(100.0 * deliveries / nullif(deliveries + booking_cancels, 0), 1) AS str_gross,
  round(100.0 * (deliveries - returns) / nullif(deliveries + booking_cancels, 0), 1) AS str_net
FROM agg
"""

MONTH_TO_DATE_CHANGE_SQL = booking_sql.BOOKING_CHAIN + r""",
ev AS (
  SELECT bucket, 'gross_bookings' AS metric, booked_on AS d, 1 AS n FROM bucketed
  UNION ALL SELECT bucket, 'booking_cancels', cancelled_on, 1 FROM bucketed WHERE is_unique = 1
  UNION ALL SELECT bucket, 'deliveries', delivered_final, 1 FROM bucketed
  UNION ALL SELECT bucket, 'returns', returned_on, 1 FROM bucketed
  UNION ALL SELECT bucket, 'net_deliveries', delivered_final, 1 FROM bucketed
  UNION ALL SELECT bucket, 'net_deliveries', returned_on, -1 FROM bucketed
),
grid AS (
  SELECT * FROM (VALUES ('core'), ('partner'), ('none'), ('all')) b(bucket),
    (VALUES ('gross_bookings'), ('booking_cancels'), ('deliveries'), ('returns'), ('net_deliveries')) m(metric)
),
c AS (
  SELECT g.bucket, g.metric,
    CAST(coalesce(sum(n) FILTER (WHERE d BETWEEN DATE '2026-06-01' AND DATE '2026-06-15'), 0) AS BIGINT) AS to_date,
    CAST(coalesce(sum(n) FILTER (WHERE d BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'), 0) AS BIGINT) AS last_month,
    CAST(coalesce(sum(n) FILTER (WHERE d BETWEEN DATE '2026-05-01' AND DATE '2026-05-15'), 0) AS BIGINT) AS last_month_to_date
  FROM grid g LEFT JOIN ev ON ev.metric = g.metric AND (ev.bucket = g.bucket OR g.bucket = 'all') GROUP BY 1, 2
)
SELECT *, round(100.0 * (to_date - last_month) / nullif(last_month, 0), 1) AS vs_last_month_pct,
  round(100.0 * (to_date - last_month_to_date) / nullif(last_month_to_date, 0), 1) AS vs_last_month_to_date_pct
FROM c
"""

COMPARED = ("stock_id", "vin", "email", "b2b", "car_type", "created_at", "cancelled_on", "returned_on")

COMPARE_TABLES_SQL = booking_sql.BOOKING_CHAIN + ", clean AS (" + table_sql.CLEAN_BOOKINGS_SQL + r"""),
j AS (SELECT f.booking_id AS lk, c.booking_id AS rk, f, c FROM facts f FULL OUTER JOIN clean c ON c.booking_id = f.booking_id)
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (lk = rk) AS matched, count(*) FILTER (rk IS NULL) AS left_only,
  count(*) FILTER (lk IS NULL) AS right_only, count(*) FILTER (lk = rk AND f.{c} IS NOT DISTINCT FROM c.{c}) AS equal,
  count(*) FILTER (lk = rk AND f.{c} <> c.{c}) AS differing, count(*) FILTER (lk = rk AND f.{c} IS NULL AND c.{c} IS NOT NULL) AS left_null,
  count(*) FILTER (lk = rk AND c.{c} IS NULL AND f.{c} IS NOT NULL) AS right_null, 100.0 * count(*) FILTER (lk = rk) / count(lk) AS coverage_pct FROM j"""
    for c in COMPARED
)

CHANNEL_TRAFFIC_SHARE_SQL = r"""
WITH d AS (""" + demand_sql.DAILY_VIEWS_ALL_SQL + r"""),
c AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(stock_id IN (
        SELECT CAST(stock_id AS VARCHAR) FROM listings WHERE lower(trim(business_module)) = 'third_party'), false) AS consigned FROM d),
m AS (
  SELECT month, channel, coalesce(CAST(sum(views) FILTER (channel = 'all' OR consigned = (channel = 'consigned')) AS BIGINT), 0) AS views,
    count(*) FILTER (published = 1 AND (channel = 'all' OR consigned = (channel = 'consigned'))) AS published_days,
    sum(views) FILTER (published = 1 AND (channel = 'all' OR consigned = (channel = 'consigned'))) AS pv
  FROM c, (VALUES ('consigned'), ('retail'), ('all')) k(channel) GROUP BY 1, 2
)
SELECT m.month, m.channel, m.views, 100.0 * m.views / a.views AS share_pct, m.published_days, m.pv / nullif(m.published_days, 0) AS views_per_published_day
FROM m JOIN m a ON a.month = m.month AND a.channel = 'all' WHERE a.views > 0
"""

LISTING_LIFECYCLE_SQL = booking_sql.BOOKING_CHAIN + r""",
pub AS (SELECT stock_id AS s, min(day) AS d FROM inventory_history WHERE published = 1 GROUP BY 1),
vw AS (SELECT stock_id AS s, CAST(min(viewed_at) AS DATE) AS d FROM page_views GROUP BY 1),
oi AS (SELECT stock_id AS s, CAST(min(opportunity_created_at) AS DATE) AS d FROM (""" + demand_sql.OPPORTUNITY_INTERESTS_SQL + r""") GROUP BY 1),
ap AS (SELECT stock_id AS s, CAST(min(created_at) AS DATE) AS d FROM (""" + demand_sql.HUB_APPOINTMENTS_SQL + r""") GROUP BY 1),
bk AS (SELECT stock_id AS s, min(booked_on) AS b, min(delivered_final) AS d FROM facts GROUP BY 1),
l AS (SELECT *, CAST(stock_id AS VARCHAR) AS s FROM listings WHERE lower(trim(business_module)) = 'third_party'),
j AS (
  SELECT l.listing_id, l.stock_id, CAST(min(l.created_at) OVER (PARTITION BY l.s) AS DATE) AS loaded_on, pub.d AS published_on, vw.d AS viewed_on,
    oi.d AS wanted_on, ap.d AS appointment_on, bk.b AS booked_on, bk.d AS delivered_on
  FROM l LEFT JOIN pub USING (s) LEFT JOIN vw USING (s) LEFT JOIN oi USING (s) LEFT JOIN ap USING (s) LEFT JOIN bk USING (s)
)
SELECT *, CASE WHEN delivered_on IS NOT NULL THEN 'delivered' WHEN booked_on IS NOT NULL THEN 'booked' WHEN appointment_on IS NOT NULL THEN 'appointment'
    WHEN wanted_on IS NOT NULL THEN 'wanted' WHEN viewed_on IS NOT NULL THEN 'viewed' WHEN published_on IS NOT NULL THEN 'published' ELSE 'loaded' END AS last_step,
  datediff('day', published_on, booked_on) AS days_to_booking, datediff('day', booked_on, delivered_on) AS days_to_delivery
FROM j
"""

PRICE_TREND_SQL = r"""
WITH di AS (""" + inventory_sql.DAILY_INVENTORY_SQL + r"""),
v AS (SELECT stock_id, day, min(list_price) AS list_price, min(market_price) AS market_price, min(sku) AS sku FROM inventory_history GROUP BY 1, 2),
p AS (SELECT di.*, v.list_price, v.market_price, v.sku FROM di JOIN v ON v.day = di.day AND v.stock_id = di.stock_id),
skus AS (SELECT DISTINCT sku, day FROM p),
g AS (
  SELECT s.sku, s.day, g.sale_price, g.buy_price FROM skus s JOIN guide_prices g ON g.sku = s.sku AND g.sale_price >= 10000 AND CAST(g.created_at AS DATE) <= s.day
  QUALIFY row_number() OVER (PARTITION BY s.sku, s.day ORDER BY g.created_at DESC, g.sale_price DESC, g.buy_price DESC NULLS LAST) = 1
),
x AS (SELECT p.*, g.sale_price, g.buy_price FROM p LEFT JOIN g ON g.sku = p.sku AND g.day = p.day),
c AS (SELECT * EXCLUDE (channel), channel FROM x UNION ALL SELECT * EXCLUDE (channel), 'all' FROM x)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel, count(DISTINCT stock_id) AS cars, avg(list_price) AS avg_price, avg(market_price) AS avg_market,
  avg(100.0 * list_price / nullif(market_price, 0)) AS to_market, avg(100.0 * list_price / nullif(sale_price, 0)) AS to_guide_sale,
  avg(100.0 * list_price / nullif(buy_price, 0)) AS to_guide_buy, CAST(NULL AS DOUBLE) AS to_adjusted
FROM c GROUP BY 1, 2
"""

LOAN_CYCLE_TIMES_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{step}' AS step, CAST({a} AS DATE) AS a, CAST({b} AS DATE) AS b FROM formalization"
    for step, a, b in (
        ("invoice", "invoice_registered_first_at", "invoice_validated_last_at"),
        ("contract", "invoice_validated_last_at", "contract_generated_first_at"),
        ("signature", "contract_generated_first_at", "contract_signed_first_at"),
        ("disbursement", "contract_signed_first_at", "disbursed_first_at"),
        ("signoff", "disbursed_first_at", "signoff_at"),
        ("total", "invoice_registered_first_at", "disbursed_first_at"),
    )
) + r""")
SELECT step, CAST(date_trunc('month', a) AS DATE) AS month, count(*) AS started, count(*) FILTER (b IS NULL) AS waiting,
  count(*) FILTER (b >= a) AS finished, quantile_cont(b - a, 0.5) FILTER (b >= a) AS median_days, quantile_cont(b - a, 0.9) FILTER (b >= a) AS p90_days
FROM s WHERE a IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_DEFINITIONS_SQL = booking_sql.BOOKING_CHAIN + r""",
f AS (
  SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, coalesce(b2b = 1, false) AS b2b,
    coalesce(stock_id IN (SELECT stock_id FROM consigned), false) AS c, coalesce(stock_id IN (SELECT stock_id FROM purchased), false) AS p,
    coalesce(vin IN (SELECT vin FROM listed_vins WHERE vin IS NOT NULL), false) AS v
  FROM dedup WHERE booked_on IS NOT NULL
),
g AS (SELECT month, CAST(c OR v AS INT) AS a, CAST((c OR p) AND (NOT b2b OR v) AS INT) AS b, CAST((c OR p) AND NOT b2b AS INT) AS l FROM f)
SELECT month, count(*) AS bookings, CAST(sum(a) AS BIGINT) AS current, CAST(sum(b) AS BIGINT) AS ledger, CAST(sum(l) AS BIGINT) AS legacy,
  count(*) FILTER (a + b + l = 3) AS by_all, count(*) FILTER (a + b + l IN (1, 2)) AS disputed
FROM g GROUP BY 1
"""

PERIODS_TO_DATE_SQL = booking_sql.BOOKING_CHAIN + r""",
e AS (SELECT max(day) AS d FROM inventory_history),
p AS (
  SELECT 'quarter_to_date' AS period, CAST(date_trunc('quarter', d) AS DATE) AS s, d FROM e
  UNION ALL SELECT 'year_to_date', CAST(date_trunc('year', d) AS DATE), d FROM e
  UNION ALL SELECT 'last_12_months', CAST(d - INTERVAL 12 MONTH + INTERVAL 1 DAY AS DATE), d FROM e
),
ev AS (
  SELECT 'gross_bookings' AS metric, booked_on AS day, 1 AS n FROM outcomes
  UNION ALL SELECT 'booking_cancels', cancelled_on, 1 FROM outcomes WHERE is_unique = 1
  UNION ALL SELECT 'deliveries', delivered_final, 1 FROM outcomes
  UNION ALL SELECT 'returns', returned_on, 1 FROM outcomes
  UNION ALL SELECT 'net_deliveries', delivered_final, 1 FROM outcomes
  UNION ALL SELECT 'net_deliveries', returned_on, -1 FROM outcomes
),
m AS (SELECT unnest(['gross_bookings', 'booking_cancels', 'deliveries', 'returns', 'net_deliveries']) AS metric),
c AS (
  SELECT period, s AS start, p.d AS "end", m.metric, CAST(coalesce(sum(n) FILTER (day BETWEEN s AND p.d), 0) AS BIGINT) AS value,
    CAST(coalesce(sum(n) FILTER (day BETWEEN s - INTERVAL 12 MONTH AND p.d - INTERVAL 12 MONTH), 0) AS BIGINT) AS year_before
  FROM p CROSS JOIN m LEFT JOIN ev ON ev.metric = m.metric GROUP BY ALL
)
SELECT *, round(100.0 * (value - year_before) / nullif(year_before, 0), 1) AS change_pct FROM c
"""

VIEWS_OF_GONE_CARS_SQL = "WITH " + demand_sql._KEYS + r""",
latest AS (SELECT max(day) AS d FROM inventory_history),
seen AS (
  SELECT sid, day AS last_seen_on, min(region) AS region, min(hub) AS hub, max(list_price) AS list_price FROM snap GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC) = 1
),
v AS (
  SELECT sid, count(*) AS views, count(DISTINCT visitor_id) AS viewers, CAST(max(viewed_at) AS DATE) AS last_viewed_on FROM pv, latest
  WHERE sid IS NOT NULL AND viewed_at >= d + INTERVAL 1 DAY - INTERVAL 3 MONTH AND viewed_at < d + INTERVAL 1 DAY GROUP BY 1
)
SELECT v.sid AS stock_id, views, viewers, last_viewed_on, last_seen_on, region, hub, list_price FROM v LEFT JOIN seen USING (sid)
WHERE v.sid NOT IN (SELECT sid FROM snap, latest WHERE day = d AND published = 1 AND sid IS NOT NULL)
"""
