"""Reference SQL (DuckDB dialect) for the jobs composed from other jobs: month-on-month
sell-through, the marketplace funnel, booking regions and the dealer scorecard, nesting the
other statements."""

from motorlens.plans import booking_sql, demand_sql, inventory_sql

SELL_THROUGH_MOM_SQL = r"""
WITH ste AS (""" + booking_sql.SELL_THROUGH_EVENT_SQL + r""")
SELECT s.bucket, s.month, s.str_net, p.str_net AS prev_str_net, s.str_net - p.str_net AS str_net_change,
  s.net_deliveries, p.net_deliveries AS prev_net_deliveries,
  round(100.0 * (s.net_deliveries - p.net_deliveries) / nullif(p.net_deliveries, 0), 1) AS net_deliveries_change_pct
FROM ste s LEFT JOIN ste p ON p.bucket = s.bucket AND p.month + INTERVAL 1 MONTH = s.month
"""

MARKETPLACE_FUNNEL_SQL = r"""
WITH a AS (SELECT month, avg_stock, day(last_day(month)) AS d FROM (""" + inventory_sql.AVERAGE_INVENTORY_SQL + r""") WHERE channel = 'all'),
t AS (""" + demand_sql.TRAFFIC_KPIS_SQL + r"""),
o AS (""" + demand_sql.OPPORTUNITY_KPIS_SQL + r"""),
c AS (""" + demand_sql.APPOINTMENT_KPIS_SQL + r"""),
v AS (""" + booking_sql.BOOKING_VOLUME_SQL + r"""),
s AS (SELECT month, sum(deliveries) AS d, sum(returns) AS r, sum(booking_cancels) AS c FROM (""" + booking_sql.SELL_THROUGH_EVENT_SQL + r""") GROUP BY 1)
SELECT a.month, a.avg_stock, t.views_per_published_day AS vpd,
  o.opportunities / nullif(a.avg_stock * a.d, 0) AS opd,
  c.scheduled / nullif(a.avg_stock * a.d, 0) AS cpd,
  100.0 * v.gross_bookings / nullif(a.avg_stock * a.d, 0) AS i2b_gross,
  100.0 * v.unique_bookings / nullif(a.avg_stock * a.d, 0) AS i2b_unique,
  100.0 * (o.opportunities / nullif(a.avg_stock * a.d, 0)) / nullif(t.views_per_published_day, 0) AS cr_view_opp,
  100.0 * c.scheduled / nullif(o.opportunities, 0) AS cr_opp_appt,
  100.0 * v.gross_bookings / nullif(o.opportunities, 0) AS cr_opp_booking,
  round(100.0 * (s.d - s.r) / nullif(s.d + s.c, 0), 1) AS str_net,
  CAST(s.d - s.r AS BIGINT) AS net_deliveries
FROM a LEFT JOIN t USING (month) LEFT JOIN o USING (month) LEFT JOIN c USING (month)
LEFT JOIN v USING (month) LEFT JOIN s USING (month)
"""

RESOLVE_REGION_SQL = r"""
WITH d AS (""" + booking_sql.RESOLVE_DEALER_SQL + r"""),
snap AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid, day, region
  FROM inventory_history WHERE region IS NOT NULL
),
sr AS (SELECT sid, region FROM (SELECT sid, day, min(region) AS region FROM snap GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC) = 1),
bk AS (SELECT booking_id, CASE WHEN stock_id = floor(stock_id) THEN CAST(CAST(stock_id AS DECIMAL(38,0)) AS VARCHAR) END AS sid FROM booking_history)
SELECT d.booking_id, d.dealer_id,
  CASE WHEN d.dealer_id IS NOT NULL AND d.dealer_id <> 5001 THEN NULL ELSE sr.region END AS region,
  CASE WHEN d.dealer_id IS NOT NULL AND d.dealer_id <> 5001 THEN 'none' WHEN sr.region IS NOT NULL THEN 'stock' ELSE 'none' END AS region_source
FROM d LEFT JOIN (SELECT DISTINCT booking_id, sid FROM bk) b USING (booking_id) LEFT JOIN sr ON sr.sid = b.sid
"""

DEALER_SCORECARD_SQL = r"""
WITH di AS (""" + inventory_sql.DAILY_INVENTORY_SQL + r"""),
dealer AS (
  SELECT CAST(stock_id AS VARCHAR) AS stock_id, dealer_id FROM listings WHERE dealer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, listing_id DESC) = 1
),
md AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS days FROM di GROUP BY 1),
inv AS (SELECT CAST(date_trunc('month', di.day) AS DATE) AS month, d.dealer_id, count(*) AS sd FROM di JOIN dealer d USING (stock_id) GROUP BY 1, 2),
dv AS (""" + demand_sql.DAILY_VIEWS_ALL_SQL + r"""),
vw AS (SELECT CAST(date_trunc('month', dv.day) AS DATE) AS month, d.dealer_id, sum(dv.views) AS views FROM dv JOIN dealer d USING (stock_id) GROUP BY 1, 2),
oi AS (""" + demand_sql.OPPORTUNITY_INTERESTS_SQL + r"""),
op AS (SELECT CAST(date_trunc('month', oi.opportunity_created_at) AS DATE) AS month, d.dealer_id, count(DISTINCT oi.opportunity_id) AS opportunities
       FROM oi JOIN dealer d USING (stock_id) GROUP BY 1, 2),
ha AS (""" + demand_sql.HUB_APPOINTMENTS_SQL + r"""),
ap AS (SELECT CAST(date_trunc('month', ha.created_at) AS DATE) AS month, d.dealer_id, count(*) AS appointments FROM ha JOIN dealer d USING (stock_id) GROUP BY 1, 2),
bd AS (""" + booking_sql.BOOKING_CHAIN + booking_sql._DEALER + r""" SELECT * FROM dealt),
bk AS (SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, dealer_id, count(*) AS bookings FROM bd
       WHERE dealer_id IS NOT NULL AND booked_on IS NOT NULL GROUP BY 1, 2),
ev AS (
  SELECT dealer_id, CAST(date_trunc('month', delivered_final) AS DATE) AS month, 'd' AS e FROM bd WHERE delivered_final IS NOT NULL AND dealer_id IS NOT NULL
  UNION ALL SELECT dealer_id, CAST(date_trunc('month', returned_on) AS DATE), 'r' FROM bd WHERE returned_on IS NOT NULL AND dealer_id IS NOT NULL
  UNION ALL SELECT dealer_id, CAST(date_trunc('month', cancelled_on) AS DATE), 'c' FROM bd WHERE cancelled_on IS NOT NULL AND is_unique = 1 AND dealer_id IS NOT NULL
),
st AS (SELECT month, dealer_id, count(*) FILTER (WHERE e = 'd') AS deliveries, count(*) FILTER (WHERE e = 'r') AS returns,
       count(*) FILTER (WHERE e = 'c') AS booking_cancels FROM ev GROUP BY 1, 2),
keys AS (
  SELECT month, dealer_id FROM inv UNION SELECT month, dealer_id FROM vw UNION SELECT month, dealer_id FROM op
  UNION SELECT month, dealer_id FROM ap UNION SELECT month, dealer_id FROM bk UNION SELECT month, dealer_id FROM st
),
j AS (
  SELECT k.month, k.dealer_id, coalesce(inv.sd / md.days, 0.0) AS avg_cars, coalesce(vw.views, 0) AS views,
    coalesce(op.opportunities, 0) AS opportunities, coalesce(ap.appointments, 0) AS appointments,
    coalesce(bk.bookings, 0) AS bookings, coalesce(st.deliveries, 0) AS deliveries, coalesce(st.returns, 0) AS returns,
    coalesce(st.booking_cancels, 0) AS booking_cancels
  FROM keys k LEFT JOIN inv USING (month, dealer_id) LEFT JOIN md USING (month) LEFT JOIN vw USING (month, dealer_id)
  LEFT JOIN op USING (month, dealer_id) LEFT JOIN ap USING (month, dealer_id) LEFT JOIN bk USING (month, dealer_id)
  LEFT JOIN st USING (month, dealer_id)
)
SELECT *, round(100.0 * (deliveries - returns) / nullif(deliveries + booking_cancels, 0), 1) AS str_net FROM j
WHERE avg_cars <> 0 OR views <> 0 OR opportunities <> 0 OR appointments <> 0 OR bookings <> 0 OR deliveries <> 0
  OR returns <> 0 OR booking_cancels <> 0
"""

SELL_THROUGH_BY_REGION_SQL = booking_sql.BOOKING_CHAIN + booking_sql._DEALER + r""",
snap AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid, day, region
  FROM inventory_history WHERE region IS NOT NULL
),
sr AS (SELECT sid, region FROM (SELECT sid, day, min(region) AS region FROM snap GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC) = 1),
rg AS (
  SELECT d.*, CASE WHEN d.dealer_id IS NOT NULL AND d.dealer_id <> 5001 THEN NULL ELSE sr.region END AS region
  FROM dealt d LEFT JOIN sr ON sr.sid = d.stock_id
),
ev AS (
  SELECT bucket, region, date_trunc('month', delivered_final) AS month, 'd' AS e FROM rg WHERE delivered_final IS NOT NULL
  UNION ALL SELECT bucket, region, date_trunc('month', returned_on), 'r' FROM rg WHERE returned_on IS NOT NULL
  UNION ALL SELECT bucket, region, date_trunc('month', cancelled_on), 'c' FROM rg WHERE is_unique = 1 AND cancelled_on IS NOT NULL
  UNION ALL SELECT bucket, region, date_trunc('month', any_cancel_on), 't' FROM rg WHERE is_unique = 1 AND any_cancel_on IS NOT NULL
),
agg AS (
  SELECT bucket, region, CAST(month AS DATE) AS month,
    count(*) FILTER (WHERE e = 'd') AS deliveries, count(*) FILTER (WHERE e = 'r') AS returns,
    count(*) FILTER (WHERE e = 'c') AS booking_cancels, count(*) FILTER (WHERE e = 't') AS total_cancels
  FROM ev GROUP BY ALL
)
SELECT bucket, region, month, deliveries, returns, deliveries - returns AS net_deliveries, booking_cancels, total_cancels,
  round(100.0 * deliveries / nullif(deliveries + booking_cancels, 0), 1) AS str_gross,
  round(100.0 * (deliveries - returns) / nullif(deliveries + booking_cancels, 0), 1) AS str_net
FROM agg
"""
