"""Reference SQL (DuckDB dialect) for the traffic, opportunity and appointment jobs with
default parameters, written independently of the DataFrame code. ``as_of`` is the day after
the latest snapshot day."""

AS_OF = "(SELECT CAST(max(day) + INTERVAL 1 DAY AS DATE) FROM inventory_history)"

_KEYS = r"""
pv AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid,
    viewed_at, path_prefix, merged_id, visitor_id, user_id, device_id, stock_id
  FROM page_views
),
snap AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid, *
  FROM inventory_history
),
consigned AS (
  SELECT DISTINCT CAST(stock_id AS VARCHAR) AS sid FROM listings WHERE lower(trim(business_module)) = 'third_party'
),
ledger_keyed AS (
  SELECT *, coalesce(
      CASE WHEN stock_id = floor(stock_id) THEN CAST(CAST(stock_id AS DECIMAL(38,0)) AS VARCHAR) END,
      CASE WHEN regexp_full_match(split_part(trim(item_name), ' ', 2), '[0-9]+') THEN split_part(trim(item_name), ' ', 2) END) AS skey
  FROM ledger_lines
),
purchased AS (
  SELECT DISTINCT skey AS sid FROM ledger_keyed
  WHERE transaction_type = 'ItemRcpt' AND subsidiary = 'Rodar Mexico Operaciones'
    AND account = '1150 Inventario Vehiculos' AND skey IS NOT NULL
),
first_pub AS (SELECT sid, min(day) AS d FROM snap WHERE published = 1 GROUP BY sid),
external_opp AS (
  SELECT * FROM opportunities
  WHERE NOT coalesce(lower(trim(email)) LIKE '%@staff.example', false)
),
views AS (SELECT sid, CAST(viewed_at AS DATE) AS day, count(*) AS views, count(DISTINCT visitor_id) AS viewers FROM pv WHERE sid IS NOT NULL GROUP BY 1, 2),
pub AS (SELECT sid, day, max(CASE WHEN published = 1 THEN 1 ELSE 0 END) AS published FROM snap GROUP BY 1, 2),
daily_all AS (
  SELECT coalesce(v.sid, p.sid) AS sid, coalesce(v.day, p.day) AS day, coalesce(v.views, 0) AS views,
    coalesce(p.published, 0) AS published, coalesce(v.viewers, 0) AS viewers
  FROM views v FULL OUTER JOIN pub p ON p.sid = v.sid AND p.day = v.day
)
"""

DAILY_VIEWS_ALL_SQL = "WITH " + _KEYS + r"""
SELECT sid AS stock_id, day, views, CAST(published AS INTEGER) AS published FROM daily_all
"""

DAILY_VIEWS_SQL = "WITH " + _KEYS + r"""
SELECT sid AS stock_id, day, views, CAST(published AS INTEGER) AS published FROM daily_all
WHERE day >= """ + AS_OF + """ - INTERVAL 6 MONTH AND day < """ + AS_OF + """
"""

VIEWS_PER_CAR_SQL = "WITH " + _KEYS + r""",
g AS (SELECT sid, region, hub, count(DISTINCT day) AS published_days FROM snap WHERE published = 1 GROUP BY 1, 2, 3),
u AS (SELECT sid, count(DISTINCT visitor_id) AS n FROM page_views p
      JOIN (SELECT DISTINCT stock_id, CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid FROM page_views) k USING (stock_id)
      WHERE sid IS NOT NULL GROUP BY 1)
SELECT g.sid AS stock_id, g.region, g.hub, g.published_days, coalesce(u.n, 0) AS unique_viewers, coalesce(u.n, 0) > 0 AS viewed
FROM g LEFT JOIN u USING (sid)
"""

DEALER_DAILY_VIEWS_SQL = "WITH " + _KEYS + r""",
dealer AS (
  SELECT CAST(stock_id AS VARCHAR) AS sid, dealer_id FROM listings WHERE dealer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, listing_id DESC) = 1
),
stocks AS (
  SELECT DISTINCT s.sid, d.dealer_id FROM (SELECT CAST(stock_id AS VARCHAR) AS sid FROM listings UNION SELECT sid FROM purchased) s
  JOIN dealer d USING (sid)
),
agg AS (
  SELECT a.day, s.dealer_id, count(*) FILTER (WHERE a.published = 1) AS published_cars, sum(a.views) AS views,
    sum(a.viewers) AS unique_viewers
  FROM daily_all a JOIN stocks s USING (sid) GROUP BY 1, 2
)
SELECT day, dealer_id, published_cars, views, unique_viewers,
  round(views / nullif(published_cars, 0), 2) AS views_per_car
FROM agg WHERE views > 0 OR published_cars > 0
"""

OPPORTUNITY_INTERESTS_SQL = "WITH " + _KEYS + r""",
i AS (
  SELECT *, CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid
  FROM interests
)
SELECT i.interest_id, i.opportunity_id, i.sid AS stock_id, CAST(i.created_at AS DATE) AS interest_on,
  o.created_at AS opportunity_created_at, o.email
FROM i JOIN external_opp o USING (opportunity_id)
LEFT JOIN first_pub fp ON fp.sid = i.sid
WHERE o.record_type = 'Retail Sales' AND coalesce(lower(trim(o.is_deleted)) <> 'true', true)
  AND i.sid IS NOT NULL AND (i.sid IN (SELECT sid FROM consigned) OR i.sid IN (SELECT sid FROM purchased))
  AND (fp.d IS NULL OR CAST(i.created_at AS DATE) >= fp.d)
"""

DAILY_OPPORTUNITIES_SQL = "WITH " + _KEYS + r""",
i AS (
  SELECT *, CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid
  FROM interests
)
SELECT i.sid AS stock_id, CAST(o.created_at AS DATE) AS day, count(DISTINCT o.opportunity_id) AS opportunities
FROM i JOIN external_opp o USING (opportunity_id)
WHERE o.record_type = 'Retail Sales' AND coalesce(lower(trim(o.is_deleted)) <> 'true', true)
  AND i.sid IN (SELECT sid FROM consigned)
  AND CAST(o.created_at AS DATE) >= """ + AS_OF + """ - INTERVAL 12 MONTH AND CAST(o.created_at AS DATE) < """ + AS_OF + """
GROUP BY 1, 2
"""

HUB_APPOINTMENTS_SQL = "WITH " + _KEYS + r""",
a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid
  FROM appointments
  WHERE NOT coalesce(is_deleted, false) AND record_type = 'Car Appointment' AND type = 'In Hub'
    AND status IN ('ConfirmedAppointment', 'Scheduled')
),
ok AS (
  SELECT a.* FROM a LEFT JOIN first_pub fp ON fp.sid = a.sid
  WHERE a.sid IS NOT NULL AND (a.sid IN (SELECT sid FROM consigned) OR a.sid IN (SELECT sid FROM purchased))
    AND (fp.d IS NULL OR CAST(a.created_at AS DATE) >= fp.d)
    AND a.opportunity_id NOT IN (
      SELECT opportunity_id FROM opportunities WHERE coalesce(lower(trim(email)) LIKE '%@staff.example', false))
)
SELECT event_id, opportunity_id, sid AS stock_id, status, hub, created_at, activity_at FROM ok
QUALIFY row_number() OVER (PARTITION BY opportunity_id, sid ORDER BY
  CASE WHEN status = 'ConfirmedAppointment' THEN 0 ELSE 1 END, activity_at DESC NULLS FIRST, created_at DESC, event_id DESC) = 1
"""

OPPORTUNITY_KPIS_SQL = "WITH oi AS (" + OPPORTUNITY_INTERESTS_SQL + r""")
SELECT CAST(date_trunc('month', opportunity_created_at) AS DATE) AS month, count(*) AS interest_rows,
  count(DISTINCT opportunity_id) AS opportunities,
  count(DISTINCT opportunity_id) / day(last_day(CAST(date_trunc('month', opportunity_created_at) AS DATE))) AS per_day
FROM oi GROUP BY 1
"""

_AVG = r""",
daily_inv AS (
  SELECT day, sid FROM snap WHERE published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED') AND sid IS NOT NULL GROUP BY day, sid
),
avg_inv AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) / count(DISTINCT day) AS avg_stock FROM daily_inv GROUP BY 1
)
"""

TRAFFIC_KPIS_SQL = "WITH " + _KEYS + _AVG + r""",
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month,
    count(DISTINCT sid) FILTER (WHERE views > 0) AS cars_with_views, sum(views) AS total_views,
    sum(views) FILTER (WHERE published = 1) / nullif(count(*) FILTER (WHERE published = 1), 0) AS views_per_published_day
  FROM daily_all GROUP BY 1
),
u AS (
  SELECT CAST(date_trunc('month', viewed_at) AS DATE) AS month, count(DISTINCT coalesce(CAST(user_id AS VARCHAR), device_id)) AS unique_users
  FROM pv WHERE sid IS NOT NULL GROUP BY 1
)
SELECT m.month, m.cars_with_views, CAST(m.total_views AS BIGINT) AS total_views, m.views_per_published_day,
  100.0 * m.cars_with_views / a.avg_stock AS pct_cars_viewed, coalesce(u.unique_users, 0) AS unique_users
FROM m LEFT JOIN u USING (month) LEFT JOIN avg_inv a USING (month) WHERE m.total_views > 0
"""

APPOINTMENT_KPIS_SQL = "WITH " + _KEYS + _AVG + r""",
ha AS (SELECT * FROM (""" + HUB_APPOINTMENTS_SQL + r""")),
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS created, count(DISTINCT stock_id) AS cars FROM ha GROUP BY 1),
mo AS (SELECT month, count(*) FILTER (WHERE n > 1) AS multi_opportunities FROM (
        SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, opportunity_id, count(*) AS n FROM ha GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', activity_at) AS DATE) AS month, count(*) AS scheduled FROM ha WHERE activity_at IS NOT NULL GROUP BY 1),
months AS (SELECT month FROM c UNION SELECT month FROM s)
SELECT months.month, coalesce(c.created, 0) AS created, coalesce(s.scheduled, 0) AS scheduled, coalesce(c.cars, 0) AS cars,
  100.0 * coalesce(c.cars, 0) / a.avg_stock AS pct_cars,
  coalesce(s.scheduled, 0) / a.avg_stock / day(last_day(months.month)) AS per_car_day,
  coalesce(mo.multi_opportunities, 0) AS multi_opportunities
FROM months LEFT JOIN c USING (month) LEFT JOIN s USING (month) LEFT JOIN mo USING (month) LEFT JOIN avg_inv a ON a.month = months.month
"""
