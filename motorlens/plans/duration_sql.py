"""Reference SQL for curves, forecasts, spells, overlaps and visits, written for DuckDB."""

from motorlens.plans.booking_sql import AS_OF, BOOKING_CHAIN
from motorlens.plans.inventory_sql import INVENTORY_AGING_SQL

TIME_TO_SALE_CURVE_SQL = "WITH aging AS (" + INVENTORY_AGING_SQL + r"""),
cars AS (
  SELECT a.age_days AS age, upper(l.status) IN ('SOLD', 'SOLD_BY_DEALER') AS sold, l.dealer_id
  FROM aging a JOIN listings l USING (listing_id) WHERE a.age_days >= 0
),
scoped AS (
  SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS dealer_id, age, sold FROM cars
  UNION ALL SELECT 'dealer', dealer_id, age, sold FROM cars WHERE dealer_id IS NOT NULL
),
ages AS (SELECT DISTINCT scope, dealer_id, age FROM scoped WHERE sold UNION SELECT DISTINCT scope, dealer_id, 0 FROM scoped),
counted AS (
  SELECT g.scope, g.dealer_id, g.age, count(*) FILTER (WHERE s.age >= g.age) AS at_risk, count(*) FILTER (WHERE s.sold AND s.age = g.age) AS sold
  FROM ages g JOIN scoped s ON s.scope = g.scope AND s.dealer_id IS NOT DISTINCT FROM g.dealer_id GROUP BY ALL
),
curve AS (SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY scope, dealer_id ORDER BY age) AS unsold_share FROM counted)
SELECT scope, dealer_id, age AS age_days, at_risk, sold, unsold_share,
  min(CASE WHEN round(unsold_share, 9) <= 0.5 THEN age END) OVER (PARTITION BY scope, dealer_id) AS median_days
FROM curve
"""

SELL_THROUGH_FORECAST_SQL = BOOKING_CHAIN + r""",
b AS (
  SELECT bucket, booked_on, CAST(date_trunc('month', booked_on) AS DATE) AS month, datediff('day', booked_on, lim) AS age,
    CASE WHEN delivered_final < lim THEN datediff('day', booked_on, delivered_final) END AS d,
    CASE WHEN cancelled_on < lim AND is_unique = 1 THEN datediff('day', booked_on, cancelled_on) END AS c,
    CASE WHEN returned_on < lim THEN datediff('day', booked_on, returned_on) END AS r
  FROM bucketed, (SELECT """ + AS_OF + r""" AS lim) WHERE booked_on < lim
),
more AS (
  SELECT y.bucket, y.month, sum((SELECT count(*) FILTER (WHERE m.d >= y.age) / nullif(count(*), 0) FROM b m WHERE m.bucket = y.bucket AND m.age >= 60)) AS d,
    sum((SELECT count(*) FILTER (WHERE m.c >= y.age) / nullif(count(*), 0) FROM b m WHERE m.bucket = y.bucket AND m.age >= 60)) AS c,
    sum((SELECT count(*) FILTER (WHERE m.r >= y.age) / nullif(count(*), 0) FROM b m WHERE m.bucket = y.bucket AND m.age >= 60)) AS r
  FROM b y WHERE y.age < 60 GROUP BY ALL
),
e AS (
  SELECT b.bucket, b.month, count(*) AS bookings, count(*) FILTER (WHERE age < 60) AS young, count(b.d) AS deliveries, count(b.c) AS cancels, count(b.r) AS returns,
    CASE WHEN young = 0 THEN deliveries ELSE deliveries + any_value(more.d) END AS ed,
    CASE WHEN young = 0 THEN cancels ELSE cancels + any_value(more.c) END AS ec,
    CASE WHEN young = 0 THEN returns ELSE returns + any_value(more.r) END AS er
  FROM b LEFT JOIN more USING (bucket, month) GROUP BY b.bucket, b.month
)
SELECT bucket, month, bookings, young, deliveries, cancels, returns, ed AS expected_deliveries, ec AS expected_cancels, er AS expected_returns,
  100 * ed / nullif(ed + ec, 0) AS expected_str_gross, 100 * (ed - er) / nullif(ed + ec, 0) AS expected_str_net
FROM e
"""

PUBLICATION_SPELLS_SQL = r"""
WITH d AS (
  SELECT regexp_extract(stock_id, '^\s*(\d+)(\.0*)?\s*$', 1) AS stock_id, day, min(list_price) AS price FROM inventory_history
  WHERE published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED') GROUP BY 1, 2
),
first_days AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.stock_id = d.stock_id AND p.day = d.day - 1)),
last_days AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.stock_id = d.stock_id AND p.day = d.day + 1)),
f AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY day) AS spell FROM first_days),
l AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY day) AS spell FROM last_days)
SELECT f.stock_id, f.spell, f.day AS started_on, l.day AS ended_on, l.day - f.day + 1 AS days, f.day - p.day - 1 AS days_off,
  f.price - p.price AS price_change, l.day = (SELECT max(day) FROM inventory_history) AS is_live
FROM f JOIN l USING (stock_id, spell) LEFT JOIN l p ON p.stock_id = f.stock_id AND p.spell = f.spell - 1
"""

OVERLAPPING_BOOKINGS_SQL = BOOKING_CHAIN + r""",
h AS (SELECT booking_id, email, vin, stock_id, booked_on, least(delivered_final, cancelled_final) AS ended FROM facts)
SELECT a.booking_id, b.booking_id AS other_booking_id, greatest(a.booked_on, b.booked_on) AS overlap_from,
  least(a.ended, b.ended) AS overlap_until, datediff('day', overlap_from, overlap_until) AS overlap_days
FROM h a JOIN h b ON a.booking_id < b.booking_id AND a.email <> b.email AND (a.vin = b.vin OR a.stock_id = b.stock_id)
WHERE greatest(a.booked_on, b.booked_on) < coalesce(least(a.ended, b.ended), DATE '9999-01-01')
  AND a.booked_on < coalesce(a.ended, DATE '9999-01-01') AND b.booked_on < coalesce(b.ended, DATE '9999-01-01')
"""

SITE_VISITS_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM page_views),
n AS (SELECT *, coalesce(viewed_at >= lag(viewed_at) OVER w + INTERVAL 30 MINUTE, true) AS fresh FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at)),
g AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY visitor_id ORDER BY viewed_at RANGE UNBOUNDED PRECEDING) AS visit FROM n),
s AS (
  SELECT visitor_id, CAST(date_trunc('month', min(viewed_at)) AS DATE) AS month, count(*) AS pages, count(DISTINCT stock_id) AS cars,
    (epoch_us(max(viewed_at)) - epoch_us(min(viewed_at))) / 60000000 AS minutes
  FROM g GROUP BY visitor_id, visit
)
SELECT month, count(*) AS visits, count(DISTINCT visitor_id) AS visitors, avg(pages) AS avg_pages, avg(cars) AS avg_cars, avg(minutes) AS avg_minutes,
  median(minutes) AS median_minutes, 100 * count(*) FILTER (WHERE pages = 1) / count(*) AS one_page_pct
FROM s GROUP BY month
"""
