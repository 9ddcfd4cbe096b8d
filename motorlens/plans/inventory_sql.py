"""Reference SQL (DuckDB dialect) for the inventory and pricing jobs, written independently
of the DataFrame code. ``as_of`` is the day after the latest snapshot day."""

AS_OF = "(SELECT CAST(max(day) + INTERVAL 1 DAY AS DATE) FROM inventory_history)"

_SNAP = r"""
snap AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?')
              THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid, *
  FROM inventory_history
)
"""

CURRENT_INVENTORY_SQL = "WITH " + _SNAP + r""",
cur AS (
  SELECT * FROM listings
  WHERE coalesce(published, false) AND upper(status) IN ('AVAILABLE', 'BOOKED')
    AND lower(trim(business_module)) = 'third_party'
    AND coalesce(dealer_id NOT IN (5059, 5060), true)
),
off AS (
  SELECT DISTINCT listing_id, details, created_at, updated_at FROM offers
),
priced AS (
  SELECT listing_id, created_at, updated_at,
    TRY_CAST(json_extract_string(details, '$.amount') AS DECIMAL(20,2)) AS amount,
    TRY_CAST(json_extract_string(details, '$.suggestedPrice') AS DECIMAL(20,2)) AS suggested
  FROM off WHERE json_valid(details)
),
last_offer AS (
  SELECT listing_id, amount AS list_price, suggested AS suggested_price FROM priced
  WHERE amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY created_at DESC, updated_at DESC, amount DESC, suggested DESC NULLS LAST) = 1
),
guide AS (
  SELECT sku, sale_price AS guide_sale, buy_price AS guide_buy FROM guide_prices
  WHERE sale_price >= 10000
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY created_at DESC, sale_price DESC, buy_price DESC NULLS LAST) = 1
),
market AS (
  SELECT sid, market_price FROM snap WHERE market_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, market_price DESC) = 1
),
hub AS (
  SELECT sid, hub AS last_hub FROM snap WHERE published = 1 AND hub IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, hub ASC) = 1
),
first_pub AS (SELECT sid, min(day) AS first_day FROM snap WHERE published = 1 GROUP BY sid)
SELECT c.listing_id, c.stock_id,
  CASE WHEN json_valid(c.details) THEN upper(json_extract_string(c.details, '$.vin')) END AS vin,
  CASE WHEN json_valid(c.details) AND regexp_full_match(json_extract_string(c.details, '$.km'), '[0-9]+')
       THEN CAST(json_extract_string(c.details, '$.km') AS BIGINT) END AS km,
  c.dealer_id, trim(c.dealer_name) AS dealer_name, c.status, c.sku,
  o.list_price, o.suggested_price, g.guide_sale, g.guide_buy, m.market_price, h.last_hub,
  coalesce(f.first_day, CASE WHEN upper(c.status) = 'AVAILABLE' THEN CAST(c.created_at AS DATE) END) AS published_on,
  CASE WHEN upper(c.status) = 'BOOKED' THEN CAST(c.updated_at AS DATE) END AS booked_on
FROM cur c
LEFT JOIN last_offer o USING (listing_id)
LEFT JOIN guide g USING (sku)
LEFT JOIN market m ON m.sid = CAST(c.stock_id AS VARCHAR)
LEFT JOIN hub h ON h.sid = CAST(c.stock_id AS VARCHAR)
LEFT JOIN first_pub f ON f.sid = CAST(c.stock_id AS VARCHAR)
"""

DAILY_INVENTORY_SQL = "WITH " + _SNAP + r""",
consigned AS (
  SELECT DISTINCT CAST(stock_id AS VARCHAR) AS sid FROM listings WHERE lower(trim(business_module)) = 'third_party'
),
q AS (
  SELECT day, sid, bool_or(upper(status) = 'BOOKED') AS is_booked FROM snap
  WHERE published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED') AND sid IS NOT NULL
  GROUP BY day, sid
)
SELECT q.day, q.sid AS stock_id, q.is_booked,
  CASE WHEN q.sid IN (SELECT sid FROM consigned) THEN 'consigned' ELSE 'retail' END AS channel
FROM q
"""

AVERAGE_INVENTORY_SQL = "WITH daily AS (" + DAILY_INVENTORY_SQL + r"""),
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS days,
    count(*) FILTER (WHERE channel = 'consigned') AS c, count(*) FILTER (WHERE channel = 'retail') AS r, count(*) AS a
  FROM daily GROUP BY 1
)
SELECT month, 'consigned' AS channel, days, c AS stock_days, c / days AS avg_stock FROM m WHERE c > 0
UNION ALL SELECT month, 'retail', days, r, r / days FROM m WHERE r > 0
UNION ALL SELECT month, 'all', days, a, a / days FROM m
"""

INVENTORY_FLOW_SQL = "WITH " + _SNAP + r""",
span AS (SELECT sid, min(day) AS f, max(day) AS l FROM snap WHERE published = 1 GROUP BY sid),
ev AS (
  SELECT CAST(created_at AS DATE) AS d, 'loaded' AS e FROM listings
  UNION ALL SELECT f, 'first' FROM span
  UNION ALL SELECT l, 'unpub' FROM span WHERE l < """ + AS_OF + r""" - INTERVAL 1 DAY
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
  count(*) FILTER (WHERE e = 'loaded') AS loaded,
  count(*) FILTER (WHERE e = 'first') AS first_published,
  count(*) FILTER (WHERE e = 'unpub') AS unpublished
FROM ev WHERE d IS NOT NULL GROUP BY 1 HAVING CAST(date_trunc('month', d) AS DATE) < """ + AS_OF + r"""
"""

INVENTORY_AGING_SQL = "WITH " + _SNAP + r""",
first_seen AS (SELECT sid, min(day) AS d FROM snap GROUP BY sid),
last_pub AS (SELECT sid, max(day) AS d FROM snap WHERE published = 1 GROUP BY sid),
base AS (
  SELECT l.listing_id, l.stock_id,
    coalesce(fs.d, CAST(l.created_at AS DATE)) AS start_on,
    coalesce(coalesce(l.published, false) AND upper(l.status) IN ('AVAILABLE', 'BOOKED'), false) AS is_live,
    upper(l.status) AS st, CAST(l.updated_at AS DATE) AS upd, lp.d AS last_pub
  FROM listings l
  LEFT JOIN first_seen fs ON fs.sid = CAST(l.stock_id AS VARCHAR)
  LEFT JOIN last_pub lp ON lp.sid = CAST(l.stock_id AS VARCHAR)
),
ended AS (
  SELECT *, CASE WHEN st IN ('SOLD', 'SOLD_BY_DEALER') THEN upd
                 WHEN NOT is_live THEN last_pub
                 ELSE CAST(""" + AS_OF + r""" - INTERVAL 1 DAY AS DATE) END AS end_on
  FROM base
)
SELECT listing_id, stock_id, start_on, end_on, CAST(datediff('day', start_on, end_on) AS INTEGER) AS age_days, is_live,
  is_live AND coalesce(datediff('day', start_on, end_on) > 120, false) AS alert
FROM ended
"""

HISTORICAL_CAR_META_SQL = "WITH " + _SNAP + r""",
stocks AS (SELECT DISTINCT sid FROM snap WHERE sid IS NOT NULL),
km AS (SELECT sid, km FROM snap WHERE km IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, km DESC) = 1),
mp AS (SELECT sid, market_price FROM snap WHERE market_price IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, market_price DESC) = 1),
rg AS (SELECT sid, region FROM snap WHERE published = 1 AND region IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, region) = 1),
hb AS (SELECT sid, hub FROM snap WHERE published = 1 AND hub IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day DESC, hub) = 1),
fp AS (SELECT sid, min(day) AS d FROM snap WHERE published = 1 GROUP BY sid),
dl AS (SELECT CAST(stock_id AS VARCHAR) AS sid, dealer_id FROM listings QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, listing_id DESC) = 1)
SELECT s.sid AS stock_id, km.km, mp.market_price, rg.region AS last_region, hb.hub AS last_hub, fp.d AS published_on, dl.dealer_id
FROM stocks s LEFT JOIN km USING (sid) LEFT JOIN mp USING (sid) LEFT JOIN rg USING (sid)
LEFT JOIN hb USING (sid) LEFT JOIN fp USING (sid) LEFT JOIN dl USING (sid)
"""

FIRST_LAST_PRICE_SQL = r"""
WITH off AS (SELECT DISTINCT listing_id, details, created_at, updated_at FROM offers),
p AS (
  SELECT listing_id, created_at, updated_at, details,
    TRY_CAST(json_extract_string(details, '$.amount') AS DECIMAL(20,2)) AS amount,
    TRY_CAST(json_extract_string(details, '$.suggestedPrice') AS DECIMAL(20,2)) AS sug
  FROM off WHERE json_valid(details)
),
o AS (
  SELECT *, lag(amount) OVER (PARTITION BY listing_id ORDER BY created_at, updated_at, amount, sug NULLS FIRST, details) AS prev,
    row_number() OVER (PARTITION BY listing_id ORDER BY created_at, updated_at, amount, sug NULLS FIRST, details) AS rn_f,
    row_number() OVER (PARTITION BY listing_id ORDER BY created_at DESC, updated_at DESC, amount DESC, sug DESC NULLS LAST, details DESC) AS rn_l
  FROM p WHERE amount IS NOT NULL
)
SELECT listing_id,
  max(amount) FILTER (WHERE rn_f = 1) AS first_amount, max(created_at) FILTER (WHERE rn_f = 1) AS first_at,
  max(amount) FILTER (WHERE rn_l = 1) AS last_amount, max(created_at) FILTER (WHERE rn_l = 1) AS last_at,
  count(*) AS offers, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> amount) AS changes
FROM o GROUP BY listing_id
"""

RECONCILE_INVENTORY_SQL = "WITH " + _SNAP + r""",
l AS (
  SELECT CAST(stock_id AS VARCHAR) AS sid, published AS published_listing, sku AS sku_listing FROM listings
  QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, listing_id DESC) = 1
),
lastday AS (SELECT sid, max(day) AS d FROM snap WHERE sid IS NOT NULL GROUP BY sid),
r AS (
  SELECT s.sid, s.day AS last_day, bool_or(s.published = 1) AS published_snapshot, min(s.sku) AS sku_snapshot
  FROM snap s JOIN lastday x ON x.sid = s.sid AND x.d = s.day GROUP BY s.sid, s.day
)
SELECT coalesce(l.sid, r.sid) AS stock_id,
  CASE WHEN l.sid IS NOT NULL AND r.sid IS NOT NULL THEN 'both' WHEN l.sid IS NOT NULL THEN 'listing_only' ELSE 'snapshot_only' END AS side,
  l.published_listing, r.published_snapshot, l.sku_listing, r.sku_snapshot, r.last_day,
  CASE WHEN l.sid IS NOT NULL AND r.sid IS NOT NULL THEN l.published_listing IS NOT DISTINCT FROM r.published_snapshot END AS published_match,
  CASE WHEN l.sid IS NOT NULL AND r.sid IS NOT NULL THEN l.sku_listing IS NOT DISTINCT FROM r.sku_snapshot END AS sku_match
FROM l FULL OUTER JOIN r ON l.sid = r.sid
"""

PRICE_INDEX_SQL = r"""
WITH ci AS (""" + CURRENT_INVENTORY_SQL + r""")
SELECT listing_id, list_price, CAST(NULL AS DOUBLE) AS km_factor,
  100.0 * list_price / nullif(market_price, 0) AS to_market,
  100.0 * list_price / nullif(guide_sale, 0) AS to_guide_sale,
  100.0 * list_price / nullif(guide_buy, 0) AS to_guide_buy,
  CAST(NULL AS DOUBLE) AS to_adjusted
FROM ci
"""

PRICE_BANDS_SQL = r"""
WITH pi AS (""" + PRICE_INDEX_SQL + r"""),
b AS (
  SELECT 'price' AS dimension, CASE WHEN list_price < 200000 THEN '<200k' WHEN list_price < 350000 THEN '200k-350k'
    WHEN list_price < 500000 THEN '350k-500k' WHEN list_price < 700000 THEN '500k-700k'
    WHEN list_price < 1000000 THEN '700k-1M' ELSE '>=1M' END AS band FROM pi WHERE list_price IS NOT NULL
  UNION ALL
  SELECT 'index', CASE WHEN to_market < 90 THEN '<90' WHEN to_market < 95 THEN '90-95' WHEN to_market < 100 THEN '95-100'
    WHEN to_market < 105 THEN '100-105' WHEN to_market < 110 THEN '105-110' ELSE '>=110' END FROM pi WHERE to_market IS NOT NULL
  UNION ALL
  SELECT 'light', CASE WHEN to_market <= 103 THEN 'green' WHEN to_market <= 108 THEN 'yellow' ELSE 'red' END FROM pi WHERE to_market IS NOT NULL
),
c AS (SELECT dimension, band, count(*) AS cars FROM b GROUP BY 1, 2)
SELECT dimension, band, cars, round(100.0 * cars / sum(cars) OVER (PARTITION BY dimension), 1) AS share FROM c
"""

PRICE_HISTORY_SQL = r"""
WITH off AS (SELECT DISTINCT listing_id, details, created_at, updated_at FROM offers),
p AS (
  SELECT o.listing_id, l.stock_id, o.created_at, o.updated_at, o.details,
    TRY_CAST(json_extract_string(o.details, '$.amount') AS DECIMAL(20,2)) AS amount,
    TRY_CAST(json_extract_string(o.details, '$.suggestedPrice') AS DECIMAL(20,2)) AS suggested_price
  FROM off o JOIN listings l USING (listing_id) WHERE json_valid(o.details)
)
SELECT stock_id, listing_id,
  CAST(row_number() OVER (PARTITION BY stock_id ORDER BY created_at, updated_at, amount, suggested_price NULLS FIRST, listing_id, details) AS INTEGER) AS seq,
  created_at, updated_at, amount, suggested_price
FROM p WHERE amount IS NOT NULL
"""

INVENTORY_BY_HUB_TYPE_SQL = "WITH " + _SNAP + r""",
consigned AS (SELECT DISTINCT CAST(stock_id AS VARCHAR) AS sid FROM listings WHERE lower(trim(business_module)) = 'third_party'),
q AS (
  SELECT day, sid FROM snap WHERE published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED') AND sid IS NOT NULL GROUP BY day, sid
),
h AS (SELECT sid, day, min(hub) AS hub FROM snap GROUP BY sid, day)
SELECT CAST(date_trunc('month', q.day) AS DATE) AS month,
  CASE WHEN lower(h.hub) LIKE '%rodar%' OR lower(h.hub) LIKE 'hq%' THEN 'own' ELSE 'partner' END AS hub_type,
  count(*) AS stock_days, count(DISTINCT q.sid) AS cars
FROM q LEFT JOIN h ON h.sid = q.sid AND h.day = q.day GROUP BY 1, 2
"""
