"""Reference SQL (DuckDB dialect) for the final contents of the tables that jobs write:
the clean bookings table (also the target of the booking upsert stream), the daily view
counts kept by the page-view stream, and the merged stock-day inventory table."""

CLEAN_BOOKINGS_SQL = r"""
WITH b AS (
  SELECT * FROM booking_history QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY booking_id) = 1
)
SELECT booking_id, opportunity_id,
  CAST(CAST(stock_id AS DECIMAL(38,0)) AS VARCHAR) AS stock_id,
  nullif(upper(trim(vin)), '') AS vin, nullif(lower(trim(email)), '') AS email, b2b, car_type, created_at,
  cancelled_on, delivered_on, completed_on, returned_on,
  CASE WHEN lower(trim(is_deleted)) IN ('true', '1') THEN true WHEN lower(trim(is_deleted)) IN ('false', '0') THEN false END AS is_deleted,
  upper(trim(country)) AS country
FROM b WHERE stock_id IS NOT NULL AND stock_id = floor(stock_id)
"""

STREAM_DAILY_VIEWS_SQL = r"""
WITH pv AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid,
    stock_id, viewed_at, path_prefix, merged_id, visitor_id, user_id, device_id
  FROM page_views
)
SELECT sid AS stock_id, CAST(viewed_at AS DATE) AS day, count(*) AS views, count(DISTINCT visitor_id) AS visitors
FROM pv WHERE sid IS NOT NULL GROUP BY 1, 2
"""

INVENTORY_SNAPSHOT_UPSERT_SQL = r"""
WITH s AS (
  SELECT CASE WHEN regexp_full_match(trim(stock_id), '[0-9]+(\.0*)?') THEN regexp_extract(trim(stock_id), '^([0-9]+)', 1) END AS sid, *
  FROM inventory_history
)
SELECT sid AS stock_id, day, max(CASE WHEN published = 1 THEN 1 ELSE 0 END) AS published,
  bool_or(coalesce(upper(status) = 'BOOKED', false)) AS is_booked, max(list_price) AS list_price, min(status) AS status
FROM s WHERE sid IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
