"""Reference SQL for link audits, commission exceptions and file reviews, written for DuckDB."""

from motorlens.plans.audits import LINKS
from motorlens.plans.booking_sql import AS_OF

COMMISSION_EXCEPTIONS_SQL = r"""
WITH s AS (SELECT *, upper(trim(vin)) AS v, coalesce(sheet <> 'releases', true) AS line, coalesce(lower(trim(payment)) IN ('pagada', 'si'), false) AS pay FROM commission_sheets WHERE trim(vin) <> ''),
l AS (SELECT v, count(*) AS n, count(*) FILTER (WHERE pay) AS p, coalesce(sum(commission) FILTER (WHERE pay), 0) AS a FROM s WHERE line GROUP BY 1),
r AS (SELECT v, max(CASE WHEN regexp_matches(released_on, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(released_on[:10] AS DATE)
    ELSE CAST(try_strptime(regexp_extract(released_on, '^\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y') AS DATE) END) AS d FROM s WHERE NOT line GROUP BY 1),
f AS (SELECT DISTINCT upper(trim(vin)) AS v FROM formalization WHERE disbursed_first_at IS NOT NULL AND trim(vin) <> ''),
x AS (SELECT v AS vin, coalesce(n, 0) AS n, coalesce(p, 0) AS p, coalesce(a, 0) AS a, d, v IN (SELECT v FROM f) AS ok
  FROM (SELECT v FROM l UNION SELECT v FROM r UNION SELECT v FROM f) LEFT JOIN l USING (v) LEFT JOIN r USING (v))
SELECT vin, 'paid_twice' AS problem, p AS paid_lines, a AS paid_amount, d AS released_on FROM x WHERE p > 1
UNION ALL SELECT vin, 'not_disbursed', p, a, d FROM x WHERE p > 0 AND NOT ok
UNION ALL SELECT vin, 'overdue', p, a, d FROM x WHERE n > 0 AND p = 0 AND d < """ + AS_OF + r""" - 30
UNION ALL SELECT vin, 'missing', p, a, d FROM x WHERE ok AND n = 0
"""

FILE_REVIEW_FLOW_SQL = r"""
WITH f AS (SELECT *, row_number() OVER () AS id, CAST(timezone('America/Mexico_City', timezone('UTC', created_at)) AS DATE) AS made FROM vehicle_files),
r AS (SELECT id, made, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS place FROM f),
o AS (SELECT id, made, upper(trim(r.status)) AS st, r.reviewed_at AS seen, row_number() OVER (PARTITION BY id ORDER BY r.reviewed_at, place) AS nr FROM r WHERE r.reviewed_at IS NOT NULL),
a AS (SELECT id, min(nr) FILTER (WHERE st = 'APPROVED') AS needed, min(seen) FILTER (WHERE st = 'APPROVED') AS seen FROM o GROUP BY 1)
SELECT CAST(date_trunc('month', made) AS DATE) AS month, count(*) AS files, count(needed) AS approved, count(*) FILTER (WHERE needed = 1) AS approved_at_once,
  100 * approved_at_once / nullif(count(a.id), 0) AS approved_at_once_pct, avg(needed) AS avg_rounds,
  median(CAST(timezone('America/Mexico_City', timezone('UTC', seen)) AS DATE) - made) AS median_days,
  count(*) FILTER (WHERE list_contains(list_transform(events, lambda e: upper(trim(e.event_name))), 'RESET')) AS restarted,
  count(*) FILTER (WHERE upper(trim(status)) IN ('OPEN', 'IN_REVIEW')) AS open
FROM f LEFT JOIN a USING (id) GROUP BY 1
"""

_STOCK = r"coalesce(nullif(regexp_extract(CAST({c} AS VARCHAR), '^\s*(\d+)(\.0*)?\s*$', 1), ''), CASE WHEN trim(CAST({c} AS VARCHAR)) <> '' THEN CAST({c} AS VARCHAR) END)"


def _link_sql(link: str, target: str) -> str:
    (table, column), (to, key) = link.split("."), target.split(".")
    source = _STOCK.format(c=column) if column == "stock_id" else f"CASE WHEN trim(CAST({column} AS VARCHAR)) <> '' THEN {column} END"
    there = f"CAST({key} AS VARCHAR)" if column == "stock_id" else key
    return f"""
SELECT '{link}' AS link, count(*) AS row_count, count(*) FILTER (WHERE k IS NULL) AS empty, count(*) FILTER (WHERE k IN (SELECT {there} FROM {to})) AS linked,
  row_count - empty - linked AS dangling, count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT {there} FROM {to} WHERE {key} IS NOT NULL)) AS dangling_keys,
  (SELECT count(DISTINCT {key}) FROM {to} WHERE {there} NOT IN (SELECT {source} FROM {table} WHERE {source} IS NOT NULL)) AS unused_keys,
  100 * linked / nullif(linked + dangling, 0) AS linked_pct
FROM (SELECT {source} AS k FROM {table})"""


AUDIT_LINKS_SQL = " UNION ALL ".join(_link_sql(*link) for link in LINKS.items())
