"""Reference SQL (DuckDB dialect) for the lending jobs with default parameters (no
crosswalk, no profiles), written independently of the DataFrame code. ``as_of`` is the
day after the latest lead origin."""

AS_OF = "(SELECT CAST(max(origin_on) + INTERVAL 1 DAY AS DATE) FROM leads)"

FACTS = r"""
WITH l AS (
  SELECT *, agency_id AS agency_final FROM leads
  WHERE project IN ('PARTNER DEALERS', 'FLEET LEASING', 'ONLINE CONSIGNMENT')
),
f AS (SELECT * FROM formalization),
facts AS (
  SELECT l.lead_id, l.agency_final, l.project, l.origin_on, l.contract_id, l.state, l.resolved_at,
    l.profiling_status, l.identity_checked_at, l.account_manager, l.financing_manager,
    l.profiling_status IS NOT NULL AS scored,
    l.profiling_status IS NOT NULL AND right(l.profiling_status, 1) <> 'R' AS pre_approved,
    coalesce(l.first_resolution = 'APPROVED' OR l.state = 'APPROVED', false) AS approved,
    (l.first_resolution = 'REJECTED' OR l.state = 'REJECTED') AS rejected,
    f.invoice_registered_first_at IS NOT NULL AS invoice_registered,
    f.invoice_validated_last_at IS NOT NULL AS invoice_validated,
    f.down_payment_validated_at IS NOT NULL AS down_payment_validated,
    f.contract_generated_first_at IS NOT NULL AS contract_generated,
    f.contract_signed_first_at IS NOT NULL AS contract_signed,
    f.disbursed_first_at IS NOT NULL AS disbursed,
    f.three_lights_at IS NOT NULL AS three_lights,
    f.second_key_at IS NOT NULL AS second_key,
    f.gps_validated_at IS NOT NULL AS gps_validated,
    f.signoff_at IS NOT NULL AS signed_off,
    CAST(f.contract_signed_first_at AS DATE) AS first_contract_on,
    f.invoice_validated_last_at,
    l.given_names || ' ' || l.surnames AS full_name,
    'non-priority' AS priority
  FROM l LEFT JOIN f ON f.contract_id = l.contract_id AND coalesce(l.state <> 'CANCELLED', true)
)
"""

LEAD_FACTS_SQL = FACTS + r"""
SELECT lead_id, agency_final, project, origin_on, contract_id, state, resolved_at, scored, pre_approved,
  approved, rejected, invoice_registered, invoice_validated, down_payment_validated, contract_generated,
  contract_signed, disbursed, three_lights, second_key, gps_validated, signed_off, first_contract_on,
  full_name, priority
FROM facts
"""

LEAD_STAGE_SQL = FACTS + r"""
SELECT lead_id, CASE
  WHEN state = 'CANCELLED' THEN 'cancelled' WHEN disbursed THEN 'disbursed' WHEN contract_signed THEN 'signed'
  WHEN down_payment_validated THEN 'down_payment_validated' WHEN approved THEN 'approved'
  WHEN rejected THEN 'rejected' WHEN pre_approved THEN 'pre_approved' WHEN NOT scored THEN 'not_scored'
  WHEN NOT pre_approved THEN 'failed_scoring' END AS stage
FROM facts
"""

FORMALIZATION_STAGE_SQL = FACTS + r"""
SELECT lead_id, CASE
  WHEN state = 'CANCELLED' AND approved THEN 'closed'
  WHEN disbursed AND gps_validated AND second_key AND signed_off THEN 'disbursed_signed_off'
  WHEN disbursed AND NOT three_lights AND identity_checked_at IS NULL THEN 'awaiting_three_lights'
  WHEN disbursed AND NOT second_key THEN 'awaiting_second_key'
  WHEN disbursed AND NOT gps_validated THEN 'awaiting_gps'
  WHEN disbursed THEN 'disbursed_pending_signoff'
  WHEN contract_signed THEN 'awaiting_disbursement'
  WHEN state = 'INCOMPLETE_DOCUMENT' AND approved THEN 'conditioned'
  WHEN state IS NULL AND approved THEN 'restarted'
  WHEN down_payment_validated AND resolved_at > invoice_validated_last_at THEN 'restarted'
  WHEN down_payment_validated THEN 'awaiting_signature'
  WHEN NOT down_payment_validated AND approved THEN 'awaiting_down_payment'
  END AS formalization_stage
FROM facts
"""

CREDIT_TIER_SQL = FACTS + r"""
SELECT lead_id, profiling_status, CASE
  WHEN profiling_status LIKE '%_R' THEN 'Rejected' WHEN profiling_status LIKE 'A%X' THEN 'Tier X'
  WHEN profiling_status LIKE 'A%' THEN 'Tier A' WHEN profiling_status LIKE 'B%' THEN 'Tier B'
  WHEN profiling_status LIKE 'C%' THEN 'Tier C' WHEN profiling_status LIKE 'D%' THEN 'Tier D'
  WHEN profiling_status LIKE 'E%' THEN 'Tier E' WHEN profiling_status LIKE 'F%' THEN 'Tier F'
  WHEN profiling_status LIKE '%_A' THEN 'Tier A' ELSE profiling_status END AS tier
FROM facts
"""

LEAD_FUNNEL_SQL = FACTS + r""",
ev AS (
  SELECT 'event' AS view, date_trunc('month', origin_on) AS m, 'leads' AS k FROM facts
  UNION ALL SELECT 'event', date_trunc('month', origin_on), 'scored' FROM facts WHERE scored
  UNION ALL SELECT 'event', date_trunc('month', origin_on), 'pre' FROM facts WHERE pre_approved
  UNION ALL SELECT 'event', date_trunc('month', origin_on), 'decided' FROM facts WHERE approved OR coalesce(rejected, false)
  UNION ALL SELECT 'event', date_trunc('month', CAST(resolved_at AS DATE)), 'approved' FROM facts WHERE approved AND resolved_at IS NOT NULL
  UNION ALL SELECT 'event', date_trunc('month', first_contract_on), 'contracts' FROM facts WHERE first_contract_on IS NOT NULL
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'leads' FROM facts
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'scored' FROM facts WHERE scored
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'pre' FROM facts WHERE pre_approved
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'decided' FROM facts WHERE approved OR coalesce(rejected, false)
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'approved' FROM facts
    WHERE approved AND CAST(resolved_at AS DATE) >= origin_on
  UNION ALL SELECT 'cohort', date_trunc('month', origin_on), 'contracts' FROM facts WHERE first_contract_on >= origin_on
)
SELECT view, CAST(m AS DATE) AS month,
  count(*) FILTER (WHERE k = 'leads') AS leads, count(*) FILTER (WHERE k = 'scored') AS scored,
  count(*) FILTER (WHERE k = 'pre') AS pre_approved, count(*) FILTER (WHERE k = 'decided') AS decided,
  count(*) FILTER (WHERE k = 'approved') AS approved, count(*) FILTER (WHERE k = 'contracts') AS contracts
FROM ev WHERE m IS NOT NULL GROUP BY 1, 2
"""

APPROVAL_AGING_SQL = FACTS + r""",
a AS (
  SELECT lead_id, state, CAST(resolved_at AS DATE) AS r, """ + AS_OF + r""" AS as_of_day FROM facts
  WHERE approved AND first_contract_on IS NULL AND resolved_at IS NOT NULL
)
SELECT lead_id, CAST(datediff('day', r, as_of_day) AS INTEGER) AS age_days,
  r + INTERVAL 14 DAY < as_of_day AS expired,
  coalesce(datediff('day', r, as_of_day) < 15 AND state NOT IN ('CANCELLED', 'REJECTED'), false) AS in_flight
FROM a
"""

CONTRACT_RATE_SQL = FACTS + r""",
a AS (
  SELECT lead_id FROM facts
  WHERE approved AND first_contract_on IS NULL AND resolved_at IS NOT NULL
    AND CAST(resolved_at AS DATE) + INTERVAL 14 DAY < """ + AS_OF + r"""
),
m AS (
  SELECT CAST(date_trunc('month', origin_on) AS DATE) AS month,
    count(*) FILTER (WHERE first_contract_on IS NOT NULL) AS contracts,
    count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM a)) AS expired
  FROM facts GROUP BY 1
)
SELECT month, contracts, expired, round(100.0 * contracts / nullif(contracts + expired, 0), 1) AS rate FROM m
"""

AGENCY_ACTIVITY_SQL = FACTS + r""",
x AS (SELECT """ + AS_OF + r""" AS as_of_day),
g AS (
  SELECT agency_final,
    max(origin_on) FILTER (WHERE origin_on <= (SELECT as_of_day FROM x)) AS last_lead_on,
    count(*) FILTER (WHERE origin_on >= (SELECT as_of_day FROM x) - INTERVAL 30 DAY) AS leads_30,
    count(*) FILTER (WHERE first_contract_on >= (SELECT as_of_day FROM x) - INTERVAL 30 DAY) AS contracts_30
  FROM facts WHERE agency_final IS NOT NULL GROUP BY 1
)
SELECT agency_final, last_lead_on, leads_30, contracts_30,
  last_lead_on IS NULL OR datediff('day', last_lead_on, (SELECT as_of_day FROM x)) > 30 AS inactive,
  last_lead_on IS NULL OR datediff('day', last_lead_on, (SELECT as_of_day FROM x)) > 90 AS churned,
  leads_30 > 5 AS over_5, leads_30 > 12 AS over_12, contracts_30 > 0 AS any_contract
FROM g
"""

LATEST_LEAD_PER_ASSET_SQL = r"""
WITH k AS (
  SELECT *, trim(asset_id) IS NOT NULL AND trim(asset_id) <> '' AND lower(trim(asset_id)) <> 'nan' AS known FROM leads
)
SELECT lead_id, asset_id, origin_on, resolved_at, known AS known_asset FROM k WHERE NOT known
UNION ALL
SELECT lead_id, asset_id, origin_on, resolved_at, true FROM k WHERE known
QUALIFY row_number() OVER (PARTITION BY trim(asset_id) ORDER BY origin_on DESC, resolved_at DESC NULLS FIRST, lead_id DESC) = 1
"""

LEADERBOARD_SQL = FACTS + r""",
v AS (
  SELECT 'account_manager' AS role, account_manager AS manager, count(*) FILTER (WHERE first_contract_on IS NOT NULL) AS value
  FROM facts WHERE account_manager IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'financing_manager', financing_manager, count(*) FILTER (WHERE approved OR coalesce(rejected, false))
  FROM facts WHERE financing_manager IS NOT NULL GROUP BY 2
)
SELECT role, manager, value, CAST(rank() OVER (PARTITION BY role ORDER BY value DESC) AS INTEGER) AS rank FROM v
"""

RESTARTED_LEADS_SQL = FACTS + r"""
SELECT lead_id, agency_final, origin_on, resolved_at,
  CAST(datediff('day', CAST(resolved_at AS DATE), origin_on) AS INTEGER) AS days_before
FROM facts WHERE approved AND CAST(resolved_at AS DATE) < origin_on
"""
