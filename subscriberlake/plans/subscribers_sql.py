"""Reference SQL (DuckDB dialect) for the jobs on single subscribers."""

from .ingest_sql import REVENUE_WITHOUT_RESENDS_SQL
from .reporting_sql import CLEAN_CRM_CTE

SUSPICIOUS_CHARGES_SQL = """WITH charges AS (SELECT * FROM weekly_revenue WHERE msisdn IS NOT NULL AND revenue_usd > 0 AND NOT isnan(revenue_usd)),
judged AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY msisdn) >= 5 THEN median(revenue_usd) OVER (PARTITION BY msisdn)
    ELSE median(revenue_usd) OVER (PARTITION BY week_number) END AS usual_usd
  FROM charges
)
SELECT msisdn, week_number, revenue_usd, source_file, file_modified_at, usual_usd FROM judged WHERE revenue_usd > 100 * usual_usd"""

_STATED = ", ".join(
    f"CASE WHEN NOT regexp_full_match({c}, '[\\s\\pZ]*') AND {c} <> 'Null' THEN {c} END AS {c}" for c in ("brand_name", "model_name", "os_name", "os_vendor")
)
HANDSET_CATALOG_SQL = f"""WITH stated AS (SELECT imei_tac, msisdn, {_STATED} FROM device_records WHERE imei_tac IS NOT NULL),
counted AS (
  SELECT imei_tac, attribute, value, count(*) AS n
  FROM (UNPIVOT stated ON brand_name, model_name, os_name, os_vendor INTO NAME attribute VALUE value) GROUP BY imei_tac, attribute, value
),
votes AS (SELECT *, row_number() OVER (PARTITION BY imei_tac, attribute ORDER BY n DESC, value) AS place FROM counted),
best AS (
  SELECT imei_tac, max(value) FILTER (attribute = 'brand_name') AS brand, max(value) FILTER (attribute = 'model_name') AS model,
    max(value) FILTER (attribute = 'os_name') AS os, max(value) FILTER (attribute = 'os_vendor') AS vendor
  FROM votes WHERE place = 1 GROUP BY imei_tac
)
SELECT imei_tac, any_value(brand) AS brand_name, any_value(model) AS model_name, any_value(os) AS os_name, any_value(vendor) AS os_vendor,
  count(DISTINCT msisdn) AS subscribers,
  count(*) FILTER (brand_name <> brand OR model_name <> model OR os_name <> os OR os_vendor <> vendor) AS conflicting_rows
FROM stated LEFT JOIN best USING (imei_tac) GROUP BY imei_tac"""

SUBSCRIBER_PROFILE_SQL = f"""WITH {CLEAN_CRM_CTE},
weekly AS ({REVENUE_WITHOUT_RESENDS_SQL}),
everyone AS (SELECT msisdn FROM clean_crm UNION SELECT msisdn FROM device_records UNION SELECT msisdn FROM weekly_revenue),
handsets AS (
  SELECT msisdn, count(DISTINCT imei_tac) AS devices, list(DISTINCT brand_name ORDER BY brand_name) FILTER (brand_name IS NOT NULL) AS brand_names
  FROM device_records GROUP BY msisdn
),
history AS (
  SELECT msisdn, CAST(sum(CAST(CAST(revenue_usd AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS revenue_usd,
    count(week_number) FILTER (revenue_usd > 0) AS paying_weeks,
    min(week_number) FILTER (revenue_usd > 0) AS first_paying_week, max(week_number) FILTER (revenue_usd > 0) AS last_paying_week
  FROM weekly GROUP BY msisdn
)
SELECT msisdn, gender, year_of_birth, system_status, mobile_type, value_segment, coalesce(devices, 0) AS devices,
  array_to_string(coalesce(brand_names, []), '|') AS brand_names, revenue_usd, coalesce(paying_weeks, 0) AS paying_weeks, first_paying_week, last_paying_week
FROM everyone LEFT JOIN clean_crm USING (msisdn) LEFT JOIN handsets USING (msisdn) LEFT JOIN history USING (msisdn) WHERE msisdn IS NOT NULL"""

SUBSCRIBERS_SQL = {"suspicious_charges": SUSPICIOUS_CHARGES_SQL, "handset_catalog": HANDSET_CATALOG_SQL}
