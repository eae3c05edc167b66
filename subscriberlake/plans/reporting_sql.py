"""Reference SQL (DuckDB dialect) for the cleaning and report queries.

Each ``*_SQL`` constant is one complete statement over the raw tables
``crm_records``, ``device_records`` and ``weekly_revenue``; tests run it in
DuckDB and compare its result with the Spark query of the same name.  The
statements follow the row-level definitions literally (a join per
revenue row), so they check the pre-aggregated Spark plans
against a direct formulation.  Revenue is summed as exact decimals parsed
from the values' shortest text, and rounded half up to 4 places.
"""

AS_OF_YEAR = 2024

# One record per subscriber.  An ACTIVE record cancels against a SUSPEND or IDLE one right after it.
CLEAN_CRM_CTE = """
subscriber AS (
  SELECT * REPLACE (CASE left(lower(gender), 1) WHEN 'f' THEN 'Female' WHEN 'm' THEN 'Male' ELSE 'Not Available' END AS gender)
  FROM crm_records WHERE year_of_birth <= 2023
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY year_of_birth, gender, mobile_type NULLS LAST,
    system_status NULLS LAST, value_segment NULLS LAST) AS place
  FROM subscriber
),
contradiction AS (
  SELECT a.msisdn, unnest(CASE b.system_status WHEN 'SUSPEND' THEN [a.place, b.place] ELSE [a.place] END) AS place
  FROM placed a JOIN placed b ON a.msisdn IS NOT DISTINCT FROM b.msisdn AND b.place = a.place + 1
    AND (a.year_of_birth, a.gender) = (b.year_of_birth, b.gender)
  WHERE a.system_status = 'ACTIVE' AND b.system_status IN ('SUSPEND', 'IDLE')
),
clean_crm AS (
  SELECT DISTINCT ON (msisdn) * EXCLUDE (place)
  FROM placed p
  WHERE NOT EXISTS (SELECT 1 FROM contradiction c WHERE c.msisdn IS NOT DISTINCT FROM p.msisdn AND c.place = p.place)
  ORDER BY msisdn, coalesce(list_position(['ACTIVE', 'IDLE', 'SUSPEND', 'DEACTIVATE'], system_status), 5),
    len(list_filter([mobile_type, value_segment, system_status], lambda x: x IS NULL)), gender, year_of_birth,
    system_status NULLS LAST, mobile_type NULLS LAST, value_segment NULLS LAST
)"""

BRAND_OS_MODES_CTE = """
brand_modes AS (
  SELECT brand_name, os_name, os_vendor, pair_count FROM (
    SELECT brand_name, os_name, os_vendor, count(*) AS pair_count,
      row_number() OVER (PARTITION BY brand_name ORDER BY count(*) DESC, os_name ASC, os_vendor ASC) AS rn
    FROM device_records WHERE os_name IS NOT NULL AND os_vendor IS NOT NULL
    GROUP BY brand_name, os_name, os_vendor) WHERE rn = 1
)"""

CLEAN_DEVICE_CTE = """
clean_device AS (
  SELECT d.msisdn, d.imei_tac, d.model_name, d.brand_name,
    coalesce(d.os_name, m.os_name) AS os_name, coalesce(d.os_vendor, m.os_vendor) AS os_vendor
  FROM device_records d LEFT JOIN brand_modes m ON d.brand_name = m.brand_name
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT r.msisdn, r.week_number, r.revenue_usd AS revenue,
    d.imei_tac, d.brand_name, d.model_name, d.os_name, d.os_vendor,
    c.gender, c.year_of_birth, c.system_status, c.mobile_type, c.value_segment
  FROM weekly_revenue r
  LEFT JOIN clean_device d ON r.msisdn = d.msisdn
  LEFT JOIN clean_crm c ON r.msisdn = c.msisdn
)"""

ENRICHED_CTES = ",".join([CLEAN_CRM_CTE, BRAND_OS_MODES_CTE, CLEAN_DEVICE_CTE, ENRICHED_CTE])


def _exact(expr: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18))"


def _rev4(expr: str = "revenue") -> str:
    return f"CAST(round(sum({_exact(expr)}), 4) AS DOUBLE)"


def _round4(expr: str) -> str:
    return f"CAST(round({_exact(expr)}, 4) AS DOUBLE)"


def _over_enriched(select: str) -> str:
    return f"WITH {ENRICHED_CTES}\n{select}"


AGE = f"({AS_OF_YEAR} - year_of_birth)"
AGE_RANGE = f"""CASE WHEN {AGE} IS NULL OR {AGE} < 0 THEN 'Unknown' WHEN {AGE} >= 100 THEN '>=100'
  ELSE CAST(CAST(floor({AGE} / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor({AGE} / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END"""

CLEAN_CRM_DATA_SQL = f"WITH {CLEAN_CRM_CTE}\nSELECT * FROM clean_crm"
BRAND_OS_MODES_SQL = f"WITH {BRAND_OS_MODES_CTE}\nSELECT * FROM brand_modes"
CLEAN_DEVICE_DATA_SQL = f"WITH {BRAND_OS_MODES_CTE},{CLEAN_DEVICE_CTE}\nSELECT * FROM clean_device"
CRM_DEVICE_DATA_SQL = f"""WITH {CLEAN_CRM_CTE},{BRAND_OS_MODES_CTE},{CLEAN_DEVICE_CTE}
SELECT c.msisdn, c.gender, c.year_of_birth, c.system_status, c.mobile_type, c.value_segment,
  d.imei_tac, d.brand_name, d.model_name, d.os_name, d.os_vendor
FROM clean_crm c LEFT JOIN clean_device d ON c.msisdn = d.msisdn"""
REPORTING_REFRESH_SQL = _over_enriched("SELECT * FROM enriched")

TOTAL_CUSTOMERS_OVERALL_SQL = _over_enriched(
    """SELECT count(DISTINCT msisdn) AS total_customers_overall,
  count(DISTINCT CASE WHEN system_status = 'ACTIVE' THEN msisdn END) AS total_active_customers_overall
FROM enriched"""
)
TOTAL_CUSTOMERS_WEEK_WISE_SQL = _over_enriched(
    """SELECT week_number, count(DISTINCT msisdn) AS total_customers,
  CASE WHEN week_number IS NOT NULL AND bool_or(system_status = 'ACTIVE')
       THEN count(DISTINCT msisdn) FILTER (system_status = 'ACTIVE') END AS total_active_customers
FROM enriched GROUP BY week_number"""
)
TOTAL_DEVICES_OVERALL_SQL = _over_enriched(
    """SELECT count(DISTINCT (msisdn, imei_tac)) FILTER (WHERE msisdn IS NOT NULL) AS total_devices_overall,
  count(DISTINCT (msisdn, imei_tac)) FILTER (WHERE msisdn IS NOT NULL AND system_status = 'ACTIVE') AS total_active_devices_overall
FROM enriched WHERE imei_tac IS NOT NULL"""
)
TOTAL_DEVICES_WEEK_WISE_SQL = _over_enriched(
    """SELECT week_number, count(DISTINCT (msisdn, imei_tac)) FILTER (msisdn IS NOT NULL) AS total_devices,
  CASE WHEN week_number IS NOT NULL AND bool_or(system_status = 'ACTIVE')
       THEN count(DISTINCT (msisdn, imei_tac)) FILTER (system_status = 'ACTIVE') END AS total_active_devices
FROM enriched WHERE imei_tac IS NOT NULL GROUP BY week_number"""
)


def _customers(dimension: str, weekly: bool, measure: str = "total_customers") -> str:
    keys = f"week_number, {dimension}" if weekly else dimension
    return _over_enriched(
        f"SELECT {keys}, count(DISTINCT msisdn) AS {measure} FROM enriched WHERE {dimension} IS NOT NULL GROUP BY {keys}"
    )


def _revenue(dimension: str, keys: str, measure: str, where: str | None = None) -> str:
    cond = where or f"{dimension} IS NOT NULL"
    return _over_enriched(f"SELECT {keys}, {_rev4()} AS {measure} FROM enriched WHERE {cond} GROUP BY {keys}")


CUSTOMERS_BY_BRAND_OVERALL_SQL = _customers("brand_name", False)
CUSTOMERS_BY_BRAND_WEEK_WISE_SQL = _customers("brand_name", True)
CUSTOMERS_BY_MOBILE_TYPE_OVERALL_SQL = _customers("mobile_type", False)
CUSTOMERS_BY_MOBILE_TYPE_WEEK_WISE_SQL = _customers("mobile_type", True)
CUSTOMERS_BY_OS_OVERALL_SQL = _customers("os_name", False, "total_customers_by_os_name")
CUSTOMERS_BY_OS_WEEK_WISE_SQL = _customers("os_name", True)

REVENUE_BY_AGE_OVERALL_SQL = _over_enriched(
    f"""SELECT CAST({AGE} AS INTEGER) AS age, {_rev4()} AS revenue_by_age_overall FROM enriched
WHERE {AGE} IS NOT NULL GROUP BY 1"""
)
REVENUE_BY_AGE_WEEK_WISE_SQL = _over_enriched(
    f"""SELECT CAST({AGE} AS INTEGER) AS age, week_number, {_rev4()} AS revenue_by_age_weekwise FROM enriched
WHERE {AGE} IS NOT NULL GROUP BY 1, 2"""
)
REVENUE_BY_BRAND_OVERALL_SQL = _revenue("brand_name", "brand_name", "revenue_by_brand_overall")
REVENUE_BY_BRAND_WEEK_WISE_SQL = _revenue("brand_name", "week_number, brand_name", "revenue_by_brand_weekwise")
REVENUE_BY_GENDER_OVERALL_SQL = _revenue("gender", "gender", "revenue_by_gender_overall", "gender IN ('Male', 'Female')")
REVENUE_BY_GENDER_WEEK_WISE_SQL = _revenue(
    "gender", "gender, week_number", "revenue_by_gender_weekwise", "gender IN ('Male', 'Female')"
)
REVENUE_BY_MOBILE_TYPE_OVERALL_SQL = _revenue("mobile_type", "mobile_type", "revenue_by_mobile_type_overall")
REVENUE_BY_MOBILE_TYPE_WEEK_WISE_SQL = _revenue("mobile_type", "week_number, mobile_type", "revenue_by_mobile_type_weekwise")
REVENUE_BY_OS_OVERALL_SQL = _revenue("os_name", "os_name", "revenue_by_os_name_overall")
REVENUE_BY_OS_WEEK_WISE_SQL = _revenue("os_name", "week_number, os_name", "revenue_by_os_name_weekwise")
REVENUE_BY_OS_VENDOR_OVERALL_SQL = _revenue("os_vendor", "os_vendor", "revenue_by_os_vendor_overall")
REVENUE_BY_OS_VENDOR_WEEK_WISE_SQL = _revenue("os_vendor", "week_number, os_vendor", "revenue_by_os_vendor_weekwise")
REVENUE_BY_VALUE_SEGMENT_OVERALL_SQL = _revenue("value_segment", "value_segment", "revenue_by_value_segment_overall")
REVENUE_BY_VALUE_SEGMENT_WEEK_WISE_SQL = _revenue(
    "value_segment", "week_number, value_segment", "revenue_by_value_segment_weekwise"
)


def _extremes(dimension: str) -> str:
    return _over_enriched(
        f"""SELECT week_number, {dimension}, max({_round4('revenue')}) AS highest_revenue, min({_round4('revenue')}) AS lowest_revenue
FROM enriched GROUP BY week_number, {dimension}"""
    )


WEEKLY_REVENUE_BY_BRAND_SQL = _extremes("brand_name")
WEEKLY_REVENUE_BY_OS_SQL = _extremes("os_name")


def _band_pairs(dimension: str, measure: str) -> str:
    return _over_enriched(
        f"""SELECT {AGE_RANGE.replace('year_of_birth', 'a.year_of_birth')} AS age_range, a.{dimension}, count(*) AS {measure}
FROM enriched a JOIN enriched b ON a.msisdn = b.msisdn
WHERE a.{dimension} IS NOT NULL
GROUP BY 1, 2"""
    )


BRAND_BY_AGE_SEGMENT_SQL = _band_pairs("brand_name", "brand_count")
OS_BY_AGE_SEGMENT_SQL = _band_pairs("os_name", "os_count")

BRAND_BY_AGE_SEGMENT_DISTINCT_SQL = _over_enriched(
    f"""SELECT {AGE_RANGE} AS age_range, brand_name, count(DISTINCT msisdn) AS subscribers
FROM enriched WHERE brand_name IS NOT NULL AND msisdn IS NOT NULL GROUP BY 1, 2"""
)

REVENUE_BY_BRAND_WEEK_EVEN_SPLIT_SQL = f"""WITH {ENRICHED_CTES},
device_counts AS (SELECT msisdn, count(*) AS k FROM clean_device WHERE msisdn IS NOT NULL GROUP BY msisdn)
SELECT e.week_number, e.brand_name,
  CAST(round(sum({_exact('e.revenue')} / CAST(coalesce(k.k, 1) AS DECIMAL(10,0))), 4) AS DOUBLE) AS revenue
FROM enriched e LEFT JOIN device_counts k ON e.msisdn = k.msisdn
WHERE e.brand_name IS NOT NULL GROUP BY 1, 2"""

# Name -> reference SQL of every query above.
REPORTING_SQL = {
    "clean_crm_data": CLEAN_CRM_DATA_SQL,
    "brand_os_modes": BRAND_OS_MODES_SQL,
    "clean_device_data": CLEAN_DEVICE_DATA_SQL,
    "crm_device_data": CRM_DEVICE_DATA_SQL,
    "reporting_refresh": REPORTING_REFRESH_SQL,
    "total_customers_overall": TOTAL_CUSTOMERS_OVERALL_SQL,
    "total_customers_week_wise": TOTAL_CUSTOMERS_WEEK_WISE_SQL,
    "total_devices_overall": TOTAL_DEVICES_OVERALL_SQL,
    "total_devices_week_wise": TOTAL_DEVICES_WEEK_WISE_SQL,
    "customers_by_brand_overall": CUSTOMERS_BY_BRAND_OVERALL_SQL,
    "customers_by_brand_week_wise": CUSTOMERS_BY_BRAND_WEEK_WISE_SQL,
    "customers_by_mobile_type_overall": CUSTOMERS_BY_MOBILE_TYPE_OVERALL_SQL,
    "customers_by_mobile_type_week_wise": CUSTOMERS_BY_MOBILE_TYPE_WEEK_WISE_SQL,
    "customers_by_os_overall": CUSTOMERS_BY_OS_OVERALL_SQL,
    "customers_by_os_week_wise": CUSTOMERS_BY_OS_WEEK_WISE_SQL,
    "revenue_by_age_overall": REVENUE_BY_AGE_OVERALL_SQL,
    "revenue_by_age_week_wise": REVENUE_BY_AGE_WEEK_WISE_SQL,
    "revenue_by_brand_overall": REVENUE_BY_BRAND_OVERALL_SQL,
    "revenue_by_brand_week_wise": REVENUE_BY_BRAND_WEEK_WISE_SQL,
    "revenue_by_gender_overall": REVENUE_BY_GENDER_OVERALL_SQL,
    "revenue_by_gender_week_wise": REVENUE_BY_GENDER_WEEK_WISE_SQL,
    "revenue_by_mobile_type_overall": REVENUE_BY_MOBILE_TYPE_OVERALL_SQL,
    "revenue_by_mobile_type_week_wise": REVENUE_BY_MOBILE_TYPE_WEEK_WISE_SQL,
    "revenue_by_os_overall": REVENUE_BY_OS_OVERALL_SQL,
    "revenue_by_os_week_wise": REVENUE_BY_OS_WEEK_WISE_SQL,
    "revenue_by_os_vendor_overall": REVENUE_BY_OS_VENDOR_OVERALL_SQL,
    "revenue_by_os_vendor_week_wise": REVENUE_BY_OS_VENDOR_WEEK_WISE_SQL,
    "revenue_by_value_segment_overall": REVENUE_BY_VALUE_SEGMENT_OVERALL_SQL,
    "revenue_by_value_segment_week_wise": REVENUE_BY_VALUE_SEGMENT_WEEK_WISE_SQL,
    "weekly_revenue_by_brand": WEEKLY_REVENUE_BY_BRAND_SQL,
    "weekly_revenue_by_os": WEEKLY_REVENUE_BY_OS_SQL,
    "brand_by_age_segment": BRAND_BY_AGE_SEGMENT_SQL,
    "os_by_age_segment": OS_BY_AGE_SEGMENT_SQL,
    "brand_by_age_segment_distinct": BRAND_BY_AGE_SEGMENT_DISTINCT_SQL,
    "revenue_by_brand_week_even_split": REVENUE_BY_BRAND_WEEK_EVEN_SPLIT_SQL,
}
