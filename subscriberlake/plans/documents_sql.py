"""Reference SQL (DuckDB dialect) for the document-store jobs; tests compare them with Spark."""

_MISSING_OS = "(os_name IS NULL OR os_name = 'Null')"
_MISSING_VENDOR = "(os_vendor IS NULL OR os_vendor = 'Null')"

DEVICE_DOCUMENTS_CLEANING_SQL = f"""WITH
os_modes AS (
  SELECT brand_name, os_name AS mode_os FROM (
    SELECT brand_name, os_name, row_number() OVER (PARTITION BY brand_name ORDER BY count(*) DESC, os_name ASC) AS rn
    FROM device_records WHERE NOT {_MISSING_OS} GROUP BY brand_name, os_name) WHERE rn = 1
),
step1 AS (
  SELECT d.msisdn, d.imei_tac, d.brand_name, d.model_name,
    CASE WHEN {_MISSING_OS.replace('os_name', 'd.os_name')} AND m.mode_os IS NOT NULL THEN m.mode_os ELSE d.os_name END AS os_name,
    d.os_vendor
  FROM device_records d LEFT JOIN os_modes m ON d.brand_name IS NOT DISTINCT FROM m.brand_name
),
keyed AS (SELECT *, CASE WHEN {_MISSING_OS} THEN NULL ELSE os_name END AS os_key FROM step1),
vendor_modes AS (
  SELECT os_key, os_vendor AS mode_vendor FROM (
    SELECT os_key, os_vendor, row_number() OVER (PARTITION BY os_key ORDER BY count(*) DESC, os_vendor ASC) AS rn
    FROM keyed WHERE NOT {_MISSING_VENDOR} GROUP BY os_key, os_vendor) WHERE rn = 1
)
SELECT k.msisdn, k.imei_tac, k.brand_name, k.model_name, k.os_name,
  CASE WHEN {_MISSING_VENDOR.replace('os_vendor', 'k.os_vendor')} AND v.mode_vendor IS NOT NULL THEN v.mode_vendor ELSE k.os_vendor END AS os_vendor
FROM keyed k LEFT JOIN vendor_modes v ON k.os_key IS NOT DISTINCT FROM v.os_key"""

_NULL_COUNT = " + ".join(
    f"(CASE WHEN {c} IS NULL {extra} THEN 1 ELSE 0 END)"
    for c, extra in [
        ("msisdn", "OR msisdn = 'Null'"),
        ("gender", "OR gender = 'Null'"),
        ("year_of_birth", ""),
        ("system_status", "OR system_status = 'Null'"),
        ("mobile_type", "OR mobile_type = 'Null'"),
        ("value_segment", "OR value_segment = 'Null'"),
    ]
)

CRM_DOCUMENTS_DEDUP_SQL = f"""SELECT msisdn, gender, year_of_birth, system_status, mobile_type, value_segment, null_count FROM (
  SELECT *, rank() OVER (PARTITION BY msisdn ORDER BY null_count ASC, system_status DESC NULLS LAST, gender DESC NULLS LAST) AS rk
  FROM (SELECT *, CAST({_NULL_COUNT} AS INTEGER) AS null_count FROM crm_records))
WHERE rk = 1"""

DOCUMENTS_LOAD_SQL = "SELECT * FROM crm_records"

DOCUMENTS_SQL = {
    "device_documents_cleaning": DEVICE_DOCUMENTS_CLEANING_SQL,
    "crm_documents_dedup": CRM_DOCUMENTS_DEDUP_SQL,
    "documents_load": DOCUMENTS_LOAD_SQL,
}
