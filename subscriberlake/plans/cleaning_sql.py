"""Reference SQL (DuckDB dialect) for the batch device cleaning job; tests compare it with Spark."""

from .reporting_sql import BRAND_OS_MODES_CTE

DEVICE_GUARDED_CLEANING_SQL = f"""WITH {BRAND_OS_MODES_CTE}
SELECT d.msisdn, d.imei_tac, d.model_name, d.brand_name,
  CASE WHEN d.os_name IS NULL AND d.os_vendor IS NULL THEN m.os_name ELSE d.os_name END AS os_name,
  coalesce(d.os_vendor, m.os_vendor) AS os_vendor
FROM device_records d LEFT JOIN brand_modes m ON d.brand_name = m.brand_name"""

CLEANING_SQL = {"device_guarded_cleaning": DEVICE_GUARDED_CLEANING_SQL}
