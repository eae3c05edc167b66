"""Reference SQL (DuckDB dialect) for the landing-file queries."""


def _recent(as_of: str) -> str:
    return f"""WITH as_of AS ({as_of}),
recent AS (
  SELECT msisdn, week_number, revenue_usd, source_file, date_trunc('second', file_modified_at) AS timestamp
  FROM weekly_revenue, as_of
  WHERE source_file NOT LIKE '%/%' AND file_modified_at >= as_of.t - INTERVAL 1 DAY AND file_modified_at <= as_of.t
)"""


RECENT_FILES_SCAN_SQL = _recent("SELECT max(file_modified_at) AS t FROM weekly_revenue WHERE source_file NOT LIKE '%/%'") + "\nSELECT * FROM recent"

PUBLISH_WEEK_SQL = (
    _recent(
        """SELECT file_modified_at AS t FROM weekly_revenue WHERE source_file NOT LIKE '%/%'
  GROUP BY t ORDER BY count(*) DESC, t DESC LIMIT 1"""
    )
    + """
SELECT msisdn, week_number, revenue_usd, timestamp FROM recent
WHERE week_number = (SELECT max(week_number) FROM recent)"""
)

INGEST_SQL = {"recent_files_scan": RECENT_FILES_SCAN_SQL, "publish_week": PUBLISH_WEEK_SQL}

LATE_REVENUE_ARRIVALS_SQL = """WITH r AS (
  SELECT week_number, revenue_usd,
    (epoch_us(file_modified_at) - epoch_us(CAST(DATE '2024-01-01' + INTERVAL (week_number * 7) DAY AS TIMESTAMP))) / 86400000000.0 AS delay
  FROM weekly_revenue WHERE week_number IS NOT NULL
)
SELECT week_number, count(*) AS total_rows, count(*) FILTER (WHERE delay > 2) AS late_rows,
  CAST(round(sum(CAST(CAST(revenue_usd AS VARCHAR) AS DECIMAL(38,18))) FILTER (WHERE delay > 2), 4) AS DOUBLE) AS late_revenue,
  round(max(delay), 2) AS max_delay_days
FROM r GROUP BY week_number"""

RESENT_REVENUE_ROWS_SQL = """WITH per_file AS (
  SELECT msisdn, week_number, revenue_usd, source_file, count(*) AS n, min(file_modified_at) AS landed
  FROM weekly_revenue WHERE msisdn IS NOT NULL AND week_number IS NOT NULL AND revenue_usd IS NOT NULL
  GROUP BY ALL
),
per_row AS (
  SELECT msisdn, week_number, revenue_usd, count(*) AS files, sum(n) AS copies,
    arg_min(n, (landed, source_file)) AS first_copies
  FROM per_file GROUP BY msisdn, week_number, revenue_usd
)
SELECT week_number, sum(copies - first_copies) AS resent_rows,
  CAST(round(sum(CAST(CAST(revenue_usd AS VARCHAR) AS DECIMAL(28,18)) * (copies - first_copies)), 4) AS DOUBLE) AS resent_revenue
FROM per_row WHERE files > 1 GROUP BY week_number"""

INGEST_SQL["late_revenue_arrivals"] = LATE_REVENUE_ARRIVALS_SQL
INGEST_SQL["resent_revenue_rows"] = RESENT_REVENUE_ROWS_SQL

REVENUE_WITHOUT_RESENDS_SQL = """WITH marked AS (
  SELECT msisdn, week_number, CAST(CAST(revenue_usd AS VARCHAR) AS DECIMAL(38,18)) AS amount,
    file_modified_at = min(file_modified_at) OVER (PARTITION BY msisdn, week_number, revenue_usd) AS is_charge
  FROM weekly_revenue
)
SELECT msisdn, week_number, CAST(sum(amount) FILTER (WHERE is_charge) AS DOUBLE) AS revenue_usd,
  count(*) FILTER (WHERE is_charge) AS charges, count(*) FILTER (WHERE NOT is_charge) AS resent_rows,
  coalesce(CAST(sum(amount) FILTER (WHERE NOT is_charge) AS DOUBLE), 0) AS resent_revenue
FROM marked GROUP BY msisdn, week_number"""

INGEST_SQL["revenue_without_resends"] = REVENUE_WITHOUT_RESENDS_SQL
