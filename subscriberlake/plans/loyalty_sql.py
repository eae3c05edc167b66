"""Reference SQL (DuckDB dialect) for the loyalty reports."""

SUBSCRIBER_RETENTION_SQL = """WITH paid AS (
  SELECT msisdn, week_number AS week, sum(CAST(CAST(revenue_usd AS VARCHAR) AS DECIMAL(38,18))) AS amount
  FROM weekly_revenue WHERE msisdn IS NOT NULL AND week_number IS NOT NULL AND revenue_usd > 0 GROUP BY ALL
),
cohorts AS (SELECT msisdn, min(week) AS cohort_week FROM paid GROUP BY msisdn),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, week - cohort_week AS weeks_since, any_value(cohort_size) AS cohort_size, count(*) AS paying_subscribers,
  count(*) / any_value(cohort_size) AS retention, CAST(sum(amount) AS DOUBLE) AS revenue_usd
FROM paid JOIN cohorts USING (msisdn) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week - cohort_week"""

LOYALTY_SQL = {"subscriber_retention": SUBSCRIBER_RETENTION_SQL}
