"""Explicit schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql import types as T

CRM = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("system_status", T.StringType()),
        T.StructField("mobile_type", T.StringType()),
        T.StructField("value_segment", T.StringType()),
    ]
)

DEVICE = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("imei_tac", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("os_vendor", T.StringType()),
    ]
)

WEEKLY_REVENUE = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

# One revenue upload file as it lands (headed CSV); the file time comes from
# the file's metadata, not from a column.
REVENUE_FILE = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("revenue_usd", T.DoubleType()),
    ]
)

# Revenue landing files held in a table: one row per CSV object.
LANDING_FILES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

REVENUE_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A revenue event as it travels on the topic: the file time is text.
REVENUE_EVENT_JSON = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("revenue_usd", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

CRM_COLUMNS = [f.name for f in CRM.fields]
CRM_ATTRIBUTES = CRM_COLUMNS[1:]
DEVICE_COLUMNS = [f.name for f in DEVICE.fields]

# Column order of the cleaned device table.
CLEAN_DEVICE_COLUMNS = ["msisdn", "imei_tac", "model_name", "brand_name", "os_name", "os_vendor"]

# Column order of the 1NF device table.
DEVICE_1NF_COLUMNS = ["brand_name", "msisdn", "imei_tac", "model_name", "os_name", "os_vendor"]

# Staged and consolidated revenue rows: an event, its subscriber's CRM
# attributes and one of its handsets.
STAGED_COLUMNS = [
    "msisdn",
    "week_number",
    "revenue_usd",
    "timestamp",
    "gender",
    "year_of_birth",
    "system_status",
    "mobile_type",
    "value_segment",
    "imei_tac",
    "brand_name",
    "model_name",
    "os_name",
    "os_vendor",
]

STAGED = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("system_status", T.StringType()),
        T.StructField("mobile_type", T.StringType()),
        T.StructField("value_segment", T.StringType()),
        T.StructField("imei_tac", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("os_vendor", T.StringType()),
    ]
)

# The enriched revenue table behind the reports.
ENRICHED_COLUMNS = [
    "msisdn",
    "week_number",
    "revenue",
    "imei_tac",
    "brand_name",
    "model_name",
    "os_name",
    "os_vendor",
    "gender",
    "year_of_birth",
    "system_status",
    "mobile_type",
    "value_segment",
]
