"""Subscriber, handset and revenue analytics on Apache Spark.

The package cleans raw CRM and handset registers, reduces them to one record
per subscriber, fills missing handset attributes, joins them to weekly revenue
and reports customers, devices and revenue by week and by dimension.  It also
ingests the revenue topic as a Structured Streaming job, normalises the handset
table and runs data-quality checks.

Every public function takes and returns Spark DataFrames (or writes them); no
operator collects rows to the driver.
"""

__version__ = "0.1.0"
