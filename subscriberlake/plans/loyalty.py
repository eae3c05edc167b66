"""Subscriber loyalty reports over the landed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import loyalty
from ..sources import tables


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the subscribers who first paid in each week, how many still pay in each later week and what they bring in."""
    return loyalty.retention(tables.weekly_revenue(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str, week: int = 40) -> DataFrame:
    """Every paying subscriber's chance to stop paying in the four weeks after ``week``, learned from earlier weeks."""
    return loyalty.churn(tables.weekly_revenue(spark, data_dir), week)
