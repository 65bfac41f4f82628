"""Batch reports over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables (see :mod:`tillflow.sources.tables`).
Each function reads the tables it needs and returns the report as a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import approx, cleaning, files, loyalty, notifications, purchases, reports, segments, sinks, splitting, windows
from tillflow.operators.keystats import key_stats as _key_stats
from tillflow.operators.notifications import CSV_SUFFIX
from tillflow.sources import csv_texts, tables

SLICE_COUNTRY = "France"
SLICE_DAY = dt.date(2023, 3, 14)
CALENDAR_FIRST_DAY = dt.date(2023, 1, 2)
CALENDAR_LAST_DAY = dt.date(2023, 12, 24)
RECONCILE_FROM = dt.date(2023, 1, 2)
RECONCILE_UNTIL = dt.date(2023, 2, 1)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, data_dir)


# Cleaning and pricing.

def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(_lines(spark, data_dir))


def typed_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_lines(_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_lines(_lines(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_reason_counts(_lines(spark, data_dir))


def line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.line_sales(_lines(spark, data_dir))


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_descriptions(_lines(spark, data_dir))


# Window summaries.

def sales_by_country_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sales_by_country_window(_lines(spark, data_dir))


def sales_by_customer_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sales_by_customer_window(_lines(spark, data_dir))


def sales_by_country_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sales_by_country_hourly(_lines(spark, data_dir))


def window_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_line_counts(_lines(spark, data_dir))


def country_customer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.country_customer_reconciliation(_lines(spark, data_dir))


# Sales reports.

def daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_country_sales(_lines(spark, data_dir))


def monthly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_country_sales(_lines(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_sales(_lines(spark, data_dir), 10)


def stock_code_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_code_sales(_lines(spark, data_dir))


def returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returns_by_country(_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_totals(_lines(spark, data_dir))


def customer_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_sales_stats(_lines(spark, data_dir))


def customer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_recency_frequency(_lines(spark, data_dir))


def cancellations_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellations_by_customer(_lines(spark, data_dir))


# Data quality.

def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejects_by_file(_lines(spark, data_dir))


def stock_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_code_descriptions(_lines(spark, data_dir))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_variants(_lines(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_country_conflicts(_lines(spark, data_dir))


# Approximate summaries.

def approx_distinct_customers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_hourly(_lines(spark, data_dir))


def approx_line_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_line_sales_quantiles(_lines(spark, data_dir))


def approx_top_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_stock_codes(_lines(spark, data_dir), 20)


# Keyed statistics.

def key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _key_stats(tables.key_values(spark, data_dir))


# Split planning and slices.

def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_countries(_lines(spark, data_dir))


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.distinct_days(_lines(spark, data_dir))


def invoice_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.invoice_day(_lines(spark, data_dir))


def slice_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.slice_country(_lines(spark, data_dir), SLICE_COUNTRY)


def slice_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.slice_day(_lines(spark, data_dir), SLICE_DAY)


# Notifications and the bucket listing.

def notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.notification_paths(tables.file_notices(spark, data_dir))


def csv_notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.csv_notification_paths(tables.file_notices(spark, data_dir))


def distinct_notified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.distinct_notified_files(tables.file_notices(spark, data_dir))


def notification_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.notification_delivery_report(tables.file_notices(spark, data_dir))


def overwritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.overwritten_objects(tables.file_notices(spark, data_dir))


def notification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.notification_latency(
        tables.file_notices(spark, data_dir), tables.invoice_files(spark, data_dir)
    )


def upload_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.upload_verification(
        tables.file_notices(spark, data_dir), tables.invoice_files(spark, data_dir), _lines(spark, data_dir)
    )


def missing_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.missing_day_files(tables.invoice_files(spark, data_dir), CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.csv_header_check(tables.invoice_files(spark, data_dir))


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_arrival_lag(tables.invoice_files(spark, data_dir), _lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.late_lines(tables.invoice_files(spark, data_dir), _lines(spark, data_dir), "1 day")


# Summary sinks.

def summary_resum(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.summary_resum(tables.summary_sinks(spark, data_dir))


def sink_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.sink_repeated_rows(tables.summary_sinks(spark, data_dir))


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.sink_reconciliation(
        tables.summary_sinks(spark, data_dir),
        cleaning.clean_lines(_lines(spark, data_dir)),
        RECONCILE_FROM,
        RECONCILE_UNTIL,
    )


def notified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.notified_lines(tables.file_notices(spark, data_dir), _lines(spark, data_dir))


# Customer analytics.

def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(_lines(spark, data_dir))


def daily_country_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.daily_country_sales_forecast(_lines(spark, data_dir))


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.reuploaded_files(_lines(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_retention(_lines(spark, data_dir))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.product_association_rules(_lines(spark, data_dir))


def returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.returns_to_purchases(_lines(spark, data_dir))


# Partner CSV objects.

def csv_read_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = tables.csv_objects(spark, data_dir).where(F.col("file_path").endswith(CSV_SUFFIX))
    return csv_texts.csv_read_verification(objects)


# What customers will do and want next.

def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_country_history(_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.product_recommendations(_lines(spark, data_dir))


def customer_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_return_prediction(_lines(spark, data_dir))
