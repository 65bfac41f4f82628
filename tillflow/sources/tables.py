"""Batch sources: the Parquet tables the jobs read.

The bucket's invoice CSV objects are available as the ``invoice_lines``
table, one row per CSV data line keyed by ``file_path``; the bucket listing is
``invoice_files``; delivered notification messages are ``file_notices``; the
two summary sinks and the keyed store reports complete the set.  Partner shops
drop their files in a second bucket: ``csv_objects`` and ``csv_notices``.

Times in these tables are naive UTC wall-clock values (``timestamp_ntz``).
They are read as session timestamps in a UTC session, so that windows and
arithmetic on them agree with the invoice times parsed from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillflow.session import table_path, use_utc

INVOICE_LINES = "invoice_lines"
INVOICE_FILES = "invoice_files"
FILE_NOTICES = "file_notices"
COUNTRY_SINK = "country_window_sales"
CUSTOMER_SINK = "customer_window_sales"
KEY_VALUES = "key_values"
CSV_OBJECTS = "csv_objects"
CSV_NOTICES = "csv_notices"


def as_session_time(df: DataFrame) -> DataFrame:
    """Read every ``timestamp_ntz`` column as a session (UTC) timestamp."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with its times as UTC session timestamps."""
    use_utc(spark)
    return as_session_time(spark.read.parquet(table_path(data_dir, name)))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES)


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_FILES)


def file_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILE_NOTICES)


def summary_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both summary sinks as one table, with ``sink`` naming the source table."""
    country = read_table(spark, data_dir, COUNTRY_SINK).withColumn("sink", F.lit("country"))
    customer = read_table(spark, data_dir, CUSTOMER_SINK).withColumn("sink", F.lit("customer"))
    return country.unionByName(customer)


def key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEY_VALUES)


def csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner shops' CSV objects, each with its whole text as ``body``."""
    return read_table(spark, data_dir, CSV_OBJECTS)
