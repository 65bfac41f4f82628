"""Splitting an invoice export into one dataset folder per day or per country.

Splits do not clean: every column keeps its text, spaces included.  The day
split parses ``InvoiceDate`` (``yyyy-MM-dd HH:mm:ss``, else ``M/d/yyyy H:mm``)
and adds ``Date``; rows whose time does not parse keep a null ``Date`` and are
written to the null partition rather than lost.

A split is one scan, one shuffle on the partition value and one partitioned
write.  The shuffle is a rebalance: adaptive execution sizes the writer
tasks from the bytes actually shuffled, merging small values into one task
and splitting a hot value (one country may hold most lines) over several,
so files are neither tiny nor huge whatever the data volume.  Hash
partitioning is deterministic, so a retried task rewrites the same rows.
Only the partitions written are replaced (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from tillflow.functions.parsing import parse_split_time

SPLIT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
LINE_COLUMNS = ["file_path", *SPLIT_COLUMNS, "Date"]

# Splits are Parquet by default, which keeps every value.  CSV is offered for
# other readers; it cannot tell the text \N from a missing value.
# Its settings keep all other text: quotes doubled inside quoted fields,
# edge spaces kept, and empty text distinct from a missing value, which is
# written as the marker \N.
NULL_MARKER = "\\N"
CSV_WRITE_OPTIONS = {
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": "", "mode": "FAILFAST", "multiLine": "true"}


def with_split_time(lines: DataFrame) -> DataFrame:
    """Replace ``InvoiceDate`` with its parsed time and add ``Date`` (null when unparsed)."""
    parsed = parse_split_time("InvoiceDate")
    return lines.withColumn("InvoiceDate", parsed).withColumn("Date", F.to_date(F.col("InvoiceDate")))


def invoice_day(lines: DataFrame) -> DataFrame:
    """Each distinct invoice time text with its parsed time and day."""
    texts = lines.select("InvoiceDate").where(F.col("InvoiceDate").isNotNull()).distinct()
    parsed = parse_split_time("InvoiceDate")
    return texts.select("InvoiceDate", parsed.alias("parsed"), F.to_date(parsed).alias("Date"))


def distinct_days(lines: DataFrame) -> DataFrame:
    """The days a day split would create folders for, with their line counts."""
    day = F.to_date(parse_split_time("InvoiceDate"))
    return lines.groupBy(day.alias("Date")).agg(F.count(F.lit(1)).alias("lines"))


def slice_country(lines: DataFrame, country: str) -> DataFrame:
    """All raw lines whose ``Country`` equals ``country`` exactly (case and spaces count)."""
    return lines.where(F.col("Country") == F.lit(country)).select(*LINE_COLUMNS)


def slice_day(lines: DataFrame, day: dt.date | str) -> DataFrame:
    """All raw lines whose invoice time falls on ``day``."""
    target = F.lit(day).cast("date") if isinstance(day, str) else F.lit(day)
    return lines.where(F.to_date(parse_split_time("InvoiceDate")) == target).select(*LINE_COLUMNS)


def first_days(lines: DataFrame, n: int = 1) -> DataFrame:
    """Day-split rows limited to the ``n`` earliest non-null invoice days.

    The kept days are found by a top-k over distinct days; that side holds at
    most ``n`` rows, so it is broadcast into a semi join.
    """
    framed = with_split_time(lines)
    days = framed.select("Date").where(F.col("Date").isNotNull()).distinct().orderBy("Date").limit(n)
    return framed.join(F.broadcast(days), "Date", "left_semi")


def write_split(
    df: DataFrame,
    out: str,
    part: str,
    fmt: str = "parquet",
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write ``df`` as one folder per value of ``part``, replacing only those folders."""
    writer = (
        df.hint("rebalance", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(part)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(fmt).save(out)


def day_split_schema() -> StructType:
    fields = [StructField(c, TimestampType() if c == "InvoiceDate" else StringType()) for c in SPLIT_COLUMNS]
    return StructType([*fields, StructField("Date", DateType())])


def country_split_schema() -> StructType:
    return StructType([StructField(c, StringType()) for c in [*SPLIT_COLUMNS, "Date"]])


def split_by_day(lines: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Write one uncleaned folder per invoice day (``Date=yyyy-MM-dd``), null day included."""
    write_split(with_split_time(lines).select(*SPLIT_COLUMNS, "Date"), out, "Date", fmt)


def split_first_days(lines: DataFrame, out: str, n: int = 1, fmt: str = "parquet") -> None:
    """Write the day split of the ``n`` earliest invoice days only."""
    write_split(first_days(lines, n).select(*SPLIT_COLUMNS, "Date"), out, "Date", fmt)


def split_by_country(lines: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Write one uncleaned folder per exact country text.

    Empty and missing countries share the default (null) partition.
    """
    write_split(lines.select(*SPLIT_COLUMNS, "Date"), out, "Country", fmt)


def read_split(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a split dataset back, with its partition column typed by ``schema``."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def split_manifest(split: DataFrame, part: str = "Date") -> DataFrame:
    """Rows written per partition value of a split dataset."""
    return split.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))


def split_files(split: DataFrame, part: str = "Date") -> DataFrame:
    """Rows per partition value and data file actually written."""
    return split.groupBy(part, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) for the split's time parsing.
SPLIT_TIME_SQL = r"""
coalesce(
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
       THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END)
"""

INVOICE_DAY_SQL = f"""
SELECT InvoiceDate, {SPLIT_TIME_SQL} AS parsed, CAST({SPLIT_TIME_SQL} AS DATE) AS Date
FROM (SELECT DISTINCT InvoiceDate FROM invoice_lines WHERE InvoiceDate IS NOT NULL)
"""

DISTINCT_DAYS_SQL = f"""
SELECT CAST({SPLIT_TIME_SQL} AS DATE) AS Date, count(*) AS lines FROM invoice_lines GROUP BY 1
"""

SLICE_COUNTRY_SQL = """
SELECT file_path, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, Date
FROM invoice_lines WHERE Country = 'France'
"""

SLICE_DAY_SQL = f"""
SELECT file_path, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, Date
FROM invoice_lines WHERE CAST({SPLIT_TIME_SQL} AS DATE) = DATE '2023-03-14'
"""

DAY_SPLIT_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, {SPLIT_TIME_SQL} AS InvoiceDate, UnitPrice, CustomerID,
       Country, CAST({SPLIT_TIME_SQL} AS DATE) AS Date
FROM invoice_lines WHERE contains(file_path, '/by_country/')
"""

COUNTRY_SPLIT_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       CASE WHEN Country = '' THEN NULL ELSE Country END AS Country, Date
FROM invoice_lines WHERE contains(file_path, '/by_day/')
"""

FIRST_DAYS_SPLIT_SQL = f"""
WITH framed AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, {SPLIT_TIME_SQL} AS InvoiceDate, UnitPrice, CustomerID,
         Country, CAST({SPLIT_TIME_SQL} AS DATE) AS Date
  FROM invoice_lines WHERE contains(file_path, '/by_country/')
)
SELECT * FROM framed WHERE Date IN (SELECT DISTINCT Date FROM framed WHERE Date IS NOT NULL ORDER BY Date LIMIT 1)
"""

SPLIT_MANIFEST_SQL = f"""
SELECT CAST({SPLIT_TIME_SQL} AS DATE) AS Date, count(*) AS rows
FROM invoice_lines WHERE contains(file_path, '/by_country/') GROUP BY 1
"""
