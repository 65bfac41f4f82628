"""Typing, validation and pricing of raw invoice lines.

A raw line is the text of one CSV data line.  A line is *valid* when

* trimmed ``Quantity`` is an integer (``[+-]digits``) in 64-bit range and >= 0
  (zero is kept),
* trimmed ``UnitPrice`` is a finite decimal number > 0,
* trimmed ``CustomerID`` is a non-empty decimal number, and
* ``InvoiceDate`` is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time.

An invalid line carries the first failing check as its reason, in this order:
``bad_quantity``, ``negative_quantity``, ``bad_price``, ``non_positive_price``,
``missing_customer``, ``bad_timestamp``, ``bad_customer``.

Valid lines are priced: ``Sales = quantity * price`` rounded to cents per line,
before any sum.  Parsing, validation and pricing are built-in expressions in
the same generated code stage as the Parquet reader, and each line is parsed
exactly once (see :func:`validate`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import round_cents
from tillflow.functions.parsing import (
    clean_description,
    parse_customer,
    parse_decimal,
    parse_integer,
    parse_strict_time,
    text_or_empty,
)
from tillflow.schemas import CLEAN_LINE

RAW_COLUMNS = [
    "file_path", "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]
CSV_COLUMNS = RAW_COLUMNS[1:]
CLEAN_COLUMNS = [field.name for field in CLEAN_LINE.fields if field.name != "Sales"]
REASONS = [
    "bad_quantity", "negative_quantity", "bad_price", "non_positive_price",
    "missing_customer", "bad_timestamp", "bad_customer",
]
ACCEPTED = "accepted"


def validate(lines: DataFrame, parse_time: Callable[[str], Column] = parse_strict_time) -> DataFrame:
    """Add typed fields (``_qty``, ``_price``, ``_time``, ``_customer``) and ``reason``.

    ``reason`` is null for a valid line.  The raw columns are kept.  ``parse_time``
    reads ``InvoiceDate``; another one admits further time formats.

    The four parsers are evaluated once per line, inside a one-row generator.
    Written as a plain projection, a later ``reason IS NULL`` filter would be
    pushed below it with every regular expression and cast inlined, and a
    filter re-evaluates repeated subexpressions, so each line would be parsed
    several times.  Filters on the generator's typed output stay above it.
    """
    typed = F.struct(
        parse_integer("Quantity").alias("_qty"),
        parse_decimal("UnitPrice").alias("_price"),
        parse_time("InvoiceDate").alias("_time"),
        parse_customer("CustomerID").alias("_customer"),
    )
    parsed = lines.select(*[F.col(c) for c in lines.columns], F.inline(F.array(typed)))
    raw_customer = F.col("CustomerID")
    reason = (
        F.when(F.col("_qty").isNull(), "bad_quantity")
        .when(F.col("_qty") < 0, "negative_quantity")
        .when(F.col("_price").isNull(), "bad_price")
        .when(F.col("_price") <= 0, "non_positive_price")
        .when(raw_customer.isNull() | (F.trim(raw_customer) == ""), "missing_customer")
        .when(F.col("_time").isNull(), "bad_timestamp")
        .when(F.col("_customer").isNull(), "bad_customer")
    )
    return parsed.withColumn("reason", reason)


def line_sales_value() -> F.Column:
    """Sales of a typed line: quantity times price, rounded to cents."""
    return round_cents(F.col("Quantity").cast("double") * F.col("UnitPrice"))


def _typed_projection() -> list:
    return [
        F.col("file_path"),
        F.col("InvoiceNo"),
        F.col("StockCode"),
        clean_description("Description").alias("Description"),
        F.col("_qty").alias("Quantity"),
        F.col("_time").alias("InvoiceDate"),
        F.col("_price").alias("UnitPrice"),
        F.col("_customer").alias("CustomerID"),
        text_or_empty("Country").alias("Country"),
    ]


def clean_lines(lines: DataFrame, parse_time: Callable[[str], Column] = parse_strict_time) -> DataFrame:
    """The valid lines, typed and priced; repeated lines are kept.

    ``Description`` has each comma replaced by a space, ``CustomerID`` is the
    customer number, and ``Country`` is kept as is (null as ``''``).
    """
    return (
        validate(lines, parse_time)
        .where(F.col("reason").isNull())
        .select(*_typed_projection())
        .withColumn("Sales", line_sales_value())
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line once, parsed once, with ``outcome`` ``accepted`` or ``rejected``.

    An accepted line has the columns of :func:`clean_lines`.  A rejected one has those of
    :func:`rejected_lines` in the struct ``rejected``, and the others are null.
    """
    good = F.col("reason").isNull()
    typed = validate(lines).select(
        F.when(good, "accepted").otherwise("rejected").alias("outcome"),
        *(F.when(good, column).alias(name) for name, column in zip(CLEAN_COLUMNS, _typed_projection())),
        F.when(~good, F.struct(*RAW_COLUMNS, "reason")).alias("rejected"),
    )
    return typed.select("outcome", *CLEAN_COLUMNS, line_sales_value().alias("Sales"), "rejected")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line typed without dropping any: null where a field does not parse."""
    return validate(lines).select(*_typed_projection())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every invalid line, all fields as text, with the first failing check as ``reason``."""
    return validate(lines).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Number of lines per reason, with valid lines counted as ``accepted``."""
    return (
        validate(lines)
        .groupBy(F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def line_sales(lines: DataFrame) -> DataFrame:
    """Sales of each distinct (quantity, unit price) pair among valid lines.

    The pairs are found first (a map-side combined aggregate), then priced, so
    the rounding runs once per pair rather than once per line.
    """
    pairs = clean_lines(lines).select("Quantity", "UnitPrice").distinct()
    return pairs.withColumn("Sales", line_sales_value())


def clean_descriptions(lines: DataFrame) -> DataFrame:
    """Each distinct description text next to its cleaned form."""
    return (
        lines.select("Description").where(F.col("Description").isNotNull()).distinct()
        .withColumn("cleaned", clean_description("Description"))
    )


# Reference SQL (DuckDB) for the validation rules above, shared by the oracle
# queries of this package: the valid lines with their typed fields and Sales.
TYPED_LINES_SQL = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+')
         THEN try_cast(trim(Quantity) AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trim(UnitPrice) AS DOUBLE))
         THEN try_cast(trim(UnitPrice) AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trim(CustomerID) AS DOUBLE))
         THEN CAST(CAST(trunc(try_cast(trim(CustomerID) AS DOUBLE)) AS HUGEINT) AS VARCHAR) END AS cust
  FROM invoice_lines
),
checked AS (
  SELECT *,
    CASE WHEN q IS NULL THEN 'bad_quantity'
         WHEN q < 0 THEN 'negative_quantity'
         WHEN p IS NULL THEN 'bad_price'
         WHEN p <= 0 THEN 'non_positive_price'
         WHEN CustomerID IS NULL OR trim(CustomerID) = '' THEN 'missing_customer'
         WHEN t IS NULL THEN 'bad_timestamp'
         WHEN cust IS NULL THEN 'bad_customer' END AS reason
  FROM typed
),
valid AS (
  SELECT *, CAST(printf('%.2f', CAST(q AS DOUBLE) * p) AS DOUBLE) AS sales,
         coalesce(Country, '') AS country_key
  FROM checked WHERE reason IS NULL
)
"""

CLEAN_INVOICE_LINES_SQL = "WITH " + TYPED_LINES_SQL + r"""
SELECT file_path, InvoiceNo, StockCode, coalesce(replace(Description, ',', ' '), '') AS Description,
       q AS Quantity, t AS InvoiceDate, p AS UnitPrice, cust AS CustomerID,
       coalesce(Country, '') AS Country, sales AS Sales
FROM valid
"""

TYPED_INVOICE_LINES_SQL = "WITH " + TYPED_LINES_SQL + r"""
SELECT file_path, InvoiceNo, StockCode, coalesce(replace(Description, ',', ' '), '') AS Description,
       q AS Quantity, t AS InvoiceDate, p AS UnitPrice, cust AS CustomerID,
       coalesce(Country, '') AS Country
FROM typed
"""

REJECTED_LINES_SQL = "WITH " + TYPED_LINES_SQL + r"""
SELECT file_path, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country, reason
FROM checked WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = "WITH " + TYPED_LINES_SQL + r"""
SELECT coalesce(reason, 'accepted') AS reason, count(*) AS rows FROM checked GROUP BY 1
"""

LINE_SALES_SQL = "WITH " + TYPED_LINES_SQL + r"""
SELECT DISTINCT q AS Quantity, p AS UnitPrice, sales AS Sales FROM valid
"""

CLEAN_DESCRIPTIONS_SQL = r"""
SELECT DISTINCT Description, replace(Description, ',', ' ') AS cleaned
FROM invoice_lines WHERE Description IS NOT NULL
"""
