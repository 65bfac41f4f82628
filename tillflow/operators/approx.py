"""Approximate summaries for large-scale dashboards.

* Distinct customers use mergeable HyperLogLog sketches (``hll_sketch_agg``):
  a sketch per (hour, country) can be stored and re-merged into days or
  regions without rescanning lines.  At small counts the sketch keeps exact
  coupons, so counts below a few hundred are exact; above, the relative
  error is about 0.8% at ``lg_k = 14``.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group,
  merged across tasks), with rank error ``1 / accuracy``.
* Frequent stock codes: the number of distinct codes is bounded by the
  catalogue, so exact per-code counts (combined map-side) followed by a top-k
  are both cheaper and more accurate than a frequency sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.cleaning import TYPED_LINES_SQL, clean_lines
from tillflow.operators.windows import WINDOW_1H


def approx_distinct_customers_hourly(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per hour and country."""
    return (
        clean_lines(lines)
        .groupBy(F.window("InvoiceDate", WINDOW_1H).alias("w"), F.col("Country").alias("country"))
        .agg(F.hll_sketch_agg("CustomerID", lg_k).alias("_sketch"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "country",
            F.hll_sketch_estimate("_sketch").alias("customers"),
        )
    )


def approx_line_sales_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count with approximate median and 95th percentile of line sales per country."""
    return (
        clean_lines(lines)
        .groupBy(F.col("Country").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("Sales", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_top_stock_codes(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent stock codes among valid lines, with their line counts."""
    counts = clean_lines(lines).groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("StockCode").asc_nulls_last()).limit(n)


APPROX_DISTINCT_CUSTOMERS_HOURLY_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT time_bucket(INTERVAL '1 hour', t, TIMESTAMP '1970-01-01 00:00:00') AS window_start,
       time_bucket(INTERVAL '1 hour', t, TIMESTAMP '1970-01-01 00:00:00') + INTERVAL '1 hour' AS window_end,
       country_key AS country, count(DISTINCT cust) AS customers
FROM valid GROUP BY 1, 2, 3
"""
