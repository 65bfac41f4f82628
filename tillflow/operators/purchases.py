"""How customers buy: products bought together, returns of earlier purchases, and cohorts that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import cents_sum
from tillflow.operators.cleaning import TYPED_LINES_SQL, clean_lines, validate
from tillflow.session import checkpoint_root

#: A pair of products counts from one basket in this many.
ONE_BASKET_IN = 200


def product_association_rules(lines: DataFrame, one_in: int = ONE_BASKET_IN) -> DataFrame:
    """Rules between two stock codes that at least one basket in ``one_in`` holds together.

    A basket is the set of stock codes on an invoice's valid lines.  A pair can only be frequent if
    both codes are, and at most ``one_in`` times the mean basket size are: all others go before pairs
    are made, so pairs per basket do not grow with the data.  Both directions of a pair appear.
    """
    checkpoint_root(lines.sparkSession)
    items = clean_lines(lines).select("InvoiceNo", F.col("StockCode").alias("code")).dropna().distinct().checkpoint()
    n = items.select("InvoiceNo").distinct().count()
    codes = items.groupBy("code").agg(F.count("*").alias("with_code")).where(F.col("with_code") * one_in >= n)
    baskets = items.join(codes, "code", "left_semi").groupBy("InvoiceNo").agg(F.collect_list("code").alias("codes"))
    firsts = baskets.select("codes", F.explode("codes").alias("antecedent"))
    pairs = firsts.select("antecedent", F.explode("codes").alias("consequent")).where("antecedent <> consequent")
    together = pairs.groupBy("antecedent", "consequent").agg(F.count("*").alias("baskets")).where(F.col("baskets") * one_in >= n)
    named = lambda code, count: codes.select(F.col("code").alias(code), F.col("with_code").alias(count))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return together.join(named("antecedent", "with_antecedent"), "antecedent").join(named("consequent", "with_consequent"), "consequent").select(
        "antecedent", "consequent", "baskets",
        (F.col("baskets") / F.lit(n)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(n))).alias("lift"),
    )


def returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Every returned line with the same customer's latest earlier purchase of that product.

    Of purchases at the same time the least invoice number counts.  The latest purchase before each
    day is worked out from one row per day, so that a customer and product with very many lines are
    sorted by day and not in one piece.
    """
    cancelled, quantity, price = F.col("InvoiceNo").startswith("C"), F.col("_qty"), F.col("_price")
    usable = validate(lines).where("_customer is not null and _qty is not null and _time is not null and InvoiceNo is not null and StockCode is not null")
    events = usable.where((cancelled & (quantity < 0)) | (~cancelled & (quantity > 0) & (price > 0))).select(
        F.col("_customer").alias("customer"), "StockCode", F.to_date("_time").alias("day"), F.col("_time").alias("at"), "InvoiceNo", F.col("_qty").alias("Quantity")
    )
    group = ["customer", "StockCode"]
    bought = events.where("Quantity > 0").groupBy(*group, "day", "at").agg(F.min("InvoiceNo").alias("InvoiceNo"))
    purchase = F.struct("at", "InvoiceNo")
    days = events.groupBy(*group, "day").agg(F.max(F.when(F.col("Quantity") > 0, F.struct("at"))).alias("last"))
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*group, "day", F.max("last.at").over(before).alias("last_at"))
    carried = earlier.join(bought.select(*group, F.col("at").alias("last_at"), F.col("InvoiceNo").alias("last_invoice")), [*group, "last_at"], "left")

    rows = bought.withColumn("purchase", purchase).withColumn("Quantity", F.lit(None).cast("long")).unionByName(
        events.where("Quantity < 0"), allowMissingColumns=True
    )
    same_day = Window.partitionBy(*group, "day").orderBy(F.unix_seconds("at")).rangeBetween(Window.unboundedPreceding, -1)
    returned = rows.withColumn("purchase", F.max("purchase").over(same_day)).where("Quantity < 0")
    return returned.join(carried, [*group, "day"], "left").select(
        "InvoiceNo", "StockCode", "customer", "Quantity", F.col("at").alias("returned_at"),
        F.coalesce("purchase.InvoiceNo", "last_invoice").alias("purchase_invoice"),
        F.coalesce("purchase.at", "last_at").alias("purchased_at"),
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers that bought again, their sales and their share."""
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    monthly = clean_lines(lines).groupBy("CustomerID", month.alias("month")).agg(cents_sum(F.col("Sales")).alias("sales"))
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), cents_sum(F.col("sales")).alias("total_sales")
    )
    # Each customer buys in the month that names its cohort.
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("retention", F.col("customers") / everyone)


PRODUCT_ASSOCIATION_RULES_SQL = "WITH " + TYPED_LINES_SQL + """,
items AS (SELECT DISTINCT InvoiceNo, StockCode AS code FROM valid WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
codes AS (SELECT code, count(*) AS c FROM items GROUP BY code),
pairs AS (SELECT a.code AS antecedent, b.code AS consequent, count(*) AS baskets
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.code <> b.code GROUP BY 1, 2)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / a.c AS confidence,
       (baskets / a.c) / (b.c / n) AS lift
FROM pairs, total, codes a, codes b
WHERE a.code = antecedent AND b.code = consequent AND baskets * 200 >= n
"""

RETURNS_TO_PURCHASES_SQL = "WITH " + TYPED_LINES_SQL + """,
usable AS (SELECT *, row_number() OVER () AS line FROM typed
           WHERE cust IS NOT NULL AND q IS NOT NULL AND t IS NOT NULL AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
matched AS (
  SELECT r.line, r.InvoiceNo, r.StockCode, r.cust, r.q, r.t, p.InvoiceNo AS purchase_invoice, p.t AS purchased_at,
         row_number() OVER (PARTITION BY r.line ORDER BY p.t DESC NULLS LAST, p.InvoiceNo) AS place
  FROM usable r LEFT JOIN usable p
    ON p.cust = r.cust AND p.StockCode = r.StockCode AND p.t < r.t AND p.q > 0 AND p.p > 0 AND NOT starts_with(p.InvoiceNo, 'C')
  WHERE r.q < 0 AND starts_with(r.InvoiceNo, 'C')
)
SELECT InvoiceNo, StockCode, cust AS customer, q AS Quantity, t AS returned_at, purchase_invoice, purchased_at
FROM matched WHERE place = 1
"""

CUSTOMER_RETENTION_SQL = "WITH " + TYPED_LINES_SQL + """,
monthly AS (SELECT cust, CAST(date_trunc('month', t) AS DATE) AS month, sum(CAST(sales AS DECIMAL(38,2))) AS s FROM valid GROUP BY 1, 2),
firsts AS (SELECT cust, min(month) AS cohort FROM monthly GROUP BY cust),
sizes AS (SELECT cohort, count(*) AS everyone FROM firsts GROUP BY cohort)
SELECT cohort, month, count(*) AS customers, CAST(sum(s) AS DOUBLE) AS total_sales, count(*) / any_value(everyone) AS retention
FROM monthly JOIN firsts USING (cust) JOIN sizes USING (cohort) GROUP BY 1, 2
"""
