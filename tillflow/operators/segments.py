"""Customer segments and a next-week sales forecast, from valid invoice lines.

Segmentation scores each customer 1 to 5 on recency, frequency and spend
(RFM).  Score boundaries are the customer quintiles of each measure, taken
with ``percentile_approx`` (a mergeable summary), so no task ever sorts all
customers; the twelve boundary values come back as one small row and are
applied as plain comparisons.

The forecast is a seasonal average: each of the seven days after the last
invoice day is forecast as the mean sales of the same weekday over the four
preceding weeks, a day without sales counting as zero.  Only the last 28
days are aggregated, per country and weekday.

Both read the lines once: the rows per customer, and per country and day,
are checkpointed before their bounds are worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import cents_parts, joined_cents
from tillflow.operators.cleaning import clean_lines
from tillflow.operators.reports import customer_recency_frequency
from tillflow.session import checkpoint_root

QUINTILES = [0.2, 0.4, 0.6, 0.8]
SEASON_WEEKS = 4
HORIZON_DAYS = 7

# Segment rules on (recency, frequency, monetary) scores; the first match wins.
SEGMENT_RULES = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 4"),
    ("big_spenders", "m >= 5"),
    ("new", "r >= 4 AND f <= 2"),
    ("promising", "r >= 3"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("hibernating", "r <= 2 AND f <= 2 AND m >= 3"),
    ("lost", "TRUE"),
]


def _score(value: Column, cuts: list[float]) -> Column:
    """1-5 score of ``value``: one more than the number of quintile boundaries it exceeds."""
    above = [F.when(value > F.lit(c), 1).otherwise(0) for c in cuts]
    total = F.lit(1)
    for term in above:
        total = total + term
    return total.cast("int")


def _segment() -> Column:
    result = None
    for name, rule in SEGMENT_RULES:
        result = F.when(F.expr(rule), F.lit(name)) if result is None else result.when(F.expr(rule), F.lit(name))
    return result


def customer_segments(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row per customer with valid lines: RFM inputs, 1-5 scores and a segment.

    Recency is the number of days from the customer's last purchase to the
    last invoice day in the data (0 for a purchase on that day); a more
    recent purchase scores higher.
    """
    checkpoint_root(lines.sparkSession)
    rfm = customer_recency_frequency(lines).withColumn("_last_day", F.to_date("last_purchase")).checkpoint()
    bounds = rfm.agg(
        F.max("_last_day").alias("last_day"),
        F.percentile_approx(F.unix_date("_last_day"), QUINTILES, accuracy).alias("r_cuts"),
        F.percentile_approx("invoices", QUINTILES, accuracy).alias("f_cuts"),
        F.percentile_approx("total_sales", QUINTILES, accuracy).alias("m_cuts"),
    ).first()
    if bounds is None or bounds["last_day"] is None:
        r_cuts = f_cuts = m_cuts = [0.0] * len(QUINTILES)
        last_day = F.current_date()
    else:
        r_cuts, f_cuts, m_cuts = ([float(c) for c in bounds[k]] for k in ("r_cuts", "f_cuts", "m_cuts"))
        last_day = F.lit(bounds["last_day"])
    scored = rfm.select(
        "customer",
        F.datediff(last_day, F.col("_last_day")).alias("recency_days"),
        "invoices",
        "total_sales",
        _score(F.unix_date("_last_day"), r_cuts).alias("r"),
        _score(F.col("invoices"), f_cuts).alias("f"),
        _score(F.col("total_sales"), m_cuts).alias("m"),
    )
    return scored.select(
        "customer", "recency_days", "invoices", "total_sales",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        _segment().alias("segment"),
    )


def daily_country_sales_forecast(
    lines: DataFrame, weeks: int = SEASON_WEEKS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast sales per country for each of the ``horizon`` days after the last invoice day.

    forecast = (sales on the same weekday in the last ``weeks`` weeks) / ``weeks``,
    in cents; ``history_days`` is the number of those weekdays that had sales.
    Every country with valid lines gets every forecast day.
    """
    checkpoint_root(lines.sparkSession)
    exact, large = cents_parts(F.col("Sales"))
    daily = (
        clean_lines(lines)
        .groupBy(F.to_date("InvoiceDate").alias("day"), F.col("Country").alias("country"))
        .agg(exact.alias("_exact"), large.alias("_large"))
        .checkpoint()
    )
    last = daily.agg(F.max("day").alias("last_day")).first()
    last_day = last["last_day"] if last is not None else None
    if last_day is None:
        return daily.select(
            "country", F.col("day"), F.lit(None).cast("double").alias("forecast_sales"),
            F.lit(0).cast("bigint").alias("history_days"),
        ).where(F.lit(False))
    end = F.lit(last_day)
    recent = daily.where(F.col("day") > F.date_sub(end, 7 * weeks))
    per_weekday = recent.groupBy("country", F.dayofweek("day").alias("_dow")).agg(
        joined_cents(F.sum("_exact") / F.lit(weeks), F.sum("_large") / F.lit(weeks)).alias("_mean"),
        F.count(F.lit(1)).alias("history_days"),
    )
    horizon_days = daily.select("country").distinct().select(
        "country", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("day")
    )
    return horizon_days.join(
        per_weekday, (horizon_days.country == per_weekday.country) & (F.dayofweek(horizon_days.day) == per_weekday._dow),
        "left",
    ).select(
        horizon_days.country,
        horizon_days.day,
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("forecast_sales"),
        F.coalesce(F.col("history_days"), F.lit(0)).cast("bigint").alias("history_days"),
    )
