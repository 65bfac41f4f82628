"""Queries without reference SQL, against brute-force pandas versions: segments, forecast, re-uploads."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tillflow.operators import segments
from tillflow.operators.cleaning import clean_lines
from tillflow.sources import tables


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return tables.invoice_lines(spark, odd_dir)


def test_every_customer_scored_once(spark, lines):
    seg = segments.customer_segments(lines).toPandas()
    clean = clean_lines(lines).select("CustomerID").distinct().toPandas()
    assert sorted(seg["customer"]) == sorted(clean["CustomerID"])
    for col in ("r_score", "f_score", "m_score"):
        assert seg[col].between(1, 5).all()
    assert set(seg["segment"]) <= {name for name, _ in segments.SEGMENT_RULES}
    assert (seg["recency_days"] >= 0).all() and (seg["recency_days"] == 0).any()


def test_scores_follow_the_measures(spark, lines):
    seg = segments.customer_segments(lines).toPandas()
    # A customer with more invoices never gets a lower frequency score.
    ordered = seg.sort_values("invoices")
    assert ordered["f_score"].is_monotonic_increasing
    ordered = seg.sort_values("total_sales")
    assert ordered["m_score"].is_monotonic_increasing
    ordered = seg.sort_values("recency_days", ascending=False)
    assert ordered["r_score"].is_monotonic_increasing


def test_forecast_matches_brute_force(spark, lines):
    got = segments.daily_country_sales_forecast(lines).toPandas()
    clean = clean_lines(lines).select("InvoiceDate", "Country", "Sales").toPandas()
    clean["day"] = pd.to_datetime(clean["InvoiceDate"]).dt.date
    cents = (clean["Sales"] * 100).round().astype("int64")
    clean["cents"] = cents
    daily = clean.groupby(["day", "Country"])["cents"].sum()
    last = max(d for d, _ in daily.index)
    expected = {}
    for country in {c for _, c in daily.index}:
        for ahead in range(1, 8):
            day = last + dt.timedelta(days=ahead)
            same = [day - dt.timedelta(days=7 * w) for w in range(1, 5)]
            total = sum(daily.get((d, country), 0) for d in same)
            exact = Decimal(int(total)) / Decimal(400)
            expected[(country, day)] = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert len(got) == len(expected)
    for row in got.itertuples():
        assert row.forecast_sales == pytest.approx(expected[(row.country, row.day)], abs=1e-9)


def test_reuploaded_files_match_brute_force(spark, odd_dir):
    import re

    from tillflow.operators.files import reuploaded_files

    raw = tables.invoice_lines(spark, odd_dir).toPandas()
    columns = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    contents = {}
    for path, group in raw.groupby("file_path"):
        rows = sorted(tuple("\x00" if v is None else v for v in row) for row in group[columns].itertuples(index=False))
        contents[path] = rows
    groups = {}
    for path, rows in contents.items():
        groups.setdefault(re.sub(r" \[[0-9]+\](\.csv)$", r"\1", path), []).append(rows)
    expected = {
        name: (len(copies), min(map(len, copies)), max(map(len, copies)), all(c == copies[0] for c in copies))
        for name, copies in groups.items() if len(copies) >= 2
    }
    got = {r.canonical_path: (r.copies, r.min_lines, r.max_lines, r.identical)
           for r in reuploaded_files(tables.invoice_lines(spark, odd_dir)).collect()}
    assert got == expected
    assert got, "the odd-rows tables hold re-uploaded files"


@pytest.fixture(scope="module")
def clean_frame(spark, odd_dir):
    return clean_lines(tables.invoice_lines(spark, odd_dir)).toPandas()


def test_distinct_customers_estimates(spark, odd_dir, clean_frame):
    from tillflow.operators.approx import approx_distinct_customers_hourly

    got = approx_distinct_customers_hourly(tables.invoice_lines(spark, odd_dir)).toPandas()
    frame = clean_frame.assign(hour=pd.to_datetime(clean_frame["InvoiceDate"]).dt.floor("h"))
    exact = frame.groupby(["hour", "Country"])["CustomerID"].nunique()
    assert len(got) == len(exact)
    for row in got.itertuples():
        true = exact[(pd.Timestamp(row.window_start), row.country)]
        if true < 10:
            assert row.customers == true
        else:
            assert abs(row.customers - true) <= 0.05 * true


def test_sales_quantiles_ranks(spark, odd_dir, clean_frame):
    import math

    from tillflow.operators.approx import approx_line_sales_quantiles

    got = approx_line_sales_quantiles(tables.invoice_lines(spark, odd_dir)).toPandas()
    for row in got.itertuples():
        values = sorted(clean_frame.loc[clean_frame["Country"] == row.country, "Sales"])
        n = len(values)
        assert row.n == n
        for q, estimate in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_stock_codes_bounds(spark, odd_dir, clean_frame):
    from tillflow.operators.approx import approx_top_stock_codes

    missing = "\x00missing"
    got = approx_top_stock_codes(tables.invoice_lines(spark, odd_dir)).toPandas().fillna({"StockCode": missing})
    counts = clean_frame.fillna({"StockCode": missing}).groupby("StockCode").size().sort_values(ascending=False)
    total = len(clean_frame)
    assert len(got) == min(20, len(counts)) and got["StockCode"].is_unique
    for row in got.itertuples():
        assert abs(row.lines - counts[row.StockCode]) <= 0.001 * total
    twentieth = counts.iloc[min(20, len(counts)) - 1]
    must = set(counts[counts > twentieth + 0.002 * total].index)
    assert must <= set(got["StockCode"])
