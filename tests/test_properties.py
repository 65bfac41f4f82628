"""Property tests on generated inputs (all values are made up by the generators)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions.money import round_cents
from tillflow.operators import cleaning

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.one_of(
    st.decimals(min_value=0, max_value=10_000, places=3).map(float),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(min_value=0, max_value=100_000), prices), min_size=1, max_size=300))
def test_cent_rounding_equals_python_round(spark, values):
    df = spark.createDataFrame([(float(q) * p,) for q, p in values], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    expected = [round(float(q) * p, 2) for q, p in values]
    assert all(g == e or (math.isnan(g) and math.isnan(e)) for g, e in zip(got, expected))


texts = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "6", " 12 ", "6.0", "-3", "+4", "1e3", "nan", "inf", "free", "2.675", "0", "0.0",
                     "17850.0", "N/A", "2023-03-04 08:05:00", "3/4/2023 8:05", "2023-02-30 10:00:00", "TBD",
                     "99999999999999999999", "United Kingdom", "united kingdom "]),
    st.text(max_size=12),
)
rows = st.lists(st.tuples(*[texts] * 8), min_size=1, max_size=60)


@SETTINGS
@given(lines=rows)
def test_every_line_is_accepted_or_rejected_once(spark, lines):
    columns = cleaning.CSV_COLUMNS
    schema = "file_path string, " + ", ".join(f"{c} string" for c in columns)
    df = spark.createDataFrame([("gs://shop/generated.csv", *r) for r in lines], schema)
    accepted = cleaning.clean_lines(df).count()
    rejected = cleaning.rejected_lines(df).count()
    assert accepted + rejected == len(lines)
    counts = {r["reason"]: r["rows"] for r in cleaning.reject_reason_counts(df).collect()}
    assert sum(counts.values()) == len(lines)
    assert counts.get(cleaning.ACCEPTED, 0) == accepted
    assert set(counts) <= {cleaning.ACCEPTED, *cleaning.REASONS}


keyed = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B ", None]), st.one_of(st.none(), st.integers(-10**9, 10**9))),
    min_size=1, max_size=80,
)
