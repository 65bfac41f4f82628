"""Golden tests on small hand-made inputs: every reject reason, boundaries and rounding.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillflow.operators import cleaning, notifications

PATH = "gs://shop/day/2010-12-01-Invoice.csv"
HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
LINES = [
    ("1001", "A1", "RED MUG", "6", "2010-12-01 08:26:00", "2.55", "17850.0", "United Kingdom"),
    ("1001", "A1", "RED MUG", "6", "2010-12-01 08:26:00", "2.55", "17850.0", "United Kingdom"),
    ("1002", "A2", 'TRAY, 7" BLUE', "2", "2010-12-01 08:26:19", "3.39", "17850.0", "United Kingdom"),
    ("1003", "A3", "LAMP", "2", "2010-12-01 08:26:10", "10.0", "14000.0", "United Kingdom"),
    ("1004", "A3", "LAMP", "1", "2010-12-01 08:26:20", "10.0", "12583.0", "France"),
    ("1005", "A4", "", "0", "2010-12-01 08:26:05", "4.25", "12583.9", "France"),
    ("1006", "A5", "PIN", "1", "2010-12-01 09:00:00", "2.675", "13047", "EIRE"),
    ("1007", "A1", "RED MUG", "2", "2010-12-02 10:00:00", "2.55", "13047.0", "EIRE"),
    ("C1008", "A1", "RED MUG", "-1", "2010-12-01 08:27:00", "2.55", "17850.0", "United Kingdom"),
    ("1009", "A6", "SAMPLE", "3", "2010-12-01 08:28:00", "0.0", "17850.0", "United Kingdom"),
    ("1010", "A7", "FEE", "1", "2010-12-01 08:28:00", "-5.0", "17850.0", "United Kingdom"),
    ("1011", "A1", "RED MUG", "4", "2010-12-01 08:29:00", "2.55", "", "United Kingdom"),
    ("1012", "A1", "RED MUG", "6.0", "2010-12-01 08:30:00", "2.55", "17850.0", "United Kingdom"),
    ("1013", "A1", "RED MUG", "1", "12/1/2010 8:31", "2.55", "17850.0", "United Kingdom"),
    ("1014", "A1", "RED MUG", "2", "2010-12-02 10:00:00", "2.55", "abc", "EIRE"),
    ("1015", "A1", "RED MUG", "2", "2010-12-02 10:05:00", "free", "13047.0", "EIRE"),
]
REASONS = {
    "C1008": "negative_quantity", "1009": "non_positive_price", "1010": "non_positive_price",
    "1011": "missing_customer", "1012": "bad_quantity", "1013": "bad_timestamp",
    "1014": "bad_customer", "1015": "bad_price",
}
SALES = {"1001": 15.3, "1002": 6.78, "1003": 20.0, "1004": 10.0, "1005": 0.0, "1006": 2.67, "1007": 5.1}


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def lines(spark):
    schema = "file_path string, " + ", ".join(f"{c} string" for c in HEADER)
    return spark.createDataFrame([(PATH, *row) for row in LINES], schema)


def test_sales_per_line(lines):
    got = {(r.InvoiceNo, r.Sales) for r in cleaning.clean_lines(lines).collect()}
    assert got == set(SALES.items())
    assert cleaning.clean_lines(lines).count() == len(SALES) + 1  # the repeated 1001 line stays


def test_cleaned_fields(lines):
    rows = {r.InvoiceNo: r for r in cleaning.clean_lines(lines).collect()}
    assert rows["1002"].Description == 'TRAY  7" BLUE'
    assert rows["1005"].CustomerID == "12583" and rows["1005"].Description == ""
    assert rows["1006"].CustomerID == "13047"


def test_reject_reasons(lines):
    got = {r.InvoiceNo: r.reason for r in cleaning.rejected_lines(lines).collect()}
    assert got == REASONS
    counts = {r.reason: r.rows for r in cleaning.reject_reason_counts(lines).collect()}
    assert sum(counts.values()) == len(LINES)
    assert counts["accepted"] == len(SALES) + 1


def test_rounding_ties_follow_exact_binary_value(spark):
    # Made-up (quantity, price) pairs whose products sit on or near a half cent.
    pairs = [(1, 2.675), (1, 0.125), (1, 2.665), (1, 1.005), (3, 0.335), (7, 1.115)]
    df = spark.createDataFrame(pairs, "Quantity long, UnitPrice double")
    got = [r.Sales for r in df.select(cleaning.line_sales_value().alias("Sales")).collect()]
    assert got == [round(q * p, 2) for q, p in pairs]


NOTICES = [
    '{"bucket": "shop", "name": "day/2010-12-01-Invoice.csv", "size": "812"}',
    '{"bucket": "shop", "name": "day/2010-12-01-Invoice.csv"}',
    '{"bucket": "shop", "name": "day/2010-12-02-Invoice.csv"}',
    '{"bucket": "shop", "name": "day/"}',
    '{"bucket": "shop", "name": "day/UPPER.CSV"}',
    '{"bucket": "shop"}',
    "{'bucket': 'shop', 'name': 'day/quotes.csv'}",
    "not json",
    '{"bucket": "shop", "name": null}',
    '{"bucket": 7, "name": "day/number-bucket.csv"}',
    '{"bucket": "shop", "name": "day/cut.csv"',
]


@pytest.fixture(scope="module")
def notices(spark):
    base = dt.datetime(2010, 12, 2, 0, 0, 0)
    rows = [(i, base + dt.timedelta(seconds=i), None, data) for i, data in enumerate(NOTICES)]
    schema = ("message_id long, publish_time timestamp, attributes struct<eventType:string, objectId:string>, "
              "data string")
    return spark.createDataFrame(rows, schema)


def test_notification_paths(notices):
    assert notifications.notification_paths(notices).count() == 5
    csv = [r.path for r in notifications.csv_notification_paths(notices).collect()]
    assert len(csv) == 3
    distinct = {r.path: (r.messages, r.first_seen) for r in notifications.distinct_notified_files(notices).collect()}
    assert distinct == {
        "gs://shop/day/2010-12-01-Invoice.csv": (2, dt.datetime(2010, 12, 2, 0, 0, 0)),
        "gs://shop/day/2010-12-02-Invoice.csv": (1, dt.datetime(2010, 12, 2, 0, 0, 2)),
    }


def test_only_one_strict_json_object_names_a_path(spark):
    from tillflow.operators.notifications import notification_paths

    good = '{"bucket": "b", "name": "n.csv"}'
    # Made-up messages, some of them deliberately broken.
    messages = ["\n" + good + "\n", '{"bucket": "a", "bucket": "b", "name": "n.csv"}', good + good, good + "," + good,
                good + " zzz }", '{"bucket": 7, "name": "n.csv"}', "{'bucket': 'b', 'name': 'n.csv'}", "", None]
    rows = spark.createDataFrame(list(enumerate(messages)), "message_id long, data string").selectExpr("*", "current_timestamp() AS publish_time")
    assert [(r.message_id, r.path) for r in notification_paths(rows).orderBy("message_id").collect()] == [(0, "gs://b/n.csv"), (1, "gs://b/n.csv")]


def test_splits_keep_every_value(spark):
    import tempfile

    from tillflow.operators import splitting

    texts = ["two\nlines", "\\N", 'say "x"', "  edge  ", "", None]
    rows = [("1", "A", text, "1", "2024-01-08 10:00:00", "1.0", "1.0", "France", None) for text in texts]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*splitting.SPLIT_COLUMNS, "Date"]))
    out = tempfile.mkdtemp(prefix="split-") + "/days"
    splitting.split_by_day(lines, out)
    back = splitting.read_split(spark, out, splitting.day_split_schema())
    assert sorted(map(str, texts)) == sorted(str(r.Description) for r in back.collect())
    assert [r.rows for r in splitting.split_manifest(back).collect()] == [len(texts)]


def test_huge_amounts_leave_other_totals_exact(spark):
    from tillflow.functions.money import cents_sum

    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e300), ("b", 1.0), ("c", None)], "k string, x double")
    assert dict(map(tuple, rows.groupBy("k").agg(cents_sum(rows.x)).collect())) == {"a": 0.3, "b": 1e300, "c": None}
