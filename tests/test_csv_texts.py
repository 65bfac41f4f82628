"""Partner CSV objects held as texts, against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re
from collections import Counter, defaultdict

import pytest
from tillflow.operators.cleaning import CSV_COLUMNS, clean_lines
from tillflow.plans import reports
from tillflow.sources import tables


def plain_records(body: str) -> list[list[str]]:
    records = csv.reader(io.StringIO(body, newline=""))
    return [[field.replace("\r", "").replace("\n", "") for field in record] for record in records if record]


# Made-up texts with every irregularity that a file may show.
ODD_TEXTS = {
    "gs://b/by_day/a+b %20 [1].csv": 'StockCode,InvoiceNo,Description\r\n7,1,"a, ""b""\r\nc"\r\n\r\n8,,\r\n9\r\n1,2,3,4,5\r\n',
    "gs://b/empty.csv": "",
    "gs://b/header.csv": "InvoiceNo,Date",
    "gs://b/inch marks.csv": 'InvoiceNo,StockCode,Description\n1,A,12" RULER\n2,B,"7"" x 9"" TRAY"\n3,"C"x"y",5"\n4,D,"open, to\nthe end\n',
    "gs://b/quotes.csv": 'InvoiceNo,Date\n"""","\n"\n"",x\n,\n',
}


@pytest.fixture(scope="module")
def objects(spark, small_dir):
    rows = tables.csv_objects(spark, small_dir).select("file_path", "body", "sent_lines").collect()
    return [row for row in rows if row.file_path.endswith(".csv")]


def test_verification_counts_records(spark, small_dir, objects):
    expected = {}
    for o in objects:
        header, *records = plain_records(o.body) or [[]]
        short = sum(len(record) < len(header) for record in records)
        expected[o.file_path] = (o.sent_lines, len(records), short, None if o.sent_lines is None else o.sent_lines - len(records))
    assert {r[0]: tuple(r[1:]) for r in reports.csv_read_verification(spark, small_dir).collect()} == expected


def plain_time(text: str | None) -> dt.datetime | None:
    for pattern, layout in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d", "%m/%d/%Y %H:%M")):
        if re.fullmatch(pattern, text or ""):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                pass
    return None
