"""Reading invoice CSV objects: header binding, quoting, empty fields, missing files.

The CSV files are written by the test from made-up rows.
"""

from __future__ import annotations

import io
import os
import tempfile

from pyspark.sql import functions as F

from tillflow.sources.csv_files import read_csv_objects, whole_records

STANDARD = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
DAY = STANDARD + ",Date"
SWAPPED = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country,CustomerID"


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def named(spark, listing):
    return spark.createDataFrame([(path,) for path, _ in listing], "file_path string")


def _files():
    folder = tempfile.mkdtemp(prefix="invoice-csv-")
    standard = _write(folder, "FR-Invoice.csv", STANDARD + "\n"
                      '1002,A2,"TRAY, 7"" BLUE",2,2010-12-01 08:26:19,3.39,17850.0,France\n'
                      "1003,A3, LAMP ,2,2010-12-01 08:26:10,10.0,,France\n")
    day = _write(folder, "2010-12-01-Invoice.csv", DAY + "\n"
                 "1001,A1,RED MUG,6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom,2010-12-01\n"
                 "1001,A1,RED MUG,6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom,2010-12-01\n")
    swapped = _write(folder, "EIRE-Invoice.csv", SWAPPED + "\n"
                     "1006,A5,PIN,1,2010-12-01 09:00:00,2.675,EIRE,13047\n")
    header_only = _write(folder, "empty-Invoice.csv", STANDARD + "\n")
    return folder, [(standard, STANDARD), (day, DAY), (swapped, SWAPPED), (header_only, STANDARD)]


def test_columns_bound_by_header_name(spark):
    _, listing = _files()
    lines = read_csv_objects(named(spark, listing))
    rows = {r.InvoiceNo: r for r in lines.collect()}
    assert len(lines.collect()) == 5
    assert rows["1006"].CustomerID == "13047" and rows["1006"].Country == "EIRE"
    assert rows["1002"].Description == 'TRAY, 7" BLUE'
    assert rows["1003"].Description == " LAMP " and rows["1003"].CustomerID == ""
    assert rows["1001"].Date == "2010-12-01" and rows["1002"].Date is None
    paths = {r.file_path.rsplit("/", 1)[-1] for r in lines.select("file_path").distinct().collect()}
    assert paths == {"FR-Invoice.csv", "2010-12-01-Invoice.csv", "EIRE-Invoice.csv"}


def test_missing_objects_are_skipped(spark):
    folder, listing = _files()
    gone = (os.path.join(folder, "deleted-Invoice.csv"), STANDARD)
    assert read_csv_objects(named(spark, [*listing, gone])).count() == 5
    assert read_csv_objects(named(spark, [gone, (None, None)])).count() == 0


def test_any_name_is_read_and_line_breaks_in_quotes_are_removed(spark):
    folder = tempfile.mkdtemp(prefix="invoice-names-")
    text = STANDARD + '\n1,A,"two\nlines",1,2010-12-01 08:26:00,2.5,1.0,France\n'
    names = ["a b.csv", "copy [1].csv", "50%25 + x.csv", "ünï.csv"]
    paths = [_write(folder, name, text) for name in names]
    rows = read_csv_objects(named(spark, [(path, STANDARD) for path in paths])).collect()
    assert sorted(r.file_path.rsplit("/", 1)[-1] for r in rows) == sorted(names)
    assert {r.Description for r in rows} == {"twolines"}


def test_large_objects_are_cut_between_records(spark):
    record = 'x,"a ""b"",\n",12" RULER\r\n'
    text = record * 50
    for size in (1, 7, len(record), 400, 10_000):
        pieces = list(whole_records(io.StringIO(text, newline=""), size))
        assert "".join(pieces) == text and all(piece.endswith("RULER\r\n") for piece in pieces)
    assert list(whole_records(io.StringIO('a\n"b\n', newline=""), 3)) == ["a\n", '"b\n']
    folder = tempfile.mkdtemp(prefix="invoice-large-")
    path = _write(folder, "large.csv", STANDARD + "\n" + "".join(f'{i},A,"{i}, {"wide " * 20}\n",1,,2.5,1.0,12" France\n' for i in range(60_000)))
    lines = read_csv_objects(named(spark, [(path, None)]))
    assert lines.agg(F.count("InvoiceNo"), F.countDistinct("Description"), F.min("Country"), F.max("Country")).first()[:] == (60_000, 60_000, '12" France', '12" France')
