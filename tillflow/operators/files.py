"""Reports on the bucket listing: missing uploads, headers, arrival lag, lateness.

All work on per-file rows (one row per listed object), and join invoice
lines only after reducing them to one row per file, so the joins stay at the
size of the listing however many lines the files hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.parsing import parse_strict_time
from tillflow.operators.cleaning import CSV_COLUMNS, TYPED_LINES_SQL, clean_lines
from tillflow.operators.notifications import CSV_SUFFIX
from tillflow.session import checkpoint_root

# Object names of day files: by_day/STORE/yyyy-MM-dd-Invoice.csv
DAY_FILE_PATTERN = r"^by_day/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-Invoice\.csv$"


def missing_day_files(files: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Store days in ``[first_day, last_day]`` without an uploaded day file.

    Each store seen in a day file name expands to its calendar of days (a
    generator per store row, not a join against a calendar table), and the
    days that have a file are removed with an anti join.
    """
    name = F.col("object_name")
    day_files = files.where(name.rlike(DAY_FILE_PATTERN)).select(
        F.regexp_extract(name, DAY_FILE_PATTERN, 1).alias("store"),
        F.to_date(F.try_to_timestamp(F.regexp_extract(name, DAY_FILE_PATTERN, 2), F.lit("yyyy-MM-dd"))).alias("day"),
    )
    have = day_files.where(F.col("day").isNotNull()).distinct()
    first = F.lit(str(first_day)).cast("date")
    last = F.lit(str(last_day)).cast("date")
    calendar = day_files.select("store").distinct().select(
        "store", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return calendar.join(have, ["store", "day"], "left_anti")


def csv_header_check(files: DataFrame) -> DataFrame:
    """Classify each CSV object's header: standard, day, reordered, missing or unexpected.

    Columns must be bound by header name; a reordered header read by
    position would silently swap fields.
    """
    csv_files = files.where(F.col("object_name").endswith(".csv") | F.col("object_name").endswith(".CSV"))
    names = F.split(F.col("header"), ",", -1)
    standard = F.array(*[F.lit(c) for c in CSV_COLUMNS])
    day = F.array(*[F.lit(c) for c in [*CSV_COLUMNS, "Date"]])
    layout = (
        F.when(F.col("header").isNull(), "missing")
        .when(names == standard, "standard")
        .when(names == day, "day")
        .when(F.array_sort(names) == F.array_sort(standard), "reordered")
        .when(F.array_sort(names) == F.array_sort(day), "reordered")
        .otherwise("unexpected")
    )
    return csv_files.select("file_path", layout.alias("layout"))


def file_arrival_lag(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each listed file with lines: its newest invoice time and upload lag in seconds."""
    per_file = lines.groupBy("file_path").agg(
        F.max(parse_strict_time("InvoiceDate")).alias("newest_invoice"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = files.select("file_path", "created_at").join(per_file, "file_path", "inner")
    lag_us = F.unix_micros("created_at") - F.unix_micros("newest_invoice")
    return joined.select(
        "file_path", "created_at", "newest_invoice", "lines",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


# A re-upload repeats an object under a name with a copy number: "X [1].csv".
COPY_SUFFIX_PATTERN = r" \[[0-9]+\](\.csv)$"
_FINGERPRINT_MODULUS = 2147483647


def reuploaded_files(lines: DataFrame) -> DataFrame:
    """Objects uploaded again under a copy name, whose lines are counted twice.

    Files are grouped by their name without the copy number.  Each file is
    first reduced to its line count and an order-independent fingerprint of
    its lines (two sums of row hashes), so a group is compared on a few
    per-file rows, never on lines.  ``identical`` is true when every copy has
    the same line count and fingerprints as the others.
    """
    columns = [F.coalesce(F.col(c), F.lit("\u0000")) for c in CSV_COLUMNS]
    modulus = F.lit(_FINGERPRINT_MODULUS)
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.pmod(F.xxhash64(*columns), modulus)).alias("_f1"),
        F.sum(F.pmod(F.hash(*columns), modulus)).alias("_f2"),
    )
    canonical = F.regexp_replace("file_path", COPY_SUFFIX_PATTERN, "$1")
    groups = per_file.groupBy(canonical.alias("canonical_path")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_lines").alias("min_lines"),
        F.max("_lines").alias("max_lines"),
        (F.count_distinct("_lines", "_f1", "_f2") == 1).alias("identical"),
    )
    return groups.where(F.col("copies") >= 2)


def late_lines(files: DataFrame, lines: DataFrame, delay: str = "1 day", width_seconds: int = 20) -> DataFrame:
    """Valid lines a windowed stream would drop as late, when files arrive in listing order.

    Files with the same ``created_at`` form one micro-batch.  Before a batch
    the watermark is the newest valid invoice time of all earlier batches
    minus ``delay``; a line is late if its window ends at or before it.

    Lines are read once and reduced to one row per (file, window) holding
    the line count and the newest time; these rows are checkpointed, and
    everything after that works on them and on per-file rows.  The running maximum over batches is
    taken in two levels so that no task holds every batch: per creation day
    (a window over days, whose number is bounded by the calendar, not by the
    data), then within each day.
    """
    csv_files = files.where(F.col("object_name").endswith(CSV_SUFFIX)).select("file_path", "created_at")
    window_end = F.timestamp_seconds(
        (F.floor(F.unix_seconds("InvoiceDate") / F.lit(width_seconds)) + F.lit(1)) * F.lit(width_seconds)
    )
    checkpoint_root(lines.sparkSession)
    per_window = (
        clean_lines(lines)
        .groupBy("file_path", window_end.alias("_end"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("InvoiceDate").alias("_newest"))
        .checkpoint()
    )
    per_file = per_window.groupBy("file_path").agg(F.max("_newest").alias("_newest"))
    batches = (
        csv_files.join(per_file, "file_path", "left")
        .groupBy("created_at")
        .agg(F.max("_newest").alias("_newest"))
        .withColumn("_day", F.to_date("created_at"))
    )
    days = batches.groupBy("_day").agg(F.max("_newest").alias("_day_newest"))
    before_day = days.select(
        "_day",
        F.max("_day_newest").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_days"),
    )
    within_day = Window.partitionBy("_day").orderBy("created_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        batches.withColumn("_prior_batches", F.max("_newest").over(within_day))
        .join(before_day, "_day")
        .select(
            "created_at",
            (F.greatest("_prior_days", "_prior_batches") - F.expr(f"INTERVAL {delay}")).alias("_watermark"),
        )
    )
    file_marks = csv_files.join(marks, "created_at").select("file_path", "_watermark")
    return (
        per_window.join(file_marks, "file_path")
        .where(F.col("_end") <= F.col("_watermark"))
        .groupBy("file_path")
        .agg(F.sum("_n").alias("late_lines"))
    )


MISSING_DAY_FILES_SQL = r"""
WITH day_files AS (
  SELECT regexp_extract(object_name, '^by_day/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-Invoice\.csv$', 1) AS store,
         CAST(try_strptime(regexp_extract(object_name, '^by_day/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-Invoice\.csv$', 2), '%Y-%m-%d') AS DATE) AS day
  FROM invoice_files WHERE regexp_matches(object_name, '^by_day/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-Invoice\.csv$')
),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-02', DATE '2023-12-25', INTERVAL 1 DAY) t(d)),
stores AS (SELECT DISTINCT store FROM day_files)
SELECT s.store, c.day FROM stores s, cal c
WHERE NOT EXISTS (SELECT 1 FROM day_files f WHERE f.store = s.store AND f.day = c.day)
"""

CSV_HEADER_CHECK_SQL = """
WITH f AS (
  SELECT file_path, header, string_split(header, ',') AS names FROM invoice_files
  WHERE object_name LIKE '%.csv' OR object_name LIKE '%.CSV'
)
SELECT file_path,
  CASE WHEN header IS NULL THEN 'missing'
       WHEN names = ['InvoiceNo','StockCode','Description','Quantity','InvoiceDate','UnitPrice','CustomerID','Country'] THEN 'standard'
       WHEN names = ['InvoiceNo','StockCode','Description','Quantity','InvoiceDate','UnitPrice','CustomerID','Country','Date'] THEN 'day'
       WHEN list_sort(names) = list_sort(['InvoiceNo','StockCode','Description','Quantity','InvoiceDate','UnitPrice','CustomerID','Country']) THEN 'reordered'
       WHEN list_sort(names) = list_sort(['InvoiceNo','StockCode','Description','Quantity','InvoiceDate','UnitPrice','CustomerID','Country','Date']) THEN 'reordered'
       ELSE 'unexpected' END AS layout
FROM f
"""

FILE_ARRIVAL_LAG_SQL = r"""
WITH per_file AS (
  SELECT file_path,
         max(CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END) AS newest_invoice,
         count(*) AS lines
  FROM invoice_lines GROUP BY file_path
)
SELECT f.file_path, f.created_at, p.newest_invoice, p.lines,
       CAST(floor((epoch_us(f.created_at) - epoch_us(p.newest_invoice)) / 1000000) AS BIGINT) AS lag_seconds
FROM invoice_files f JOIN per_file p ON f.file_path = p.file_path
"""

LATE_LINES_SQL = "WITH " + TYPED_LINES_SQL + """,
files AS (SELECT file_path, created_at FROM invoice_files WHERE object_name LIKE '%.csv'),
per_file AS (SELECT file_path, max(t) AS newest FROM valid GROUP BY 1),
batches AS (SELECT f.created_at, max(p.newest) AS newest FROM files f LEFT JOIN per_file p USING (file_path) GROUP BY 1),
marks AS (
  SELECT created_at,
         max(newest) OVER (ORDER BY created_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS wm
  FROM batches
)
SELECT v.file_path, count(*) AS late_lines
FROM valid v JOIN files f USING (file_path) JOIN marks m USING (created_at)
WHERE time_bucket(INTERVAL '20 seconds', v.t, TIMESTAMP '1970-01-01 00:00:00') + INTERVAL '20 seconds' <= m.wm
GROUP BY 1
"""
