"""Object notification messages: from JSON metadata to object paths.

Each message's ``data`` is the JSON metadata of one storage object.  A message
*qualifies* when ``data`` is a strict JSON object (Python-style single quotes
are not JSON) whose ``bucket`` and ``name`` are JSON strings; its path is
``gs://bucket/name``.  Other keys are ignored.  The same expressions serve the
batch reports here and the streaming jobs in :mod:`tillflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import allow_repeated_json_keys

SCHEME = "gs://"
CSV_SUFFIX = ".csv"


def _json_string(doc: Column, field: str) -> tuple[Column, Column]:
    """(is a JSON string, its value) of one top-level field of a parsed document."""
    node = F.try_variant_get(doc, f"$.{field}", "variant")
    return F.schema_of_variant(node) == F.lit("STRING"), F.try_variant_get(doc, f"$.{field}", "string")


def with_notice_path(notices: DataFrame, scheme: str = SCHEME, prefix: str = "") -> DataFrame:
    """Add ``path`` (null when the message does not qualify) and ``generation``.

    ``path`` is ``scheme + bucket + "/" + prefix + name``; a ``prefix`` serves
    deployments that notify names relative to a folder.  ``generation`` is the
    metadata's generation value as text, or null.
    """
    allow_repeated_json_keys(notices.sparkSession)
    # As the only element of a list, the text can be neither two documents nor one with text around it.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("data"), F.lit("]")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    doc = F.when(single, F.try_variant_get(listed, "$[0]", "variant"))
    bucket_ok, bucket = _json_string(doc, "bucket")
    name_ok, name = _json_string(doc, "name")
    qualifies = F.coalesce(bucket_ok & name_ok, F.lit(False))
    return notices.withColumn(
        "path", F.when(qualifies, F.concat(F.lit(scheme), bucket, F.lit("/" + prefix), name))
    ).withColumn("generation", F.try_variant_get(doc, "$.generation", "string"))


def within_folder(notices: DataFrame, folder: str) -> DataFrame:
    """The messages that name an object whose name starts with ``folder``.

    A bucket can hold the same lines twice, split by day and by country; a job confined to one
    folder counts them once.
    """
    path = F.col("path")
    named = with_notice_path(notices, scheme="").where(path.substr(F.instr(path, "/") + 1, F.length(path)).startswith(folder))
    return named.drop("path", "generation")


def notification_paths(notices: DataFrame, scheme: str = SCHEME, prefix: str = "") -> DataFrame:
    """One row per qualifying message, redeliveries included: id, publish time, path."""
    return (
        with_notice_path(notices, scheme, prefix)
        .where(F.col("path").isNotNull())
        .select("message_id", "publish_time", "path")
    )


def csv_notification_paths(
    notices: DataFrame, suffix: str = CSV_SUFFIX, scheme: str = SCHEME, prefix: str = ""
) -> DataFrame:
    """Qualifying messages whose path ends with ``.csv`` (case counts).

    This also drops folder markers, manifests and notes.
    """
    return notification_paths(notices, scheme, prefix).where(F.col("path").endswith(suffix))


def distinct_notified_files(notices: DataFrame) -> DataFrame:
    """Each notified CSV path once: first publish time and number of messages."""
    return csv_notification_paths(notices).groupBy("path").agg(
        F.min("publish_time").alias("first_seen"),
        F.count(F.lit(1)).alias("messages"),
    )


def notification_delivery_report(notices: DataFrame) -> DataFrame:
    """Delivery health per object id: messages, redeliveries, event types, unreadable data."""
    event = F.col("attributes.eventType")
    parsed = with_notice_path(notices)
    return parsed.groupBy(F.col("attributes.objectId").alias("object")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_id").alias("distinct_ids"),
        F.count_if(event == "OBJECT_FINALIZE").alias("finalizes"),
        F.count_if(event == "OBJECT_METADATA_UPDATE").alias("updates"),
        F.count_if(event == "OBJECT_DELETE").alias("deletes"),
        F.count_if(F.col("path").isNull()).alias("unreadable"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def overwritten_objects(notices: DataFrame) -> DataFrame:
    """Paths notified with two or more distinct generations: overwrites.

    Deduplicating by path alone ignores an overwrite, so these files are the
    ones whose newer content never reached the summaries.
    """
    qualified = with_notice_path(notices).where(F.col("path").isNotNull())
    return (
        qualified.groupBy("path")
        .agg(
            F.count_distinct("generation").alias("generations"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("generations") >= 2)
    )


def notification_latency(notices: DataFrame, files: DataFrame) -> DataFrame:
    """Delay from a listed CSV file's creation to its first notification, in ms.

    Negative when an older version of the object was notified first.
    """
    first = notification_paths(notices).groupBy("path").agg(F.min("publish_time").alias("first_publish"))
    listed = files.where(F.col("object_name").endswith(CSV_SUFFIX)).select("file_path", "created_at")
    joined = listed.join(first, listed.file_path == first.path, "inner")
    delta_us = F.unix_micros("first_publish") - F.unix_micros("created_at")
    return joined.select(
        "file_path",
        "created_at",
        "first_publish",
        F.floor(delta_us / F.lit(1000)).cast("bigint").alias("latency_ms"),
    )


def upload_verification(notices: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Notified CSV paths against listed CSV objects, with message and line counts.

    Files never notified show ``notified = false``; notified files that are
    gone show ``listed = false``.  Every side is first reduced to one row per
    path, so the joins run on per-file rows, not on lines.
    """
    notified = csv_notification_paths(notices).groupBy("path").agg(F.count(F.lit(1)).alias("messages"))
    listed = (
        files.where(F.col("object_name").endswith(CSV_SUFFIX))
        .select(F.col("file_path").alias("path"), F.lit(True).alias("_listed"))
    )
    line_counts = lines.groupBy(F.col("file_path").alias("path")).agg(F.count(F.lit(1)).alias("_lines"))
    both = notified.join(listed, "path", "full_outer")
    return both.join(line_counts, "path", "left").select(
        "path",
        F.col("messages").isNotNull().alias("notified"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


# Reference SQL (DuckDB): the qualifying messages with their path.
NOTICE_PATHS_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN json_valid(data) AND starts_with(trim(data), '{')
          AND json_type(data, '$.bucket') = 'VARCHAR' AND json_type(data, '$.name') = 'VARCHAR'
         THEN 'gs://' || json_extract_string(data, '$.bucket') || '/' || json_extract_string(data, '$.name')
    END AS path,
    CASE WHEN json_valid(data) THEN json_extract_string(data, '$.generation') END AS generation
  FROM file_notices
)
"""

NOTIFICATION_PATHS_SQL = "WITH " + NOTICE_PATHS_SQL + """
SELECT message_id, publish_time, path FROM parsed WHERE path IS NOT NULL
"""

CSV_NOTIFICATION_PATHS_SQL = "WITH " + NOTICE_PATHS_SQL + """
SELECT message_id, publish_time, path FROM parsed WHERE path LIKE '%.csv'
"""

DISTINCT_NOTIFIED_FILES_SQL = "WITH " + NOTICE_PATHS_SQL + """
SELECT path, min(publish_time) AS first_seen, count(*) AS messages
FROM parsed WHERE path LIKE '%.csv' GROUP BY path
"""

NOTIFICATION_DELIVERY_REPORT_SQL = "WITH " + NOTICE_PATHS_SQL + """
SELECT attributes.objectId AS object, count(*) AS messages, count(DISTINCT message_id) AS distinct_ids,
       count(*) FILTER (WHERE attributes.eventType = 'OBJECT_FINALIZE') AS finalizes,
       count(*) FILTER (WHERE attributes.eventType = 'OBJECT_METADATA_UPDATE') AS updates,
       count(*) FILTER (WHERE attributes.eventType = 'OBJECT_DELETE') AS deletes,
       count(*) FILTER (WHERE path IS NULL) AS unreadable,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM parsed GROUP BY 1
"""

OVERWRITTEN_OBJECTS_SQL = "WITH " + NOTICE_PATHS_SQL + """
SELECT path, count(DISTINCT generation) AS generations,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM parsed WHERE path IS NOT NULL GROUP BY path HAVING count(DISTINCT generation) >= 2
"""

NOTIFICATION_LATENCY_SQL = "WITH " + NOTICE_PATHS_SQL + """,
firsts AS (SELECT path, min(publish_time) AS first_publish FROM parsed WHERE path IS NOT NULL GROUP BY path)
SELECT f.file_path, f.created_at, n.first_publish,
       CAST(floor((epoch_us(n.first_publish) - epoch_us(f.created_at)) / 1000) AS BIGINT) AS latency_ms
FROM invoice_files f JOIN firsts n ON f.file_path = n.path
WHERE f.object_name LIKE '%.csv'
"""

UPLOAD_VERIFICATION_SQL = "WITH " + NOTICE_PATHS_SQL + """,
notified AS (SELECT path, count(*) AS messages FROM parsed WHERE path LIKE '%.csv' GROUP BY path),
listed AS (SELECT file_path AS path FROM invoice_files WHERE object_name LIKE '%.csv'),
line_counts AS (SELECT file_path AS path, count(*) AS lines FROM invoice_lines GROUP BY 1),
paths AS (SELECT path FROM notified UNION SELECT path FROM listed)
SELECT p.path, n.path IS NOT NULL AS notified, l.path IS NOT NULL AS listed,
       coalesce(n.messages, 0) AS messages, coalesce(c.lines, 0) AS lines
FROM paths p LEFT JOIN notified n ON p.path = n.path LEFT JOIN listed l ON p.path = l.path
LEFT JOIN line_counts c ON p.path = c.path
"""


def notified_lines(notices: DataFrame, lines: DataFrame) -> DataFrame:
    """Batch form of reading notified files: the lines of every distinct notified CSV path.

    A file notified many times contributes its lines once; lines repeated
    inside a file stay repeated.  The distinct paths (one row per file) are
    the small side of a semi join, so the lines are never deduplicated.
    """
    paths = csv_notification_paths(notices).select(F.col("path").alias("file_path")).distinct()
    return lines.join(paths, "file_path", "left_semi")


NOTIFIED_PATHS_SQL = NOTICE_PATHS_SQL + """,
notified AS (SELECT DISTINCT path FROM parsed WHERE path LIKE '%.csv')
"""

NOTIFIED_LINES_SQL = "WITH " + NOTIFIED_PATHS_SQL + """
SELECT file_path, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, Date
FROM invoice_lines WHERE file_path IN (SELECT path FROM notified)
"""
