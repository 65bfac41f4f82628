"""WARC archives as a Spark data source, and writing web pages to them with repeats as revisits.

The format ``warc`` reads and writes folders of ``.warc`` and ``.warc.gz`` files.  Small files are read
several to a task.  Filters on everything but the payload are decided from a record's headers,
and the payload of a record that is dropped, or of any record if no column asks for it, is skipped unread.

Files are opened with pyarrow, which knows local paths, ``hdfs``, ``s3`` and ``gs``.
"""

from __future__ import annotations

import base64
import dataclasses
import datetime as dt
import gzip
import hashlib
import io
import json
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.columns import read
from tillflow.session import fresh_dir

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: Header behind each column that one header gives.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A file is closed when it has reached this size, and a task reads about as much.
FILE_BYTES = 128 << 20
BATCH_BYTES, BATCH_ROWS = 8 << 20, 1000
#: Lists the files of one finished write; files of failed attempts are in no list.
LIST_PREFIX = "_written-"
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")
_HTTP_LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.IGNORECASE | re.MULTILINE)


def _digest_text(digest: str) -> str:
    """A SHA-1 in hexadecimal as the label and base 32 that archives use."""
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _digest_hex(text: str) -> str:
    """A labelled SHA-1 in lower-case hexadecimal; other digests unchanged."""
    label, _, value = text.partition(":")
    if label.lower() != "sha1":
        return text
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def record_bytes(row: dict, date: str) -> bytes:
    """One archive record.  A revisit keeps its HTTP headers, which tell the payload's length, and no payload."""
    payload = row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    given = {HEADERS[name]: row[name] for name in HEADERS}
    given["WARC-Type"] = given["WARC-Type"] or "response"
    given["WARC-Date"] = given["WARC-Date"] or date
    given["WARC-Payload-Digest"] = _digest_text(given["WARC-Payload-Digest"] or hashlib.sha1(payload).hexdigest())
    for name in ("WARC-Record-ID", "WARC-Refers-To"):
        given[name] = given[name] and f"<{_UNSAFE.sub(lambda sign: quote(sign[0]), given[name])}>"
    given["WARC-Target-URI"] = given["WARC-Target-URI"] and _UNSAFE.sub(lambda sign: quote(sign[0]), given["WARC-Target-URI"])
    given["WARC-Profile"] = PROFILE if revisit else None
    given |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in given.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The headers of the next record, by lower-case name; None at the end of the file."""
    version = stream.readline()
    while version in (b"\r\n", b"\n"):
        version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no archive record starts with {version[:40]!r}")
    found: dict[str, str] = {}
    name = ""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t"):  # a long value goes on in the next line
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            found[name := name.strip().lower()] = value.strip()
    return found


def _http_head(stream: io.BufferedIOBase, size: int) -> bytes:
    """The HTTP headers at the start of a block of ``size`` bytes, the empty line included."""
    head = b""
    while len(head) < size:
        line = stream.readline(size - len(head))
        head += line
        if line in (b"\r\n", b"\n", b""):
            break
    return head


TESTS = {
    EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le,
    In: lambda value, choice: value in choice, StringStartsWith: str.startswith, StringEndsWith: str.endswith, StringContains: operator.contains,
}


def _judged(test: Filter, row: dict) -> bool | None:
    """Whether a record's headers pass a filter; None where a missing header leaves it open, as in SQL."""
    if isinstance(test, Not):
        inner = _judged(test.child, row)
        return None if inner is None else not inner
    value = row[test.attribute[0]]
    if isinstance(test, (IsNull, IsNotNull)):
        return (value is None) == isinstance(test, IsNull)
    if isinstance(test, EqualNullSafe):
        return value == test.value
    return None if value is None else TESTS[type(test)](value, test.value)


def _from_headers(test: Filter) -> bool:
    """Whether headers alone decide a filter."""
    if isinstance(test, Not):
        return _from_headers(test.child)
    return type(test) in (*TESTS, IsNull, IsNotNull, EqualNullSafe) and len(test.attribute) == 1 and test.attribute[0] in HEADERS


def archive_rows(stream: io.BufferedIOBase, filters: list[Filter], wanted: set[str]) -> Iterator[dict]:
    """The records of one open file that pass the filters, with the ``wanted`` columns and those from headers."""
    while (headers := _headers(stream)) is not None:
        size = int(headers["content-length"])
        row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and _digest_hex(row["payload_digest"])
        if not all(_judged(test, row) for test in filters):
            stream.seek(size, io.SEEK_CUR)
            continue
        if wanted & {"payload", "payload_length"}:
            http = _http_head(stream, size) if headers.get("content-type", "").startswith("application/http") else b""
            size -= len(http)
            revisit = row["record_type"] == "revisit"
            told = _HTTP_LENGTH.search(http.replace(b"\r\n", b"\n")) if revisit else None
            row["payload_length"] = int(told[1]) if told else None if revisit else size
            if "payload" in wanted and not revisit:
                row["payload"] = stream.read(size)
                size = 0
        stream.seek(size, io.SEEK_CUR)
        yield row


@dataclasses.dataclass
class Files(InputPartition):
    """Files that one task reads."""

    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str) -> None:
        self.schema, self.path, self.filters = schema, path, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if _from_headers(test):
                self.filters.append(test)
            else:
                yield test

    def partitions(self) -> list[Files]:
        """Files dealt to tasks by size, only those of finished writes if the folder lists any."""
        system, folder = fs.FileSystem.from_uri(self.path)
        found = {info.base_name: info for info in system.get_file_info(fs.FileSelector(folder)) if info.is_file}
        lists = [info.path for name, info in found.items() if name.startswith(LIST_PREFIX)]
        names = [name for path in lists for name in json.loads(system.open_input_stream(path).read())]
        if not lists:
            names = [name for name in found if name.endswith((".warc", ".warc.gz"))]
        tasks, size = [Files([])], 0
        for name in sorted(names):
            if size and size + found[name].size > FILE_BYTES:
                tasks.append(Files([]))
                size = 0
            tasks[-1].names.append(found[name].path)
            size += found[name].size
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        columns, schema = self.schema.names, to_arrow_schema(self.schema)
        rows, size = [], 0
        for name in partition.names:
            with io.BufferedReader(system.open_input_file(name), 1 << 20) as raw:
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                for row in archive_rows(stream, self.filters, set(columns)):
                    rows.append({column: row.get(column) for column in columns})
                    size += len(row.get("payload") or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclasses.dataclass
class Written(WriterCommitMessage):
    """Files that one task wrote."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, compress: bool) -> None:
        self.path, self.compress = path, compress
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder)
        names, file, size = [], None, 0
        for batch in iterator:
            # Row by row, so that large payloads are not held twice.
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                record = record_bytes(row, self.date)
                record = gzip.compress(record) if self.compress else record
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}")
                    file, size = system.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                file.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder)
        names = [name for message in messages if message for name in message.names]
        with system.open_output_stream(f"{folder}/{LIST_PREFIX}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps(names).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema with some of the columns reads only those.

    Writing adds to a folder.  The option ``compression`` may be ``gzip``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode append")
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip")


def use_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, filters included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_archives(records: DataFrame, path: str, least_revisit: int = 1000) -> None:
    """Write ``records(record_id long, target_uri string, payload binary)`` as archives in the folder ``path``.

    Of records with equal payloads of ``least_revisit`` bytes or more, the one with the largest ``record_id``
    becomes a response and the others revisits of it; all other records are responses.  A null
    payload is empty, and other columns are left out.  Rows that repeat the largest id are all responses.
    """
    spark = records.sparkSession
    use_warc(spark)
    payload = F.coalesce("payload", F.lit(b""))
    told = records.select("record_id", "target_uri", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    told = told.withColumn("payload_length", F.octet_length("payload").cast("long"))
    groups = told.where(F.col("payload_length") >= least_revisit).groupBy("payload_digest")
    repeated = groups.agg(F.max("record_id").alias("response"), F.count(F.lit(1)).alias("records")).where("records > 1")
    # Read back from a table, the size of the repeats is known: a small table is broadcast, a large one is not.
    repeats = fresh_dir(spark, "repeated-payloads")
    repeated.drop("records").write.parquet(repeats)
    joined = told.join(spark.read.parquet(repeats), "payload_digest", "left")
    revisit = F.col("response").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("response"))
    named = lambda number: F.concat(F.lit("urn:record:"), F.col(number))
    rows = joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        named("record_id").alias("record_id"),
        "target_uri",
        F.lit(None).cast("string").alias("date"),
        F.when(revisit, named("response")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    rows.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The records in a folder of archives, with all columns or the named ones only."""
    use_warc(spark)
    whole = StructType.fromDDL(SCHEMA)
    return spark.read.format("warc").schema(StructType([whole[name] for name in columns or whole.names])).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a way through archives: length and digest of its payload, and the page it repeats."""
    folder = fresh_dir(spark, "archives")
    pages = read(spark, data_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload")), folder)
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    there = F.col("payload").isNotNull()
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        F.when(there, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(there, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
