"""Reading invoice CSV objects from a bucket or folder.

The objects' paths are rows of a table, and the tasks that hold these rows open the objects themselves, so neither
names nor existence tests pass through Spark's driver.  An object is read in pieces that end with a record, which keeps
memory small however large it is, and the pieces are parsed by all tasks (see :mod:`tillflow.sources.csv_texts`).
Each object's own header names its columns, so their order may differ between objects.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sources.csv_texts import RECORD_PATTERN, bound_lines, csv_records

#: Characters read at once.
PIECE_CHARS = 4 << 20
_RECORD = re.compile(RECORD_PATTERN)
_WHOLE_RECORDS = re.compile(rf"(?:{RECORD_PATTERN}\n)*+")


def open_object(path: str) -> io.TextIOBase:
    """The text of an object, whose name may hold any sign, opened with pyarrow (local, ``hdfs``, ``s3``, ``gs``)."""
    scheme, remote, rest = path.partition("://")
    if not remote or scheme == "file":
        system, name = fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if remote else path
    else:
        host, _, rest = rest.partition("/")
        system, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
        name = f"{root.rstrip('/')}/{rest}"
    return io.TextIOWrapper(io.BufferedReader(system.open_input_file(name)), "utf-8", "replace", newline="")


def whole_records(text: io.TextIOBase, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only where a record ends."""
    rest = ""
    while more := text.read(size):
        rest += more
        end = _WHOLE_RECORDS.match(rest).end()
        if end:
            yield rest[:end]
            rest = rest[end:]
    if rest:
        yield rest


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_path", "header", "piece"]
    for batch in batches:
        for path in batch.column(0).to_pylist():
            try:
                text = open_object(path)
            except FileNotFoundError:
                continue
            with text:
                header = ""
                for piece in whole_records(text):
                    if not header:
                        piece = piece.lstrip("\r\n")
                        header = _RECORD.match(piece)[0]
                        piece = piece[len(header) :]
                        header = header.removesuffix("\r")
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (path, header, piece)], names)


def read_csv_objects(paths: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw invoice lines of the CSV objects named in ``paths(file_path)``, each with the path it came from.

    Objects that no longer exist are skipped, and bytes that are no UTF-8 become U+FFFD.  ``tasks`` says how many tasks open
    objects, by default as many as shuffles have partitions.
    """
    tasks = tasks or int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = paths.where(F.col("file_path").isNotNull()).select("file_path").repartition(tasks, "file_path")
    pieces = dealt.mapInArrow(_pieces, "file_path string, header string, piece string")
    return bound_lines(pieces.select("file_path", "header", csv_records(F.col("piece")).alias("records")))
