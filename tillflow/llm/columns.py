"""Reading corpus tables, and adding columns that Python computes batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tillflow.session import checkpoint_root

#: Rows that are handled at once, so that very long texts do not add up in a worker.
ROWS = 256


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a data folder; a local session without a checkpoint folder gets one."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_python(column: pa.Array) -> list:
    """The values of an Arrow column.  Lists of numbers are cut from one flat list, which is much faster
    than Arrow's own conversion; a null list becomes an empty one, and nulls within lists are left out."""
    if not (pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)):
        return column.to_pylist()
    flat = column.flatten()
    if flat.null_count:
        return [[x for x in row or [] if x is not None] for row in column.to_pylist()]
    values = flat.to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def with_python_column(df: DataFrame, name: str, kind: str, source: str, function: Callable[[list], list]) -> DataFrame:
    """``df`` with the column ``name`` of Spark type ``kind``, which ``function`` makes from lists of ``source`` values.

    A column that already has the name is replaced; all others pass through unchanged.
    """
    spark_type = _parse_datatype_string(kind)
    others = [field for field in df.schema.fields if field.name.lower() != name.lower()]
    names, arrow_type = [field.name for field in others], to_arrow_type(spark_type)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                made = pa.array(function(as_python(batch.column(source))), arrow_type)
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), made], [*names, name])

    return df.mapInArrow(run, StructType([*others, StructField(name, spark_type)]))
