"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tunemill
from tunemill.folder import Folder
from tunemill.functions.columns import ColumnOrName
from tunemill.runtime import scratch_folder

SLICE_BYTES = 4 << 20

# Each batch is copied off-heap several times during transfer to Python. At Spark's default of
# 64 MiB, these copies use more executor memory than the operators themselves.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string or array column."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_slices(values, slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice. It returns a dict of columns with any number of rows."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows in order, as tuples, through the generator ``func``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(_iter_rows(batches))):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    values: T, slice_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Yield consecutive, evenly sized slices of about ``slice_bytes``, never splitting a value."""
    columns = values.columns if isinstance(values, pa.RecordBatch) else [values]
    end_offsets = np.cumsum(sum(map(_value_bytes, columns)))
    total_bytes = end_offsets[-1] if len(end_offsets) else 0
    bounds = np.linspace(0, total_bytes, max(round(total_bytes / slice_bytes), 1) + 1)
    for start, stop in pairwise(
        np.unique(np.searchsorted(end_offsets, bounds, "right")).tolist()
    ):
        yield values.slice(start, stop - start)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        root = Path(tunemill.__file__).parent
        zip_buffer = io.BytesIO()
        # A package imported from an archive was already distributed at job submission.
        if root.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for path in root.rglob("*.py"):
                    archive.writestr(
                        str(path.relative_to(root.parent)), path.read_bytes()
                    )
            folder = Folder(spark, scratch_folder(spark, "code"))
            folder.add_bytes("tunemill.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile(f"{folder.uri()}/tunemill.zip")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _value_bytes(column: pa.Array) -> np.ndarray:
    sizes = np.full(len(column), 8)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        sizes += pc.binary_length(column).fill_null(0).to_numpy()
    elif pa.types.is_list(column.type):
        sizes *= 1 + pc.list_value_length(column).fill_null(0).to_numpy()
    elif pa.types.is_struct(column.type):
        sizes = sum(map(_value_bytes, column.flatten()))
    return sizes


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_slices(batch):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            v.nbytes if isinstance(v, np.ndarray) else sys.getsizeof(v) for v in row
        )
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
