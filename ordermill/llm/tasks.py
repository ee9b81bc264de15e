"""Helpers for running vectorised Python in Spark tasks and materializing the results in the shared folder."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import ordermill
from ordermill.session import materialize, scratch_folder, unless_configured
from ordermill.sources.folders import entries, make_folder, write_file

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays take a few dozen bytes per input byte, so this bounds a worker's memory usage.
SLICE_SIZE = 2**21

_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_SIZE),
    # Text and token ids only compress well with entropy coding, which Snappy lacks.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its shuffle files."""
    with unless_configured(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def map_partitions(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow``, shipping the library first so that it need not be installed on the executors."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``function``, which returns a dict of columns, to batch slices of bounded size."""
    return map_partitions(
        df,
        lambda batches: (
            pa.record_batch(function(batch)) for batch in iter_slices(batches, sized_by)
        ),
        schema,
    )


def filter_slices(
    df: DataFrame, text: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep the rows whose ``text`` satisfies a vectorised ``predicate``. Other columns stay in the JVM."""

    @F.arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        batches = iter_slices([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([predicate(batch["text"]) for batch in batches]))

    _ship_library(df.sparkSession)
    return df.filter(evaluate_predicate(text))


def iter_slices(batches: Batches, sized_by: str = "text") -> Iterator[pa.RecordBatch]:
    """Slice batches so that the ``sized_by`` column holds about ``SLICE_SIZE`` bytes or list elements, plus one row."""
    for batch in batches:
        column = batch[sized_by]
        sizes = (
            pc.list_value_length(column)
            if pa.types.is_nested(column.type)
            else pc.binary_length(column)
        )
        sizes = sizes.fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_SIZE, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full URI. Raise ``FileExistsError`` if it is not empty."""
    if entries(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return make_folder(spark, path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` on success.

    A failed task leaves a hidden temporary file that readers skip, and its retry commits to the same final path.
    """
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> io.BufferedReader:
    """Open a file as a buffered input stream."""
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 2**20
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(ordermill.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_folder(spark, 'library')}/ordermill-tasks.zip"
        spark.sparkContext.addPyFile(write_file(spark, path, zip_buffer.getvalue()))
        _shipped_contexts.add(spark.sparkContext)
