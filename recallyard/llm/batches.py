"""Helpers for running NumPy and Arrow code over a DataFrame's text in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallyard.sources.filesystem import FileSystem
from recallyard.sources.scratch import application_folder

# Intermediate arrays are several times larger than the text, and fastest when they fit in cache.
_MAX_CHUNK_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, unless it was deployed as an archive."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context.applicationId in _shipped_app_ids or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{application_folder(spark)}/{package.name}-{uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)


@dataclass(frozen=True)
class Widening:
    """A projection that appends result columns, replacing input columns of the same name."""

    schema: StructType
    kept: list[int]
    added_types: list[pa.DataType]

    @classmethod
    def of(cls, input_schema: StructType, added_ddl: str) -> "Widening":
        added = StructType.fromDDL(added_ddl)
        kept_indices = [
            index
            for index, name in enumerate(input_schema.names)
            if name.lower() not in added.names
        ]
        schema = StructType(
            [input_schema[index] for index in kept_indices] + added.fields
        ).toNullable()
        return cls(schema, kept_indices, to_arrow_schema(added).types)

    def apply(self, batch: pa.RecordBatch, added_columns: Sequence) -> pa.RecordBatch:
        columns = [batch.column(index) for index in self.kept]
        for values, data_type in zip(added_columns, self.added_types, strict=True):
            is_arrow = isinstance(values, pa.Array)
            columns.append(
                values.cast(data_type) if is_arrow else pa.array(values, data_type)
            )
        return pa.RecordBatch.from_arrays(columns, self.schema.names)


def annotate(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    text: str | None = "text",
    piece_bytes: int = _MAX_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `compute` returns for each chunk of rows, without a shuffle.

    The `text` column is cast to string first, since an all-null column may have NullType.
    """
    ship_library(df.sparkSession)
    if text:
        df = df.withColumn(text, col(text).cast("string"))
    names = df.columns
    projection = Widening.of(df.schema, added_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch.rename_columns(names), piece_bytes):
                yield projection.apply(chunk, compute(chunk))

    # mapInArrow resolves columns by name, which fails for duplicate names or names containing dots.
    return df.toDF(*[f"c{index}" for index in range(len(names))]).mapInArrow(
        process_batches, projection.schema
    )


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = _MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk is at most `max_bytes` or a single row."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in `sorted_values`, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    index = np.minimum(np.searchsorted(sorted_values, queries), len(sorted_values) - 1)
    return np.where(sorted_values[index] == queries, index, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
