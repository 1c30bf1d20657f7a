"""Helpers for running Python functions in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.runtime import distribute_library

BATCH_BYTES = 2 << 20
BATCH_ROWS = 4096

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

_stage_state: dict[int, Any] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition in batches of a few megabytes. It must yield batches as lists of columns."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        _evict_stale_stage_state()
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` consumes and yields row tuples, for processing whole documents or files."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        buffer, buffered_bytes = [], 0
        for record in func(
            record for batch in batches for record in iter_records(batch)
        ):
            buffer.append(record)
            buffered_bytes += sum(
                len(value) for value in record if isinstance(value, bytes)
            )
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield list(zip(*buffer, strict=True))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer, strict=True))

    return map_batches(df, process_partition, schema)


def get_or_create_stage_state(factory: Callable[[], T]) -> T:
    """Return an object cached per worker for this stage. Workers outlive stages, so the next stage evicts it."""
    if (stage_id := TaskContext.get().stageId()) not in _stage_state:
        _stage_state[stage_id] = factory()
    return _stage_state[stage_id]


def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples. Numeric lists become NumPy arrays, and null lists become empty arrays."""

    def convert_column(column: pa.Array) -> Sequence:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        offsets = column.offsets.to_numpy()
        flat_values = column.values.to_numpy(zero_copy_only=False)
        return [
            flat_values[start:end]
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]

    return zip(*map(convert_column, batch.columns), strict=True)


def _evict_stale_stage_state() -> None:
    if TaskContext.get().stageId() not in _stage_state:
        _stage_state.clear()


def _split_batch(batch: pa.RecordBatch) -> Batches:
    if batch.nbytes > BATCH_BYTES and batch.num_rows > 1:
        yield from _split_batch(batch[: batch.num_rows // 2])
        yield from _split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch
