"""Run NumPy code in Spark tasks on input slices small enough to fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.arrays import merge_counts, run_offsets
from quotemill.workers import ship_package

Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 19
# Fixed overhead added to each row's size, which keeps a slice below 2**16 rows.
_ROW_BYTES = 16
_PENDING_COUNTS = 1 << 20
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield batches of columns in ``schema`` order.

    Spark's default batch size suits short rows, so this sets a byte limit on the session if none is configured.
    """
    spark = rows.sparkSession
    ship_package(spark)
    spark.conf.set(
        _BATCH_LIMIT_SETTING, spark.conf.get(_BATCH_LIMIT_SETTING, str(_BATCH_BYTES))
    )
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, output_schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Map each row to its ``keep`` columns, followed by the columns ``func`` computes from the ``text`` column."""
    keep = list(keep)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, text):
            yield [*(batch[name] for name in keep), *func(batch[text])]

    output_schema = StructType(
        [*rows.select(*keep).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    return map_batches(
        rows.select(*dict.fromkeys([*keep, text])), append_columns, output_schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into row slices with about ``SLICE_BYTES`` of ``column``, exceeding that by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, end in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def preaggregate_counts(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Combine (values, counts) pairs map-side using bounded memory. Spark performs the final aggregation."""
    buffer, buffer_size = [], 0
    for partial in partials:
        buffer.append(partial)
        buffer_size += len(partial[0])
        if buffer_size > _PENDING_COUNTS:
            buffer = [merge_counts(buffer)]
            buffer_size = len(buffer[0][0])
            if buffer_size > _PENDING_COUNTS // 2:
                yield buffer.pop()
                buffer_size = 0
    if buffer:
        yield merge_counts(buffer)
