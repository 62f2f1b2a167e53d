"""Helpers for running NumPy and Arrow code over Spark partitions in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikesieve.llm.arrays import iter_batch_slices, run_offsets
from strikesieve.operators.execution import get_parallelism

SLICE_BYTES = 2**21

# A batch of output rows in columnar form. Each column is a list, a NumPy array or an Arrow array.
ColumnBatch = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields sequences of columns instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., ColumnBatch],
    schema: str,
    *,
    consume: bool = False,
) -> DataFrame:
    """Append the columns in `schema`, which `func` computes row-wise from Arrow arrays of `input_cols`.

    Null strings are passed to `func` as empty strings. Results replace existing columns of the same name, and
    `consume` also drops the input columns. All other columns pass through. Does not trigger a shuffle.
    """
    result_schema = StructType.fromDDL(schema)
    column_names = [name.lower() for name in df.columns]
    if missing := [name for name in input_cols if name.lower() not in column_names]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    dropped_cols = {
        name.lower()
        for name in (*result_schema.names, *(input_cols if consume else ()))
    }
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in dropped_cols
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *result_schema]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                sum(_sizes(batch.column(i)) for i in input_indices), SLICE_BYTES
            ):
                chunk = batch[batch_slice]
                computed = _cast_to_schema(
                    func(*(_fill_null_strings(chunk.column(i)) for i in input_indices)),
                    arrow_schema,
                )
                yield pa.record_batch(
                    [*(chunk.column(i) for i in passthrough_indices), *computed],
                    names=output_schema.names,
                )

    return df.mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the numeric `key`. Groups must be of bounded size.

    Unlike `applyInArrow`, this processes thousands of small groups in a single call.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            group_offsets = run_offsets(combined[key].to_numpy())
            rows_per_chunk = max(1, SLICE_BYTES * len(combined) // combined.nbytes)
            chunks = [
                combined[group_offsets[groups.start] : group_offsets[groups.stop]]
                for groups in iter_batch_slices(np.diff(group_offsets), rows_per_chunk)
            ]
            yield from map(func, chunks[:-1])
            pending = chunks[-1:]
        yield from map(func, pending)

    return map_batches(
        df.repartition(get_parallelism(df.sparkSession), key).sortWithinPartitions(key),
        process_partition,
        schema,
    )


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _cast_to_schema(columns: ColumnBatch, schema: pa.Schema) -> list[pa.Array]:
    pairs = zip(columns, schema.types, strict=True)
    return [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in pairs
    ]


def _fill_null_strings(column: pa.Array) -> pa.Array:
    return (
        column.fill_null("")
        if column.type in (pa.string(), pa.large_string())
        else column
    )


def _sizes(column: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string or list, including a fixed per-row overhead."""
    sizes = (
        pc.multiply(column.value_lengths(), 4)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return sizes.fill_null(0).to_numpy() + 128
