"""Shared helpers for operators that process Arrow batches with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

HASH_SEED = 42
_UINT64_MASK = (1 << 64) - 1
_SLICE_SIZE = 1 << 20
_WINDOW_BATCH_SIZE = 1 << 16


def map_columns(
    df: DataFrame,
    input_columns: list[str],
    output_ddl: str,
    compute: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """Replace ``input_columns`` with the columns ``compute`` returns. The first input column determines slice sizes."""
    schema = StructType(
        [*df.drop(*input_columns).schema, *StructType.fromDDL(output_ddl)]
    )
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_columns[0], _SLICE_SIZE):
            output_arrays = compute(*batch.select(input_columns).columns)
            yield pa.record_batch(
                [*batch.drop_columns(input_columns).columns, *output_arrays],
                names=names,
            )

    return df.mapInArrow(map_batches, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes or elements in ``column``, not counting the first row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_windows(words: list[bytes], ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined word n-grams, in order, in arrays of bounded size."""
    for batch_start in range(0, len(words) - ngram_size + 1, _WINDOW_BATCH_SIZE):
        joined = b" ".join(
            [
                b"",
                *words[batch_start : batch_start + _WINDOW_BATCH_SIZE + ngram_size - 1],
                b"",
            ]
        )
        offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        ngrams = [
            joined[start:end]
            for start, end in zip((offsets + 1).tolist(), offsets[ngram_size:].tolist())
        ]
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, ngrams, repeat(HASH_SEED)),
            np.uint64,
            len(ngrams),
        )


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return mixed ^ (mixed >> 31)
