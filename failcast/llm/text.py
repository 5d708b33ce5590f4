"""Whole-batch text helpers for functions that Spark runs over Arrow batches.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on UTF-8 bytes in slices of about
a megabyte, so that memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLANKS = b" \t\n\x0b\x0c\r"
SPACE = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
#: A to Z to a to z; other bytes, those of longer characters included, stay.
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        x = np.full(length, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal content gives equal hashes wherever it stands."""
    powers, inverses = _powers(1 << max(21, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of each text) for runs of rows of about max_bytes; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (with one more entry for the end)."""
    solid = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & (~before | border[:-1]))
    ends = np.flatnonzero(solid & (~after | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _ranges(BYTE[data], starts, ends)


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words, and each text's first run; a shorter text is one run, an empty one none."""
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    return _ranges(words, start, np.minimum(start + size, np.repeat(first[1:], runs))), begin


def with_fields(schema: T.StructType, **fields: T.DataType) -> T.StructType:
    """The schema with more fields; one that exists under the name, in any case, gives way."""
    taken = {name.lower() for name in fields}
    return T.StructType([f for f in schema if f.name.lower() not in taken]
                        + [T.StructField(name, kind) for name, kind in fields.items()])


def add_columns(frame: DataFrame, function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                **fields: T.DataType) -> DataFrame:
    """Add columns that `function` computes from each Arrow batch; columns of the same names are replaced."""
    schema = with_fields(frame.schema, **fields)
    names = [f.name for f in schema][: len(schema) - len(fields)]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            made = function(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(made[n] for n in fields)],
                                             names=[*names, *fields])

    return frame.mapInArrow(batches, schema)
