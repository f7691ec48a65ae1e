"""Small helpers shared by the operators of this package."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipbook.plans.jobs import checkpoint_root

BYTES_AT_ONCE = 1 << 19  # of text that a task works on at a time, one text at least


def reliable(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared checkpoint folder, its lineage cut.

    Lost executors don't lose the rows. Spark deletes the files once the frame is no
    longer referenced if spark.cleaner.referenceTracking.cleanCheckpoints is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def texts_of(column: pa.Array) -> list:
    """The strings of an Arrow column; NULL becomes the empty text."""
    return [x or "" for x in column.to_pylist()]


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batch with about BYTES_AT_ONCE bytes of text, and the UTF-8 texts of each."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), batch.num_rows] if batch.num_rows else [0]
    for a, b in zip(cuts, cuts[1:]):
        own = batch.slice(a, b - a)
        yield own, [x or b"" for x in own.column(column).cast(pa.binary()).to_pylist()]


def ragged(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every 64-bit value scrambled into another one, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """A range from 0 for each hash, evenly even where small hashes are more common."""
    return ((mixed(hashes) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def packed(kind: np.dtype, **columns: np.ndarray) -> bytes:
    """The columns as records, all first bytes first, so that like bytes lie side by side and compress."""
    records = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        records[name] = values
    return records.view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def unpacked(kind: np.dtype, parts: list[bytes | None]) -> np.ndarray:
    """The records of all `parts`."""
    found = [np.frombuffer(x, np.uint8).reshape(kind.itemsize, -1).T for x in parts if x]
    return np.concatenate([np.zeros((0, kind.itemsize), np.uint8), *found]).view(kind)[:, 0]


def firsts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for x in sorted_columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def bucket_of(n: int, *columns):
    """A number under `n` that depends only on the row's own values."""
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
