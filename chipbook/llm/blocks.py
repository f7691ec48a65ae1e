"""Words of a corpus in blocks, and counts that all blocks share.

A block holds the texts that one task reads in a row, as numbers of words in a vocabulary
of its own. What a block wants to know of the whole corpus, say how often others hold its
pairs of words, it asks with hashed keys. Keys are dealt over parts by hash, each part puts
the counts of all blocks together and answers every block in the order of its keys. A block
names a key once, however often it occurs, so that a very common word weighs no more in a
part than the number of blocks, and no count of the whole corpus ever meets in one place.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20  # of text in a block, one text at least
PART_KEYS = 4 << 20  # keys that a part holds on average
ASKED = "part int, block long, keys binary, counts binary"
ANSWERED = "part int, block long, found binary"


class Numbers(dict):
    """Numbers things in the order in which they are first looked up."""

    def __init__(self, counter: Iterator[int] = None):
        self.following = (counter or count()).__next__

    def __missing__(self, key):
        self[key] = number = self.following()
        return number


def packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), "zstd", asbytes=True)


def unpacked(data: bytes, dtype, n: int) -> np.ndarray:
    size = n * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), dtype) if n else np.zeros(0, dtype)


def text_runs(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[list[pa.RecordBatch]]:
    """The rows of a task in runs of about BLOCK_BYTES of text each."""
    run, size = [], 0
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            start = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, start + BLOCK_BYTES - size, "right")))
            run.append(batch.slice(at, stop - at))
            size, at = size + int(ends[stop - 1] - start), stop
            if size >= BLOCK_BYTES or at < batch.num_rows:
                yield run
                run, size = [], 0
    if run:
        yield run


def new_block() -> int:
    """A number for a block. Blocks are written before use, so a lost task just draws others."""
    return secrets.randbits(62)


def hashed(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    words = list(words)
    out = np.empty(len(words), object)
    out[:] = words
    return pd.util.hash_array(out, categorize=False)


def parts_for(keys: int) -> int:
    return max(1, keys // PART_KEYS)


def in_parts(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by part, and where each part begins and the last one ends."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.searchsorted(np.sort(part), np.arange(parts + 1))


def questions(block: int, keys: np.ndarray, counts: np.ndarray, parts: int, first: int = 0,
              width=np.uint64) -> pa.RecordBatch:
    """One row for each part that the block has keys of; parts are numbered from `first`.

    With a `width` of 32 bits, a key's part tells some of the bits left out.
    """
    order, cuts = in_parts(keys, parts)
    keys, counts = keys[order].astype(width), counts[order].astype(np.uint32)
    used = np.flatnonzero(np.diff(cuts))
    pairs = [(cuts[i], cuts[i + 1]) for i in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used + first, pa.int32()), pa.array(np.full(len(used), block), pa.int64()),
         pa.array([keys[a:b].tobytes() for a, b in pairs], pa.binary()),
         pa.array([packed(counts[a:b]) for a, b in pairs], pa.binary())],
        names=["part", "block", "keys", "counts"])


def asked_of(table: pa.Table, width=np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
    """The keys and counts of each block in a part's questions."""
    keys = [np.frombuffer(x, width) for x in table.column("keys").to_pylist()]
    return [(k, unpacked(c, np.uint32, len(k))) for k, c in zip(keys, table.column("counts").to_pylist())]


def answers(table: pa.Table, found: list[np.ndarray]) -> pa.Table:
    return pa.table([table.column("part"), table.column("block"), pa.array([packed(x) for x in found], pa.binary())],
                    names=["part", "block", "found"])


def answered(table: pa.Table, keys: np.ndarray, parts: int, dtype, first: int = 0) -> np.ndarray:
    """What the parts found for each of a block's keys, in the keys' own order."""
    order, cuts = in_parts(keys, parts)
    out = np.zeros(len(keys), dtype)
    for part, data in zip(table.column("part").to_pylist(), table.column("found").to_pylist()):
        if first <= part < first + parts:
            a, b = cuts[part - first], cuts[part - first + 1]
            out[order[a:b]] = unpacked(data, dtype, b - a)
    return out


def ask(blocks: DataFrame, question: Callable, answer: Callable) -> DataFrame:
    """The answers to all questions of `blocks` (part, block, found)."""
    return blocks.mapInArrow(question, ASKED).groupBy("part").applyInArrow(answer, ANSWERED)


def with_answers(blocks: DataFrame, found: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Rows that `use` makes of each block and the answers to its questions."""
    return (blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(use, schema))


def total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
