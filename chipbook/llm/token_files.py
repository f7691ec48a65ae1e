"""Token ids of a corpus as compact binary blocks, in order of doc_id.

A block holds the ids of successive documents. Its ids are ranked by how often the block
uses them, so that common ones get small numbers, and each rank takes one to four bytes.
The byte counts stand apart from the bytes: a control byte holds those of four ranks, two
bits each. Reading looks every control byte up in a table and gathers the bytes with numpy.
Blocks are rows of Parquet files, which Spark commits as a whole even if tasks are repeated.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import ragged, texts_of
from chipbook.llm.tokens import piece_tokenizer

TOKENS_PER_BLOCK = 1 << 21
COUNTED = 1 << 20  # ids below, as those of all usual vocabularies, are counted without sorting them
# For every control byte the byte counts of its four ranks.
BYTE_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

BLOCK = [T.StructField("part", T.IntegerType()), T.StructField("first_token", T.LongType()),
         T.StructField("n_tokens", T.LongType()),
         T.StructField("doc_tokens", T.ArrayType(T.LongType())),
         T.StructField("ranked_ids", T.BinaryType()), T.StructField("control", T.BinaryType()),
         T.StructField("data", T.BinaryType())]


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ranked ids, control bytes and data bytes of an array of unsigned 32-bit ids."""
    if len(ids) and ids.max() < COUNTED:
        place, times = ids, np.bincount(ids)
        used = np.flatnonzero(times)
        times = times[used]
    else:
        used, place, times = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank_of = np.empty(COUNTED if place is ids else len(used), np.uint32)
    rank_of[used[order] if place is ids else order] = np.arange(len(used), dtype=np.uint32)
    ranks = rank_of[place]
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.uint8) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    parts = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = parts[np.arange(4) < sizes[:, None]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(n: int, ranked_ids: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The `n` ids that `encode_block` was given."""
    sizes = BYTE_COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = source[starts].astype(np.uint32)
    for i in range(1, 4):
        wide = np.flatnonzero(sizes > i)
        ranks[wide] |= source[starts[wide] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ranked_ids, "<u4")[ranks]


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Encode every document (doc_id, text) and write its ids and `end_id` to a new `folder`.

    definition: a tokenizer's JSON. Documents go in ascending doc_id, those without one
    first; rows that share a doc_id follow each other in order of their text. A NULL text
    is an empty one. Other columns are ignored.
    """
    schema = T.StructType([*BLOCK, T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))])
    kind = T.StructType([docs.schema["doc_id"]])
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # the size of one file

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = piece_tokenizer(shared.value), np.array([end_id], "<u4").tobytes()
        names, kept, lengths, first, part = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            nonlocal first
            ids = np.frombuffer(b"".join(kept), "<u4")
            row = [part, first, len(ids), lengths[:], *encode_block(ids)]
            first += len(ids)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
            out = [pa.array([x], t) for x, t in zip(row, types)] + [pa.array([names], pa.list_(id_type))]
            for x in (names, kept, lengths):
                x.clear()
            return pa.RecordBatch.from_arrays(out, names=schema.fieldNames())

        size = 0
        for batch in batches:
            id_type = batch.column(0).type
            if batch.num_rows:
                part = batch.column(2)[0].as_py()
            for name, ids in zip(batch.column(0).to_pylist(),
                                 tokenizer.encode(texts_of(batch.column(1)))):
                names.append(name)
                kept.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
                size += lengths[-1]
                if size >= TOKENS_PER_BLOCK:
                    yield block()
                    size = 0
        if names:
            yield block()

    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
               .select(kind.fieldNames()[0], "text", F.spark_partition_id().alias("part")))
    ordered.mapInArrow(blocks, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the token files of `folder`: a row for each document.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and ids_crc32
    (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(folder)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition that wrote: few enough for one task and for every executor.
    totals = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0))
                           .alias("part_start"))
    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                lengths = row["doc_tokens"].values.to_numpy()
                raw = decode_block(row["n_tokens"].as_py(),
                                   *(row[x].as_py() for x in ("ranked_ids", "control", "data"))).tobytes()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(ends, lengths)]
                start = row["part_start"].as_py() + row["first_token"].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start), pa.array(lengths),
                     pa.array(sums, pa.int64())], names=schema.fieldNames())

    return blocks.join(F.broadcast(totals), "part").mapInArrow(documents, schema)
