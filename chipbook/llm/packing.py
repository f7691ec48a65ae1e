"""Packs tokenized documents into as few fixed-length training sequences as possible.

Only lengths decide a packing, and a sequence of N tokens has at most N of them. The job
therefore counts pieces per length, plans the sequences on that bounded histogram by bin
completion, and lets every piece find its own place by its rank among pieces of its length.

Bin completion branches on sequences rather than on documents: around the longest piece
left it lists the fillings that no other filling dominates, tries the fullest first, and
gives up a branch once the tokens it has wasted can't lead to fewer sequences than the
incumbent. The first incumbent is the best-fit packing.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import bucket_of, reliable, shuffle_width, texts_of
from chipbook.llm.tokens import piece_tokenizer

Plan = list[tuple[int, tuple[int, ...]]]  # copies of a sequence, and the lengths in it


# ------------------------------------------------------------ the plan of lengths

def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs; counts[n]: pieces of n tokens.

    For each threshold a: pieces over `capacity - a` stay alone, other pieces over half a
    sequence need one each, and the pieces from a up to half must fit beside those.
    """
    capacity = len(counts) - 1
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    half = capacity // 2
    best = -(-int(tokens[-1]) // capacity)
    for a in range(half + 1):
        large = int(number[-1] - number[half + 1])
        beside = int(number[capacity - a + 1] - number[half + 1])
        room = beside * capacity - int(tokens[capacity - a + 1] - tokens[half + 1])
        rest = int(tokens[half + 1] - tokens[a]) - room
        best = max(best, large + max(0, -(-rest // capacity)))
    return best


def best_fit(counts: np.ndarray) -> Plan:
    """Longest pieces first, each sequence filled with the longest piece that still fits."""
    left, plan = counts.copy(), []
    for longest in range(len(counts) - 1, 0, -1):
        while left[longest]:
            plan.append(_take(left, longest, _longest_fits(left, longest)))
    return plan


def _longest_fits(left: np.ndarray, longest: int) -> tuple[int, ...]:
    room, chosen = len(left) - 1 - longest, []
    left[longest] -= 1
    while room > 0:
        fits = np.flatnonzero(left[1:room + 1])
        if not len(fits):
            break
        chosen.append(int(fits[-1]) + 1)
        left[chosen[-1]] -= 1
        room -= chosen[-1]
    for x in (longest, *chosen):
        left[x] += 1
    return tuple(chosen)


def _take(left: np.ndarray, longest: int, filling: tuple[int, ...]) -> tuple[int, tuple]:
    """Uses a sequence as often as the pieces left allow."""
    sequence = (longest, *filling)
    copies = min(int(left[x]) // sequence.count(x) for x in set(sequence))
    for x in sequence:
        left[x] -= copies
    return copies, sequence


def fillings(left: np.ndarray, longest: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill a sequence around its longest piece, the fullest first.

    A piece that fills the room exactly dominates every other filling, and so does a pair
    over anything that wastes more. Of the rest, each opens with another piece and goes on
    with the longest that fit. At most `width` are returned.
    """
    room = len(left) - 1 - longest
    left[longest] -= 1
    try:
        if room == 0:
            return [()]
        if left[room]:
            return [(room,)]
        fits = np.flatnonzero(left[:room + 1])
        fits = fits[fits > 0]
        if not len(fits):
            return [()]
        partner = room - fits
        exact = (left[partner] > (partner == fits)) & (partner > 0) & (fits >= partner)
        if exact.any():
            return [(int(x), int(room - x)) for x in fits[exact][::-1][:width]]
        found = []
        for x in fits[::-1][:8 * width]:
            left[x] -= 1
            rest, chosen = room - int(x), [int(x)]
            while rest > 0 and len(more := np.flatnonzero(left[1:rest + 1])):
                pair = rest - 1 - more
                whole = more[(pair > 0) & (left[pair] > (pair == more + 1))]
                chosen.append(int((whole if len(whole) else more)[-1]) + 1)
                left[chosen[-1]] -= 1
                rest -= chosen[-1]
            for y in chosen:
                left[y] += 1
            found.append((rest, len(chosen), tuple(chosen)))
        seen, out = set(), []
        for _, _, chosen in sorted(found, key=lambda f: f[:2]):
            if (key := tuple(sorted(chosen))) not in seen:
                seen.add(key)
                out.append(chosen)
        return out[:width]
    finally:
        left[longest] += 1


def plan_sequences(counts: np.ndarray, effort: int = 20_000, width: int = 4) -> Plan:
    """The sequences to build, for counts[n] pieces of n tokens; len(counts) - 1 is the capacity.

    Every piece is placed whatever `effort` is: it bounds how many branches are tried once
    a packing is known, and `width` how many fillings of a sequence are branched on.
    """
    capacity, tokens = len(counts) - 1, int((counts * np.arange(len(counts))).sum())
    least = lower_bound(counts)
    best = best_fit(counts)
    fewest = sum(copies for copies, _ in best)
    branches = [(counts.astype(np.int64), 0, 0, None)]
    while branches and fewest > least and effort:
        effort -= 1
        left, used, waste, path = branches.pop()
        if waste > (fewest - 1) * capacity - tokens:
            continue
        longest = int(np.flatnonzero(left)[-1]) if left.any() else 0
        if not longest:
            fewest, best = used, []
            while path:
                path, step = path
                best.append(step)
            continue
        for filling in reversed(fillings(left, longest, width)):
            rest = left.copy()
            step = _take(rest, longest, filling)
            wasted = step[0] * (capacity - sum(step[1]))
            branches.append((rest, used + step[0], waste + wasted, (path, step)))
    return best


# ------------------------------------------------------------ the distributed job

PIECE = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
         T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and `end_id`, cut into pieces of at most `capacity` tokens.

    Of a longer document only the first piece may be shorter than a whole sequence.
    """
    schema = T.StructType([docs.schema["doc_id"], *PIECE])
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # the size of one file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = piece_tokenizer(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for k, ids in enumerate(tokenizer.encode(texts_of(batch.column(1)))):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(k, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Every document (doc_id, text) placed in training sequences of at most `capacity` tokens.

    definition: a tokenizer's JSON. One row per piece of a document: doc_id, piece, start
    (the document's ids before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), sequence_id and offset (its place in that sequence, without gaps).
    A NULL or empty text is a piece with the end id alone. Rows that share a doc_id, or have
    none, are packed as documents of their own. Other columns are ignored; no documents give
    no rows.
    """
    found = reliable(token_pieces(docs, definition, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in found.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    slots = _slots(plan_sequences(counts))

    # The rank of a piece among those of its length: by buckets, so that a length which
    # many documents share is ranked in many tasks.
    found = found.withColumn("bucket", bucket_of(4 * shuffle_width(docs), "doc_id", "piece",
                                                 "ids_crc32"))
    by_length = Window.partitionBy("length").orderBy("bucket")
    before = (found.groupBy("length", "bucket").count()
              .withColumn("before", F.sum("count").over(by_length) - F.col("count"))
              .drop("count"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (found.withColumn("number", F.row_number().over(own))
              .join(before, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("number") - 1)
              .select(*found.drop("bucket").columns, "rank"))
    schema = T.StructType([*found.drop("bucket").schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(slots["key"], length * RANKS + rank, side="right") - 1
            since = rank - slots["rank"][row]
            copy, which = since // slots["each"][row], since % slots["each"][row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slots["sequence"][row] + copy),
                 pa.array(slots["offset"][row] + which * length)], names=schema.fieldNames())

    return ranked.mapInArrow(place, schema)


RANKS = 1 << 50  # more than there are pieces of one length


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """Which ranks of each length go to which sequences: a few rows per planned sequence."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for copies, sequence in plan:
        offset = 0
        for length in sorted(set(sequence), reverse=True):
            each = sequence.count(length)
            rank = taken.get(length, 0)
            rows.append((length * RANKS + rank, rank, each, first, offset))
            taken[length] = rank + copies * each
            offset += each * length
        first += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "rank", "each", "sequence", "offset"), table.T.copy()))
