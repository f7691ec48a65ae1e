"""Removes long passages that an earlier document already holds, byte by byte.

Which strings repeat is read off a suffix order that no task sorts as a whole:

1. Every string of `size` bytes holds an anchor: the 12-byte gram with the smallest hash in
   it. Equal strings have equal anchors, so anchors, not texts, are shuffled. An anchor whose
   surroundings equal those of a smaller doc_id settles all strings around it.
2. Only where surroundings differ, mostly at the edges of passages, they are compared. Tasks
   sort the suffixes of their own surroundings and send them as Burrows-Wheeler transforms.
3. Transforms of equal anchors are merged. The merged order starts as one shard after the
   other and is refined: each pass deals all suffixes out by the characters before them, which
   sorts them by as many more. Suffixes that `size` characters don't separate share a prefix of
   that length, an interval of the suffix array; in it all but the smallest doc_id repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import firsts, mixed, packed, ragged, reliable, shuffle_width, spread, text_slices, unpacked

GRAM = 12
BYTES_PER_RANGE = 4 << 20  # of text whose anchors meet in one task; they take about as much
NO_ID = np.iinfo(np.int64).max  # a document without doc_id comes after all others
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_HASH = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batch, each with the bytes of its texts and where those begin and end."""
    for part, texts in text_slices(batch, "text"):
        yield part, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _sliding(values: np.ndarray, width: int, of, beyond: np.uint64) -> np.ndarray:
    """of(values[i], ..., values[i + width - 1]) for every i; `beyond` stands past the end."""
    out = np.concatenate([values, np.full(width - 1, beyond)])
    reach = 1
    while 2 * reach <= width:
        out = of(out[:-reach], out[reach:])
        reach *= 2
    return of(out[:len(values)], out[width - reach:width - reach + len(values)])


def anchors(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, place in its text, hash, hash of the surroundings and of their sides of every anchor.

    A string of `size` bytes around an anchor holds at least half of what else fits in it on
    one side. The two halves of the sides' hash are those of the two sides alone. The hash of
    the surroundings has all its 64 bits, since equal ones are taken for equal bytes.
    data: the bytes of several texts, which begin and end at `bounds`.
    """
    n = len(data)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, PRIME)]))
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_HASH[data] * powers[:-1])])
    lengths = np.diff(bounds)
    if not n or lengths.max() < size:
        return (*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.uint32))
    grams = np.full(n, MOST)
    grams[:n - GRAM + 1] = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
    left = np.repeat(bounds[1:], lengths) - np.arange(n)  # bytes from here to the text's end
    least = _sliding(grams, size - GRAM + 1, np.minimum, MOST)
    least[left < size] = 0
    chosen = _sliding(least[::-1], size - GRAM + 1, np.maximum, np.uint64(0))[::-1] == grams
    at = np.flatnonzero(chosen)
    row = np.searchsorted(bounds, at, side="right") - 1
    start = np.maximum(bounds[row], at - size + GRAM)
    end = np.minimum(bounds[row + 1], at + size)
    half = (size - GRAM) // 2

    def digest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed((sums[b] - sums[a]) * inverse[a] + ((at - a) * 4096 + b - a).astype(np.uint64))

    sides = digest(np.maximum(start, at - half), at + GRAM) & np.uint64(0xFFFF0000)
    sides |= digest(at, np.minimum(end, at + GRAM + half)) & np.uint64(0xFFFF)
    return row, at - bounds[row], grams[at], digest(start, end), sides.astype(np.uint32)


ANCHOR = np.dtype([("ref", np.int64), ("owner", np.int64), ("around", np.uint64), ("hash", np.uint32),
                   ("sides", np.uint32), ("place", np.uint32)])
SETTLED = np.dtype([("ref", np.int64), ("owner", np.int64), ("place", np.uint32)])
MARKS = T.StructType([T.StructField(c, T.LongType()) for c in ("ref", "owner", "mark")])


def anchor_marks(texts: DataFrame, size: int, ranges: int) -> DataFrame:
    """ref, owner and mark for the anchors that several documents hold.

    mark: twice the place; one more if the surroundings must be compared, otherwise a smaller
    doc_id holds them all. Each task settles what repeats within its own texts, so that a
    passage of very many documents sends only one anchor of a kind from each.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in _slices(whole):
                row, place, hashes, around, sides = anchors(data, bounds, size)
                if not len(row):
                    continue
                ref, owner = (batch.column(c).to_numpy()[row] for c in ("ref", "owner"))
                order = np.argsort(around)
                first = firsts(around[order])
                least = np.repeat(np.minimum.reduceat(owner[order], first), np.diff([*first, len(order)]))
                settled = np.zeros(len(row), bool)
                settled[order] = owner[order] > least
                own = np.flatnonzero(~settled)
                to = spread(hashes[own], ranges)
                own, to = own[order := np.argsort(to, kind="stable")], to[order]
                starts = firsts(to)
                found = [packed(ANCHOR, ref=ref[x], owner=owner[x], around=around[x], sides=sides[x], place=place[x],
                                hash=hashes[x] & np.uint64(0xFFFFFFFF)) for x in np.split(own, starts[1:])]
                done = [None] * len(found)
                done[int(ref[0]) % len(found)] = packed(SETTLED, ref=ref[settled], owner=owner[settled],
                                                             place=place[settled])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[starts]), pa.array(found, pa.binary()), pa.array(done, pa.binary())],
                    names=["range", "anchors", "settled"])

    def match(rows: pa.Table) -> pa.Table:
        settled = unpacked(SETTLED, rows["settled"].to_pylist())
        found = unpacked(ANCHOR, rows["anchors"].to_pylist())
        found = found[np.argsort(found["hash"])]
        first = firsts(found["hash"])
        shared = np.minimum.reduceat(found["owner"], first) < np.maximum.reduceat(found["owner"], first)
        found = found[np.repeat(shared, np.diff([*first, len(found)]))]
        ref, owner, mark = settled["ref"], settled["owner"], 2 * settled["place"].astype(np.int64)
        if len(found):
            found = found[np.lexsort((found["around"], found["hash"]))]
            own, group = found["owner"], found["hash"].astype(np.uint64)
            first = firsts(group, found["around"])
            least = np.repeat(np.minimum.reduceat(own, first), np.diff([*first, len(own)]))
            outer = firsts(group)
            several = np.add.reduceat(np.isin(np.arange(len(own)), first, assume_unique=True).astype(int), outer) > 1
            open_ = (own == least) & np.repeat(several, np.diff([*outer, len(own)]))
            # Surroundings that differ from all others on both sides share no string with them.
            alike = np.zeros(int(open_.sum()), bool)
            sides = found["sides"][open_].astype(np.uint64)
            for side in (np.uint64(0xFFFF0000), np.uint64(0xFFFF)):
                _, which, times = np.unique(mixed(group[open_]) ^ mixed((sides & side) + side),
                                            return_inverse=True, return_counts=True)
                alike |= times[which] > 1
            open_[open_] = alike
            kept = (own > least) | open_
            ref, owner = (np.concatenate([x, found[c][kept]]) for c, x in (("ref", ref), ("owner", owner)))
            mark = np.concatenate([mark, (2 * found["place"].astype(np.int64) + open_)[kept]])
        return pa.table([pa.array(ref), pa.array(owner), pa.array(mark)], names=MARKS.fieldNames())

    return (texts.mapInArrow(collect, "range int, anchors binary, settled binary")
            .groupBy("range").applyInArrow(match, MARKS))


# ------------------------------------------------------------ transforms and their merge

def transform(strings: np.ndarray) -> np.ndarray:
    """The Burrows-Wheeler transform of the rows of `strings`: characters from 1, zeros at the end.

    Each string ends in a mark of its own, 0 here, that sorts before all characters and by
    the order of the strings.
    """
    m, width = strings.shape
    padded = np.zeros((m, width + 8), np.uint8)
    padded[:, :width] = strings
    key = np.zeros((m, width + 1), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[:, i:i + width + 1].astype(np.uint64)
    real = np.arange(width + 1) <= (strings > 0).sum(1)[:, None]
    reach = 8
    while True:
        flat = key[real]
        order = np.argsort(flat, kind="stable" if reach > width else None)
        if reach > width:
            break
        rank = np.zeros(len(flat), np.uint64)
        rank[order[1:]] = np.cumsum(flat[order[1:]] != flat[order[:-1]])
        ranks = np.zeros((m, width + 1 + reach), np.uint64)
        ranks[:, :width + 1][real] = rank + np.uint64(1)
        key = ranks[:, :width + 1] << np.uint64(32) | ranks[:, reach:]
        reach *= 2
    before = np.zeros((m, width + 1), np.uint8)
    before[:, 1:] = strings
    return before[real][order]


def longer_suffixes(shards: list[np.ndarray]) -> np.ndarray:
    """For each row of the joined transforms the row of the suffix one character longer."""
    out, base = np.empty(sum(map(len, shards)), np.int32), 0
    for shard in shards:
        out[base + np.argsort(shard, kind="stable")] = np.arange(base, base + len(shard))
        base += len(shard)
    return out


def merged_intervals(joined: np.ndarray, longer: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges transforms: the row of the `joined` shards at each place of the merged suffix
    order, and the number of its interval of suffixes with `size` equal first characters.

    A pass deals out by the two characters before each suffix, the first pass by one if
    `size` is odd. row: the suffixes to begin with, each with `size` characters before it in
    its string. The result holds the suffixes longer by those, the only ones that can repeat.
    """
    pairs = joined[longer].astype(np.uint16) << np.uint16(8) | joined
    interval = np.zeros(len(row), np.int32)
    steps = [(joined, longer)] * (size % 2) + [(pairs, longer[longer])] * (size // 2)
    for characters, next_row in steps:
        before = characters[row]
        dealt = np.argsort(before, kind="stable")
        before, row, interval = before[dealt], row[dealt], interval[dealt]
        new = np.zeros(len(row), bool)
        new[1:] = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new, dtype=np.int32)
        row = next_row[row]
    return row, interval


def suffix_places(shards: list[np.ndarray], longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of the joined transforms its string and the characters from there to its end."""
    joined = np.concatenate(shards)
    strings, sizes = (np.array([f(x) for x in shards]) for f in (lambda x: int((x == 0).sum()), len))
    row = ragged(strings) + np.repeat(np.cumsum(sizes) - sizes, strings)
    string, length = np.empty(len(joined), np.int64), np.empty(len(joined), np.int64)
    which, step = np.arange(len(row)), 0
    while len(row):
        string[row], length[row] = which, step
        more = joined[row] > 0
        row, which, step = longer[row[more]], which[more], step + 1
    return string, length


STRING = np.dtype([("ref", np.int64), ("owner", np.int64), ("start", np.int64)])
SPANS = T.StructType([*(T.StructField(c, T.LongType()) for c in ("ref", "owner", "start", "end"))])


def surroundings(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple]:
    """The strings around the anchors marked for comparison, their anchors' hashes, and
    the text, document and place that each comes from."""
    marks = batch.column("marks")
    row = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
    mark = marks.flatten().to_numpy()
    row, place = row[mark % 2 == 1], mark[mark % 2 == 1] // 2
    if len(row):
        at = place + bounds[row]
        start = np.maximum(bounds[row], at - size + GRAM)
        end = np.minimum(bounds[row + 1], at + size)
        index = start[:, None] + np.arange(2 * size - GRAM)
        around = np.where(index < end[:, None], data[np.minimum(index, len(data) - 1)] + np.uint8(1), np.uint8(0))
        gram = np.ascontiguousarray(data[at[:, None] + np.arange(GRAM)]).view(np.uint32).astype(np.uint64)
        ref, owner = (batch.column(c).to_numpy()[row] for c in ("ref", "owner"))
        yield around, mixed(gram[:, 0] << np.uint64(32) | gram[:, 1]) + gram[:, 2], ref, owner, start - bounds[row]


def compared_spans(marked: DataFrame, size: int, ranges: int) -> DataFrame:
    """ref, owner, start and end of repeated strings around the anchors marked for comparison."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            found = [x for part in _slices(whole) for x in surroundings(*part, size)]
            if not found:
                continue
            around, hashes, ref, owner, start = (np.concatenate(x) for x in zip(*found))
            to = spread(hashes, ranges)
            out = [(int(k), transform(around[own]).tobytes(),
                    packed(STRING, ref=ref[own], owner=owner[own], start=start[own]))
                   for k in np.unique(to) for own in [np.flatnonzero(to == k)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), [pa.int32(), pa.binary(), pa.binary()])],
                names=["range", "transform", "strings"])

    def merge(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint8) for x in rows["transform"].to_pylist()]
        strings = unpacked(STRING, rows["strings"].to_pylist())
        ref, owner, begin = (strings[c] for c in STRING.names)
        longer = longer_suffixes(parts)
        string, length = suffix_places(parts, longer)
        whole = np.bincount(string, minlength=len(ref)) - 1  # characters of each string
        ends = np.flatnonzero(length <= whole[string] - size).astype(np.int32)
        suffix, interval = merged_intervals(np.concatenate(parts), longer, ends, size)
        own = owner[string[suffix]]
        first = firsts(interval)
        repeats = own > np.repeat(np.minimum.reduceat(own, first), np.diff([*first, len(own)]))
        suffix = suffix[repeats]
        which = string[suffix]
        start = whole[which] - length[suffix]
        # Strings around one anchor overlap, so those that repeat make up one span.
        low, high = np.full(len(ref), NO_ID), np.full(len(ref), -1)
        np.minimum.at(low, which, start)
        np.maximum.at(high, which, start + size)
        found = high > 0
        return pa.table([pa.array(x[found]) for x in (ref, strings["owner"], begin + low, begin + high)],
                        names=SPANS.fieldNames())

    return marked.mapInArrow(shards, "range int, transform binary, strings binary").groupBy("range").applyInArrow(merge, SPANS)


# ------------------------------------------------------------ the operator

def reference(doc_id: str, text: str | Column) -> Column:
    """Tells texts that share a doc_id apart. Every anchor carries it, so it takes 40 bits where it can.

    Texts without doc_id may be very many and take all 64.
    """
    return F.xxhash64(text).bitwiseAND(F.when(F.col(doc_id).isNull(), F.lit(-1)).otherwise(F.lit((1 << 40) - 1)))


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """`docs` (doc_id, text, ...) with what is left of each text once repeated passages go.

    A byte of the UTF-8 text goes if a string of `size` bytes covers it that also starts in a
    document with a smaller doc_id. Strings are judged on the given texts, never across two of
    them. Adds kept (the bytes that stay), n_bytes, n_removed and n_spans (the removed runs).
    A NULL text counts as empty. A row without doc_id comes after all others; rows that share
    a doc_id take nothing from each other. Columns of the added names are replaced, all
    others kept as they are, text included.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    rest = [c for c in docs.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest if c != "text")).alias("rest"),
                        F.col("text"), reference("doc_id", text).alias("ref"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("owner"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(shuffle_width(docs), -(-total // BYTES_PER_RANGE))
    marks = reliable(anchor_marks(texts.select("ref", "owner", "text"), size, ranges)
                     .groupBy("ref", "owner").agg(F.collect_list("mark").alias("marks")))
    marked = texts.join(marks, ["ref", "owner"])
    spans = (compared_spans(marked, size, ranges)
             .groupBy("ref", "owner").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    # Both joins with the texts take all their columns, so that Spark shuffles the texts once.
    joined = texts.join(marks, ["ref", "owner"], "left").join(spans, ["ref", "owner"], "left")
    schema = T.StructType([joined.schema["rest"], joined.schema["text"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in added[1:])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in _slices(whole):
                rows = []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    marks, spans = batch.column("marks")[i].values, batch.column("spans")[i].values
                    steps = np.zeros(b - a + 1, np.int64)
                    if marks is not None:
                        place = marks.to_numpy()
                        place = place[place % 2 == 0] // 2
                        np.add.at(steps, np.maximum(0, place - size + GRAM), 1)
                        np.add.at(steps, np.minimum(b - a, place + size), -1)
                    if spans is not None:
                        np.add.at(steps, spans.field("start").to_numpy(), 1)
                        np.add.at(steps, spans.field("end").to_numpy(), -1)
                    gone = np.cumsum(steps)[:-1] > 0
                    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((data[a:b][~gone].tobytes(), b - a, int(gone.sum()), runs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rest"), batch.column("text"), *(pa.array(x, t) for x, t in
                                           zip(zip(*rows), [pa.binary(), *[pa.int64()] * 3]))],
                    names=schema.fieldNames())

    out = joined.mapInArrow(cut, schema)
    return out.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in rest), *added)
