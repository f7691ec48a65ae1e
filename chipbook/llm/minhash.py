"""Near-duplicate documents by word shingles, with one-permutation MinHash.

One hash per shingle both places it in a bin and ranks it there; an empty bin borrows from a
randomly chosen full one ("optimal densification"). Bins are banded into buckets. In every
bucket two members, other ones in each band, are compared with all the rest, which joins most
groups at a cost in proportion to their size. Where a bucket's members are still apart after
that, all pairs of them are compared in blocks. Documents with equal shingle sets are one
node, and every candidate link is confirmed on the full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import (firsts, mixed, packed, ragged, reliable, shuffle_width, spread, text_slices,
                                 unpacked)
from chipbook.llm.components import connected_components, roots

BINS, BANDS = 128, 32  # at a similarity of 0.85, one pair in 10^10 shares no bucket
BLOCK, BLOCK_SHINGLES = 512, 1 << 20  # sets, and shingles in them, that are compared at once
PLACES = 4096
MEMBERS_PER_RANGE = 1 << 20  # of buckets that meet in one task, 20 bytes each
MEMBER = np.dtype([("key", np.uint64), ("node", np.int64), ("n_shingles", np.uint32)])

_random = np.random.default_rng(20240229)
DONORS = _random.integers(0, BINS, (BINS, 4096), dtype=np.uint8)
BYTE_HASH = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_HASH[ord("A"):ord("Z") + 1] = BYTE_HASH[ord("a"):ord("z") + 1]
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
PRIME = np.uint64(0x9E3779B97F4A7C15)


def joint_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of `size` words, from the words' own."""
    runs = max(0, len(words) - size + 1)
    out = words[:runs]
    for i in range(1, size):
        out = mixed(out * PRIME + words[i:runs + i])
    return mixed(out + np.uint64(size))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each UTF-8 text's distinct shingles of `size` words.

    A text with fewer words has its whole word sequence as the only one; without words, none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = np.concatenate([[False], IN_WORD[data]])
    starts, ends = np.flatnonzero(word[1:] != word[:-1]).reshape(-1, 2).T
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = ends - starts
    place = ragged(lengths)
    powers = np.cumprod(np.full(int(lengths.max()), PRIME))
    letters = BYTE_HASH[data[np.repeat(starts, lengths) + place]] * powers[place]
    words = mixed(np.add.reduceat(letters, np.cumsum(lengths) - lengths))
    runs = joint_hashes(words, size)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in texts)]))
    return [np.unique(runs[a:b - size + 1] if b - a >= size else joint_hashes(words[a:b], b - a))
            for a, b in zip(bounds, bounds[1:])]


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """The bucket keys of one sorted, non-empty set, each with its band in the lowest bits."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    filled, values = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]], values[bins[first]] = True, hashes[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = DONORS[empty]
        tried = filled[donors]
        chosen = donors[np.arange(len(empty)), tried.argmax(1)]
        values[empty] = values[np.where(tried.any(1), chosen, bins[0])]
    keys = values.reshape(BANDS, -1)
    out = np.arange(BANDS, dtype=np.uint64)
    for column in keys.T:
        out = mixed(out * PRIME + column)
    return (out - out % np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set1 and set2 (a fingerprint of the set, NULL if empty), keys."""
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in
                                                    ("n_shingles", "set1", "set2")),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text"):
                rows = []
                for x in shingle_sets(texts, size):
                    rows.append((len(x), int(x.sum().view(np.int64)),
                                 int(np.bitwise_xor.reduce(mixed(x ^ PRIME)).view(np.int64)),
                                 band_keys(x)) if len(x) else (0, None, None, None))
                numbers = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(x, pa.int64()) for x in numbers[:3]),
                     pa.array(numbers[3], pa.list_(pa.int64()))], names=schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def shared_buckets(nodes: DataFrame, ranges: int) -> DataFrame:
    """The members of all buckets that several of `nodes` (node, n_shingles, keys) share.

    node, n_shingles, band, key, n (members of the bucket) and centres (two of them, other
    ones in each band). Most buckets have one member: packed into few bytes, it is shuffled
    once and goes no further.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
            to = spread(keys, ranges)
            order = np.argsort(to, kind="stable")
            starts = firsts(to[order])
            node, n = (batch.column(c).to_numpy()[order // BANDS] for c in ("node", "n_shingles"))
            ends = [*starts[1:], len(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(to[order][starts]),
                 pa.array([packed(MEMBER, key=keys[order[a:b]], node=node[a:b], n_shingles=n[a:b])
                           for a, b in zip(starts, ends)], pa.binary())], names=["range", "members"])

    def match(rows: pa.Table) -> pa.Table:
        found = unpacked(MEMBER, rows["members"].to_pylist())
        found = found[np.argsort(found["key"])]
        sizes = np.diff([*firsts(found["key"]), len(found)])
        found = found[np.repeat(sizes > 1, sizes)]
        turn = mixed(found["node"].astype(np.uint64) * PRIME + found["key"])
        found = found[np.lexsort((turn, found["key"]))]
        first = firsts(found["key"])
        sizes = np.diff([*first, len(found)]).astype(np.int64)
        first, last = np.repeat(first, sizes), np.repeat(first + sizes - 1, sizes)
        kept = found["node"][first] != found["node"][last]
        columns = [found["node"], found["n_shingles"], found["key"] % np.uint64(BANDS), found["key"].view(np.int64),
                   np.repeat(sizes, sizes), *(found[c][x] for x in (first, last) for c in ("node", "n_shingles"))]
        return pa.table([pa.array(x[kept].astype(np.int64)) for x in columns], names=names)

    names = ["node", "n_shingles", "band", "key", "n", "first", "first_n", "last", "last_n"]
    found = (nodes.select(F.col("node").cast("long"), "n_shingles", "keys").mapInArrow(collect, "range int, members binary")
             .groupBy("range").applyInArrow(match, ", ".join(f"{c} long" for c in names)))
    centre = lambda c: F.struct(F.col(c).alias("node"), F.col(f"{c}_n").alias("n_shingles"))
    return found.select(*names[:5], F.array(centre("first"), centre("last")).alias("centres"))


def sets_of(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """node and hashes (its full shingle set) of each document that `nodes` (node) lists."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x.tobytes() for x in shingle_sets(texts, size)], pa.binary())],
                    names=["node", "hashes"])

    texts = docs.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashes, "node long, hashes binary")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common) > 0


def confirmed(candidates: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate links (a, b) whose full shingle sets are `percent` % similar."""
    texts = docs.select("doc_id", "text")
    both = (candidates.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, own in text_slices(whole, "text_a"):
                left = shingle_sets(own, size)
                texts = [x or b"" for x in batch.column("text_b").cast(pa.binary()).to_pylist()]
                other = dict(zip(unique := list(dict.fromkeys(texts)), shingle_sets(unique, size)))
                keep = [similar(x, other[text], percent) for x, text in zip(left, texts)]
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, candidates.select("a", "b").schema)


def confirmed_sets(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate links (a, b) that are `percent` % similar by `sets` (node, hashes)."""
    both = (candidates.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, candidates.select("a", "b").schema)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each of the sets on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        own = np.isin(values, shared)
        place, row = np.searchsorted(shared, values[own]), row[own]
        order = np.argsort(place)
        sides.append((len(sets), place[order], row[order]))
    for start in range(0, len(shared), PLACES):
        parts = []
        for n, place, row in sides:
            a, b = np.searchsorted(place, [start, start + PLACES])
            part = np.zeros((n, min(PLACES, len(shared) - start)), np.float32)
            part[row[a:b], place[a:b] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def bucket_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components, from all pairs that share a bucket.

    members: node, n_shingles, key, component; sets: node, hashes. Pairs within the largest group
    of a bucket are left out. The other members are cut into blocks, as are all members, and a
    cell compares two blocks. Cells are laid out by node numbers; the sets join them last.
    """
    rows = members.select("key", F.col("node").cast("long"), "n_shingles", F.col("component").cast("long"))
    weight = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = (rows.groupBy("key", "component").agg(F.count("*").alias("n"), weight.alias("weight"))
             .groupBy("key").agg(F.max(F.struct("n", "component", "weight")).alias("largest"),
                                 F.sum("weight").alias("weight"), F.count("*").alias("groups"))
             .where("groups > 1")
             .select("key", F.col("largest.component").alias("largest"),
                     F.ceil("weight").cast("int").alias("columns"),
                     F.greatest(F.lit(1), F.ceil(F.col("weight") - F.col("largest.weight"))).cast("int").alias("lines")))
    dealt = (rows.join(sizes, "key")
             .withColumn("column", F.pmod(F.xxhash64("node"), "columns").cast("int"))
             .withColumn("line", F.when(F.col("component") != F.col("largest"),
                                        F.pmod(F.xxhash64("node", F.lit(1)), "lines").cast("int"))))
    across = F.expr("transform(sequence(0, lines - 1), x -> struct(column as c, x as l))")
    along = F.expr("if(line is null, array(), transform(sequence(0, columns - 1), x -> struct(x as c, line as l)))")
    placed = (dealt.withColumn("cell", F.explode(F.array_union(across, along)))
              .select("key", "cell", "node", "component", (F.col("column") == F.col("cell.c")).alias("in_column"),
                      F.coalesce(F.col("line") == F.col("cell.l"), F.lit(False)).alias("in_line")))
    cells = (placed.join(sets, "node").groupBy("key", "cell")
             .agg(F.collect_list(F.struct("node", "component", "hashes", "in_column", "in_line")).alias("rows"))
             .select("rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                node, component, in_column, in_line = (
                    cell.values.field(c).to_numpy(zero_copy_only=False)
                    for c in ("node", "component", "in_column", "in_line"))
                line, column = np.flatnonzero(in_line), np.flatnonzero(in_column)
                if not len(line) or not len(column):
                    continue
                found = [np.frombuffer(x, np.uint64) for x in cell.values.field("hashes").to_pylist()]
                n = np.array([len(x) for x in found])
                common = common_counts([found[i] for i in line], [found[i] for i in column]).astype(np.int64)
                union = n[line][:, None] + n[column] - common
                a, b = np.nonzero((100 * common >= percent * union) & (common > 0)
                                  & (component[line][:, None] != component[column]))
                root = roots(len(node), line[a], column[b])
                linked = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])],
                                                 names=["a", "b"])

    return cells.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) that are linked by similar shingle sets.

    A set holds the distinct runs of `size` words, A-Z in lower case; a shorter text's whole
    word sequence is its only one. Two documents are linked if their sets share at least
    `percent` % of their union. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (whether that is its own). A document
    without words is linked with nothing, nor is a row without doc_id, which is kept with a
    NULL component. Repeated rows stay repeated; rows that share a doc_id are judged each by
    their own text. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = reliable(sketches(docs, size))
    sets = (found.where("doc_id is not null and n_shingles > 0").groupBy("set1", "set2")
            .agg(F.min("doc_id").alias("node")))
    # Equal sets have equal keys, so it doesn't matter whose are taken.
    nodes = (found.where("doc_id is not null and n_shingles > 0").groupBy("set1", "set2")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")))
    ranges = max(shuffle_width(docs), -(-found.count() * BANDS // MEMBERS_PER_RANGE))
    members = reliable(shared_buckets(nodes, ranges))
    # A set can't share enough with one that is too much larger, whatever they hold.
    larger = F.greatest("n_shingles", "other.n_shingles")
    candidates = reliable(
        members.select("node", "n_shingles", F.explode("centres").alias("other"))
        .where(100 * F.least("n_shingles", "other.n_shingles") >= percent * larger)
        .select("node", F.col("other.node").alias("centre"))
        .where("node <> centre").groupBy(F.greatest("node", "centre").alias("a"),
                                         F.least("node", "centre").alias("b"))
        .agg(F.count("*").alias("bands")))

    # Most nodes are settled by the link that shares most buckets. The others matter only
    # where they would join what is still apart.
    best = candidates.groupBy("a").agg(F.max(F.struct("bands", "b")).alias("best")).select("a", "best.b")
    links = reliable(confirmed(best, docs, size, percent))
    groups = connected_components(links)
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
    rest = (candidates.join(best, ["a", "b"], "left_anti")
            .join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b"))
    rest = reliable(rest)

    # Pairs without a centre are left, in buckets whose members are still apart.
    bucket = Window.partitionBy("key")

    def apart(rows: DataFrame) -> DataFrame:
        found = (rows.drop("component").join(groups, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        several = F.min("component").over(bucket) < F.max("component").over(bucket)
        return reliable(found.withColumn("several", several).where("several").drop("several"))

    others = apart(members.where("n > 3")
                   .where(~F.array_contains("centres.node", F.col("node"))).select("node", "n_shingles", "band", "key"))
    # All that follows works on the sets of these few, so that the texts move only once more.
    ends = rest.select(F.explode(F.array("a", "b")).alias("node"))
    open_sets = reliable(sets_of(ends.unionByName(others.select("node")), docs, size))
    links = reliable(links.unionByName(confirmed_sets(rest, open_sets, percent)))
    groups = connected_components(links)

    # The first bands join most of what is apart, so that later ones have few groups to compare.
    for first, end in ((0, 1), (1, 4), (4, BANDS)):
        own = apart(others.where(F.col("band").between(first, end - 1)))
        if not own.isEmpty():
            links = reliable(bucket_links(own, open_sets, percent))
            groups = connected_components(links.unionByName(groups.toDF("a", "b")))

    joined = found.join(sets, ["set1", "set2"], "left").join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
