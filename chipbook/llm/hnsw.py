"""Approximate nearest neighbours by inner product: a navigable small-world graph per shard.

Every shard links its vectors to diverse near ones in layers, each with a fraction of the
vectors below it, and keeps the links as flat arrays. Rows are added and queries answered in
batches that walk the graph side by side. Each query visits every shard, and the shards'
best are merged. An extra dimension gives all vectors of a shard equal length, which makes
the largest inner product the smallest distance. It must not outweigh the others, so a shard
holds only vectors of similar length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import bucket_of, reliable, shuffle_width
from chipbook.llm.projection import matrix, usable

SHARD_ROWS, QUERY_ROWS = 8192, 512
LINKS, BEAM = 24, 96  # links per vector (twice as many in the lowest layer); candidates kept
STRETCH = 1.4  # the longest vector of a shard by the shortest


class Graph:
    """vectors: float32 rows; layers: for each layer, lowest first, a row of links per vector
    (-1: none) and the vectors in it; entry: where searches begin."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    def walk(self, layer: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple:
        """The `beam` best vectors (ids, scores; best first) that each query finds in a layer."""
        links, n = self.links[layer], len(queries)
        row = np.arange(n)[:, None]
        ids = np.full((n, beam), -1)
        scores = np.full((n, beam), -np.inf, np.float32)
        width = min(beam, start.shape[1])
        ids[:, :width] = start[:, :width]
        scores[:, :width] = self._scores(queries, ids[:, :width])
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = ids[row, order], scores[row, order]
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[row, ids] = True
        seen[:, -1] = True
        done = ids < 0
        live = np.arange(n)
        while len(live):
            at = np.argmax(~done[live], axis=1)
            open_ = ~done[live, at]
            live, at = live[open_], at[open_]
            if not len(live):
                break
            done[live, at] = True
            own = live[:, None]
            near = links[ids[live, at]]
            near = np.where(seen[own, near], -1, near)
            seen[own, near] = True
            found = self._scores(queries[live], near)
            all_scores = np.concatenate([scores[live], found], axis=1)
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[live] = np.take_along_axis(all_scores, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), order, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], near < 0], axis=1), order, 1)
        return ids, scores

    def _scores(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        scores = np.einsum("bmd,bd->bm", self.vectors[ids], queries)
        return np.where(ids < 0, -np.inf, scores).astype(np.float32)

    def descend(self, queries: np.ndarray, down_to: int) -> np.ndarray:
        """Where to enter layer `down_to`: the best vectors of the layers above."""
        start = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.links) - 1, down_to, -1):
            start = self.walk(layer, queries, start, 8)[0][:, :4]
        return start

    def diverse(self, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, best first, those nearer to it than to one chosen before;
        then the best of the others, up to `most`."""
        vectors = self.vectors[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            closest = np.where(chosen, between[:, k], -np.inf).max(1)
            chosen[:, k] = (ids[:, k] >= 0) & (closest < scores[:, k]) & (chosen.sum(1) < most)
        order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
        out = np.full((len(ids), most), -1, np.int32)
        out[:, :order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def connect(self, layer: int, new: np.ndarray, start: np.ndarray) -> None:
        """Links `new` vectors with what they find in the layer and among themselves, both ways."""
        links, vectors = self.links[layer], self.vectors[new]
        ids, scores = self.walk(layer, vectors, start, BEAM)
        among = vectors @ vectors.T
        np.fill_diagonal(among, -np.inf)
        order = np.argsort(-among, axis=1)[:, :LINKS]
        scores = np.concatenate([scores, np.take_along_axis(among, order, 1)], axis=1)
        ids = np.concatenate([ids, np.where(np.isinf(np.take_along_axis(among, order, 1)), -1, new[order])], axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
        most = links.shape[1]
        links[new] = self.diverse(np.take_along_axis(scores, order, 1),
                                  np.take_along_axis(ids, order, 1), most)
        source, target = np.repeat(new, most), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        owners = target[first]
        back = np.full((len(owners), most), -1)
        close = place < most
        back[np.searchsorted(owners, target[close]), place[close]] = source[close]
        old = links[owners]
        back = np.where((back[:, :, None] == old[:, None, :]).any(2), -1, back)
        ids = np.concatenate([old, back], axis=1)
        scores = self._scores(self.vectors[owners], ids)
        order = np.argsort(-scores, axis=1, kind="stable")
        links[owners] = self.diverse(np.take_along_axis(scores, order, 1),
                                     np.take_along_axis(ids, order, 1), most)


def build_graph(vectors: np.ndarray) -> Graph:
    """The graph of distinct vectors, added in growing batches."""
    n = len(vectors)
    longest = (vectors ** 2).sum(1).max()
    rest = np.sqrt(np.maximum(0, longest - (vectors ** 2).sum(1)))
    vectors = np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)
    heights = np.minimum((-np.log(1 - np.random.default_rng(n).random(n)) / np.log(LINKS)).astype(int), 8)
    heights[0] = heights.max()
    links = [np.full((n, 2 * LINKS if k == 0 else LINKS), -1, np.int32) for k in range(heights[0] + 1)]
    graph = Graph(vectors, links, 0)
    added = 1
    while added < n:
        new = np.arange(added, min(n, added + min(max(added, 8), QUERY_ROWS)))
        for layer in range(heights[0] + 1):
            part = new[heights[new] >= layer]
            if len(part):
                graph.connect(layer, part, graph.descend(vectors[part], layer))
        added = new[-1] + 1
    return graph


SHARD = ["width", "band", "shard"]
INDEX = T.StructType([*(T.StructField(c, T.IntegerType()) for c in SHARD),
                      *(T.StructField(c, T.BinaryType()) for c in ("ids", "ends", "originals", "vectors")),
                      T.StructField("entry", T.IntegerType()),
                      T.StructField("links", T.ArrayType(T.BinaryType()))])


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its graph, from vec_id, vector (array<double>) and width.

    Vectors are put into bands by length, and each band into shards of about `shard_rows`.
    Equal vectors of a shard are one node that lists its ids in order.
    """
    squares = F.expr("aggregate(vector, 0D, (sum, x) -> sum + x * x)")
    # Lengths beyond a double's range join the outermost bands.
    length = F.log(F.least(F.greatest(squares, F.lit(1e-300)), F.lit(1e300))) / 2
    banded = vectors.withColumn("band", F.round(length / math.log(STRETCH)).cast("int"))
    shards = banded.groupBy("width", "band").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id").combine_chunks()
        all_vectors = matrix(rows.column("vector").chunk(0))
        originals, node = np.unique(all_vectors, axis=0, return_inverse=True)
        shuffle = np.random.default_rng(1).permutation(len(originals))
        originals = originals[shuffle]
        node = np.argsort(shuffle)[node.ravel()]
        order = np.argsort(node, kind="stable")
        graph = build_graph(originals / np.abs(originals).max())
        values = [*(rows[c][0].as_py() for c in SHARD),
                  rows["vec_id"].to_numpy()[order].astype(np.int64).tobytes(),
                  np.cumsum(np.bincount(node)).tobytes(), originals.tobytes(),
                  graph.vectors.tobytes(), graph.entry, [x.tobytes() for x in graph.links]]
        types = [*[pa.int32()] * 3, *[pa.binary()] * 4, pa.int32(), pa.list_(pa.binary())]
        return pa.table([pa.array([x], t) for x, t in zip(values, types)], names=INDEX.fieldNames())

    return (banded.join(shards, ["width", "band"])
            .withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
            .repartition(shuffle_width(vectors), *SHARD)  # a set number, so that small shards don't share a task
            .groupBy(*SHARD).applyInArrow(build, INDEX))


def search_shard(index: dict, queries: np.ndarray, own: np.ndarray, k: int) -> tuple:
    """query row, vec_id and inner product of each query's `k` best in one shard."""
    width = index["width"]
    originals = np.frombuffer(index["originals"]).reshape(-1, width)
    ids, ends = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["ends"], np.int64)
    vectors = np.frombuffer(index["vectors"], np.float32).reshape(-1, width + 1)
    links = [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in index["links"]]
    graph = Graph(vectors, links, index["entry"])
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    scaled = np.concatenate([scaled, np.zeros((len(scaled), 1))], axis=1).astype(np.float32)
    found, _ = graph.walk(0, scaled, graph.descend(scaled, 0), max(BEAM, 2 * k))
    row, place = np.nonzero(found >= 0)
    node = found[row, place]
    score = np.einsum("ij,ij->i", queries[row], originals[node])
    starts = np.concatenate([[0], ends[:-1]])
    copies = np.minimum(ends[node] - starts[node], k + 1)  # more can't be among the best
    offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    row, score = np.repeat(row, copies), np.repeat(score, copies)
    vec = ids[np.repeat(starts[node], copies) + offset]
    other = vec != own[row]
    row, score, vec = row[other], score[other], vec[other]
    order = np.lexsort((vec, -score, row))
    row, score, vec = row[order], score[order], vec[order]
    first = np.searchsorted(row, row)
    best = np.arange(len(row)) - first < k
    return row[best], vec[best], score[best]


def nearest(vectors: DataFrame, is_query: str, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `k` nearest found for each query among all rows of `vectors` (vec_id, embedding).

    is_query: an SQL condition on vec_id. Nearness is the largest inner product. Returns
    query_id, rank (from 1, ties to the smaller vec_id), vec_id and score; fewer than `k`
    rows if there are fewer candidates. Vectors that are NULL, zero or hold NULL or
    non-finite components take no part, nor do rows without vec_id; vectors of different
    lengths don't meet. A row that repeats a vec_id is searched for and found like any
    other, but never by its own id. Other columns are ignored.
    """
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(f"vec_id is not null and {usable('vector')}")
            .withColumn("width", F.size("vector")))
    index = reliable(build_index(rows, shard_rows))
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    # The stated queries against all shards, a block of queries at a time.
    asked = (queries.groupBy("width", bucket_of(blocks, "vec_id").alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
             .join(index.select(*SHARD), "width"))
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.DoubleType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                asked = row.column("queries").flatten()
                own = asked.field("vec_id").to_numpy()
                entry = {c: row.column(c)[0].as_py() for c in INDEX.fieldNames()}
                who, vec, score = search_shard(entry, matrix(asked.field("vector")), own, k)
                yield pa.RecordBatch.from_arrays([pa.array(own[who]), pa.array(vec), pa.array(score)],
                                                 names=schema.fieldNames())

    found = asked.join(index, SHARD).mapInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
