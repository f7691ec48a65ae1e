"""Near-duplicate embeddings by sorted projection passes.

A pass turns every vector into the signs of random projections, read as one number. Vectors
in order of that number have their likes close by, so each is compared with a bounded window
of those before it. Other projections order them anew in each pass, and the links of all
passes are united. Equal vectors are one node from the start, so they don't fill the windows.

A dense group has more near vectors than any window holds. So the passes also note pairs that
are only roughly alike, which join such a group into one region whatever its size. All pairs of
a region are then compared in blocks, which finds the links that the windows missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import bucket_of, reliable
from chipbook.llm.components import connected_components, roots

WINDOW, BLOCK = 48, 512
LINE = 8  # blocks of a region that one task compares with all the others
SIGNS = 62
MISSED = 1e-5  # odds at which all passes may miss a pair that has no others near it
ROUGHLY = 1.5  # how much wider than a link's the angle between vectors of one region may be


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a float64 matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def usable(vector: str) -> str:
    """SQL condition: the vector has a direction, without missing or infinite components."""
    return (f"{vector} is not null and exists({vector}, x -> x <> 0) and forall({vector}, "
            f"x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projected(vectors: DataFrame, passes: int) -> DataFrame:
    """node, label, vector with a row for each pass and the number that it sorts the vector by."""
    schema = T.StructType([T.StructField("pass", T.IntegerType()), T.StructField("order", T.LongType()),
                           *vectors.schema])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            by_width = {}
            for i, n in enumerate(batch.column(2).value_lengths().to_pylist()):
                by_width.setdefault(n, []).append(i)
            for width, rows in by_width.items():
                part = batch.take(pa.array(rows))
                unit = unit_rows(matrix(part.column(2)))
                for k in range(passes):
                    planes = np.random.default_rng([k, width]).standard_normal((width, SIGNS))
                    order = (unit @ planes > 0) @ (1 << np.arange(SIGNS)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unit), k, np.int32)), pa.array(order), *part.columns],
                        names=schema.fieldNames())

    return vectors.mapInArrow(project, schema)


def passes_for(rows: int, cosine: float, window: int) -> int:
    """How many passes find a pair at `cosine` among `rows` vectors but for odds of MISSED.

    A pass finds it if the first signs agree, as many as leave no more than a window of rows.
    """
    signs = math.log2(max(1.0, rows / window))
    found = (1 - math.acos(cosine) / math.pi) ** signs
    return 1 if found >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-found))


def window_links(ordered: DataFrame, cosine: float, rough: float, window: int) -> DataFrame:
    """Pairs (a, b) of rows at most `window` apart, one per node and linked run.

    close: whether their cosine, or that of each step between them, is at least `cosine`
    and not only `rough`.
    """
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                           T.StructField("close", T.BooleanType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [before, batch])
            rows = rows.combine_chunks().to_batches()[0] if rows.num_rows else batch
            before = rows.slice(max(0, rows.num_rows - window))
            if rows.num_rows < 2:
                continue
            kind = np.stack([rows.column(c).to_numpy() for c in ("pass", "label")]
                            + [rows.column("vector").value_lengths().to_numpy()])
            cuts = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1
            node = rows.column("node").to_numpy()
            for a, b in zip([0, *cuts], [*cuts, rows.num_rows]):
                unit = unit_rows(matrix(rows.column("vector").slice(a, b - a)))
                near = {True: [], False: []}
                for k in range(1, min(window + 1, b - a)):
                    cosines = np.einsum("ij,ij->i", unit[k:], unit[:-k])
                    for close, least in ((True, cosine), (False, rough)):
                        i = np.flatnonzero(cosines >= least)
                        near[close].append((i, i + k))
                for close, pairs in near.items():
                    if pairs and (pairs := np.concatenate(pairs, axis=1)).size:
                        root = roots(b - a, *pairs)
                        linked = np.flatnonzero(root != np.arange(b - a))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(node[a + linked]), pa.array(node[a + root[linked]]),
                             pa.array(np.full(len(linked), close))], names=schema.fieldNames())

    return ordered.mapInArrow(compare, schema)


def region_links(members: DataFrame, cosine: float) -> DataFrame:
    """All links within regions: node, other and near, from node, region, component, vector, copies.

    A row of a node with itself counts in `near` the vectors linked with it, copies and itself
    included. The other rows are links that join different components. A region is cut into
    blocks, and each pair of blocks is compared at once. Its blocks are dealt to lines, so that
    a large region is the work of many tasks.
    """
    sizes = members.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    item = F.struct("node", "component", "copies", "vector")
    blocks = reliable(members.join(sizes, "region")
                      .groupBy("region", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
                      .agg(F.collect_list(item).alias("rows"))
                      .withColumn("lines", F.ceil(F.col("blocks") / LINE).cast("int")))
    pairs = (blocks.select("region", F.pmod("block", "lines").cast("int").alias("line"), F.col("rows").alias("own"))
             .join(blocks.select("region", F.explode(F.expr("sequence(0, lines - 1)")).alias("line"),
                                 F.col("rows").alias("other")), ["region", "line"])
             .select("own", "other"))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("node", "other", "near")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, other in zip(*batch.columns):
                sides = own.values, other.values
                units = [unit_rows(matrix(x.field("vector"))) for x in sides]
                near = units[0] @ units[1].T >= cosine
                component = [x.field("component").to_numpy() for x in sides]
                i, j = np.nonzero(near & (component[0][:, None] != component[1]))
                nodes = np.concatenate([x.field("node").to_numpy() for x in sides])
                root = roots(len(nodes), i, len(own) + j)
                linked = np.flatnonzero(root != np.arange(len(nodes)))
                rows = np.concatenate([np.arange(len(own)), linked])
                counts = np.zeros(len(rows), np.int64)
                counts[:len(own)] = near @ sides[1].field("copies").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[rows]), pa.array(nodes[np.concatenate([rows[:len(own)], root[linked]])]),
                     pa.array(counts)], names=schema.fieldNames())

    return pairs.mapInArrow(compare, schema).groupBy("node", "other").agg(F.sum("near").alias("near"))


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, passes: int | None = None,
                    window: int = WINDOW) -> DataFrame:
    """Groups of vectors (vec_id, embedding, label) linked by a cosine of at least `cosine`.

    Only vectors of equal label and length are compared. Returns vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id reachable by links, itself
    included) and kept (whether that is its own). Rows without a vec_id or label, and vectors
    that are NULL, zero or hold NULL or non-finite components, are linked with nothing.
    Repeated rows are vectors of their own. Other columns are ignored. Without `passes`, their
    number follows the largest label.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    good = F.expr(f"vec_id is not null and label is not null and {usable('vector')}")
    keys = ["key1", "key2"]
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False)))
    for key, seed in zip(keys, (0, 1)):
        rows = rows.withColumn(key, F.when(F.col("good"), F.xxhash64(F.lit(seed), "label", "vector")))
    found = reliable(rows.where("good").groupBy(*keys)
                     .agg(F.min(F.struct("vec_id", "label", "vector")).alias("first"),
                          F.count("*").alias("copies"))
                     .select(*keys, F.col("first.vec_id").alias("node"), F.xxhash64("first.label").alias("label"),
                             "first.vector", "copies"))
    if passes is None:
        largest = found.groupBy("label").count().agg(F.max("count")).first()[0]
        passes = passes_for(largest or 0, cosine, window)
    ordered = (projected(found.select("node", "label", "vector"), passes)
               .repartitionByRange("pass", "label", "order", "node")
               .sortWithinPartitions("pass", "label", "order", "node"))
    rough = math.cos(min(math.pi, ROUGHLY * math.acos(cosine)))
    pairs = reliable(window_links(ordered, cosine, rough, window).distinct())
    groups = connected_components(pairs.where("close"))
    regions = connected_components(pairs).withColumnRenamed("component", "region")
    compared = reliable(region_links(
        found.join(regions, "node").join(groups, "node", "left")
        .select("node", "region", F.coalesce("component", "node").alias("component"), "vector", "copies"), cosine))
    missed = compared.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b"))
    if not missed.isEmpty():
        groups = connected_components(missed.unionByName(groups.toDF("a", "b")))
    near = compared.where("node = other").select("node", "near")
    nodes = found.select(*keys, "node", "copies").join(groups, "node", "left").join(near, "node", "left")
    links = F.coalesce(F.greatest("near", "copies"), F.lit(1)) - 1
    component = F.coalesce("component", "node", "vec_id")
    return (rows.select("vec_id", *keys).join(nodes, keys, "left")
            .select("vec_id", links.alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
