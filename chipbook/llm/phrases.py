"""Phrases whose words stand together more often than their parts would suggest.

Which phrases are frequent is settled in two passes. In the first, hashed phrases of all
blocks are dealt over parts, and each part keeps a Misra-Gries summary: a bounded number of
counters, from which all subtract the same when they run out. With more counters than the
part's mass divided by the threshold, no frequent phrase can be lost. The second pass counts
exactly what survived. All else is joins over the frequent phrases alone.
"""

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipbook.llm import blocks as bl
from chipbook.llm.common import bucket_of, mixed, reliable

BREAK = b"."  # stands for every mark that ends a piece, and for the end of a text
ONE_MARK = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
SPARE = 4  # times as many counters as needed, so that few infrequent phrases survive
SLICES = 16  # over which a single word's count is copied: most phrases share a few words
UNKNOWN = "und"


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of `docs` (lang, text); each lang has a vocabulary of its own, numbered together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bl.text_runs(batches, 1):
            counter, number, ids, n = count(), {}, [], {}
            for batch in run:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                    own = number.setdefault(lang, bl.Numbers(counter))
                    words = (text or b"").lower().translate(ONE_MARK).replace(BREAK, b" . ").split()
                    words.append(BREAK)
                    n[lang] = n.get(lang, 0) + len(words) - words.count(BREAK)
                    ids.append(np.fromiter(map(own.__getitem__, words), np.uint32, len(words)))
            ids = np.concatenate(ids)
            place = {lang: i for i, lang in enumerate(n)}
            words = sorted((i, lang, word) for lang, own in number.items() for word, i in own.items())
            columns = {"block": [bl.new_block()], "n": [len(ids)], "ids": [bl.packed(ids)],
                       "words": [zlib.compress(b" ".join(w for _, _, w in words), 1)],
                       "places": [bl.packed(np.array([place[x] for _, x, _ in words], np.uint32))],
                       "totals": [[{"lang": k, "n": v} for k, v in n.items()]]}
            yield pa.RecordBatch.from_pydict(columns, schema)

    schema = pa.schema([("block", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("words", pa.binary()),
                        ("places", pa.binary()),
                        ("totals", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())])))])
    return docs.mapInArrow(pack, "block long, n long, ids binary, words binary, places binary, "
                                 "totals array<struct<lang:string,n:long>>")


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's words as numbers, its vocabulary, and the place in `totals` of each entry's lang."""
    words = zlib.decompress(row["words"]).split(b" ")
    return (bl.unpacked(row["ids"], np.uint32, row["n"]), np.array(words, object),
            bl.unpacked(row["places"], np.uint32, len(words)))


def _phrases(row: dict, ids: np.ndarray, words: np.ndarray, places: np.ndarray,
             longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from one word on: the hash of every phrase within a piece, and where it begins."""
    word = (bl.hashed(words) ^ mixed(bl.hashed(x["lang"].encode() for x in row["totals"]))[places])[ids]
    inside = (words != BREAK)[ids]
    at = np.flatnonzero(inside)
    key = word[at]
    yield key, at
    for n in range(1, longest):
        on = at + n < len(ids)
        on[on] = inside[at[on] + n]
        at, key = at[on], key[on]
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + word[at + n])
        yield key, at


def _merged(keys: list, counts: list, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summaries put together; also what each counter may have lost by that."""
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)
    if len(keys) <= capacity:
        return keys, counts, 0
    lost = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > lost
    return keys[kept], counts[kept] - lost, lost


def survivors(asked: list[tuple[np.ndarray, np.ndarray]], min_count: int) -> np.ndarray:
    """Keys that may reach `min_count` over all blocks, sorted; each that does is among them."""
    capacity = SPARE * sum(int(c.sum()) for _, c in asked) // min_count + 1
    keys, counts, lost = [], [], 0
    for i, (k, c) in enumerate(asked, 1):
        keys.append(k)
        counts.append(c)
        if i == len(asked) or sum(map(len, keys)) > 2 * capacity:
            k, c, more = _merged(keys, counts, capacity)
            keys, counts, lost = [k], [c], lost + more
    return keys[0][counts[0] + lost >= min_count]


def frequent_phrases(blocks: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Every phrase of up to `longest` words with at least `min_count` occurrences: lang, phrase, size, f."""
    parts = bl.parts_for(longest * bl.total(blocks, "n"))

    def question(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [np.unique(key, return_counts=True) for key, _ in _phrases(row, *_read(row), longest)]
                yield bl.questions(row["block"], np.concatenate([k for k, _ in found]),
                                   np.concatenate([c for _, c in found]), parts, width=np.uint32)

    def answer(table: pa.Table) -> pa.Table:
        asked = bl.asked_of(table, np.uint32)
        left = survivors(asked, min_count)
        return bl.answers(table, [np.isin(k, left) for k, _ in asked])

    def exact(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        ids, words, places = _read(row)
        langs = np.array([x["lang"] for x in row["totals"]], object)[places]
        each = [(*np.unique(key, return_index=True, return_counts=True), at)
                for key, at in _phrases(row, ids, words, places, longest)]
        left = bl.answered(found, np.concatenate([x[0] for x in each]), parts, bool)
        out, done = [], 0
        for size, (keys, first, n, at) in enumerate(each, 1):
            kept = left[done:done + len(keys)]
            done += len(keys)
            begin = at[first[kept]]
            phrase = words[ids[begin]]
            for k in range(1, size):
                phrase = phrase + b" " + words[ids[begin + k]]
            out.append(pa.table([pa.array(langs[ids[begin]], pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                 pa.array(np.full(len(begin), size, np.int32)), pa.array(n[kept])],
                                names=["lang", "phrase", "size", "f"]))
        return pa.concat_tables(out)

    found = bl.ask(blocks, question, answer)
    rows = bl.with_answers(blocks, found, exact, "lang string, phrase string, size int, f long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _inner(size: Column, words: Column, shortest: int) -> Column:
    """All shorter phrases of at least `shortest` words within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts of their two parts where the lowest-scoring cut falls."""
    words = F.split("phrase", " ")
    cut = phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"),
                                           F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    def side(first: bool, part: Column) -> Column:
        return F.struct(F.lit(first).alias("first"), F.array_join(part, " ").alias("part"))

    sides = F.array(side(True, F.slice("words", 1, F.col("k"))),
                    side(False, F.slice("words", F.col("k") + 1, F.col("size"))))
    cut = cut.select("lang", "phrase", "size", "a", "k", F.inline(sides))
    # A common word is part of very many phrases. Its count is copied, and they are dealt over the copies.
    single = F.instr("part", " ") == 0
    cut = cut.withColumn("slice", F.when(single, bucket_of(SLICES, "phrase")).otherwise(0))
    copies = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    counts = phrases.select("lang", F.col("phrase").alias("part"), "f", F.explode(copies).alias("slice"))
    sides = cut.join(counts, ["lang", "part", "slice"]).groupBy("lang", "phrase", "size", "a", "k").agg(
        F.sum(F.when(F.col("first"), F.col("f"))).alias("l"), F.sum(F.when(~F.col("first"), F.col("f"))).alias("r"))
    score = F.expr("(cast(a as decimal(30,0)) * 2000000) div (cast(l as decimal(30,0)) + r)")
    lowest = sides.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each lang in `docs` (lang, text).

    Texts are lowered (A-Z), cut into pieces at `.,;:!?` and line breaks, and these at blanks into
    words. A phrase lies within a piece and has at least `min_count` occurrences (a). Cut in two,
    its parts have l and r; score is 2000000 * a / (l + r), rounded down, at the lowest-scoring
    cut. A phrase inside a longer one with at least `covered` percent of its occurrences is left
    out. n counts all words of the lang. Ties go to the higher a, then to the first in byte order.
    A NULL lang is `und`; a NULL text has no words. A lang without such phrases has no rows.
    """
    blocks = reliable(_blocks(docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")))
    phrases = reliable(frequent_phrases(blocks, longest, min_count))
    totals = blocks.select(F.inline("totals")).groupBy("lang").agg(F.sum("n").alias("n"))
    longer = (phrases.where("size > 2").select("lang", F.col("f").alias("longer"), F.explode(
        _inner(F.col("size"), F.split("phrase", " "), 2)).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = _scored(phrases).join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
