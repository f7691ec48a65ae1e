"""Drops lines that many documents repeat, all but those of the last document that has them.

Lines travel as hashes only. They are range-partitioned by hash and sorted by document and
position within each hash, so that a running count tells first occurrences from later ones.
A very common line is spread over several slices by document. Each slice settles all but the
few documents it sees first, and only those meet again to settle the rest. What comes back to
the documents is a bitmap of the lines to drop, without the words that have no bit set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipbook.llm.common import bucket_of

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICES = 32
BITS = 64


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _documents_so_far(by: Window) -> Column:
    """A running count of documents in a window sorted by document."""
    return F.sum("opens").over(by.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _opens(by: Window) -> Column:
    """1 on the first row of each document in a window sorted by document, otherwise 0."""
    other = ~F.lag("id").over(by).eqNullSafe(F.col("id"))
    return F.when((F.row_number().over(by) == 1) | other, 1).otherwise(0)


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to drop: id, digest (of the text), n_dropped and words.

    words: (word, bits) for each 64 lines of which some go; bit i of word w is line
    64 * w + i. Documents that keep all their lines have no row.
    """
    lines = (docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"),
                         F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .withColumn("content", line_key("content"))
             .where(F.char_length("content") >= min_chars)
             .select("id", "digest", "line", F.xxhash64("content").alias("hash"),
                     F.xxhash64(F.lit(1), "content").alias("hash2"),
                     bucket_of(SLICES, "id").alias("slice")))
    order = [F.col("id").desc_nulls_last(), "digest", "line"]
    sliced = Window.partitionBy("hash", "hash2", "slice").orderBy(*order)
    seen = (lines.repartitionByRange("hash", "hash2", "slice")
            .withColumn("opens", _opens(sliced)).withColumn("docs", _documents_so_far(sliced)))

    whole = Window.partitionBy("hash", "hash2")
    ordered = whole.orderBy(*order)
    rest = (seen.where(F.col("docs") <= min_docs).drop("opens", "docs")
            .withColumn("opens", _opens(ordered)).withColumn("docs", _documents_so_far(ordered))
            .withColumn("total", F.sum("opens").over(whole))
            .where((F.col("total") >= min_docs) & (F.col("docs") > 1)))
    dropped = (seen.where(F.col("docs") > min_docs).select("id", "digest", "line")
               .unionByName(rest.select("id", "digest", "line")).distinct())
    bit = F.expr(f"shiftleft(1L, line % {BITS})")
    return (dropped.groupBy("id", "digest", F.expr(f"cast(line div {BITS} as int)").alias("word"))
            .agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
            .groupBy("id", "digest")
            .agg(F.sum("n").alias("n_dropped"),
                 F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")))


def _all_words(words: str) -> Column:
    """The bitmap's words with those left out put back as zeros, up to the last one set."""
    return F.expr(f"""flatten(transform({words}, (x, i) -> concat(
        array_repeat(0L, x.word - if(i = 0, 0, {words}[i - 1].word + 1)), array(x.bits))))""")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`docs` (doc_id, text, ...) without repeated lines, and with n_lines and n_dropped.

    A line of at least `min_chars` characters that at least `min_docs` documents hold, white
    space at its ends and the case of A-Z aside, stays only in the largest doc_id that holds
    it, there as often as it occurs. n_lines counts the lines before that. Other lines stay
    as they are, joined by line breaks. A NULL text counts as one empty line. Rows that share
    a doc_id are one document to the rule; a NULL doc_id is smaller than any other. Columns
    named n_lines or n_dropped are replaced, all others kept.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_lines(plain, min_chars, min_docs)
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                      F.col("doc_id").alias("own_id"), F.coalesce("text", F.lit("")).alias("body"))
    joined = own.join(found, own.own_id.eqNullSafe(found.id)
                      & (F.xxhash64("body") == F.col("digest")), "left")
    kept = (joined.withColumn("bits", _all_words("words"))
            .withColumn("kept", F.when(F.col("words").isNull(), F.col("body")).otherwise(F.expr(
                f"array_join(filter(split(body, '\\n'), (x, i) -> "
                f"coalesce(shiftright(get(bits, cast(i div {BITS} as int)), i % {BITS}) & 1, 0) = 0), '\\n')"))))
    new = {"text": F.col("kept"),
           "n_lines": F.expr("char_length(body) - char_length(replace(body, '\\n', '')) + 1").cast("long"),
           "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")}
    old = {c: F.col(f"row.`{c}`") for c in docs.columns}
    return kept.select(*(column.alias(c) for c, column in (old | new).items()))
