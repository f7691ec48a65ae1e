"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that the one before it kept, and is
written before the next begins, so that a lost executor or a failed stage costs only its own
work. All but the last return the columns of `documents`; the last returns where every piece
of every document lies in the training sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipbook.llm import language, lines, minhash, packing, suffixes
from chipbook.llm.queries import BYTES, table, tokenizer
from chipbook.plans.jobs import run_folder

ASIDE = "\ufffe\uffff\ufffe"  # no characters, so no text holds them


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `docs` alone and n_chars, if there, counted anew."""
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", size)
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out documents without letters, and no others, whether or not any has a label."""
    model = language.train(docs)
    if not model.languages:
        return language.with_letters(docs)
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*(F.col(f"`{c}`") for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out long lines that at least five documents hold, but for the last such document."""
    return _with_text(docs, lines.drop_repeated_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest doc_id."""
    gone = minhash.near_duplicates(docs, size=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(gone.distinct(), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out passages that a smaller doc_id holds, and characters cut in half at their ends."""
    found = suffixes.drop_repeated_passages(docs)
    # A text's own U+FFFD stays: it steps aside while halves of characters turn into that sign.
    marked = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(ASIDE))
    whole = F.replace(F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit("")), F.lit(ASIDE), F.lit("\ufffd"))
    return _with_text(docs, found.withColumn("text", whole))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(docs, tokenizer(BYTES, None), capacity=2048, end_id=0)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("passages", unrepeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; their results stay in the checkpoint folder."""
    docs, out = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
