"""The package's operators over a folder of tables, as functions of (spark, folder).

The folder holds documents, pages and embeddings, each as `<name>.parquet`. Tokenizer files
are looked up in the folder that TOKENIZER_DIR names, unless `tokenizers` gives another.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipbook.llm import (bpe, extract, fluency, hnsw, infill, language, lines, minhash, packing,
                          phrases, projection, suffixes, token_files)
from chipbook.llm.tokens import definition_of
from chipbook.plans.jobs import run_folder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, tokenizers: str | None) -> str:
    return definition_of(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document go because others repeat them, and a digest of the rest."""
    found = lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer(BYTES, tokenizers),
                                  capacity=2048, end_id=0)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    definition = tokenizer(WORDS, tokenizers)
    encoded = bpe.encode_documents(table(spark, folder, "documents"), definition)
    return bpe.decode_documents(encoded, definition).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_archive(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as binary token files and reads back where each document lies in them."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer(WORDS, tokenizers),
                                  end_id=1, folder=files)
    return token_files.read_token_files(spark, files)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return minhash.near_duplicates(table(spark, folder, "documents"), size=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of at least 0.98."""
    return projection.near_duplicates(table(spark, folder, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding by inner product."""
    return hnsw.nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def fold(n: int) -> Column:
    """A number under n for each document, from the checksum of its id in digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(fold(3) != 1))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What of each document goes because smaller doc_ids hold the same 50 bytes, and a digest of the rest."""
    found = suffixes.drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), size=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract.extract_text(table(spark, folder, "pages"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by a model that never saw a seventh of them."""
    scored = fluency.score_texts(table(spark, folder, "documents"), fold(7) != 2)
    return scored.select("doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text put back."""
    moved = infill.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return infill.restore(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"))
