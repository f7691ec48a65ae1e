"""Language identification with string kernels.

Two texts are alike as far as they hold the same character n-grams, of one to four letters,
however often. Landmark texts stand in for the whole training set (Nyström's method), and a
ridge regression per language separates it from the rest. The kernel is linear in the
presence of n-grams, so landmarks and regressions fold into one weight per n-gram and
language, and a batch of texts is scored by one matrix product.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import mixed, texts_of

LONGEST, PLACES = 4, 1 << 14  # n-grams of up to LONGEST letters, hashed to PLACES places
CHARS_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 256
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram place, one column per language
    bias: np.ndarray


@functools.cache
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-gram places each text has (a row of zeros and ones), and whether it has letters."""
    out, has_letter = np.zeros((len(texts), PLACES), bool), np.zeros(len(texts), bool)
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (size < CHARS_AT_ONCE or end == start):
            size += len(texts[end])
            end += 1
        # Marks that lower() splits off stay with their letter's text: each is lowered alone.
        lowered = [x.lower() for x in texts[start:end]]
        codes = np.frombuffer("\0".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
        letter = letters()[codes]
        codes = np.where(letter, codes, 0).astype(np.uint64)
        row = np.repeat(np.arange(start, end), [len(x) + 1 for x in lowered])
        has_letter[row[letter]] = True
        gram = np.zeros(len(codes), np.uint64)
        for n in range(LONGEST):
            gram = mixed(gram[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(1))
            out[row[n:], (gram >> np.uint64(50)).astype(np.int64)] = True
        start = end
    return out, has_letter


def normalised(present: np.ndarray) -> np.ndarray:
    """Rows of unit length, so that their inner products are the kernel."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit(present: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    names = sorted(set(languages))
    chosen = normalised(present[np.random.default_rng(7).permutation(len(present))[:landmarks]])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_features = chosen.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    # A few texts at a time: as numbers, the presence of all takes ten times the memory.
    features = np.concatenate([normalised(present[i:i + TEXTS_AT_ONCE]) @ to_features
                               for i in range(0, len(present), TEXTS_AT_ONCE)])
    centre = features.mean(0)
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language and its rest weigh the same, however many texts they have.
    out, bias = np.zeros((kept.sum(), len(names))), np.zeros(len(names))
    for k, target in enumerate(targets.T):
        weight = np.where(target > 0, 0.5 / max(1, (target > 0).sum()), 0.5 / max(1, (target < 0).sum()))
        own = features - centre
        out[:, k] = np.linalg.solve((own.T * weight) @ own + ridge * np.eye(own.shape[1]),
                                    (own.T * weight) @ target)
        bias[k] = weight @ (target - own @ out[:, k]) / weight.sum() - centre @ out[:, k]
    return LanguageModel(names, (to_features @ out).astype(np.float32), bias)


def train(docs: DataFrame, per_language: int = 400, landmarks: int = 256,
          ridge: float = 1e-4) -> LanguageModel:
    """A model of the languages in `docs` (doc_id, text, lang), from their labelled texts.

    Of each language about `per_language` whole texts are drawn by a hash of doc_id and text;
    what reaches the driver is their n-gram presence, 2 KB a text. Rows without text or lang
    teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    drawn = F.lit(False)
    for lang, n in labelled.groupBy("lang").count().collect():  # one row per language
        drawn = drawn | ((F.col("lang") == lang) & (draw < per_language / n))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                bits, _ = presence(texts_of(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2), pa.array([x.tobytes() for x in np.packbits(bits, axis=1)])],
                    names=["lang", "bits"])

    rows = labelled.where(drawn).mapInArrow(pack, "lang string, bits binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32), np.zeros(0))
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    bits = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8)).reshape(len(rows), -1)
    return fit(bits, [r.lang for r in rows], landmarks, ridge)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (text, ...) whose text holds a letter."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(map(str.isalpha, x)) for x in texts_of(batch.column(text))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` (text, ...) with lang_pred and score (0 to 1), from the whole of each text.

    A text that is NULL or without any letter is `und` with score 0, as is every text if the
    model knows no language. Columns named lang_pred or score are replaced, all others kept.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*(F.col(f"`{c}`") for c in rest))
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    text = rest.index("text")
    names = np.array([*model.languages, UNKNOWN], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                bits, known = presence(texts_of(batch.column(text)))
                if model.languages:
                    margins = normalised(bits) @ model.weights + model.bias
                    best, margin = margins.argmax(1), margins.max(1)
                else:
                    best, margin, known = np.zeros(len(bits), int), np.zeros(len(bits)), known & False
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, np.clip((margin + 1) / 2, 0, 1), 0).astype(float))],
                    names=schema.fieldNames())

    return docs.mapInArrow(score, schema)
