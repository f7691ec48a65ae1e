"""Byte-pair encoding by backtracking, and decoding by an offset table.

A sequence of tokens is what the merges of a BPE model produce if and only if each pair of
neighbours is: if no merge would have joined the two across their border while they grew.
So a word is read from the left with the longest token that an Aho-Corasick automaton finds
and that its neighbour tolerates. When no token goes on from a place, that place is struck
out and the last token gives way to a shorter one. Every place is struck out at most once,
which keeps the time linear in the length of the word.
"""

import functools
import json
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from chipbook.llm.common import ragged, texts_of
from chipbook.llm.tokens import KNOWN_WORDS, TEXTS_AT_ONCE, KnownParts, WordCutter

# Words of rare characters and token pairs a worker remembers before it starts afresh.
KNOWN = 300_000
LAST = 0x10000  # added to a word's last character where the model marks the ends of words


class BacktrackingEncoder:
    """The ids that a BPE tokenizer of the `tokenizers` library gives, without its model.

    definition: the tokenizer's JSON. Its normalizer and pre-tokenizer split texts into
    words; dropout, unknown tokens and prefixes of inner pieces aren't supported.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("a plain BPE model is needed")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
                              or r"(?!)")
        self.suffix = model.get("end_of_word_suffix") or ""
        ids = {self._symbols(token): i for token, i in model["vocab"].items()}
        self.size = max(ids.values()) + 1
        self.length = {i: len(token) for token, i in ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(self._symbols, pair.split(" ") if isinstance(pair, str) else pair)
            pair = ids[left], ids[right]
            self.merges.setdefault(pair, rank)
            self.halves.setdefault(ids[left + right], (rank, *pair))
        self.fits: dict[int, bool] = {}
        self.words: dict[str, list[int]] = {}

        # Only tokens that their own characters merge into can occur.
        self.automaton = ahocorasick.Automaton()
        real = {i for token, i in ids.items() if len(token) == 1}
        for token, (rank, left, right) in sorted(self.halves.items(), key=lambda x: x[1][0]):
            if left in real and right in real and self._stay_apart(left, right, rank):
                real.add(token)
        for token, i in ids.items():
            if i in real:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_start(token[:-1], ids, real)
                        for token, i in ids.items() if i in real}

    def _symbols(self, token: str) -> str:
        """A token as one character per symbol: the last of a word differs from the others."""
        if self.suffix and token.endswith(self.suffix):
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    @staticmethod
    def _longest_start(text: str, ids: dict[str, int], real: set[int]) -> int:
        while text and ids.get(text) not in real:
            text = text[:-1]
        return ids[text] if text else -1

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge while `token` grew, each with the rank it was merged at."""
        edge: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.halves:
            rank, *pair = self.halves[token]
            token = pair[side]
            edge.append((token, rank))
        return edge

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of a rank under `before` joins the two across their border.

        Of equal merges the leftmost goes first: one at the border loses to one on its left
        and wins over one on its right.
        """
        for a, gone_a in self._edge(left, 1):
            for b, gone_b in self._edge(right, 0):
                rank = self.merges.get((a, b), math.inf)
                if rank < before and rank < gone_a and rank <= gone_b:
                    return False
        return True

    def compatible(self, left: int, right: int) -> bool:
        """`_stay_apart`, kept in a table of pairs."""
        key = left * self.size + right
        if (found := self.fits.get(key)) is None:
            if len(self.fits) >= KNOWN:
                self.fits.clear()
            found = self.fits[key] = self._stay_apart(left, right)
        return found

    def encode_word(self, word: str) -> list[int]:
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + LAST)
        longest = [-1] * len(word)
        size = self.length
        for end, token in self.automaton.iter(word):
            start = end + 1 - size[token]
            if longest[start] < 0 or size[token] > size[longest[start]]:
                longest[start] = token
        out, at, token, blocked = [], 0, longest[0], set()
        while at < len(word):
            while token >= 0 and (at + size[token] in blocked
                                  or out and not self.compatible(out[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += size[token]
                token = longest[at] if at < len(word) else -1
            elif out:
                blocked.add(at)
                at -= size[out[-1]]
                token = self.shorter[out.pop()]
            else:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
        return out

    def encode_piece(self, text: str) -> list[int]:
        out, at = [], 0
        for special in [*self.cut.finditer(text), None]:
            plain = text[at:special.start() if special else len(text)]
            if plain:
                if self.normalizer:
                    plain = self.normalizer.normalize_str(plain)
                for word, _ in self.pre_tokenizer.pre_tokenize_str(plain):
                    if word not in self.words:
                        if len(self.words) >= KNOWN:
                            self.words.clear()
                        self.words[word] = self.encode_word(word)
                    out += self.words[word]
            if special:
                out.append(self.special[special[0]])
                at = special.end()
        return out


class TextEncoder:
    """Encodes whole texts, each distinct word once (see `tokens`)."""

    def __init__(self, definition: str):
        self.encoder, self.cutter = BacktrackingEncoder(definition), WordCutter(definition)
        self.known = KnownParts(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        word = self.cutter.spelled(part)
        return array("i", self.encoder.encode_piece(part) if word is None else self.encoder.encode_word(word)).tobytes()

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.known.__getitem__, self.cutter.cut(text)))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return ids


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, which keeps what it knows from task to task."""
    return TextEncoder(definition)


@functools.lru_cache(maxsize=2)
def token_table(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Every token's text and a blank as UTF-8 bytes, one after another, and where each begins."""
    parts = json.loads(definition)
    tokens = parts["model"]["vocab"] | {x["content"]: x["id"] for x in parts["added_tokens"]}
    texts = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        texts[i] = token.encode() + b" "
    return (np.frombuffer(b"".join(texts), np.uint8),
            np.concatenate([[0], np.cumsum([len(x) for x in texts])]))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The token ids of every document's whole text: doc_id and token_ids.

    definition: a BPE tokenizer's JSON. The ids are those of the `tokenizers` library without
    truncation, padding and added special tokens. A NULL or empty text has none. Repeated
    rows stay repeated; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"],
                           T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # the size of one file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = [encoder.encode(x) for x in texts_of(batch.column(1))]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists],
                                                 names=schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds `decoded` to doc_id and token_ids: the tokens' texts with blanks between them.

    That is how a tokenizer without a decoder of its own gives ids back, special tokens
    included. No ids, or NULL, decode to the empty text.
    """
    if json.loads(definition)["decoder"]:
        raise ValueError("only tokenizers without a decoder are supported")
    encoded = encoded.select("doc_id", "token_ids")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(definition)  # the size of one file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, begins = token_table(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                lists = batch.column(1).fill_null([])
                ids = lists.flatten().to_numpy()
                sizes = begins[ids + 1] - begins[ids]
                joined = texts[np.repeat(begins[ids], sizes) + ragged(sizes)].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ends = ends[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([joined[a:max(a, b - 1)].decode()
                                               for a, b in zip(ends, ends[1:])], pa.string())],
                    names=schema.fieldNames())

    return encoded.mapInArrow(decode, schema)
