"""Token ids of whole texts by the `tokenizers` library, each distinct word encoded once.

A byte-level tokenizer first cuts a text into words by a regular expression, then encodes each
word by itself. Texts of Latin script are cut here by that same expression, and the library's
model sees every distinct word once per worker process. Letters of other scripts, rare signs and
added tokens such as "<|endoftext|>" go to the library with all that surrounds them up to the next
blank: no word reaches over a blank that stands between two printing characters, other than as
the first character of the next one.
"""

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator

from tokenizers import Tokenizer

# Words a worker remembers before it starts afresh: bounds its memory, not the result.
KNOWN_WORDS = 600_000
TEXTS_AT_ONCE = 256

WIDE_BLANK = re.compile(r" \s|\s ")
CUT = re.compile(r"(?<=\S)(?= \S)")
# The letter U+0130 grows a mark in lower case.
LETTERS, NUMBERS, SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ž", "0-9", "!-/:-@\\[-`{-~«»“”‘’–—…"
RARE = re.compile(f"[^{LETTERS}{NUMBERS}{SIGNS} \t\n\r]")
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pieces(text: str) -> list[str]:
    """The text cut before blanks that begin a word; the blank is left off each later piece."""
    if not WIDE_BLANK.search(text) and not text.endswith(" ") and not text.startswith(" "):
        return text.split(" ")
    first, *rest = CUT.split(text)
    return [first, *(piece[1:] for piece in rest)]


def word_pattern(definition: dict) -> str | None:
    """The expression that cuts texts into words, None if the tokenizer has no such one."""
    match definition["pre_tokenizer"]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False} if not definition["normalizer"]:
            return BYTE_LEVEL_WORDS
        case {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False}]}:
            return pattern
    return None


class WordCutter:
    """Cuts texts into parts that a tokenizer encodes one by one to the ids of the whole."""

    def __init__(self, definition: str):
        library, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.added = re.compile("|".join(re.escape(x["content"]) for x in parts["added_tokens"]) or r"(?!)")
        usual = [chr(i) for i in range(0x2100) if not RARE.match(chr(i))]
        plain = "".join(x for x in usual if not x.isspace())
        normal = library.normalizer.normalize_str(plain) if library.normalizer else plain
        self.lower, pattern = normal != plain, word_pattern(parts)
        self.words = None
        if pattern and normal in (plain, plain.lower()):
            self.words = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS))
            # How the model spells each character: by one sign for every byte.
            self.spelling = {ord(x): "".join(word for word, _ in library.pre_tokenizer.pre_tokenize_str(x))
                             for x in usual}

    def is_usual(self, text: str) -> bool:
        return self.words is not None and not RARE.search(text) and not self.added.search(text)

    def cut(self, text: str) -> list[str]:
        if self.is_usual(text):
            return self.words.findall(text.lower() if self.lower else text)
        first, *rest = pieces(text)
        out = []
        for piece in (first, *(" " + x for x in rest)):
            if self.is_usual(piece):
                out += self.words.findall(piece.lower() if self.lower else piece)
            else:
                out.append(piece)
        return out

    def spelled(self, part: str) -> str | None:
        """A word as the model takes it, None for a part that isn't a single word."""
        return part.translate(self.spelling) if self.is_usual(part) else None


class KnownParts(dict):
    """The ids of each part seen so far; `encode` finds those of a new one."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.encode(part)
        return ids


class PieceTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model, self.cutter = self.library.model, WordCutter(definition)
        self.known = KnownParts(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        if (word := self.cutter.spelled(part)) is None:
            return array("I", self.library.encode(part, add_special_tokens=False).ids).tobytes()
        return array("I", [x.id for x in self.model.tokenize(word)]).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.cutter.cut(text)))
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()


@functools.lru_cache(maxsize=2)
def piece_tokenizer(definition: str) -> PieceTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return PieceTokenizer(definition)


def definition_of(path: str) -> str:
    """The tokenizer's JSON, read where the job is planned, so that executors need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
