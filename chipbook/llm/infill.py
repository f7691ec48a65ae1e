"""Texts rearranged so that a model learns to fill in their middle, and put back.

A text is cut twice. Its output holds the three pieces in another order, each behind a mark.
A batch of texts is moved at once: the distance from one byte's place in the output to the
next one's is 1 but for the cuts, so that one running sum over those distances tells where
every byte goes. The same places, found from the marks in the output, bring the text back.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipbook.llm.common import text_slices

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PSM, SPM = FORMS = "plain", "psm", "spm"  # the last two are named for the order of the pieces
ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
FIRST_BYTE = np.arange(256) & 0xC0 != 0x80  # of a character in UTF-8


def _places(sizes: np.ndarray, prefix: np.ndarray, middle: np.ndarray, form: np.ndarray) -> tuple:
    """Where every text byte stands in the output, and where each text's output begins.

    All in bytes: sizes of texts, of their prefixes and of their middles. form: place in FORMS.
    """
    suffix = sizes - prefix - middle
    moved = form > 0
    begins = np.cumsum(np.r_[0, sizes + 3 * MARK * moved])
    starts = np.cumsum(np.r_[0, sizes])
    out, spm = begins[:-1], form == 2
    to_prefix = out + MARK * moved + np.where(spm, suffix + MARK, 0)
    to_suffix = np.where(spm, out + MARK, to_prefix + prefix + MARK)
    to_middle = out + 3 * MARK + prefix + suffix
    # Differences of (place - index): each piece sets its own; pieces without bytes cancel out.
    shifts = np.stack([to_prefix - starts[:-1], to_middle - starts[:-1] - prefix,
                       to_suffix - starts[:-1] - prefix - middle], 1)
    shifts[~moved] = shifts[~moved, :1]
    heads = np.stack([starts[:-1], starts[:-1] + prefix, starts[:-1] + prefix + middle], 1).ravel()
    step = np.ones(starts[-1] + 1, np.int64)
    np.add.at(step, heads, np.diff(np.r_[1, shifts.ravel()]))
    return np.cumsum(step, out=step)[:-1], begins


def _cuts(data: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> tuple:
    """Units in each text, and bytes and characters before its two cuts."""
    starts = np.cumsum(np.r_[0, sizes])
    first, letter = FIRST_BYTE[data], LETTER[data]
    goes_on = np.r_[False, letter[:-1]] & letter if len(data) else letter
    goes_on[starts[:-1][sizes > 0]] = False
    units = np.flatnonzero(first & ~goes_on)
    before = np.searchsorted(units, starts)
    n = np.diff(before)
    cut = np.sort(draws % (n + 1)[:, None], axis=1)
    byte = np.where(cut == n[:, None], starts[1:, None], np.r_[units, len(data)][before[:-1, None] + cut])
    chars = np.r_[0, np.cumsum(first)]
    return n, byte - starts[:-1, None], chars[byte] - chars[starts[:-1], None]


def _strings(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary()).cast(pa.string())


def _draws(seed: int) -> Column:
    """Four numbers under 2**32 drawn from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """`docs` (doc_id, text, ...) with each text's three pieces rearranged in `output`.

    Cuts fall between units: runs of the letters A to Z, or single other characters. n counts
    the units. form is `psm` (prefix, suffix, middle), `spm` (suffix first) for about
    `spm_percent` of these, or `plain`: about `plain_percent` of the texts stay as they are, as
    do empty texts, NULL (an empty text) and those that hold a mark themselves. prefix_chars and
    middle_chars count characters, NULL if plain. All choices follow from seed and doc_id, so
    that rows which share a doc_id draw alike. The column `text` goes, columns named like the
    new ones are replaced, all others stay.
    """
    rest = [c for c in docs.columns if c not in ADDED]
    others = [i for i, c in enumerate(rest) if c != "text"]
    text = rest.index("text")
    own = docs.select(*(F.col(f"`{c}`") for c in rest))
    schema = T.StructType([*(own.schema[i] for i in others)] + [
        T.StructField(c, t) for c, t in zip(ADDED, [T.LongType(), T.StringType(), T.LongType(), T.LongType(),
                                                    T.StringType()])])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, rest[text]):
                draws = np.array(batch.column(len(rest)).to_pylist(), np.int64).reshape(-1, 4)
                sizes = np.array([len(x) for x in texts], np.int64)
                data = np.frombuffer(b"".join(texts), np.uint8)
                n, byte, chars = _cuts(data, sizes, draws[:, :2])
                marked = np.array([any(m in x for m in MARKS) for x in texts])
                plain = marked | (sizes == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
                form = np.where(plain, 0, np.where(draws[:, 3] % 100 < spm_percent, 2, 1))
                places, begins = _places(sizes, byte[:, 0], byte[:, 1] - byte[:, 0], form)
                out = np.empty(begins[-1], np.uint8)
                out[places] = data
                _mark(out, begins[:-1], sizes, byte, form)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in others), pa.array(n, pa.int64()), pa.array(np.array(FORMS)[form]),
                     pa.array(chars[:, 0], pa.int64(), mask=plain),
                     pa.array(chars[:, 1] - chars[:, 0], pa.int64(), mask=plain), _strings(out, begins)],
                    names=schema.fieldNames())

    return own.select("*", _draws(seed)).mapInArrow(move, schema)


def _mark(out: np.ndarray, begins: np.ndarray, sizes: np.ndarray, byte: np.ndarray, form: np.ndarray) -> None:
    """Write the marks into the gaps that the moved pieces leave."""
    prefix, suffix = byte[:, 0], sizes - byte[:, 1]
    for kind, pieces in ((1, [(PREFIX, prefix), (SUFFIX, suffix)]), (2, [(SUFFIX, suffix), (PREFIX, prefix)])):
        rows, at = form == kind, begins
        for mark, size in [*pieces, (MIDDLE, 0)]:
            out[at[rows, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
            at = at + MARK + size


def restore(moved: DataFrame) -> DataFrame:
    """`moved` (output, form, ...) with the original text in `text`, from these two columns alone.

    A NULL output gives an empty text. A column named text is replaced, all others stay.
    """
    rest = [c for c in moved.columns if c != "text"]
    own = moved.select(*(F.col(f"`{c}`") for c in rest))
    schema = T.StructType([*own.schema, T.StructField("text", T.StringType())])

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, outputs in text_slices(whole, "output"):
                form = np.array([FORMS.index(x) for x in batch.column(rest.index("form")).to_pylist()], np.int64)
                sizes = np.array([len(x) for x in outputs], np.int64) - 3 * MARK * (form > 0)
                # The second mark ends the first piece, the third one the second piece.
                second = np.array([x.find(SUFFIX if k == 1 else PREFIX) if k else 0 for x, k in zip(outputs, form)])
                third = np.array([x.find(MIDDLE) if k else 0 for x, k in zip(outputs, form)])
                head, tail = second - MARK, third - second - MARK
                prefix = np.where(form == 1, head, np.where(form == 2, tail, 0))
                middle = np.where(form > 0, sizes - head - tail, 0)
                places, _ = _places(sizes, prefix, middle, form)
                data = np.frombuffer(b"".join(outputs), np.uint8)[places]
                yield pa.RecordBatch.from_arrays([*batch.columns, _strings(data, np.cumsum(np.r_[0, sizes]))],
                                                 names=schema.fieldNames())

    return own.mapInArrow(back, schema)
