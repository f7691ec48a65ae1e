"""How probable a text is, by a language model trained on the corpus itself.

The model is a weighted automaton. Each word is a state and has an arc to every word that
followed it in the training texts. For any other word a failure arc leads to the root, at a
price; the root has an arc for every word. One walk from left to right through a text
carries the state along and adds up the logarithms on its way.

The automaton of a large corpus fits no machine. Each block of texts therefore gets the part
that its own words can reach, with counts taken over the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipbook.llm import blocks as bl
from chipbook.llm.common import mixed, reliable

END = 0  # the number of the end of a text, which also stands before its first word
STRENGTH = 300.0  # how many words seen after a state weigh as much as what the root says


@dataclass
class Automaton:
    """States and words share their numbers; `arcs` are keyed by state * len(root) + word."""
    root: list[float]
    failure: list[float]
    arcs: dict[int, float]

    @classmethod
    def of(cls, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, tokens: int, distinct: int,
           strength: float) -> "Automaton":
        """From training counts of words and of pairs; an arc is smoothed by what the root says."""
        chance = (counts + 1) / (tokens + distinct + 1)
        seen = pair_counts > 0
        state, word = np.divmod(pairs[seen], len(counts))
        weight = np.log10((pair_counts[seen] + strength * chance[word]) / (counts[state] + strength))
        return cls(np.log10(chance).tolist(), np.log10(strength / (counts + strength)).tolist(),
                   dict(zip(pairs[seen].tolist(), weight.tolist())))

    def walk(self, words: list[int]) -> float:
        """The logarithm of the probability of a text, given as the numbers of its words and its end."""
        root, failure, arc, n = self.root, self.failure, self.arcs.get, len(self.root)
        state, total = END, 0.0
        for word in words:
            weight = arc(state * n + word)
            total += failure[state] + root[word] if weight is None else weight
            state = word
        return total


def _pairs(ids: np.ndarray, n: int) -> np.ndarray:
    """Each word with the one before it; an end stands before the first."""
    return np.concatenate([[END], ids[:-1]]).astype(np.int64) * n + ids


def _pair_keys(pairs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    state, word = np.divmod(pairs, len(hashes))
    return mixed(hashes[state] * np.uint64(0x9E3779B97F4A7C15) + hashes[word])


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of `docs` (doc_id, text, learned); words are split at ASCII white space, A-Z lowered."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bl.text_runs(batches, 1):
            number, ids, sizes = bl.Numbers(), [], []
            number[b" "]  # no word: the end
            for batch in run:
                for text in batch.column(1).cast(pa.binary()).to_pylist():
                    words = text.lower().split() if text else []
                    ids += [np.fromiter(map(number.__getitem__, words), np.uint32, len(words)), np.zeros(1, np.uint32)]
                    sizes.append(len(words) + 1)
            ids, texts = np.concatenate(ids), pa.Table.from_batches(run).combine_chunks()
            rows = [0, len(sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bl.new_block()]), pa.ListArray.from_arrays(rows, texts.column(0).chunk(0)),
                 pa.ListArray.from_arrays(rows, texts.column(2).chunk(0)),
                 pa.ListArray.from_arrays(rows, pa.array(sizes, pa.int64())), pa.array([len(ids)]),
                 pa.array([bl.packed(ids)]), pa.array([bl.hashed(number).tobytes()])],
                names=["block", "doc_ids", "learned", "sizes", "n", "ids", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learned").mapInArrow(
        pack, f"block long, doc_ids array<{kind}>, learned array<boolean>, sizes array<long>, n long, "
              "ids binary, hashes binary")


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, the hashes of its vocabulary, its text sizes, and whether each word is learned from."""
    sizes = np.array(row["sizes"])
    return (bl.unpacked(row["ids"], np.uint32, row["n"]).astype(np.int64), np.frombuffer(row["hashes"], np.uint64),
            sizes, np.repeat(np.array(row["learned"], bool), sizes))


def score_texts(docs: DataFrame, learned: Column, strength: float = STRENGTH) -> DataFrame:
    """The log10 probability of every text in `docs` (doc_id, text), by a model of those that `learned` marks.

    Returns a row for each row of `docs`, with other columns left out: doc_id, learned, n_tokens
    (words, and one end), n_known (tokens that the training texts hold), train_tokens, base_score
    (each token on its own, one added to all counts) and score (each token after the one before
    it). A NULL text is an empty one, a text without a verdict in `learned` isn't learned from.
    Without training texts every score is that of a single unknown word, log10 of 1.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = reliable(_blocks(docs))
    parts = bl.parts_for(bl.total(blocks, "n"))

    # Words are asked for with all 64 bits, in parts of their own after those of pairs.
    def question(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, hashes, _, taught = _read(row)
                pairs, place = np.unique(_pairs(ids, len(hashes)), return_inverse=True)
                yield bl.questions(row["block"], _pair_keys(pairs, hashes),
                                   np.bincount(place[taught], minlength=len(pairs)), parts, 0, np.uint32)
                yield bl.questions(row["block"], hashes, np.bincount(ids[taught], minlength=len(hashes)), parts, parts)

    def answer(table: pa.Table) -> pa.Table:
        of_words = table.column("part")[0].as_py() >= parts
        asked = bl.asked_of(table, np.uint64 if of_words else np.uint32)
        keys, place = np.unique(np.concatenate([k for k, _ in asked]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in asked]), len(keys)).astype(np.int64)
        found = bl.answers(table, np.split(counts[place], np.cumsum([len(k) for k, _ in asked])[:-1]))
        tokens, distinct = (int(counts.sum()), int((counts > 0).sum())) if of_words else (0, 0)
        n = [0] * (table.num_rows - 1)  # what a part adds to the sums stands in its first row
        return found.append_column("tokens", pa.array([tokens, *n])).append_column("distinct", pa.array([distinct, *n]))

    found = reliable(blocks.mapInArrow(question, bl.ASKED).groupBy("part").applyInArrow(
        answer, bl.ANSWERED + ", tokens long, distinct long"))
    tokens, distinct = bl.total(found, "tokens"), bl.total(found, "distinct")

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        ids, hashes, sizes, _ = _read(row)
        pairs = np.unique(_pairs(ids, len(hashes)))
        counts = bl.answered(found, hashes, parts, np.int64, parts)
        model = Automaton.of(counts, pairs, bl.answered(found, _pair_keys(pairs, hashes), parts, np.int64),
                             tokens, distinct, strength)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": block.column("doc_ids").combine_chunks().flatten(),
            "learned": block.column("learned").combine_chunks().flatten(),
            "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0)[ids].astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), tokens),
            "base_score": np.add.reduceat(np.array(model.root)[ids], starts),
            "score": [model.walk(ids[a:a + n].tolist()) for a, n in zip(starts, sizes)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return bl.with_answers(
        blocks, found.select("part", "block", "found"), score,
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
