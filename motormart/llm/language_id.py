"""Tell a text's language by how likely its words are in each, whichever way they split into pieces.

Pieces come from a fixed public vocabulary. Each language gives every piece a
probability, and a word's is the sum over all ways to cut it into pieces, each the
product of its pieces. A forward pass over the word's letters finds that sum
without listing the ways. Words count as often as they occur, and the language
with the most likely words wins.

The probabilities are learned by expectation and maximisation: forward and
backward passes tell how often each piece is used in the words of a language.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.sources.workspace import new_folder

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Runs of letters are cut into stretches of so many bytes, so that no product gets too small for a float.
LONGEST = 24
UNKNOWN = "und"


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of all pieces in ascending order, and the length of the longest piece."""

    hashes: np.ndarray
    longest: int


@dataclass(frozen=True)
class Model:
    """Languages, the logarithms of their shares, and each piece's probability in each."""

    languages: list[str]
    shares: np.ndarray
    pieces: Vocabulary
    chances: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a rank file (a base64 piece and its rank in each line) that are lower-case letters, with or without a
    space before them, and all single bytes."""
    pieces = {bytes([b]) for b in range(256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0])
            text = piece.decode(errors="ignore")
            if len(piece) <= LONGEST and text.encode() == piece and text == text.lower() and WORD.fullmatch(text.removeprefix(" ")):
                pieces.add(piece)
    data, bounds = hashing.text_bytes(sorted(pieces))
    hashes = hashing.stretch(hashing.running(hashing.BYTE_VALUES[data]), bounds[:-1], bounds[1:])
    return Vocabulary(np.sort(hashes), int(np.diff(bounds).max()))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Lattice:
    """All places where pieces of the vocabulary lie in some words, as links between the places before and after them."""

    def __init__(self, words: list[str], pieces: Vocabulary) -> None:
        marked = [b" " + w.encode() for w in words]
        cut = [[w[i : i + LONGEST] for i in range(0, len(w), LONGEST)] for w in marked]
        self.word = np.repeat(np.arange(len(words)), [len(parts) for parts in cut])
        data, bounds = hashing.text_bytes([part for parts in cut for part in parts])
        sums, length = hashing.running(hashing.BYTE_VALUES[data]), np.diff(bounds)
        part = np.repeat(np.arange(len(length)), length)
        offset = np.arange(len(data)) - bounds[:-1][part]
        begin, size, piece = [], [], []
        for n in range(1, min(pieces.longest, len(data)) + 1):
            at = np.flatnonzero(offset + n <= length[part])
            hashes = hashing.stretch(sums, at, at + n)
            found = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
            known = pieces.hashes[found] == hashes
            begin.append(at[known])
            size.append(np.full(known.sum(), n))
            piece.append(found[known])
        begin, size, piece = (np.concatenate(x) for x in (begin, size, piece))
        # Links in order of where they end in their stretch; those with the same end and size belong to different stretches.
        step = (offset[begin] + size) * (LONGEST + 1) + size
        order = np.argsort(step, kind="stable")
        begin, size, self.piece = begin[order], size[order], piece[order]
        self.cuts = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1))
        self.part = part[begin]
        # Each stretch has a place more than bytes.
        self.begin, self.end = begin + self.part, begin + size + self.part
        self.first, self.last = bounds[:-1] + np.arange(len(length)), bounds[1:] + np.arange(len(length))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The summed chance of all ways from a stretch's beginning to each place; ``chances`` has a row for each link."""
        reached = np.zeros((self.last[-1] + 1, chances.shape[1]))
        reached[self.first] = 1
        for a, b in zip(self.cuts, self.cuts[1:], strict=False):
            reached[self.end[a:b]] += reached[self.begin[a:b]] * chances[a:b]
        return reached

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """The summed chance of all ways from each place to its stretch's end."""
        left = np.zeros((self.last[-1] + 1, chances.shape[1]))
        left[self.last] = 1
        for a, b in reversed(list(zip(self.cuts, self.cuts[1:], strict=False))):
            left[self.begin[a:b]] += left[self.end[a:b]] * chances[a:b]
        return left


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """The logarithm of each word's chance in each language."""
    lattice = Lattice(words, model.pieces)
    scores = np.log(lattice.forward(model.chances[lattice.piece])[lattice.last])
    return np.add.reduceat(scores, np.flatnonzero(np.diff(lattice.word, prepend=-1)))


def piece_uses(words: list[str], counts: np.ndarray, languages: np.ndarray, model: Model) -> np.ndarray:
    """How often each piece is expected in each language, for words that occur so many times in one language each."""
    lattice = Lattice(words, model.pieces)
    word = lattice.word[lattice.part]
    chances = model.chances[lattice.piece, languages[word]][:, None]
    ahead, back = lattice.forward(chances), lattice.backward(chances)
    uses = (ahead[lattice.begin] * chances * back[lattice.end] / ahead[lattice.last][lattice.part])[:, 0] * counts[word]
    width = len(model.languages)
    return np.bincount(lattice.piece * width + languages[word], uses, len(model.chances) * width)


class Reader:
    """Scores texts, and remembers the words it has seen; it forgets them all once they are more than ``most_words``."""

    def __init__(self, model: Model, most_words: int = 200_000) -> None:
        self.model, self.most_words = model, most_words
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.scores = np.zeros((0, len(self.model.languages)))

    def read(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and how likely it is."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.model.languages:
            return names, scores
        if len(self.numbers) > self.most_words:
            self.forget()
        found = [np.fromiter(map(self.numbers.__getitem__, words_of(t or "")), dtype=np.int64) for t in texts]
        new = list(islice(self.numbers, len(self.scores), None))
        if new:
            self.scores = np.concatenate((self.scores, word_scores(new, self.model)))
        for i, words in enumerate(found):
            if len(words):
                total = self.scores[words].sum(axis=0) + self.model.shares
                best = total.argmax()
                names[i], scores[i] = self.model.languages[best], 1 / np.exp(total - total[best]).sum()
        return names, scores


def train_language_model(documents: DataFrame, vocabulary: str, most_documents: int = 2000, rounds: int = 4) -> Model:
    """Learn from documents with a known language (columns ``text`` and ``lang``; rows with a null in either are left out).

    About ``most_documents`` of each language are drawn with a fixed seed, and read
    whole. Their words are counted by Spark, which also works out each round's
    expected uses; the driver sees one number for each piece and language. Without
    any known language the model knows none.
    """
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "words")
    known = documents.select("lang", "text").where("lang is not null")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, pieces = sorted(rows), read_vocabulary(vocabulary)
    width, size = len(languages), len(pieces.hashes)
    shares = np.log([rows[name] / sum(rows.values()) for name in languages])
    chances = np.full((size, width), 1 / size)
    if not languages:
        return Model(languages, shares, pieces, chances)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.small_batches([batch], "text", 1 << 20):
                found = Counter()
                for name, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    found.update((name, w) for w in words_of(text or ""))
                names, words = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    drawn = known.sampleBy("lang", {name: min(1.0, most_documents / n) for name, n in rows.items()}, seed=11)
    drawn.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(folder)
    words = spark.read.parquet(folder)
    for _ in range(rounds):
        model = Model(languages, shares, pieces, chances)

        def uses(batches: Iterable[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            number = {name: i for i, name in enumerate(model.languages)}
            total = np.zeros(model.chances.size)
            for batch in batches:
                named = np.array([number[name] for name in batch.column("lang").to_pylist()], dtype=np.int64)
                if len(named):
                    total += piece_uses(batch.column("word").to_pylist(), batch.column("n").to_numpy(), named, model)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

        found = words.mapInArrow(uses, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        # Pieces that a language never uses keep a small chance.
        counts = np.full(size * width, 0.01)
        counts[found["cell"].to_numpy(dtype=np.int64)] += found["n"].to_numpy(dtype=np.float64)
        chances = counts.reshape(size, width) / counts.reshape(size, width).sum(axis=0)
    return Model(languages, shares, pieces, chances)


def language_of(model: Model) -> Callable[[Column], Column]:
    """A column function from a text to its language and how likely that is (``lang`` and ``score``, 0 to 1).

    Only the text counts, and each is read whole. A text that is null or has no
    letter is of the language ``und``, with a score of 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
            found = [reader.read(part.column("text").to_pylist()) for part in hashing.small_batches([batch], "text", 1 << 20)]
            yield pd.DataFrame({"lang": [name for names, _ in found for name in names], "score": np.concatenate([np.zeros(0), *(s for _, s in found)])})

    return predict
