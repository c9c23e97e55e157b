"""Score documents for quality with a linear-chain conditional random field over their lines.

Each line is good or bad. How likely depends on its own features, on those of the
lines around it and on its neighbours' labels. Labels are known for documents
only, so a training document passes its label on to all of its lines. A
document's quality is the share of its text that stands in good lines, each line
counted with its probability (from the forward-backward recursions). Good and bad
documents differ in that share, and the score is the chance of being good at it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing


def _bytes_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, dtype=np.uint8))


#: Groups of bytes whose share of a line is a feature.
GROUPS = (
    _bytes_in(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _bytes_in(b"0123456789"),
    _bytes_in(b".,;:'\"-()"),
    _bytes_in(b"!?"),
    _bytes_in(b"#$%&*+/<=>@[\\]^_`{|}~"),
    hashing.IS_SPACE,
)
FEATURES = len(GROUPS) + 6


@dataclass(frozen=True)
class Model:
    """Weights of the features, the log potentials of a line's label (bad, good) after the one before it, and the
    slope and offset that turn a document's share of good text into log odds."""

    weights: np.ndarray
    moves: np.ndarray
    odds: tuple[float, float] = (1.0, 0.0)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths, and where each text's lines begin."""
    split = [t.split(b"\n") for t in texts]
    bounds = np.cumsum([0, *map(len, split)])
    lines = [line for part in split for line in part]
    data, starts = hashing.text_bytes(lines)
    length = np.diff(starts)
    per_byte = 1 / np.maximum(length, 1)
    own = np.ones((len(lines), FEATURES), dtype=np.float32)
    for i, group in enumerate(GROUPS):
        sums = np.concatenate(([0], np.cumsum(group[data], dtype=np.int64)))
        # Small shares matter most, so they are stretched.
        own[:, i] = np.sqrt((sums[starts[1:]] - sums[starts[:-1]]) * per_byte)
    words, word_bounds = hashing.words(lines)
    n_words = np.diff(word_bounds)
    per_word = 1 / np.maximum(n_words, 1)
    line = np.repeat(np.arange(len(lines)), n_words)
    repeats = np.zeros(len(words), dtype=bool)
    repeats[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    distinct = np.unique((line.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    own[:, -6] = np.bincount(line[repeats], minlength=len(lines)) * per_word
    own[:, -5] = 1 - np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(lines)) * per_word
    own[:, -4] = np.minimum(length * per_word / 20, 2)
    own[:, -3] = np.log1p(length) / 10
    own[:, -2] = length == 0
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    previous, following = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    previous[1:][same] = own[:-1][same]
    following[:-1][same] = own[1:][same]
    return np.concatenate((own, previous, following), axis=1), length, bounds


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of moves between labels.

    All documents take a step at once; those with fewer lines drop out on the way.
    """
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    first, still = bounds[:-1][order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    own = np.column_stack((1 - good, good))
    factor = np.exp(moves)
    ahead, back = own.copy(), np.ones_like(own)
    for step in range(1, len(still)):
        at = first[: still[step]] + step
        ahead[at] *= ahead[at - 1] @ factor
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for step in range(len(still) - 1, 0, -1):
        at = first[: still[step]] + step
        rest = own[at] * back[at]
        both = ahead[at - 1][:, :, None] * factor * rest[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = rest @ factor.T
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(axis=1), expected


def good_shares(chance: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of each text in good lines."""
    weight = length + 1.0
    return np.add.reduceat(chance * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fit_odds(shares: np.ndarray, labels: np.ndarray, decay: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of the log odds of a good document, by Newton's method."""
    inputs, values = np.column_stack((shares, np.ones(len(shares)))), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (labels - chance) - decay * values
        values = values + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + decay * np.eye(2), slope)
    return float(values[0]), float(values[1])


def fit(features: np.ndarray, bounds: np.ndarray, length: np.ndarray, labels: np.ndarray, steps: int = 300, decay: float = 1e-3) -> Model:
    """Maximise the likelihood of the labels by gradient steps of adapted size (Adam)."""
    lines = np.diff(bounds)
    good = np.repeat(labels, lines).astype(np.float64)
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels, labels), lines - 1)
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance, expected = marginals(features @ values[:-4], bounds, values[-4:].reshape(2, 2))
        slope = np.concatenate((features.T @ (good - chance), (observed - expected).ravel())) / len(good) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, moves = values[:-4].astype(np.float32), values[-4:].reshape(2, 2)
    return Model(weights, moves, fit_odds(good_shares(marginals(features @ weights, bounds, moves)[0], length, bounds), labels))


def quality_scores(texts: list[bytes], model: Model) -> np.ndarray:
    """The chance of each text to be good; an empty text is one empty line."""
    features, length, bounds = line_features(texts)
    chance, _ = marginals(features @ model.weights, bounds, model.moves)
    slope, offset = model.odds
    return 1 / (1 + np.exp(-(slope * good_shares(chance, length, bounds) + offset)))


def train_quality_model(documents: DataFrame, labels: DataFrame, most_documents: int = 4000, most_lines: int = 2000) -> Model:
    """Fit a model on documents with a quality of 1 (good) or 0.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality. At most
    ``most_documents`` labels are used, chosen by a hash of their doc_id, and no
    text of more than ``most_lines`` lines. Rows with a null in any of these
    columns are left out. Without any labels every document scores one half or more.
    """
    # The sample is small for any corpus, so it goes to the documents.
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most_documents)
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where((F.col("text").isNotNull()) & (F.length(F.regexp_replace("text", "[^\n]", "")) < most_lines))
        .orderBy("doc_id", "quality")
        .select(F.col("text").cast("binary").alias("content"), F.col("quality").cast("int"))
    )

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "content"):
            features, length, bounds = line_features(batch.column("content").to_pylist())
            packed = [features[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes = [length[a:b].astype(np.int64).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(sizes, pa.binary()), batch.column("quality")], names=["features", "sizes", "quality"]
            )

    found = sample.mapInArrow(rows, "features binary, sizes binary, quality int").toPandas()
    width = 3 * FEATURES
    if found.empty:
        return Model(np.zeros(width, dtype=np.float32), np.zeros((2, 2)))
    lines = [np.frombuffer(f, dtype=np.float32).reshape(-1, width) for f in found["features"]]
    length = np.frombuffer(b"".join(found["sizes"]), dtype=np.int64)
    return fit(np.concatenate(lines), np.cumsum([0, *map(len, lines)]), length, found["quality"].to_numpy())


def quality_score(model: Model) -> Callable[[Column], Column]:
    """A column function from a text to its score (0 to 1, higher for a document more likely to be good).

    Only the text counts, and each row is scored on its own. A null text scores as
    an empty one.
    """

    @F.pandas_udf("double")
    def score(content: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(content, pa.binary())], names=["content"])
        scores = [quality_scores([t or b"" for t in part.column("content").to_pylist()], model) for part in hashing.small_batches([batch], "content")]
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return lambda text: score(text.cast("binary"))
