"""Language identification: sums over segmentations against listing them all, and accuracy on texts it never saw."""

from __future__ import annotations

import base64
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.language_id import LONGEST, Model, language_of, piece_uses, read_vocabulary, train_language_model, word_scores

PIECES = ["a", "b", "ab", "ba", "aba", " a", " ab", "é", "bé", "the", " the"]


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> str:
    """A small made-up rank file, with pieces that no word holds."""
    file = tmp_path_factory.mktemp("pieces") / "ranks.tiktoken"
    lines = [f"{base64.b64encode(p.encode()).decode()} {i}" for i, p in enumerate([*PIECES, "AB", "1", "..", " "])]
    file.write_text("\n".join(lines))
    return str(file)


def segmentations(word: bytes, pieces: set[bytes]):
    """All ways to cut a word into pieces."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:], pieces))


def test_forward_and_backward_match_listing_all_segmentations(vocabulary):
    pieces = read_vocabulary(vocabulary)
    known = {bytes([b]) for b in range(256)} | {p.encode() for p in PIECES}
    assert len(pieces.hashes) == len(known)
    rates = np.random.default_rng(5).random((len(known), 2)) / 9
    model = Model(["x", "y"], np.log([0.5, 0.5]), pieces, rates)

    def place(piece: bytes) -> int:
        data, bounds = hashing.text_bytes([piece])
        return int(np.searchsorted(pieces.hashes, hashing.stretch(hashing.running(hashing.BYTE_VALUES[data]), bounds[:-1], bounds[1:]))[0])

    words = ["ababa", "a", "thébé", "zab"]
    uses = np.zeros((len(known), 2))
    for number, word in enumerate(words):
        ways = list(segmentations(b" " + word.encode(), known))
        for language in (0, 1):
            chances = [math.prod(rates[place(p), language] for p in way) for way in ways]
            assert math.isclose(word_scores(words, model)[number, language], math.log(sum(chances)), rel_tol=1e-9)
            if language == number % 2:
                for way, chance in zip(ways, chances, strict=True):
                    for piece in way:
                        uses[place(piece), language] += 3 * chance / sum(chances)
    found = piece_uses(words, np.full(4, 3), np.array([0, 1, 0, 1]), model).reshape(uses.shape)
    assert np.allclose(found, uses)


def made_up(letters: str, seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(words))


def test_unseen_texts_get_their_language(spark, vocabulary):
    # Both made-up languages have the same letters, one of them in other shares.
    rows = [(i, made_up("aaaabbé" if i % 2 else "abbbbéé", i, 12), ("x" if i % 2 else "y"), "odd", 0.5) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string, score double")
    model = train_language_model(frame.where("doc_id < 200"), vocabulary)
    tested = frame.where("doc_id >= 200").withColumn("score", language_of(model)(F.col("text"))).collect()
    assert np.mean([r.score.lang == r.lang for r in tested]) > 0.95
    assert all(0.5 <= r.score.score <= 1 for r in tested)


def test_odd_texts_and_missing_languages(spark, vocabulary):
    texts = [None, "", "123 ... × \U0001f600", "É", "ab" * 40_000, "ab " * 40_000, "中文 ab", "x" * (LONGEST + 3)]
    frame = spark.createDataFrame([*((i, t, None) for i, t in enumerate(texts)), (90, "ab ab", "x"), (91, None, "x"), (92, "thé", "y")], "doc_id long, text string, lang string")
    found = frame.select("doc_id", language_of(train_language_model(frame, vocabulary))(F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang == "und" for r in found[:8]] == [True] * 3 + [False] * 5
    assert [r.p.score for r in found[:3]] == [0, 0, 0] and all(0 < r.p.score <= 1 for r in found[3:8])
    nothing = train_language_model(frame.where("lang = 'none'"), vocabulary)
    assert frame.select(language_of(nothing)(F.col("text")).alias("p")).where("p.lang != 'und'").count() == 0
    assert frame.limit(0).select(language_of(nothing)(F.col("text")).alias("p")).count() == 0
