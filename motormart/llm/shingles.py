"""Shingles of consecutive words, for texts compared without regard to case and white space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing

SHINGLE_WORDS = 5


def plain_texts(documents: DataFrame) -> DataFrame:
    """doc_id and the lower-cased text as binary ``content``; rows without either are left out."""
    return documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.lower("text").cast("binary").alias("content")
    )


def shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's words begin, hashes of all shingles and where each text's shingles begin.

    A text with fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    words, bounds = hashing.words(texts)
    n_words = np.diff(bounds)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    starts = np.concatenate(([0], np.cumsum(counts)))
    begin = np.arange(starts[-1]) - np.repeat(starts[:-1] - bounds[:-1], counts)
    end = np.minimum(begin + size, np.repeat(bounds[1:], counts))
    return words, bounds, hashing.stretch(hashing.running(words), begin, end), starts
