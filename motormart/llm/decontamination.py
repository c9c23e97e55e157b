"""Find benchmark passages in training documents, also with words replaced (spaced seeds).

A seed is a fixed mask over consecutive words that ignores some of them, so a
replaced word in an ignored place changes no hash. Where a document and a
benchmark item have a seed in common, the two texts are laid side by side and
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.shingles import plain_texts

#: Places that count are 1. Whatever the places of three replaced words among fifteen, most often one mask avoids them.
MASKS = ("111011", "1101011", "110010011", "1010001101")
#: Items of fewer words have masks of their own length, which ignore as many words as may be replaced.
SHORT = 10
#: Benchmark text that is held at once; a larger benchmark is taken in several parts.
MOST_BYTES = 16 << 20


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask, from each place where the whole mask fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, np.uint64(len(mask)), dtype=np.uint64)
    for place in (i for i, used in enumerate(mask) if used == "1"):
        out = out * np.uint64(hashing.BASE) + words[place : place + n]
    return hashing.mix(out)


def short_masks(length: int, share: float) -> list[str]:
    """Masks over a whole short item, one for each choice of the words that may be replaced."""
    ignored = length - ceil(share * length - 1e-9)
    return ["".join("0" if i in places else "1" for i in range(length)) for places in combinations(range(length), ignored)]


class Benchmark:
    """A part of the benchmark with an index of its seeds, for passages that agree in a ``share`` of their words."""

    def __init__(self, items: list[tuple[int, bytes]], share: float):
        self.ids = np.array([i for i, _ in items], dtype=np.int64)
        self.words, self.bounds = hashing.words([text for _, text in items])
        places, keys = [], []
        length = np.diff(self.bounds)
        item = np.repeat(np.arange(len(items)), length)
        short = [int(n) for n in np.unique(length[(length > 0) & (length < SHORT)])]
        self.masks = [(mask, 0) for mask in MASKS] + [(mask, n) for n in short for mask in short_masks(n, share)]
        for mask, only in self.masks:
            found = seeds(self.words, mask)
            of = length[item[: len(found)]]
            fits = item[: len(found)] == item[len(mask) - 1 :][: len(found)]
            inside = np.flatnonzero(fits & ((of == only) if only else (of >= SHORT)))
            places.append(inside)
            keys.append(found[inside])
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.item = keys[order], places[order], item
        # Most words of a corpus are ruled out by a look at one byte.
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def overlaps(self, words: np.ndarray, bounds: np.ndarray, passage: int, share: float) -> Iterator[tuple[int, int]]:
        """Text number and item number of each passage that they have in common."""
        if not len(self.keys):
            return
        starts, sources = [], []
        for mask, _ in self.masks:
            found = seeds(words, mask)
            hit = np.flatnonzero(self.maybe[found >> np.uint64(42)])
            first, last = (np.searchsorted(self.keys, found[hit], side=s) for s in ("left", "right"))
            count = last - first
            starts.append(np.repeat(hit, count))
            sources.append(self.places[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())])
        start, source = np.concatenate(starts), np.concatenate(sources)
        text = np.searchsorted(bounds, start, side="right") - 1
        # Hits of one item at one shift belong to one comparison.
        layouts = np.unique(np.column_stack((text, self.item[source], start - source)), axis=0)
        for text, item, shift in layouts.tolist():
            begin = max(bounds[text], self.bounds[item] + shift)
            end = min(bounds[text + 1], self.bounds[item + 1] + shift)
            length = min(passage, self.bounds[item + 1] - self.bounds[item])
            if end - begin >= length:
                same = np.concatenate(([0], np.cumsum(words[begin:end] == self.words[begin - shift : end - shift])))
                if (same[length:] - same[:-length]).max() >= share * length:
                    yield text, item


def find_contaminated(documents: DataFrame, benchmark: DataFrame, passage: int = 13, share: float = 0.8) -> DataFrame:
    """Each document with the benchmark items of which it holds a passage.

    A passage is ``passage`` consecutive words, or the whole item if that is
    shorter, of which a ``share`` stands at the same places in the document.
    Words are compared without regard to case.

    ``documents`` has doc_id and text, ``benchmark`` has item_id and text. Returns
    doc_id, contaminated and item_ids (ascending). A null or empty text holds
    nothing; rows without doc_id are left out, and rows that share one are judged
    together. Items without id or text are ignored, and so are other columns.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), F.lower("text").cast("binary").alias("content")
    )
    size = items.agg(F.sum(F.length("content"))).first()[0] or 0
    parts = -(-size // MOST_BYTES)
    content = plain_texts(documents)
    hits = None
    for part in range(parts):
        held = Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "content"), F.lit(parts)) == part).collect()], share)
        shared = documents.sparkSession.sparkContext.broadcast(held)

        def rows(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in hashing.small_batches(batches, "content"):
                words, bounds = hashing.words(batch.column("content").to_pylist())
                found = np.array(list(shared.value.overlaps(words, bounds, passage, share)), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(found[:, 0])), pa.array(shared.value.ids[found[:, 1]])], names=["of", "item_id"]
                )

        found = content.mapInArrow(rows, "of long, item_id long")
        hits = found if hits is None else hits.unionByName(found)
    ids = documents.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    if hits is None:
        return ids.select("doc_id", F.lit(False).alias("contaminated"), F.array().cast("array<long>").alias("item_ids"))
    by_document = hits.groupBy("of").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return ids.join(by_document, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.col("of").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    )
