"""Remove passages of words that stand earlier in the corpus (relative Lempel-Ziv parsing).

A document is written as factors: stretches copied from a reference. Here the
reference is all text before it, indexed in blocks that each hold the phrases
with the same anchors (see ``repeats``); a phrase is parsed against the block
that holds every possible source of it, which equals parsing it against all
blocks. A factor of at least ``least_words`` words is a duplicate span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.repeats import Block, repeated_spans


def parse_block(block: Block, least: int) -> np.ndarray:
    """Parse each phrase against the phrases before it; true for each word inside a factor of ``least`` words or more.

    The index gives the first place of every string of ``least`` words. From
    such a source a factor grows for as long as source and phrase go on alike.
    At a factor's end the parse does not jump: each string that straddles the
    boundary is looked up too, as it may have a source of its own.
    """
    sums = hashing.running(block.units)
    start = np.repeat(block.bounds[:-1] - (np.cumsum(block.windows) - block.windows), block.windows) + np.arange(block.windows.sum())
    _, first, entry = np.unique(hashing.stretch(sums, start, start + least), return_index=True, return_inverse=True)
    source = start[first[entry]]
    copied = source < start
    grows = np.concatenate(([False], copied[1:] & copied[:-1] & (np.diff(start) == 1) & (np.diff(source) == 1)))
    begin = np.flatnonzero(copied & ~grows)
    end = np.flatnonzero(copied & ~np.concatenate((grows[1:], [False])))
    depth = np.zeros(len(block.units) + 1, dtype=np.int64)
    np.add.at(depth, start[begin], 1)
    np.add.at(depth, start[end] + least, -1)
    return np.cumsum(depth[:-1]) > 0


def _cut_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in hashing.small_batches([whole], "content"):
            kept, counts, removed = [], [], []
            for content, spans in zip(batch.column("content").to_pylist(), batch.column("spans"), strict=True):
                words = (content or b"").split()
                counts.append(len(words))
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(gone, spans.values.field(0).to_numpy(), 1)
                    np.add.at(gone, spans.values.field(1).to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(documents: DataFrame, least_words: int = 20) -> DataFrame:
    """Keep each passage of ``least_words`` words or more only where it first stands.

    Words are runs of anything but ASCII white space, compared as they are. A word
    is removed if a window of ``least_words`` words around it also starts earlier:
    in a document with a smaller doc_id, or further up in the same one. Windows
    are judged on the documents as given.

    Returns doc_id, text (the words that stay, joined by one space), n_words and
    n_removed. A null text counts as empty. A row without doc_id keeps its whole
    text and is no source for others; rows that share a doc_id are documents
    of their own, one after the other in the order of their texts. Other columns are ignored.
    """
    content = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("content"))
    spans = repeated_spans(content, hashing.words, parse_block, length=least_words, gram=max(1, least_words * 2 // 5), unit="uint64")
    return spans.mapInArrow(_cut_words, "doc_id long, text binary, n_words long, n_removed long").withColumn("text", F.col("text").cast("string"))
