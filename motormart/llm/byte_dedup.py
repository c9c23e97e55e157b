"""Remove strings of bytes that stand earlier in the corpus (suffix array with its tree of common prefixes).

Text around anchors that occur more than once comes together in blocks (see
``repeats``). In each block the suffixes are sorted, a scan with a stack turns
the lengths of common prefixes of neighbours into the tree of intervals, and an
interval whose suffixes follow different bytes is a maximal repeat: it can't grow
to the left without losing an occurrence, nor to the right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.repeats import Block, covered_runs, repeated_spans


def sort_suffixes(units: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``units[start:stop]``, and the common prefix of each with the next one in order."""
    width = int((stop - start).max())
    padded = np.concatenate((units, np.zeros(width, dtype=np.uint8)))
    text = np.lib.stride_tricks.sliding_window_view(padded, width)[start]
    text[np.arange(width) >= (stop - start)[:, None]] = 0
    order = np.argsort(text.view(f"S{width}").ravel(), kind="stable")
    text = text[order]
    differ = text[1:] != text[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    size = (stop - start)[order]
    return order, np.minimum(common, np.minimum(size[1:], size[:-1]))


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Each interval of sorted suffixes that share ``least`` bytes or more: shared length, first and last suffix."""
    stack: list[tuple[int, int]] = []
    for at, shared in enumerate([*common, 0]):
        first = at
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, at
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(
    units: np.ndarray, start: np.ndarray, stop: np.ndarray, before: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats among suffixes: the suffixes in order, and each repeat's length, first and last place in that order.

    All places from first to last are occurrences. ``before`` tells what stands to
    the left of each suffix; a repeat with the same on the left everywhere is part
    of a longer one.
    """
    order, common = sort_suffixes(units, start, stop)
    found = np.array(list(prefix_intervals(common.tolist(), least)), dtype=np.int64).reshape(-1, 3)
    left = before[order]
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    length, first, last = found[changes[found[:, 2]] > changes[found[:, 1]]].T
    return order, length, first, last


def cover_repeats(block: Block, least: int) -> np.ndarray:
    """True for each byte of a maximal repeat's occurrence, but for its earliest one."""
    number = np.arange(block.windows.sum())
    offset = number - np.repeat(np.cumsum(block.windows) - block.windows, block.windows)
    start = np.repeat(block.bounds[:-1], block.windows) + offset
    stop = np.repeat(block.bounds[1:], block.windows)
    # A suffix whose first bytes stand nowhere else is in no interval.
    sums = hashing.running(hashing.unit_values(block.units))
    _, entry, count = np.unique(hashing.stretch(sums, start, start + least), return_inverse=True, return_counts=True)
    keep = count[entry] > 1
    depth = np.zeros(len(block.units) + 1, dtype=np.int64)
    if keep.any():
        start, stop, offset = start[keep], stop[keep], offset[keep]
        # What precedes a phrase isn't known here, so its first suffix counts as having a byte of its own before it.
        before = np.where(offset > 0, block.units[start - 1].astype(np.int64), -1 - np.arange(len(start)))
        order, length, first, last = maximal_repeats(block.units, start, stop, before, least)
        size = last - first + 1
        group = np.repeat(np.arange(len(size)), size)
        place = start[order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[group]]]
        if len(size):
            later = place > np.minimum.reduceat(place, np.cumsum(size) - size)[group]
            np.add.at(depth, place[later], 1)
            np.add.at(depth, place[later] + length[group][later], -1)
    return np.cumsum(depth[:-1]) > 0


def _cut_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in hashing.small_batches([whole], "content"):
            kept, sizes, removed, runs = [], [], [], []
            for content, spans in zip(batch.column("content").to_pylist(), batch.column("spans"), strict=True):
                content = content or b""
                sizes.append(len(content))
                runs.append(0)
                if spans.is_valid:
                    gone = np.zeros(len(content) + 1, dtype=np.int64)
                    np.add.at(gone, spans.values.field(0).to_numpy(), 1)
                    np.add.at(gone, spans.values.field(1).to_numpy(), -1)
                    covered = np.cumsum(gone[:-1]) > 0
                    runs[-1] = len(covered_runs(covered, np.array([0, len(content)]))[0])
                    content = np.frombuffer(content, dtype=np.uint8)[~covered].tobytes()
                removed.append(sizes[-1] - len(content))
                kept.append(content)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
                names=["doc_id", "content", "n_bytes", "n_removed", "n_spans"],
            )


def remove_repeated_strings(documents: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Keep each string of ``least_bytes`` bytes or more only where it first stands.

    A byte of a text's UTF-8 form is removed if a string of ``least_bytes`` bytes
    around it also starts earlier: in a document with a smaller doc_id, or further
    up in the same one. Strings are judged on the documents as given and never go
    over a document's end.

    Returns doc_id, content (the bytes that stay; a cut may fall inside a
    character), n_bytes, n_removed and n_spans (removed runs). A null text counts
    as empty. A row without doc_id keeps its whole text and is no source for
    others; rows that share a doc_id are documents of their own, one after the other
    in the order of their texts. Other columns are ignored.
    """
    content = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("content"))
    spans = repeated_spans(content, hashing.text_bytes, cover_repeats, length=least_bytes, gram=max(1, least_bytes // 5), unit="uint8")
    return spans.mapInArrow(_cut_bytes, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
