"""Find every stretch of a fixed length that also stands earlier in the corpus.

A stretch is ``length`` consecutive units (words or bytes) of one document. To
compare all of them without moving all of them, each stretch names an anchor: of
the short grams inside it, the one with the smallest hash. Equal stretches have
equal anchors at equal places, so only anchors (a few hundredths of the units)
are sorted, and only phrases around anchors that occur more than once travel
further:

1. ``anchors``: each document's anchors, with a hash of the phrase that holds all
   stretches of the anchor.
2. ``sort_out``: anchors in global order of gram and phrase. All but the first of
   equal phrases are repeats as a whole. Phrases that share the gram, but not all
   of the text around it, stay open. The order is cut anywhere, also within a
   gram that a third of all rows hold: what a cut hides stays open too.
3. ``open_phrases``: the text of the open phrases, brought together by gram, where
   a function of the caller compares them as one block.
4. A gram with more open phrases than fit a block is settled stretch by stretch,
   by an aggregate that is combined before the shuffle and a join that adaptive
   execution can split.

The result is exact but for collisions of 128-bit hashes (64-bit ones inside a
block).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.places import numbered
from motormart.sources.workspace import new_folder

#: Texts to their units (bytes, or 64-bit word hashes), and where each text's units begin.
Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

SPAN = "doc_id long, start long, stop long"


@dataclass(frozen=True)
class Block:
    """Phrases in order of document and place, as one array of units."""

    units: np.ndarray
    #: Where each phrase begins in ``units``; one bound more than phrases.
    bounds: np.ndarray
    #: How many stretches each phrase has to settle; the first begins with the phrase.
    windows: np.ndarray


#: A block and the length of a stretch to the units that an earlier equal stretch covers.
Compare = Callable[[Block, int], np.ndarray]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_anchors(units: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Each anchor's text number, gram and phrase hash, and the first, the number and the offset of its stretches."""
    n = len(units)
    none = np.zeros(0, dtype=np.int64)
    if n < length:
        return dict.fromkeys(("text", "key", "phrase", "start", "offset", "windows"), none)
    sums = hashing.running(hashing.unit_values(units))
    keys = hashing.grams(sums, gram)
    ranked = (keys & hashing.HIGH) | np.arange(len(keys), dtype=np.uint64)
    owner = (window_minima(ranked, length - gram + 1) & hashing.LOW).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(owner)]
    place = np.flatnonzero(np.arange(len(owner)) + length <= bounds[1:][text])
    if not len(place):
        return dict.fromkeys(("text", "key", "phrase", "start", "offset", "windows"), none)
    owner = owner[place]
    new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    start, at = place[new], owner[new]
    last = place[np.concatenate((new[1:], [len(place)])) - 1]
    offset, windows = at - start, last - start + 1
    shape = (offset * 4096 + windows).astype(np.uint64)
    phrase = hashing.mix(hashing.stretch(sums, start, last + length) ^ hashing.mix(shape))
    text = text[start]
    return {
        "text": text, "key": keys[at].view(np.int64), "phrase": phrase.view(np.int64),
        "start": start - bounds[text], "offset": offset, "windows": windows,
    }


def anchors(documents: DataFrame, encode: Encode, length: int, gram: int) -> DataFrame:
    """Anchors of all documents: key, phrase, doc_id and ``at`` (start * 4096 + number of stretches)."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "content"):
            found = find_anchors(*encode(batch.column("content").to_pylist()), length, gram)
            ids = batch.column("doc_id").to_numpy()[found["text"]]
            at = found["start"] * 4096 + found["windows"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (found["key"], found["phrase"], ids, at)],
                names=["key", "phrase", "doc_id", "at"],
            )

    return (
        documents.where("doc_id is not null and content is not null")
        .select("doc_id", "content")
        .mapInArrow(rows, "key long, phrase long, doc_id long, at long")
    )


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        key, phrase, doc, at = (batch.column(c).to_numpy() for c in ("key", "phrase", "doc_id", "at"))
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (phrase[1:] != phrase[:-1])))
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        copy = (doc != doc[first]) | (at != at[first])
        heads = np.flatnonzero(new)
        same = key[heads][1:] == key[heads][:-1]
        shared = np.concatenate(([True], same)) | np.concatenate((same, [True]))
        keep = copy.copy()
        keep[heads[shared]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep]) for x in (key, doc, at, copy)], names=["key", "doc_id", "at", "copy"]
        )


def sort_out(found: DataFrame) -> DataFrame:
    """Anchors that matter: copies of an earlier phrase, and phrases still open."""
    order = ["key", "phrase", "doc_id", "at"]
    return (
        found.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_sort_out, "key long, doc_id long, at long, copy boolean")
    )


def open_phrases(documents: DataFrame, still_open: DataFrame, encode: Encode, length: int) -> DataFrame:
    """The units of each open phrase: key, doc_id, start, windows, units."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "content"):
            all_units, bounds = encode(batch.column("content").to_pylist())
            places = batch.column("places")
            count = np.diff(places.offsets.to_numpy())
            flat = places.flatten()
            key, at = (flat.field(i).to_numpy() for i in (0, 1))
            text = np.repeat(np.arange(batch.num_rows), count)
            start, windows = at // 4096, at % 4096
            begin = bounds[text] + start
            units = [all_units[a:b].tobytes() for a, b in zip(begin, begin + windows + length - 1, strict=True)]
            ids = batch.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (key, ids, start, windows)), pa.array(units, pa.binary())],
                names=["key", "doc_id", "start", "windows", "units"],
            )

    places = still_open.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at")).alias("places"))
    return documents.join(places, "doc_id").select("doc_id", "content", "places").mapInArrow(
        rows, "key long, doc_id long, start long, windows long, units binary"
    )


def _whole_keys(batches: Iterable[pa.RecordBatch], most_rows: int) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between keys, in tables of about ``most_rows``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, most_rows):
            part = batch.slice(at, most_rows)
            key = part.column("key").to_numpy()
            cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
            if held and held[-1].column("key")[-1].as_py() != key[0]:
                cut = 0
            elif len(cuts):
                cut = cuts[0]
            else:
                held.append(part)
                continue
            if cut:
                held.append(part.slice(0, cut))
            yield pa.Table.from_batches(held) if held else part.schema.empty_table()
            last = cuts[-1] if len(cuts) else 0
            if last > cut:
                yield pa.Table.from_batches([part.slice(cut, last - cut)])
            held = [part.slice(max(cut, last))]
    if held:
        yield pa.Table.from_batches(held)


def covered_runs(covered: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of covered units; no run goes over a bound."""
    inside = np.concatenate(([False], covered, [False]))
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    between = bounds[1:-1]
    both = between[covered[between] & covered[between - 1]] if len(between) else between
    starts[both] = stops[both] = True
    return np.flatnonzero(starts), np.flatnonzero(stops)


def compare_blocks(phrases: DataFrame, compare: Compare, length: int, unit: str, most_rows: int) -> DataFrame:
    """Spans that the caller's comparison finds among phrases with the same key."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, most_rows):
            if table.num_rows < 2:
                continue
            doc, start, windows = (table.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
            order = np.lexsort((start, doc))
            doc, start, windows = doc[order], start[order], windows[order]
            units = table.column("units").to_pylist()
            ordered = np.frombuffer(b"".join(units[i] for i in order), dtype=unit)
            bounds = np.concatenate(([0], np.cumsum(windows + length - 1)))
            begin, end = covered_runs(compare(Block(ordered, bounds, windows), length), bounds)
            phrase = np.searchsorted(bounds, begin, side="right") - 1
            shift = start[phrase] - bounds[phrase]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (doc[phrase], begin + shift, end + shift)],
                names=["doc_id", "start", "stop"],
            )

    return phrases.repartition("key").sortWithinPartitions("key").mapInArrow(rows, SPAN)


def settle_singly(phrases: DataFrame, length: int, unit: str) -> DataFrame:
    """Spans of single stretches that occur earlier, for keys with too many phrases for a block."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "units"):
            windows, doc, start = (batch.column(c).to_numpy() for c in ("windows", "doc_id", "start"))
            values = hashing.unit_values(np.frombuffer(b"".join(batch.column("units").to_pylist()), dtype=unit))
            bounds = np.concatenate(([0], np.cumsum(windows + length - 1)))
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = np.repeat(bounds[:-1], windows) + step
            one = hashing.stretch(hashing.running(hashing.mix(values)), begin, begin + length)
            two = hashing.stretch(hashing.running(hashing.mix(values ^ hashing.LOW)), begin, begin + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (one.view(np.int64), two.view(np.int64), np.repeat(doc, windows), np.repeat(start, windows) + step)],
                names=["one", "two", "doc_id", "start"],
            )

    single = phrases.mapInArrow(rows, "one long, two long, doc_id long, start long")
    earliest = single.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    return (
        single.join(earliest, ["one", "two"])
        .where(F.struct("doc_id", "start") > F.col("earliest"))
        .select("doc_id", "start", (F.col("start") + length).alias("stop"))
    )


def without_spans(documents: DataFrame) -> DataFrame:
    return documents.withColumn("spans", F.lit(None).cast("array<struct<start: bigint, stop: bigint>>"))


def repeated_spans(
    documents: DataFrame, encode: Encode, compare: Compare, *, length: int, gram: int, unit: str, most_phrases: int = 4096
) -> DataFrame:
    """Each document with its spans covered by a stretch of ``length`` units that also starts earlier in the corpus.

    ``documents`` has doc_id and content (binary). Earlier means a smaller doc_id,
    or the same document and an earlier start. Rows that share a doc_id are
    documents of their own, one after the other in the order of their content.
    Returns doc_id, content and ``spans``, an array of (start, stop) that may overlap,
    null without any. A row without id or content has no stretches and is returned
    as it is.
    """
    documents = documents.select("doc_id", "content")
    known = documents.where("doc_id is not null")
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        placed = numbered(known, "doc_id", "content")
        rows = placed.select(F.col("place").alias("doc_id"), "content")
        spans = repeated_spans(rows, encode, compare, length=length, gram=gram, unit=unit, most_phrases=most_phrases)
        found = spans.select(F.col("doc_id").alias("place"), "content", "spans").join(placed.select("place", "doc_id"), "place")
        return found.select("doc_id", "content", "spans").unionByName(without_spans(documents.where("doc_id is null")))
    folder = new_folder(documents.sparkSession, "repeats")
    sort_out(anchors(known, encode, length, gram)).write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder)
    still_open = found.where("not copy")
    crowded = still_open.groupBy("key").count().where(F.col("count") > most_phrases).select("key")
    # Both joins with the documents ask for the same rows and columns, so that Spark shuffles the texts once.
    phrases = open_phrases(known, still_open, encode, length)
    spans = (
        found.where("copy")
        .selectExpr("doc_id", "at div 4096 as start", f"at div 4096 + at % 4096 + {length - 1} as stop")
        .unionByName(compare_blocks(phrases.join(crowded, "key", "left_anti"), compare, length, unit, most_phrases))
        .unionByName(settle_singly(phrases.join(crowded, "key", "left_semi"), length, unit))
    )
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return known.join(by_document, "doc_id", "left").unionByName(without_spans(documents.where("doc_id is null")))
