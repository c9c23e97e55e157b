"""What each filter of a cleaning chain removes, in every order of the filters.

Which filters a document fails is its failure mask. The masks of one part of the
corpus form a decision diagram: each level asks for one filter, each edge leads to
the documents that pass or fail it, and each node knows how many documents reach
it. In a given order the path of documents that pass everything gives the steps of
the chain: what it holds after each filter, and what leaves it there.

The diagram of the next order comes from swapping two neighbouring levels, which
leaves all others as they are. Documents are counted by mask before, so a diagram
has at most 2 ** filters leaves, however large the part is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm import hashing

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: The filters by letter: few words, repeated words, capitals, symbols, copies of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    content = text.encode()
    words = content.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(content) - len(content.translate(None, CAPITALS))) > 3 * len(text)) << 2
        | (len(content.translate(None, SYMBOLS)) < len(content)) << 3
    )


# Decision diagrams ----------------------------------------------------------------------


@dataclass(frozen=True)
class Node:
    """Documents that reach a node, as (all, good, toxic), and the nodes of those that pass or fail its level's filter."""

    counts: tuple[int, int, int]
    passing: Node | None = None
    failing: Node | None = None


NOBODY = (0, 0, 0)


def join(passing: Node | None, failing: Node | None) -> Node | None:
    """The node above two others; where no document goes there is no node."""
    if passing is None and failing is None:
        return None
    counts = tuple(a + b for a, b in zip(reached(passing), reached(failing), strict=True))
    return Node(counts, passing, failing)


def reached(node: Node | None) -> tuple[int, int, int]:
    return node.counts if node else NOBODY


def diagram(masks: dict[int, tuple[int, int, int]], filters: int, level: int = 0, mask: int = 0) -> Node | None:
    """The diagram that asks for the filters in order of their bits."""
    if level == filters:
        return Node(masks[mask]) if mask in masks else None
    return join(diagram(masks, filters, level + 1, mask), diagram(masks, filters, level + 1, mask | 1 << level))


def swap_levels(node: Node | None, level: int) -> Node | None:
    """The same documents with ``level`` and the one below it asked for in the other order."""
    if node is None:
        return None
    if level:
        return join(swap_levels(node.passing, level - 1), swap_levels(node.failing, level - 1))
    above, below = node.passing or Node(NOBODY), node.failing or Node(NOBODY)
    return join(join(above.passing, below.passing), join(above.failing, below.failing))


@cache
def level_swaps(filters: int) -> tuple[int, ...]:
    """Levels to swap with the next one, one after the other, so that every order comes up once.

    The last filter wanders through each order of the others, up and down in turn.
    """
    if filters < 2:
        return ()
    found, down = [], True
    for swap in (*level_swaps(filters - 1), None):
        found.extend(range(filters - 2, -1, -1) if down else range(filters - 1))
        if swap is not None:
            # While it stands on top, all others are one level lower.
            found.append(swap + down)
        down = not down
    return tuple(found)


def chain_steps(node: Node | None) -> Iterator[tuple[tuple[int, int, int], tuple[int, int, int]]]:
    """What is kept and what is removed at each level of the path that passes everything."""
    while node and (node.passing or node.failing):
        yield reached(node.passing), reached(node.failing)
        node = node.passing


def all_orders(masks: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, good lost, toxic lost, Shapley sum) of every step of every order."""
    node, order, found = diagram(masks, len(filters)), list(filters), []
    for swap in (None, *level_swaps(len(filters))):
        if swap is not None:
            node = swap_levels(node, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        steps = list(chain_steps(node))
        steps += [(NOBODY, NOBODY)] * (len(filters) - len(steps))
        found += [("".join(order), i, order[i - 1], kept[0], *removed) for i, (kept, removed) in enumerate(steps, 1)]
    # A filter that comes first removes all that fail it, one that comes last those that fail nothing else.
    failing = {letter: removed for _, step, letter, _, removed, *_ in found if step == 1}
    alone = {letter: removed for _, step, letter, _, removed, *_ in found if step == len(filters)}
    share = Counter()
    for _, _, letter, _, removed, *_ in found:
        share[letter] += removed
    return [
        (name, step, kept, removed, failing[letter] - removed, alone[letter], good, toxic, share[letter])
        for name, step, letter, kept, removed, good, toxic in found
    ]


# Over a corpus --------------------------------------------------------------------------


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, failure mask, and whether they are labelled good or toxic.

    A document is a copy if a smaller doc_id has the same text. Equal texts are
    counted by part and labels first, so a text with any number of copies takes
    few rows when the smallest doc_id is looked for.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.small_batches([batch], "text"):
                fails = [text_failures(t or "") for t in part.column("text").to_pylist()]
                yield part.drop_columns(["text"]).append_column("fails", pa.array(fails, pa.int32()))

    judged = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
        "text",
    ).mapInArrow(judge, "doc_id long, part string, digest string, fails int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad"),
    )
    text = ("digest", "fails", "part", "good", "bad")
    documents_of = (
        judged.join(marks, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "bad")})
        .groupBy(*text, "doc_id")
        .agg(F.count("*").alias("n"))
    )
    # A row without doc_id comes neither before nor after another.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    copies = documents_of.groupBy(*text).agg(
        F.sum("n").alias("n"), first.alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    leads = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    counted = copies.withColumn("smallest", smallest).withColumn("originals", F.col("unnamed") + leads)
    masks = F.explode(F.array(
        F.struct(F.col("fails").alias("mask"), F.col("originals").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
    ))
    return (
        counted.select("part", "good", "bad", masks.alias("m"))
        .where("m.n > 0")
        .groupBy("part", "m.mask")
        .agg(F.sum("m.n").alias("n"), *[F.sum(F.when(F.col(c), F.col("m.n")).otherwise(0)).alias(c) for c in ("good", "bad")])
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``) and each order of the filters, what every step keeps and removes.

    ``documents`` has doc_id, lang and text; a null text is empty and a null lang the
    part with the empty name. ``labels`` has doc_id, quality and toxic; a document with
    several rows there is good or toxic if one of them says so. Columns: kept and
    removed documents, ``redundant`` (fail the step's filter, but left before), ``unique_fails``
    (fail no other), good and toxic documents removed, and ``shapley``, what the filter
    removes over all orders together. An empty table has no parts, and other columns don't matter.
    """

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        masks = {m: counts for m, *counts in part[["mask", "n", "good", "bad"]].itertuples(index=False, name=None)}
        names = [field.split()[0] for field in STEPS.split(", ")[1:]]
        found = pd.DataFrame(all_orders({m: tuple(c) for m, c in masks.items()}), columns=names)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return failure_counts(documents, labels).groupBy("part").applyInPandas(steps, STEPS)
