"""The audit of filters against counting every order document by document."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from motormart.llm.filter_audit import FILTERS, all_orders, audit_filters, level_swaps

DOCUMENTS = "doc_id long, text string, lang string, part string, mask int, n int"
LABELS = "doc_id long, quality int, toxic int, lang string"
LONG = " ".join(f"word{i}" for i in range(220))
REPEATED = "same " * 300


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents that fail every mix of filters, with copies in other languages, nulls and an empty text."""
    texts = [LONG, LONG, REPEATED, "SHORT & LOUD", LONG + " #", LONG + " " + "X" * 90, None, "", "  two", LONG.upper(), "SHORT & LOUD", REPEATED + "$", " \t\n"]
    return [(i * 3 % 13, t, ("en", "de", None, "")[i % 4], "x", 1, 1) for i, t in enumerate(texts)]


LABELLED = [(0, 1, 0), (3, 1, 1), (3, 0, None), (6, None, 1), (9, 0, 0), (12, 1, None), (99, 1, 1)]


def failing(rows: list[tuple]) -> dict[int, set[str]]:
    """The filters that each document fails, by their definitions."""
    out, texts = {}, {}
    for doc, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc] = {
            letter
            for letter, fails in zip(
                FILTERS,
                (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), text in texts),
                strict=True,
            )
            if fails
        }
        texts.setdefault(text, doc)
    return out


def by_counting(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    fails = failing(rows)
    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    found = []
    for part in {lang or "" for _, _, lang, *_ in rows}:
        docs = {d for d, _, lang, *_ in rows if (lang or "") == part}
        for order in permutations(FILTERS):
            left = set(docs)
            for step, letter in enumerate(order, 1):
                gone = {d for d in left if letter in fails[d]}
                left -= gone
                earlier = sum(letter in fails[d] for d in docs) - len(gone)
                alone = sum(fails[d] == {letter} for d in docs)
                found.append((part, "".join(order), step, len(left), len(gone), earlier, alone, len(gone & good), len(gone & toxic)))
    total = {}
    for part, order, step, _, gone, *_ in found:
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + gone
    return {(*row, total[row[0], row[1][row[2] - 1]]) for row in found}


def test_every_order_matches_counting(spark, rows):
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([(*r, "x") for r in LABELLED], LABELS)).collect()
    assert len(found) == 3 * 120 * 5
    assert set(map(tuple, found)) == by_counting(rows, LABELLED)


def test_rows_without_or_with_repeated_ids_are_counted_once_each(spark):
    rows = [(None, LONG, "en"), (None, LONG, "en"), (4, LONG, "en"), (4, LONG, "en"), (5, LONG, "en")]
    found = audit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([], LABELS))
    copies = found.where("filter_order = 'EABCD' and step = 1").first()
    assert (copies.kept, copies.removed) == (4, 1)


def test_empty_table_has_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("filters", range(1, 6))
def test_neighbour_swaps_reach_every_order_once(filters):
    order = list(range(filters))
    seen = {tuple(order)}
    for swap in level_swaps(filters):
        order[swap], order[swap + 1] = order[swap + 1], order[swap]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert seen == set(permutations(range(filters)))


def test_a_part_that_fails_everything_keeps_all_steps():
    steps = all_orders({0b11111: (7, 2, 1)})
    assert len(steps) == 600
    assert all(kept == 0 and removed == (7 if step == 1 else 0) for _, step, kept, removed, *_ in steps)
