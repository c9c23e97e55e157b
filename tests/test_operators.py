"""Generic operators against brute-force Python versions on small built rows.

Every input includes the awkward cases: NULL keys and values, ties, repeated
rows, and instants exactly on a version boundary.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from motormart.operators.asof import as_of_join, current_rows
from motormart.operators.dedupe import latest_per_key
from motormart.operators.history import merge_check, merge_timestamp, replay_check, replay_timestamp
from motormart.operators.ranking import month_spine, top_k, top_k_per_group
from tests.frames import rows_of, spark_rows

D = dt.date
TS = dt.datetime


# Point-in-time joins ---------------------------------------------------------------

DIM = [
    # key, valid_from, valid_to, region
    ("c1", TS(2024, 1, 1), TS(2024, 3, 1), "north"),
    ("c1", TS(2024, 3, 1), None, "south"),
    ("c2", TS(2024, 2, 1), None, "east"),
    ("c3", TS(2024, 5, 1), TS(2024, 6, 1), "west"),
]
FACTS = [
    # order, key, instant
    ("o1", "c1", TS(2024, 2, 1)),
    ("o2", "c1", TS(2024, 3, 1)),   # exactly on the change
    ("o3", "c1", TS(2024, 7, 1)),
    ("o4", "c2", TS(2024, 1, 15)),  # before the first version
    ("o5", None, TS(2024, 2, 1)),   # no key
    ("o6", "c3", TS(2024, 6, 1)),   # on the close of a closed version
    ("o6", "c3", TS(2024, 6, 1)),   # repeated fact row
    ("o7", "c9", TS(2024, 2, 1)),   # unknown key
]
AS_OF = TS(2024, 12, 31)


def _dim(spark):
    return spark.createDataFrame(DIM, "key string, valid_from timestamp, valid_to timestamp, region string")


def _facts(spark):
    return spark.createDataFrame(FACTS, "order_id string, key string, at timestamp")


def _brute_as_of(bounds):
    out = []
    for order_id, key, at in FACTS:
        for k, lo, hi, region in DIM:
            if key is None or k != key:
                continue
            if bounds == "inclusive":
                ok = lo <= at <= (hi or AS_OF)
            else:
                ok = lo <= at and (hi is None or at < hi)
            if ok:
                out.append({"order_id": order_id, "key": key, "at": at, "valid_from": lo,
                            "valid_to": hi, "region": region})
    return out


def test_as_of_inclusive_matches_brute_force(spark):
    got = as_of_join(_facts(spark), _dim(spark), "key", F.col("at"), "inclusive", F.lit(AS_OF))
    assert got.columns == ["order_id", "key", "at", "valid_from", "valid_to", "region"]
    assert spark_rows(got) == rows_of(_brute_as_of("inclusive"), got.columns)


def test_as_of_half_open_matches_at_most_one_version(spark):
    got = as_of_join(_facts(spark), _dim(spark), "key", F.col("at"), "half_open")
    assert spark_rows(got) == rows_of(_brute_as_of("half_open"), got.columns)
    counts = got.groupBy("order_id", "at").count().where("count > 1")
    # Only the repeated fact row may appear twice.
    assert [r.order_id for r in counts.collect()] in ([], ["o6"])


def test_as_of_left_keeps_unmatched_facts(spark):
    got = as_of_join(_facts(spark), _dim(spark), "key", F.col("at"), "half_open", how="left")
    matched = {(r["order_id"]) for r in _brute_as_of("half_open")}
    unmatched = [r for r in got.collect() if r.order_id not in matched]
    # o6 falls on the close of the only c3 version, which half-open bounds exclude.
    assert sorted(r.order_id for r in unmatched) == ["o4", "o5", "o6", "o6", "o7"]
    assert all(r.region is None for r in unmatched)


def test_current_rows_keeps_open_versions(spark):
    got = current_rows(_dim(spark)).select("key", "region")
    assert sorted(map(tuple, got.collect())) == [("c1", "south"), ("c2", "east")]


# Latest row per key ----------------------------------------------------------------

LATEST = [
    # key, ts, value
    ("a", TS(2024, 1, 1), "x"),
    ("a", TS(2024, 1, 2), "y"),
    ("a", TS(2024, 1, 2), "z"),   # tie on ts: greater value wins
    ("b", None, "p"),             # NULL rank loses to any value
    ("b", TS(2023, 1, 1), "q"),
    ("c", None, "r"),
    ("c", None, None),
    (None, TS(2024, 1, 1), "n"),  # NULL key is a group of its own
    ("a", TS(2024, 1, 2), "z"),   # repeated row
]


def test_latest_per_key_matches_brute_force(spark):
    df = spark.createDataFrame(LATEST, "key string, ts timestamp, value string")
    got = latest_per_key(df, ["key"], [F.col("ts")], ["ts", "value"])

    def order(row):
        _, ts, value = row
        return (ts is not None, ts or TS.min, value is not None, value or "")

    expected = []
    for key, group in itertools.groupby(sorted(LATEST, key=lambda r: str(r[0])), key=lambda r: r[0]):
        best = max(group, key=order)
        expected.append({"key": key, "ts": best[1], "value": best[2]})
    assert spark_rows(got) == rows_of(expected, ["key", "ts", "value"])


# Top k ---------------------------------------------------------------------------

SCORES = [("s1", 5.0), ("s2", 9.0), ("s3", 9.0), ("s4", None), ("s5", 1.0), ("s6", 7.5)]


def test_top_k_orders_and_numbers(spark):
    df = spark.createDataFrame(SCORES, "id string, score double").repartition(3)
    got = top_k(df, 3, [F.col("score").desc_nulls_last(), F.col("id")])
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        ("s2", 9.0, 1), ("s3", 9.0, 2), ("s6", 7.5, 3)
    ]


def test_top_k_per_group(spark):
    rows = [("g1", "a", 3), ("g1", "b", 2), ("g1", "c", 1), ("g2", "d", 4), (None, "e", 1)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    got = top_k_per_group(df, 2, ["g"], [F.col("v").desc()]).select("g", "id", "rank")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("g1", "a", 1), ("g1", "b", 2), ("g2", "d", 1), (None, "e", 1)], key=str
    )


def test_month_spine_fills_gaps(spark):
    df = spark.createDataFrame([(D(2024, 11, 1),), (D(2025, 2, 1),), (None,)], "month date")
    got = [r.month for r in month_spine(df).orderBy("month").collect()]
    assert got == [D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1)]
    skipped = [r.month for r in month_spine(df, skip_first=True).orderBy("month").collect()]
    assert skipped == got[1:]


# Quality checks --------------------------------------------------------------------


# Type 2 histories ------------------------------------------------------------------

# key, updated_at, name, run (arrival instant)
CHANGES = [
    ("k1", TS(2024, 1, 1), "a", TS(2024, 1, 5)),
    ("k2", TS(2024, 1, 2), "b", TS(2024, 1, 5)),
    ("k1", TS(2024, 1, 1), "a2", TS(2024, 2, 5)),   # same updated_at: no new version
    ("k1", TS(2024, 2, 1), "a3", TS(2024, 2, 5)),
    ("k2", TS(2023, 12, 1), "old", TS(2024, 2, 5)),  # older: ignored
    ("k3", None, "c", TS(2024, 2, 5)),               # no timestamp: never opens
    ("k1", TS(2024, 3, 1), "a4", TS(2024, 3, 5)),
    ("k1", TS(2024, 3, 1), "a4", TS(2024, 3, 5)),    # repeated row
    ("k2", TS(2024, 3, 2), "b", TS(2024, 3, 5)),
]
HISTORY_COLUMNS = ["key", "name", "updated", "valid_from", "valid_to", "updated_at"]


def _changes(spark):
    return spark.createDataFrame(CHANGES, "key string, updated timestamp, name string, run timestamp")


def test_timestamp_replay_equals_run_by_run_merges(spark):
    source = _changes(spark)
    replayed = replay_timestamp(source, "key", "updated", ["name", "updated"], "run", "version_id")
    history = None
    for (run,) in sorted({(r[3],) for r in CHANGES}):
        seen = source.where(F.col("run") <= F.lit(run))
        current = latest_per_key(seen, ["key"], [F.col("updated"), -F.unix_micros("run")], ["updated", "name"])
        history = merge_timestamp(history, current, "key", "updated", ["name", "updated"], "version_id")
        history = spark.createDataFrame(history.collect(), history.schema)
    assert spark_rows(replayed.select(*HISTORY_COLUMNS)) == spark_rows(history.select(*HISTORY_COLUMNS))
    versions = sorted((r.key, r.name, r.valid_to is None) for r in replayed.collect())
    assert versions == [
        ("k1", "a", False), ("k1", "a3", False), ("k1", "a4", True),
        ("k2", "b", False), ("k2", "b", True),
    ]


def test_check_replay_equals_run_by_run_merges(spark):
    rows = [
        ("s1", "north", TS(2024, 1, 1)),
        ("s2", None, TS(2024, 1, 1)),
        ("s1", "north", TS(2024, 2, 1)),   # unchanged: no version
        ("s2", None, TS(2024, 2, 1)),      # NULL equals NULL: no version
        ("s1", "south", TS(2024, 3, 1)),
        ("s2", "east", TS(2024, 3, 1)),
        ("s3", "west", TS(2024, 3, 1)),
    ]
    source = spark.createDataFrame(rows, "key string, region string, run timestamp")
    replayed = replay_check(source, "key", ["region"], ["region"], "run", "version_id")
    history = None
    for run in sorted({r[2] for r in rows}):
        current = source.where(F.col("run") == F.lit(run)).select("key", "region")
        history = merge_check(history, current, "key", ["region"], ["region"], F.lit(run), "version_id")
        history = spark.createDataFrame(history.collect(), history.schema)
    cols = ["version_id", "key", "region", "valid_from", "valid_to", "updated_at"]
    assert spark_rows(replayed.select(*cols)) == spark_rows(history.select(*cols))
    assert replayed.count() == 5
