"""Tasks that sort a table's rows stay bounded, however large the table and its files. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from motormart.operators.dealing import ROWS_PER_TASK, deal_out, make_room
from motormart.operators.dedupe import latest_per_key
from motormart.plans import silver as S
from motormart.sources.schemas import bronze_schema


def test_large_tables_get_more_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 50).alias("key"))
    # The row count stands for a large table; only a few rows are needed here.
    dealt = deal_out(df, ["key"], 19 * ROWS_PER_TASK + 1)
    assert dealt.rdd.getNumPartitions() == 20
    places = dealt.select("key", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == 50


def test_latest_rows_are_sorted_only_after_they_are_dealt_out(spark, capsys):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 1, "z")], "key string, version int, value string")
    latest = latest_per_key(df, ["key"], [F.col("version")], ["value"], 19 * ROWS_PER_TASK + 1)
    latest.explain()
    plan = [line for line in capsys.readouterr().out.splitlines() if "- " in line]
    dealt = next(i for i, line in enumerate(plan) if "Exchange" in line)
    assert "Sort" in "".join(plan[:dealt]) and "Sort" not in "".join(plan[dealt:])
    assert sorted(latest.collect(), key=str) == [("a", "y"), (None, "z")]


def test_groupings_after_a_large_table_get_more_partitions(spark, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    usual = int(spark.conf.get(setting))
    try:
        make_room(spark, usual * ROWS_PER_TASK)
        assert int(spark.conf.get(setting)) == usual
        # Tasks of one row stand for a large table.
        monkeypatch.setattr("motormart.operators.dealing.ROWS_PER_TASK", 1)
        stores = [(f"S{i}", None, None, None, None, "stores.csv", None) for i in range(usual + 3)]
        S.silver(spark.createDataFrame(stores, bronze_schema("stores")), "stores")
        assert int(spark.conf.get(setting)) == usual + 3
    finally:
        spark.conf.set(setting, usual)
