"""Trials of changed rules: what they build and name, and what they leave alone."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from motormart.plans.build import name_models
from motormart.plans.trial import TrialBuild, passed
from motormart.plans.warehouse import PARTITIONED, Warehouse
from motormart.sources.namespace import Namespace
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    return Warehouse(spark, odd_dir)


@pytest.fixture(scope="module")
def trial(live):
    """Every order earns one more; orders of unknown revenue stay as they are."""
    trial = TrialBuild(live, "  one_more ", {"orders_fact": lambda o: o.withColumn("net_order_revenue", (F.col("net_order_revenue") + 1).cast("decimal(28,2)"))})
    trial.rows = {r.table_name: r for r in trial.report().collect()}
    return trial


def test_only_the_changed_fact_and_its_readers_are_built(spark, live, trial):
    built = {"orders_fact", "store_sales_fact", "customer_revenue_fact"}
    assert set(trial.rebuilt) == set(trial.rows) == built
    assert {d for d in os.listdir(trial.folder.removeprefix("file:")) if d in live.names} == built
    named = {t.name: t.tableType for t in spark.catalog.listTables("one_more")}
    assert named == dict.fromkeys(built, "EXTERNAL") | dict.fromkeys(("orders_stg", "order_items_stg", "dates_stg"), "VIEW")


def test_revenue_is_compared_row_by_row(live, trial):
    orders = live.table("orders_fact").collect()
    earning = [o.net_order_revenue for o in orders if o.net_order_revenue is not None]
    found = trial.rows["orders_fact"]
    assert (found.row_count, found.changed_rows) == (len(orders), len(earning))
    assert (found.live_net_revenue, found.trial_net_revenue) == (sum(earning), sum(earning) + len(earning))
    days = {}
    for o in orders:
        days.setdefault((o.store_id, o.full_date), []).append(o.net_order_revenue)
    found = trial.rows["store_sales_fact"]
    assert (found.row_count, found.changed_rows) == (len(days), sum(any(v is not None for v in d) for d in days.values()))
    assert found.trial_net_revenue - found.live_net_revenue == Decimal(len(earning))


def test_failed_rules_are_counted_for_each_table(spark, live):
    reports = [
        TrialBuild(live, "one_status", {"orders_fact": lambda o: o.withColumn("status", F.lit(status).cast("string"))}).report()
        for status in (None, "DELIVERED")
    ]
    report = reports[0]
    unknown, known = ({r.table_name: r.failed_rules for r in rows.collect()} for rows in reports)
    # A missing status breaks one rule of the order fact, and none of the tables that read it.
    assert unknown == known | {"orders_fact": known["orders_fact"] + 1}
    assert not passed(report)
    assert passed(spark.createDataFrame([("a", 0)], "table_name string, failed_rules long"))


def test_every_model_can_be_named(spark, live, scratch):
    models = [*live.STAGING, "dim_store", *PARTITIONED]
    namespace = Namespace(spark, " whole ", f"{scratch}/whole")
    for _ in range(2):
        name_models(live, namespace, models)
    for model in models:
        named, built = spark.table(f"whole.{model}"), live.model(model)
        assert set(named.columns) == set(built.columns)
        assert_same_rows(spark_rows(named.select(*built.columns)), spark_rows(built))


def test_names_in_use_by_others_are_left_alone(spark, scratch):
    with pytest.raises(ValueError):
        Namespace(spark, "  ", scratch)
    namespace = Namespace(spark, "shared", f"{scratch}/shared")
    spark.range(3).write.mode("overwrite").saveAsTable("shared.own")
    with pytest.raises(ValueError):
        namespace.sink_table("own", spark.range(1).schema, scratch)
    assert spark.table("shared.own").count() == 3
