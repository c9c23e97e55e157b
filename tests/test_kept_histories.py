"""Histories kept between runs equal one replay of all files, and a run without new files changes nothing."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from motormart.plans.kept_histories import REPLAYS, KeptHistory
from motormart.plans.silver import clean
from motormart.sources.schemas import RAW_COLUMNS
from tests.frames import spark_rows

START = datetime(2025, 1, 1)


def landed(spark, source, days):
    """Made-up extracts, one a day: values change, come back, arrive late, repeat or lack a source time."""
    rows = []
    for day in days:
        for key in range(6):
            values = dict.fromkeys(RAW_COLUMNS[source], f"v{(day * (key + 1) // 3) % 4}")
            values[RAW_COLUMNS[source][0]] = f"K{key}"
            if "processed_at" in values:
                source_time = START + timedelta(days=(day * 5 + key) % 7 + day // 2)
                values["processed_at"] = None if (day + key) % 5 == 0 else str(source_time)
            if key <= day:
                rows.append((*values.values(), f"file-{day}", START + timedelta(days=day)))
    schema = ", ".join(f"{c} string" for c in [*RAW_COLUMNS[source], "file_name"]) + ", landed_at timestamp"
    return clean(spark.createDataFrame(rows, schema), source)


@pytest.mark.parametrize("source", sorted(REPLAYS))
def test_runs_over_new_files_equal_one_replay(spark, scratch, source):
    history = KeptHistory(spark, scratch, source)
    assert history.read().count() == 0
    for days in (3, 4, 9):
        everything = landed(spark, source, range(days))
        assert history.update(everything)
        assert spark_rows(history.read()) == spark_rows(REPLAYS[source](everything))
    before = spark_rows(history.read())
    assert not history.update(everything)
    assert history.runs().count() == 3
    # A run that was cut off before it was recorded doesn't count.
    history.read().selectExpr("*", "valid_to is null open").write.partitionBy("open").parquet(f"{scratch}/versions/run=run-cut")
    assert spark_rows(history.read()) == before
