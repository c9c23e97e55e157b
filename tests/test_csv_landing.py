"""CSV extracts land as they are: quotes, line breaks, padding, and NULL beside empty text. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from motormart.plans.reports import landed_values
from motormart.streaming.bronze import ingest_bronze, read_bronze

HEADER = "store_id,store_name,region,country,opened_date\n"


class Landing:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, name: str, text: str) -> None:
        path = f"{self.folder}/landing/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)

    def ingest(self) -> None:
        ingest_bronze(self.spark, f"{self.folder}/landing", "stores", f"{self.folder}/bronze", f"{self.folder}/checkpoint", landing_format="csv")

    def bronze(self):
        return read_bronze(self.spark, f"{self.folder}/bronze", "stores")

    def rows(self) -> list[tuple]:
        return sorted((tuple(r)[:5] for r in self.bronze().collect()), key=str)


@pytest.fixture
def landing(spark, scratch) -> Landing:
    return Landing(spark, scratch)


ROWS = [
    ('ST1,"Smith, ""Sons"" & Co",North,UK,2020-01-01\n', ("ST1", 'Smith, "Sons" & Co', "North", "UK", "2020-01-01")),
    ('ST2,"two\nlines\r\nand a half",,"",\n', ("ST2", "two\nlines\r\nand a half", None, "", None)),
    ("ST3, padded\t, São Paulo ,\\,C:\\new\n", ("ST3", " padded\t", " São Paulo ", "\\", "C:\\new")),
    (",,,,\n", (None, None, None, None, None)),
    ('"","","","",""\n', ("", "", "", "", "")),
    ("ST5,\U0001f600é,-,null,0\n", ("ST5", "\U0001f600é", "-", "null", "0")),
    ("#ST6,'a,b',c,d\n", ("#ST6", "'a", "b'", "c", "d")),
]


def test_every_value_lands_as_written(landing):
    landing.deliver("2025-01/a.csv", HEADER + "".join(text for text, _ in ROWS))
    landing.deliver("2025-02/b.csv", HEADER + ROWS[0][0] + ROWS[0][0])
    landing.deliver("2025-02/none.csv", HEADER)
    landing.ingest()
    assert landing.rows() == sorted([row for _, row in ROWS] + [ROWS[0][1]] * 2, key=str)
    assert {os.path.basename(r.file_name) for r in landing.bronze().collect()} == {"a.csv", "b.csv"}
    landing.ingest()
    assert landing.bronze().count() == len(ROWS) + 2


@pytest.mark.parametrize(
    "text",
    [
        "store_id,region,store_name,country,opened_date\nST1,North,one,UK,2020-01-01\n",
        HEADER + "ST1,one,North,UK,2020-01-01\nST2,two,North,UK\n",
        HEADER + "ST1,one,North,UK,2020-01-01\nST2,two,and more,North,UK,2020-01-01\n",
    ],
    ids=["columns in another order", "field missing", "field too many"],
)
def test_files_that_do_not_fit_append_nothing(landing, text):
    landing.deliver("2025-01/good.csv", HEADER + ROWS[0][0])
    landing.ingest()
    landing.deliver("2025-01/bad.csv", text)
    with pytest.raises(StreamingQueryException):
        landing.ingest()
    assert landing.rows() == [ROWS[0][1]]


def test_rows_and_values_are_accounted_for_by_month(landing):
    landing.deliver("2025-01/a.csv", HEADER + "ST1,é\U0001f600,,\"\", x\nST1,é\U0001f600,,\"\", x\n")
    landing.deliver("2025-02/b.csv", HEADER + ",,,,\n")
    landing.ingest()
    found = landed_values({"stores": landing.bronze()}).orderBy("landing_month").collect()
    assert [(r.source, str(r.landing_month), *tuple(r)[2:]) for r in found] == [
        ("stores", "2025-01-01", 2, 2, 2, 14), ("stores", "2025-02-01", 1, 5, 0, 0),
    ]
