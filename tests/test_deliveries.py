"""Delivered CSV files, compared with Python's own CSV reader.  All records are made up for the test."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from payscope.plans.imports import import_pay_reports
from payscope.sources.deliveries import csv_records, sort_out
from payscope.sources.storage import stored_path
from payscope.sources.tables import PAY_REPORTS

SCHEMA = StructType().add("id", LongType()).add("note", StringType()).add("pay", DoubleType()).add("place", StringType())
NOTES = ["", "plain", " spaces ", "a,b", 'says "hi"', "two\nlines", "\n\n", 'x"\n",\n"', "NA", "tail\r", "é ü", "\\", '\\"', "#no comment"]


def written(folder, rows, ends="\n", name="a.csv") -> str:
    with open(folder / name, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=ends).writerows([SCHEMA.names, *rows])
    return str(folder)


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_records_equal_the_plain_reader(spark, tmp_path, ends):
    r = random.Random(3)
    rows = [[i, r.choice(NOTES), r.choice(["", "1.5", "-2e3"]), r.choice(NOTES)] for i in range(800)]
    written(tmp_path, rows[:300], ends, "a.csv")
    path = written(tmp_path, rows[300:], ends, "b.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # records cross the edges of blocks
    try:
        found = sort_out(csv_records(spark, path), SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(x.is_header for x in found) == 2 and all(x.reason is None for x in found)
    loaded = {x.id: (x.note, x.pay, x.place) for x in found if not x.is_header}
    assert loaded == {i: (note or None, float(pay) if pay else None, place or None) for i, note, pay, place in rows}


def test_faulty_records_are_told_apart(spark, tmp_path):
    lines = ["id,note,pay,place", "1,a,2.5,x", "2,a", "3,a,many,x", "4,a,1,x,y", "5,a,90d,x", "6.5,a,1,x", "", "7,a,,", "8,a,1,", ",,,"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    found = {x.raw: x.reason for x in sort_out(csv_records(spark, str(tmp_path)), SCHEMA).collect()}
    bad = {"2,a": "missing fields", "3,a,many,x": "bad value", "4,a,1,x,y": "extra fields", "5,a,90d,x": "bad value", "6.5,a,1,x": "bad value"}
    assert found == {line: bad.get(line) for line in lines if line}


def test_an_open_quote_spoils_only_its_own_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["id,note,pay,place", '0,"open,1,x', *[f"{i},a,1,x" for i in range(1, 50)]]))
    found = sort_out(csv_records(spark, str(tmp_path), longest=20), SCHEMA).filter("not is_header").collect()
    assert len(found) == 50 and [x.raw for x in found if x.reason] == ['0,"open,1,x']


def test_pay_reports_are_loaded_or_set_aside_and_replaced(spark, tmp_path):
    header, sound = ",".join(PAY_REPORTS.names), ",".join(["1", "t", "c"] + [""] * (len(PAY_REPORTS) - 3))
    for n in (3, 2):  # a second delivery replaces the first
        (tmp_path / f"{n}.csv").write_text("\n".join([header, *[sound] * n, "9,short"]))
        out = import_pay_reports(spark, str(tmp_path / f"{n}.csv")).collect()
        assert sorted((x.record_id, x.status, x.reason) for x in out if x.reason) == [(9, "quarantined", "missing fields")]
        stored = spark.read.parquet(stored_path(spark, "delivered_pay_reports"))
        assert stored.count() == n and stored.columns == PAY_REPORTS.names
        assert [tuple(x) for x in spark.read.parquet(stored_path(spark, "quarantined_pay_reports")).collect()] == [(9, "missing fields", "9,short")]
    (tmp_path / "other.csv").write_text("a,b\n1,2")
    with pytest.raises(ValueError, match="no header"):
        import_pay_reports(spark, str(tmp_path / "other.csv"))
