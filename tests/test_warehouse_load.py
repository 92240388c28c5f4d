"""Loading the warehouse again after new members arrived, and encoding values that training never saw."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.operators import ml
from payscope.plans import warehouse
from payscope.sources.storage import new_run_folder


def test_second_load_takes_new_years(spark, sf0001, monkeypatch):
    target = new_run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, sf0001, target)
    raw = warehouse.raw

    def with_new_years(session, folder, table):
        # Made-up years: the earliest postings move to 1998, and the latest to 2031.
        rows = raw(session, folder, table)
        if table != "job_postings":
            return rows
        low, high = rows.agg(F.min("work_year"), F.max("work_year")).first()
        moved = F.when(F.col("work_year") == low, 1998).when(F.col("work_year") == high, 2031).otherwise(F.col("work_year"))
        return rows.withColumn("work_year", moved.cast(rows.schema["work_year"].dataType))

    monkeypatch.setattr(warehouse, "raw", with_new_years)
    report = warehouse.load_warehouse(spark, sf0001, target)
    years = {r.date_key: r for r in spark.read.parquet(f"{target}/dim_date").collect()}
    assert {1998, 2031} <= set(years) and all(r.work_year == key for key, r in years.items())
    assert [key for key, r in years.items() if r.is_current_year] == [2031]
    checks = warehouse.integrity_checks(spark, report.tables).collect()
    assert ("bridge_respondent_skill", "response_id", "orphan") in {tuple(r)[:3] for r in checks}
    assert not [r for r in checks if r.violations]


def test_unknown_and_missing_keys_are_counted(spark, tmp_path):
    """A small made-up warehouse in which every dimension has the keys 1 and 2."""
    tables = {}
    for dim, key in warehouse.DIMENSION_KEYS.items():
        tables[dim] = spark.createDataFrame([(1,), (2,), (2,)] if dim == "dim_company_size" else [(1,), (2,)], f"{key} long")
    ids = {"fact_compensation": "record_id", "fact_respondents": "response_id"}
    for fact, keys in warehouse.FACT_KEYS.items():
        # The second and fourth row have an unknown first key, and the third has no key at all.
        columns = [column for column, *_ in keys] + [ids.get(fact)] * (fact in ids)
        rows = [[1] * len(keys), [9] + [2] * (len(keys) - 1), [None] * len(keys), [9] + [1] * (len(keys) - 1)]
        rows = [row + [i] * (fact in ids) for i, row in enumerate(rows, 1)]
        tables[fact] = spark.createDataFrame(rows, ", ".join(f"{column} long" for column in columns))
    paths = {}
    for name, table in tables.items():
        paths[name] = str(tmp_path / name)
        table.write.parquet(paths[name])
    found = {tuple(r)[:3]: r.violations for r in warehouse.integrity_checks(spark, paths).collect()}
    for fact, keys in warehouse.FACT_KEYS.items():
        for i, (column, dim, _, required) in enumerate(keys):
            assert found[fact, column, "orphan"] == (0 if i else 2)
            assert found.get((fact, column, "null")) == (1 if required else None)
    assert found["dim_company_size", "company_size_key", "duplicate"] == 1


@pytest.mark.parametrize("value", ["unseen", None])
def test_unseen_and_null_values_encode_as_zeros(spark, value):
    train = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    model = ml.fit_pipeline(ml.one_hot_stages(["c"], []), train)
    encoded = model.transform(spark.createDataFrame([(value,), ("b",)], "c string")).select("features").collect()
    assert [r.features.toArray().tolist() for r in encoded] == [[0.0, 0.0], [0.0, 1.0]]
