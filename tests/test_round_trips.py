"""Written tables read back to the rows that were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from payscope.plans import warehouse
from payscope.plans.inputs import clean_postings
from tests.oracle import frames_equal


def test_postings_csv_reads_back_to_the_clean_rows(spark, sf001):
    back = warehouse.export_clean_postings_csv(spark, sf001)
    clean = clean_postings(spark, sf001, with_id=True).select(*warehouse.EXPORT_COLUMNS)
    # An empty text field is written as "" and reads back as null.
    expected = clean.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in clean.dtypes]
    )
    assert back.dtypes == clean.dtypes
    problem = frames_equal(back.toPandas(), expected.toPandas())
    assert problem is None, problem
