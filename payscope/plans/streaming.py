"""The streamed compensation load as a job over a landing folder of pay report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.keys import materialize
from payscope.plans.warehouse import conformed
from payscope.streaming.compensation import Lookups, read_facts, start_compensation_stream


def stream_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Dimension lookups built from the tables and written once before streaming,
    so no micro-batch recomputes them."""
    d = conformed(spark, data_dir)
    return Lookups(
        countries=materialize(d.countries, "stream_countries"),
        roles=materialize(d.roles, "stream_roles"),
        dim_company=materialize(d.dim_company, "stream_companies"),
        education_mapping=materialize(d.education_mapping, "stream_education"),
        ordered=materialize(d.ordered, "stream_ordered"),
    )


def load_pay_report_stream(
    spark: SparkSession, data_dir: str, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Run the stream over everything in ``landing`` now, then return the fact rows so far."""
    query = start_compensation_stream(spark, landing, sink, checkpoint, stream_lookups(spark, data_dir), files_per_batch)
    query.awaitTermination()
    return read_facts(spark, sink)
