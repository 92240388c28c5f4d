"""Incremental load of pay reports into the compensation fact.

Pay report files arriving in a landing folder are read as a stream, a few
files per micro-batch.  Each micro-batch is cleaned, its labels are swapped
for keys against dimensions loaded beforehand, and its accepted rows and
per-key rejection counts are written to a folder named after the batch id.
The stream's checkpoint records which files were taken, so a stopped job
resumes where it left off; a micro-batch replayed after a failure rewrites
its own folder, so every report lands exactly once.

A company that no earlier report named gets the next free key.  Each
micro-batch adds its new companies to the sink, where later ones find them.

Outlier fences need the whole table, so the streamed fact carries no outlier
flag; the batch load sets it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.operators import warehouse as wh
from payscope.operators.cleaning import PAY_REPORT_RENAMES, split_location
from payscope.sources.tables import PAY_REPORTS


@dataclass
class Lookups:
    """Dimension lookups a micro-batch is resolved against (already materialised)."""

    countries: DataFrame
    roles: DataFrame
    dim_company: DataFrame
    education_mapping: DataFrame
    ordered: DataFrame


def prepare_reports(batch: DataFrame) -> DataFrame:
    """Parse locations and rename pay and tenure columns (no outlier flag)."""
    located = split_location(batch.withColumn("record_id", F.col("rowNumber")))
    return located.withColumnsRenamed(PAY_REPORT_RENAMES)


def facts_of_batch(batch: DataFrame, lookups: Lookups) -> wh.FactResult:
    return wh.build_fact_compensation(
        prepare_reports(batch),
        lookups.countries,
        lookups.roles,
        lookups.dim_company,
        lookups.education_mapping,
        lookups.ordered,
        with_outlier_flag=False,
    )


def with_new_companies(batch: DataFrame, known: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``known`` companies, those that earlier micro-batches added to ``folder``, and the new ones of this one."""
    spark = batch.sparkSession
    added = _added_companies(spark, folder, batch_id)
    everyone = known if added is None else known.unionByName(added)
    names = batch.filter(F.col("company").isNotNull()).select(F.col("company").alias("company_name")).distinct()
    new, _ = wh.upsert_dimension(everyone, names.select(F.col("company_name").alias("company_key"), "company_name"), ["company_name"], "company_key")
    new.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return everyone.unionByName(spark.read.schema(new.schema).parquet(f"{folder}/batch_id={batch_id}"))


def _added_companies(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    """Companies added by the micro-batches before this one; it may be a repeated one that wrote some itself."""
    if before == 0:
        return None
    return spark.read.parquet(folder).filter(F.col("batch_id") < before).drop("batch_id")


def start_compensation_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    lookups: Lookups,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing`` into ``sink``; resumes from ``checkpoint``."""
    reports = (
        spark.readStream.schema(PAY_REPORTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        companies = with_new_companies(batch, lookups.dim_company, f"{sink}/new_companies", batch_id)
        result = facts_of_batch(batch, replace(lookups, dim_company=companies))
        result.accepted.write.mode("overwrite").parquet(f"{sink}/facts/batch_id={batch_id}")
        result.rejected.write.mode("overwrite").parquet(f"{sink}/rejected/batch_id={batch_id}")

    writer = reports.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_facts(spark: SparkSession, sink: str) -> DataFrame:
    """The streamed fact rows (every micro-batch folder)."""
    return spark.read.parquet(f"{sink}/facts").drop("batch_id")


def read_rejections(spark: SparkSession, sink: str) -> DataFrame:
    """Rejected rows per key column, summed over micro-batches."""
    return spark.read.parquet(f"{sink}/rejected").groupBy("table_name", "column_name").agg(F.sum("rejected").alias("rejected"))
