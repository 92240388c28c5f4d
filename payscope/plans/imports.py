"""Loading delivered files of pay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.deliveries import csv_records, sort_out
from payscope.sources.storage import materialize, store
from payscope.sources.tables import PAY_REPORTS

#: What the report on a delivery shows of each loaded record.
SHOWN = ["timestamp", "company", "title", "totalyearlycompensation", "yearsofexperience", "otherdetails", "cityid", "Education"]


def import_pay_reports(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV delivery at ``path`` and tell what became of each record.

    Records that fit replace the stored table ``delivered_pay_reports``; the
    others replace ``quarantined_pay_reports``, with their raw text and the
    reason.  A delivery without a header that names the declared columns in
    their order is refused, and neither table changes.
    """
    records = materialize(sort_out(csv_records(spark, path), PAY_REPORTS), "delivery")
    if records.filter("is_header").isEmpty():
        raise ValueError(f"{path} has no header with the columns {', '.join(PAY_REPORTS.names)}")
    records = records.filter("not is_header")
    loaded = store(records.filter("reason is null").select(PAY_REPORTS.names), "delivered_pay_reports")
    quarantined = store(records.filter("reason is not null").select(F.col("rowNumber").alias("record_id"), "reason", "raw"), "quarantined_pay_reports")
    nothing = [F.lit(None).cast(PAY_REPORTS[name].dataType).alias(name) for name in SHOWN]
    return loaded.select(F.col("rowNumber").alias("record_id"), F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason"), *SHOWN).unionByName(
        quarantined.select("record_id", F.lit("quarantined").alias("status"), "reason", *nothing)
    )
