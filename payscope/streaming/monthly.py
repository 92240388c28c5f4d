"""Monthly report counts and pay per job title, kept current while pay reports stream in.

Every group's running figures are state of the stream, kept in its checkpoint.
No watermark closes a month, so a report counts in its month however late it
arrives; the state grows with months and titles, not with reports.  Each
micro-batch writes all figures to a folder named after its number, so one that
is repeated after a failure replaces its own figures and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.sources.tables import PAY_REPORTS

TIME_FORMAT = "M/d/yyyy H:mm:ss"


def monthly_figures(reports: DataFrame) -> DataFrame:
    """Reports, mean and highest total pay per month and title, of a table or a stream.

    A timestamp that can't be read puts a report in the month null.
    """
    month = F.trunc(F.try_to_timestamp("timestamp", F.lit(TIME_FORMAT)), "month").alias("month")
    pay = F.col("totalyearlycompensation")
    return reports.groupBy(month, "title").agg(F.count(F.lit(1)).alias("reports"), F.avg(pay).alias("mean_total"), F.max(pay).alias("highest_total"))


def start_monthly_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Take in all files that are in ``landing`` and not yet counted, then stop; ``checkpoint`` remembers which."""
    reports = spark.readStream.schema(PAY_REPORTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_figures(figures: DataFrame, batch: int) -> None:
        figures.coalesce(1).write.mode("overwrite").parquet(f"{sink}/batch={batch}")  # one row per month and title

    stream = monthly_figures(reports).writeStream.outputMode("complete").foreachBatch(write_figures)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_figures(spark: SparkSession, sink: str) -> DataFrame:
    """The figures after the latest micro-batch."""
    written = spark.read.parquet(sink)
    return written.filter(F.col("batch") == written.select(F.max("batch")).scalar()).drop("batch")
