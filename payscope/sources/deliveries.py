"""Delivered CSV files read record by record, so that a faulty record is set aside and the rest are loaded.

Spark's own reader takes a file with line breaks inside quotes as one piece.
Here its lines are read in blocks by many tasks.  Only a line with an odd number
of quotes opens or closes a record of several lines, so a running count of
those lines tells which lines belong together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: A number as a CSV field spells it; casts alone would take "90d" too.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
BAD_VALUE, MISSING_FIELDS, EXTRA_FIELDS = "bad value", "missing fields", "extra fields"
_END = "end of record"


def csv_records(spark: SparkSession, path: str, longest: int = 1000) -> DataFrame:
    """The records of a CSV file or folder as their ``raw`` text, headers included and blank lines left out.

    A record of over ``longest`` lines has a quote that nobody closed; its lines
    are then records of their own, so that the sound ones among them are kept.
    """
    value = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        value,
        ((F.char_length(value) - F.char_length(F.replace(value, F.lit('"'), F.lit("")))) % 2).alias("odd"),
    )
    # One row per block of a file tells how many odd lines come before it.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd")).select(
        "file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before_block")
    )
    inside = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("before", F.coalesce(F.sum("odd").over(inside), F.lit(0))).join(blocks, ["file", "block"])
    counted = counted.withColumn("before", F.col("before") + F.col("before_block"))
    in_several_lines = (F.col("odd") == 1) | (F.col("before") % 2 == 1)

    parts = counted.filter(in_several_lines).withColumn("record", F.floor(F.col("before") / 2))
    sizes = parts.groupBy("file", "record").agg(F.count("*").alias("lines"))
    place = F.struct("block", "at")
    joined = (
        parts.join(sizes, ["file", "record"])
        .groupBy("file", "record", F.when(F.col("lines") > longest, place).alias("alone"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
        .select(F.array_join("lines.value", "\n").alias("raw"))
    )
    records = counted.filter(~in_several_lines).select(value.alias("raw")).unionByName(joined)
    # A file from Windows ends its records with a carriage return too.
    return records.select(F.regexp_replace("raw", r"\r\z", "").alias("raw")).filter("raw != ''")


def _typed(field: Column, kind) -> Column:
    return F.nullif(field, F.lit("")) if isinstance(kind, StringType) else F.when(field.rlike(NUMBER), F.trim(field).try_cast(kind))


def sort_out(records: DataFrame, schema: StructType) -> DataFrame:
    """Each record of :func:`csv_records` as ``raw``, ``is_header``, ``reason`` and the columns of ``schema`` (text and numbers).

    ``reason`` says why a record doesn't fit: it has too few or too many fields,
    or a numeric field holds something else.  It is null for records that fit and
    for headers.  An empty field is null; other text stays as it is.  A field
    that can't be read is null, and so are missing ones.
    """
    # A last field of our own shows where a record ends.
    names = [f"_{i}" for i in range(len(schema) + 1)]
    text = ", ".join(f"{name} string" for name in [*names, "_surplus"])
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_surplus"}
    fields = records.select("raw", F.from_csv(F.concat("raw", F.lit(f",{_END}")), F.lit(text), options).alias("f")).select("raw", "f.*")
    columns = [_typed(F.col(name), f.dataType).alias(f.name) for name, f in zip(names, schema)]
    unread = [(F.col(name) != "") & _typed(F.col(name), f.dataType).isNull() for name, f in zip(names, schema)]
    reason = (
        F.when(F.col(names[-1]).isNull(), MISSING_FIELDS)
        .when(F.col("_surplus").isNotNull(), EXTRA_FIELDS)
        .when(reduce(Column.__or__, [F.coalesce(bad, F.lit(False)) for bad in unread]), BAD_VALUE)
    )
    is_header = F.coalesce(reduce(Column.__and__, [F.col(name) == f.name for name, f in zip(names, schema)]), F.lit(False))
    return fields.select("raw", is_header.alias("is_header"), F.when(~is_header, reason).alias("reason"), *columns)
