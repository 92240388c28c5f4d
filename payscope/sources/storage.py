"""Where jobs write: the shared checkpoint folder, stored tables and CSV exports.

Jobs that materialise tables (the warehouse, stored benchmark tables, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so a
lost executor never takes a written table with it.  Only a local session with
no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder).  When neither is set and Spark runs in local mode, a
    fresh private folder is created and registered; on a cluster an unset
    folder is an error, because a machine-local path would not survive the
    loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    # The context's checkpoint folder is what later calls read back;
    # ``spark.checkpoint.dir`` itself is a static setting once the session runs.
    root = tempfile.mkdtemp(prefix="payscope-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/payscope/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and continue from it.

    This cuts the lineage: later passes (range sampling, a retried task, the
    next iteration) read the written rows instead of recomputing everything
    upstream.  The folder goes when the Spark application ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet.  ``overwrite`` replaces all rows (truncate and reload)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Replace the stored table ``name`` under the shared root by ``df``, and return what was stored.

    Later runs find it under the same path (:func:`stored_path`), so readers
    needn't know which run wrote it.
    """
    path = stored_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_path(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/payscope/tables/{name}"


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder.

    Fields holding commas, quotes or line breaks are quoted, with inner quotes
    doubled; nulls are written as empty fields.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str] | StructType) -> DataFrame:
    """Read a header CSV folder with every field as text, then type columns by name.

    ``types`` maps column names to Spark SQL types (or is a schema).  A
    declared CSV schema binds to the file's columns by position, so a file
    whose columns were reordered would silently land in the wrong fields;
    binding by header name avoids that.  A value that does not parse as its
    type becomes null instead of failing the read.  Columns not named keep
    their text.
    """
    if isinstance(types, StructType):
        types = {f.name: f.dataType.simpleString() for f in types.fields}
    text = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    missing = [c for c in types if c not in text.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the header of {path}")
    return text.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in text.columns])
