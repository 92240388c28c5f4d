"""payscope: pay, workforce and developer-survey analytics on Spark.

The package cleans three raw pay sources, conforms them into a dimensional
warehouse, and runs benchmarks, trends, rankings, skill mining, statistical
tests and MLlib models over them.  Every operator is a function from Spark
DataFrames to a Spark DataFrame, so Catalyst plans the whole job and nothing
but small aggregates ever reaches the Spark driver.

Layout:
    sources    -- declared schemas, table readers, CSV and table writers
    functions  -- column-expression helpers and distribution functions
    operators  -- reusable DataFrame -> DataFrame operators
    plans      -- the named analytics jobs, each taking (spark, data_dir)
    streaming  -- the incremental compensation-fact load
"""

__version__ = "0.1.0"
