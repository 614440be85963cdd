"""Named jobs and reports. Each takes a SparkSession and paths, and returns a DataFrame.

``tables_dir`` is the directory containing the input tables. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules provide independent DuckDB reference queries that the tests compare results
against.
"""
