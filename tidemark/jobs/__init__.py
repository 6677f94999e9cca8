"""Ready-to-run jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables as
``<name>.parquet`` and returns a DataFrame. Jobs that load tables write them under
the shared folder named by ``spark.checkpoint.dir`` and return what they read back.
Where a job's result can be stated in SQL, the SQL sits beside it as a constant
named ``<JOB>_SQL``; it is the test's reference, written for DuckDB over views named
after the source tables.
"""
