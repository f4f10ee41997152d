"""Ready-to-run retail jobs. Each takes a SparkSession and a directory of Parquet tables.

Jobs that write data create a new lake in the cluster's shared directory and return the data read
back from it. Where a result can be specified exactly, a ``*_SQL`` constant below the job holds the
equivalent DuckDB query over the same tables, and the tests compare the two.
"""
