"""Named jobs over the stored tables: each takes (spark, tables_dir) and returns a DataFrame.

Where a job's result can be stated in SQL, the module carries that SQL as a
constant named after what it computes; the tests run it in DuckDB over the same
Parquet tables and compare.
"""
