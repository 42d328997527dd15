"""Named jobs over a folder of ``<table>.parquet`` tables.

Each job takes ``(spark, tables_dir)``, reads only the columns it needs and
returns a DataFrame.  Where plain SQL can state a job's result, the SQL is a
constant beside the job (for DuckDB, over views named after the tables) and
the tests compare the two.
"""
