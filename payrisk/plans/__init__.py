"""Predefined queries over a data directory, each a function taking `(spark, data_dir)`.

Each query passes the directory's tables to operators and jobs with default settings. Queries that
write tables use a new directory under `spark.checkpoint.dir`, then read back and return the output.

Queries expressible in plain SQL have an adjacent `.sql` reference implementation in the DuckDB
dialect. These files share no code with the library, and tests check each query against its SQL.
"""
