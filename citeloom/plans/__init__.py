"""End-to-end jobs and predefined queries.

A *job* takes its inputs and an output directory and writes its results there. A *query* takes ``(spark, data_dir)``,
reads the tables in that directory and returns a DataFrame; anything it writes goes to a new directory in the shared
workspace. Each ``*_sql`` module holds the DuckDB reference SQL that tests compare with the corresponding Spark module.
"""
