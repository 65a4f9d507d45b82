"""End-to-end jobs: each reads a directory of tables, writes its outputs and returns its result.

Jobs that write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL queries, and the tests compare the two implementations.
"""
