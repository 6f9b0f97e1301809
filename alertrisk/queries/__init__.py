"""Predefined queries over a directory of extracts, each a function of ``(spark, data_dir)``.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides an
unoptimized reference implementation in DuckDB's dialect. The tests compare the two.
"""
