"""Named queries over a directory of landed tables, each a function of ``(spark, data_dir)``.

Queries that run a job write its output to a new scratch directory. If a query can be expressed in
SQL, it is followed by a ``*_SQL`` constant with the DuckDB reference query, and the tests compare
the two results.
"""
