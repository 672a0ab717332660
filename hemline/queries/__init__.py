"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a full job write its outputs to a new directory under ``spark.checkpoint.dir``; call the
job in :mod:`hemline.plans` directly to choose the paths. Each module has a ``<module>_sql`` counterpart with
reference implementations in plain DuckDB SQL, and the tests compare their results.
"""
