"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also
accept ``output_dir``; if it is omitted, the output goes to a temporary directory that lasts for the lifetime of the
application. Each module has a companion ``<module>_sql.py`` that computes the same results in DuckDB SQL, and the tests
compare the two.
"""
