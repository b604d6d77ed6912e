"""Predefined queries that run the jobs and reports on an extract. Each takes ``(spark, sf_dir)``.

``sf_dir`` is the extract directory (see ``txnlake.sources.extract``) and is treated as read-only.
Queries that write tables use a scratch lake and return the results read back from it.

The ``<NAME>_SQL`` constant next to a query holds the equivalent DuckDB SQL, used by the tests.
"""
