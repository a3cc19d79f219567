"""Predefined queries over a folder of tables.

Each is a function of ``(spark, folder)`` that runs an operator or job with fixed inputs and
parameters. Queries that write tables, models, reports or streaming state also take an ``output``
folder, and rerunning with the same folder resumes from its contents. It defaults to a new path in
the shared scratch folder. Where a query can be expressed in SQL, a sibling ``*_sql`` module
provides a DuckDB reference implementation as a cross-check.
"""
