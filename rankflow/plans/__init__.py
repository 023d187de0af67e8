"""Predefined queries that take a SparkSession and a source directory and return a DataFrame.

Queries that can be expressed in plain SQL have a reference implementation in an adjacent ``*_SQL``
constant. It targets DuckDB over the same tables and favors clarity over speed; the tests compare
both results. Queries that write tables use a new database in the shared checkpoint directory.
"""
