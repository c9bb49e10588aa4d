"""Predefined queries over a directory of market tables.

Every public function in these modules takes ``(spark, tables)`` and returns a DataFrame. Where the result can be
expressed in SQL, a DuckDB reference query follows the function; it documents the semantics and is the test oracle.
"""
